"""Test graph, region, nearest-neighbour and clustering operators against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from atalaya.functions.geo import EARTH_RADIUS_KM, BoundingBox
from atalaya.operators import graph, kmeans, spatial
from atalaya.operators.geometric_median import geometric_medians
from atalaya.plans.sensors import maps, queries
from atalaya.schemas import SENSOR_READING_SCHEMA
from tests import odd_tables
from tests.support import assert_same_rows, make_dataframe

COORDINATE_COLUMNS = ("lat", "lon")


def great_circle_distance_km(origin, target):
    def to_unit_vector(position):
        lat, lon = np.radians(position)
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chord = np.linalg.norm(to_unit_vector(origin) - to_unit_vector(target))
    return float(2 * EARTH_RADIUS_KM * np.arcsin(chord / 2))


def min_mean_distance(points):
    """Return the minimum mean distance to the points by nested ternary search (the cost is convex)."""

    def minimise(cost, low, high):
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    xs, ys = np.array(points).T
    return minimise(
        lambda x: minimise(
            lambda y: np.hypot(xs - x, ys - y).mean(), ys.min(), ys.max()
        ),
        xs.min(),
        xs.max(),
    )


def assert_near_optimal(actual, groups, tolerance=1e-3):
    assert {row[0] for row in actual} == set(groups)
    for key, size, x, y, mean_distance in actual:
        points = np.array(groups[key])
        assert size == len(points)
        assert mean_distance == pytest.approx(np.hypot(*(points - (x, y)).T).mean())
        assert mean_distance <= (1 + tolerance) * min_mean_distance(points)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(10, 40), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (7, 7),
        (99, 50),
    ]
    actual = graph.connected_components(
        make_dataframe(spark, "node bigint, other bigint", edges)
    )
    expected = [(node, 10) for node in range(11, 40)] + [
        (n, 50) for n in (*range(51, 60), 99)
    ]
    assert_same_rows(actual, expected)


def test_rejected_claimant_does_not_block_later_claimants(spark):
    claims = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (5, "d")]
    claims_df = make_dataframe(spark, "who int, item string", claims)
    selected_df = graph.select_disjoint_claimants(claims_df, "who", ["item"])
    assert_same_rows(selected_df, [(1,), (3,), (5,)])


def test_regions_connect_across_tile_boundaries_and_origin(spark):
    rng = random.Random(2)
    cells = {
        (r, c) for r in range(-12, 12) for c in range(-12, 12) if rng.random() < 0.38
    }
    regions = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            row, col = cell = frontier.pop()
            if cell in cells and cell not in regions:
                regions[cell] = start
                frontier += [
                    (row + dr, col + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
                ]
    actual = spatial.with_region(
        make_dataframe(spark, "cell_row int, cell_col int", cells), tile_side=5
    )
    assert_same_rows(actual, [(*cell, *region) for cell, region in regions.items()])


def test_indexed_nearest_site_search_matches_brute_force(spark):
    uniform = random.Random(3).uniform
    bounds = BoundingBox(40, 70, -10, 50)
    sites = [(site_id, uniform(30, 80), uniform(-30, 30)) for site_id in range(40)]
    sites += [
        (site_id, uniform(50, 50.1), uniform(0, 0.1)) for site_id in range(40, 60)
    ]
    sites += [(-1, *sites[45][1:])]
    points = [(uniform(40, 70), uniform(-10, 50)) for _ in range(200)]
    points += [(uniform(50, 50.1), uniform(0, 0.1)) for _ in range(50)]
    points += [(40.0, -10.0), (70.0, 50.0), sites[45][1:]]
    actual = spatial.with_nearest_site(
        make_dataframe(spark, "lat double, lon double", points),
        make_dataframe(spark, "id int, lat double, lon double", sites),
        COORDINATE_COLUMNS,
        bounds,
    )
    expected = [
        (*p, *min((great_circle_distance_km(p, site[1:]), site[0]) for site in sites))
        for p in points
    ]
    assert_same_rows(actual.select(*COORDINATE_COLUMNS, "km", "site.id"), expected)


def test_nearest_site_breaks_ties_by_lowest_id(spark):
    points_df = make_dataframe(
        spark, "lat double, lon double", [(5.0, -71.0), (5.0, -73.0)]
    )
    sites = [(2, 5.0, -70.0), (1, 5.0, -72.0), (3, 5.0, -74.0)]
    sites_df = make_dataframe(spark, "id int, lat double, lon double", sites)
    actual = spatial.with_nearest_site(
        points_df, sites_df, COORDINATE_COLUMNS, BoundingBox(1, 12, -79, -67), levels=2
    )
    assert_same_rows(actual.select("site.id"), [(1,), (1,)])


def test_kmeans_keeps_empty_cluster_centre_and_breaks_ties_by_lowest_index(spark):
    points_df = make_dataframe(
        spark, "lat double, lon double", [(0.0, 0.0), (0.0, 2.0)]
    )
    updated_centres = kmeans.update_centres(
        points_df, COORDINATE_COLUMNS, [[-1.0, 1.0], [1.0, 1.0]]
    )
    assert_same_rows(updated_centres, [(0, 0.0, 1.0, 2), (1, 1.0, 1.0, 0)])


def test_finds_nearest_neighbours_across_antimeridian(spark):
    uniform = random.Random(4).uniform
    sites = [
        (n, uniform(60, 64), (uniform(176, 184) + 180) % 360 - 180) for n in range(60)
    ]
    sites_df = make_dataframe(spark, "id int, lat double, lon double", sites)
    expected = []
    for site_id, *position in sites:
        nearest = sorted(
            (great_circle_distance_km(position, site[1:]), site[0]) for site in sites
        )[:4]
        expected += [
            (site_id, n, km, rank)
            for rank, (km, n) in enumerate(nearest, 1)
            if km <= 60
        ]
    assert_same_rows(
        spatial.find_nearest_neighbours(sites_df, "id", COORDINATE_COLUMNS, 4, 60),
        expected,
    )


@pytest.mark.parametrize("tolerance", [1e-3, 1e-5])
def test_geometric_medians_are_near_optimal_for_edge_cases(spark, tolerance):
    normal = np.random.default_rng(5).normal
    groups = {
        "single": [(4.1, -74.3)],
        "all equal": [(0.1, 0.7)] * 7,
        "pair": [(1.0, 1.0), (2.0, 5.0)],
        "on a line": [(float(x), 2.0 * x) for x in (0, 1, 1, 7, 50)],
        "on a heavy point": [(3.0, 3.0)] * 5
        + [(9.0, 1.0), (0.0, 4.0), (8.0, 8.0), (9.0, 9.0)],
        "tight with wild fixes": [
            *normal((4, -74), 1e-4, (200, 2)),
            (0.0, 0.0),
            (-74.0, 4.0),
        ],
        "moved halfway": [
            *normal((4, -74), 0.01, (100, 2)),
            *normal((5, -75), 0.01, (100, 2)),
        ],
        "three homes": [*normal([(0, 0), (10, 0), (5, 2.8)] * 40, 0.02)],
    }
    rows = [
        (key, float(x), float(y)) for key, points in groups.items() for x, y in points
    ]
    points = make_dataframe(spark, "key string, lat double, lon double", rows)
    actual = geometric_medians(points, ["key"], COORDINATE_COLUMNS, tolerance).collect()
    assert_near_optimal(actual, groups, tolerance)
    assert ("all equal", 7, 0.1, 0.7, 0.0) in actual


def test_geometric_median_is_independent_of_group_size(spark):
    base_points = np.random.default_rng(7).normal((4, -74), 0.01, (40, 2)).tolist()
    rows = [(copies, x, y) for copies in (1, 3000) for x, y in base_points]
    points_df = make_dataframe(spark, "copies int, lat double, lon double", rows)
    points_df = points_df.selectExpr("*", "explode(sequence(1, copies))")
    small_group, large_group = sorted(
        geometric_medians(points_df, ["copies"], COORDINATE_COLUMNS).collect()
    )
    assert large_group.points == 120_000
    assert small_group[2:] == pytest.approx(large_group[2:], abs=1e-9)


def test_geometric_medians_converge_at_floating_point_limits(spark):
    next_float = float(np.nextafter(4, 5))
    rows = [("vast", x, y) for x, y in ((-1.7e308, 0.0), (1.7e308, 1.0), (4.0, -74.0))]
    rows += [("minute", x, 74.0) for x in (0.0, 1e-200, 3e-200)]
    rows += [
        ("adjacent", x, y)
        for x, y in ((4.0, 4.0), (4.0, next_float), (next_float, 4.0))
    ]
    points_df = make_dataframe(spark, "key string, lat double, lon double", rows)
    actual = {
        key: rest
        for key, *rest in geometric_medians(
            points_df, ["key"], COORDINATE_COLUMNS
        ).collect()
    }
    assert actual["minute"][3] == pytest.approx(1e-200, rel=1e-3, abs=0)
    assert actual["vast"][3] == pytest.approx(1.7e308 / 3 * 2, rel=1e-3)
    assert actual["adjacent"][1:3] == pytest.approx([4.0, 4.0])


def test_sensor_position_estimate_uses_all_non_null_coordinates(spark, odd_folder):
    groups = {}
    for sensor_id, *_, latitude, longitude, _, _, _ in odd_tables.sensor_readings():
        if None not in (sensor_id, latitude, longitude):
            groups.setdefault(sensor_id, []).append((latitude, longitude))
    assert_near_optimal(
        queries.sensor_position_estimate(spark, odd_folder).collect(), groups
    )


@pytest.mark.parametrize("alerts", [3, 1500])
def test_response_centres_match_twenty_iterations_of_lloyds_algorithm(spark, alerts):
    points = np.random.default_rng(6).uniform((1, -79), (12, -67), (alerts, 2))
    rows = [
        {"latitud": x, "longitud": y, "nivel_riesgo": "ALTO"}
        for x, y in points.tolist()
    ]
    rows += [
        {**rows[0], column: value}
        for column, value in (("latitud", 0.0), ("latitud", None))
    ]
    rows += [{**rows[0], "nivel_riesgo": level} for level in ("alto", "BAJO", None)]

    cells = np.floor(points)
    densest_cells = sorted(
        Counter(map(tuple, cells)).items(), key=lambda item: (-item[1], item[0])
    )[:10]
    centres = np.array(
        [points[(cells == cell).all(axis=1)].mean(axis=0) for cell, _ in densest_cells]
    )
    for _ in range(20):
        assignments = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
        for index in set(assignments):
            centres[index] = points[assignments == index].mean(axis=0)
    expected = [
        (n + 1, *centre, int((assignments == n).sum()))
        for n, centre in enumerate(centres)
    ]
    assert_same_rows(
        maps.locate_response_centres(
            make_dataframe(spark, SENSOR_READING_SCHEMA, rows)
        ),
        expected,
    )
