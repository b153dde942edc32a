"""Grids, regions and nearest-neighbour search on (latitude, longitude) columns in degrees."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.geo import (
    EARTH_RADIUS_KM,
    BoundingBox,
    great_circle_km,
    haversine,
    unit_vector,
)
from atalaya.functions.numeric import floor_div
from atalaya.operators.graph import connected_components
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import top_n_per_group
from atalaya.sources.scratch import materialize

CELL_COLUMNS = ("cell_row", "cell_col")

# Each level of the nearest-site index splits a cell into this many rows and columns.
_SPLIT_FACTOR = 4

# Upper bound on the floating-point error of a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-14


def with_grid_cell(
    df: DataFrame, position: tuple[str, str], cells_per_degree: int
) -> DataFrame:
    """Add ``cell_row`` and ``cell_col`` by scaling and flooring the coordinates."""
    scaled = (F.floor(F.col(axis) * cells_per_degree).cast("int") for axis in position)
    return df.withColumns(dict(zip(CELL_COLUMNS, scaled, strict=True)))


def with_neighbourhood_sum(
    cells: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over each cell's 3x3 neighbourhood, using one shuffle."""
    attributes = F.struct(
        *(column for column in cells.columns if column not in CELL_COLUMNS)
    )
    exploded = cells.withColumn("_north", _explode_range(-1, 1)).withColumn(
        "_east", _explode_range(-1, 1)
    )
    target_cell = F.expr("cell_row + _north AS cell_row"), F.expr(
        "cell_col + _east AS cell_col"
    )
    return (
        exploded.groupBy(*target_cell)
        .agg(
            F.max(F.when(F.expr("_north = 0 AND _east = 0"), attributes)).alias("_own"),
            F.sum(value_col).alias(output_col),
        )
        .filter("_own IS NOT NULL")
        .select(*CELL_COLUMNS, "_own.*", output_col)
    )


def with_region(cells: DataFrame, tile_side: int = 256) -> DataFrame:
    """Add ``region_row`` and ``region_col``, the minimum cell of each 8-connected component.

    Components are first computed within square tiles, so the distributed passes only handle
    those that cross tile boundaries.
    """
    # Encode each cell as a row-major node ID, so that its neighbours are at fixed offsets.
    row_stride = 2**32
    nodes = materialize(
        cells.withColumn("node", F.expr(f"cell_row * {row_stride} + cell_col"))
    )
    forward_offsets = (
        f"explode(array(1, {row_stride - 1}, {row_stride}, {row_stride + 1})) AS step"
    )
    edges = nodes.selectExpr("*", forward_offsets).withColumn(
        "other", F.expr("node + step")
    )
    edges = edges.join(nodes.selectExpr("node AS other"), "other", "semi")
    tile_id = F.xxhash64(*(floor_div(axis, tile_side) for axis in CELL_COLUMNS))
    region_id = F.coalesce("component", "node")
    region_row = floor_div(region_id + row_stride // 2, row_stride)
    return nodes.join(connected_components(edges, tile_id), "node", "left").select(
        *cells.columns,
        region_row.cast("int").alias("region_row"),
        (region_id - region_row * row_stride).cast("int").alias("region_col"),
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    position: tuple[str, str],
    bbox: BoundingBox,
    levels: int = 4,
) -> DataFrame:
    """Add the nearest row of ``sites`` as the struct ``site``, and its distance as ``km``.

    Points must lie within ``bbox``; sites may be anywhere, with no distance limit. Ties go to the
    site with the smallest first column. Each point is compared only with the candidate sites
    indexed for its grid cell, and points are not shuffled as long as the index is small enough to
    broadcast. Increase ``levels`` for larger numbers of sites.
    """
    grid_size = _SPLIT_FACTOR**levels
    bounds = (bbox.south, bbox.north), (bbox.west, bbox.east)
    cell_exprs = {
        name: F.least(
            F.floor((F.col(axis) - low) / (high - low) * grid_size),
            F.lit(grid_size - 1),
        )
        for name, axis, (low, high) in zip(CELL_COLUMNS, position, bounds, strict=True)
    }
    site_index = _find_candidate_sites(sites, position, bbox, levels)
    haversines = F.transform(
        "_candidates", lambda site: haversine(position, map(site.getField, position))
    )
    return (
        lookup_join(points.withColumns(cell_exprs), site_index, CELL_COLUMNS)
        .withColumn("_gaps", haversines)
        .withColumn(
            "site", F.expr("_candidates[array_position(_gaps, array_min(_gaps)) - 1]")
        )
        .withColumn(
            "km", great_circle_km(position, [f"site.{axis}" for axis in position])
        )
        .select(*points.columns, "site", "km")
    )


def find_nearest_neighbours(
    sites: DataFrame, id_col: str, position: tuple[str, str], k: int, radius_km: float
) -> DataFrame:
    """Find each site's ``k`` nearest sites within ``radius_km``, ranking the site itself first.

    Returns ``centre`` (the query site), ``id_col``, ``km`` and a 1-based ``ordinal``. Sites are
    joined only within the same or adjacent cells of a 3D grid, which has no discontinuity at the
    poles or the antimeridian.
    """
    axes = unit_vector(position)
    cell_exprs = {
        name: F.floor(axis * (EARTH_RADIUS_KM / radius_km))
        for name, axis in axes.items()
    }
    indexed_sites = sites.select(id_col, *position).withColumns(cell_exprs)
    centres = indexed_sites.toDF("centre", "_latitude", "_longitude", *axes)
    for name in axes:
        centres = centres.withColumn(
            name, F.expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    distance_km = great_circle_km(("_latitude", "_longitude"), position).alias("km")
    pairs = centres.join(indexed_sites, list(axes)).select(
        "centre", id_col, distance_km
    )
    self_first_order = [F.col("centre") != F.col(id_col), "km", id_col]
    return top_n_per_group(
        pairs.filter(F.col("km") <= radius_km), ["centre"], self_first_order, k
    )


def _explode_range(first: int, last: int) -> Column:
    return F.expr(f"explode(sequence({first}, {last}))")


def _find_candidate_sites(
    sites: DataFrame, position: tuple[str, str], bbox: BoundingBox, levels: int
) -> DataFrame:
    """List the candidate sites per cell, pruning those dominated by the site nearest its centre.

    Site ``b`` is closer than site ``s`` wherever the dot product with ``b - s`` is positive. Within
    a cell, that product differs from its value at the centre by at most the cell radius times
    ``|b - s|``. Each cell inherits its parent's candidates, so the lists shrink at finer levels.
    """
    candidates = sites.selectExpr(
        "0L AS cell_row", "0L AS cell_col", "struct(*) AS site"
    )
    candidates = candidates.withColumns(
        unit_vector([f"site.{axis}" for axis in position])
    )
    distance_to_best = (
        "sqrt(pow(best.x - x, 2) + pow(best.y - y, 2) + pow(best.z - z, 2))"
    )
    for level in range(1, levels + 1):
        height = (bbox.north - bbox.south) / _SPLIT_FACTOR**level
        width = (bbox.east - bbox.west) / _SPLIT_FACTOR**level
        radius = math.radians(math.hypot(height, width) / 2)
        cell_centre = (
            F.expr(f"(cell_row + 0.5D) * {height}D + {bbox.south}"),
            F.expr(f"(cell_col + 0.5D) * {width}D + {bbox.west}"),
        )
        candidates = (
            candidates.withColumn("part", _explode_range(0, _SPLIT_FACTOR**2 - 1))
            .withColumn(
                "cell_row",
                F.expr(f"cell_row * {_SPLIT_FACTOR} + part div {_SPLIT_FACTOR}"),
            )
            .withColumn(
                "cell_col",
                F.expr(f"cell_col * {_SPLIT_FACTOR} + part % {_SPLIT_FACTOR}"),
            )
            .withColumn(
                "dot",
                sum(
                    F.col(axis) * coord
                    for axis, coord in unit_vector(cell_centre).items()
                ),
            )
            .withColumn(
                "best",
                F.expr("max(struct(dot, x, y, z))").over(
                    Window.partitionBy(*CELL_COLUMNS)
                ),
            )
            .filter(
                f"best.dot - dot <= {radius}D * {distance_to_best} + {_ROUNDING_TOLERANCE}"
            )
        )
    return candidates.groupBy(*CELL_COLUMNS).agg(
        F.sort_array(F.collect_list("site")).alias("_candidates")
    )
