"""k-means clustering with supplied or sampled initial centres.

MLlib's estimator does not accept initial centres from Python and fits one run at a time. Here any
number of runs share each pass over the points, and only their centres are collected to the driver.
"""

from collections.abc import Sequence
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import uniform_hash

Centres = list[list[float]]


class Clustering(NamedTuple):
    """Cluster centres and the sum of squared distances from the iteration that produced them."""

    cost: float
    centres: Centres


def with_cluster(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Add ``cluster``, the zero-based index of the nearest centre. Ties go to the lowest index."""
    return _assign_clusters(points, features, [centres]).select(
        *points.columns, "cluster"
    )


def update_centres(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Run one iteration and return each ``cluster``, its new centre in ``features`` and ``size``.

    An empty cluster keeps its previous centre.
    """
    centres_sql = f"CAST({_sql_array(centres)} AS array<array<double>>)"
    initial_df = points.sparkSession.sql(
        f"SELECT posexplode({centres_sql}) AS (cluster, centre)"
    )
    updated_df = initial_df.join(
        _aggregate_clusters(points, features, [centres]), "cluster", "left"
    )
    centre = F.coalesce("mean", "centre")
    return updated_df.select(
        "cluster",
        *(centre[axis].alias(name) for axis, name in enumerate(features)),
        F.zeroifnull("size").alias("size"),
    )


def run_lloyd(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[Centres],
    max_iterations: int | None = None,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until convergence or ``max_iterations``.

    Cache the points first. A run converges when its centres stop moving or its relative decrease in
    cost is below ``tolerance``. All runs must have the same number of centres.
    """
    results = [Clustering(float("inf"), centres) for centres in initial_centres]
    active_runs = list(range(len(initial_centres)))
    for _ in islice(count(), max_iterations):
        if not active_runs:
            break
        previous = [results[run] for run in active_runs]
        updated = _run_lloyd_iteration(
            points, features, [clustering.centres for clustering in previous]
        )
        for run, clustering in zip(active_runs, updated, strict=True):
            results[run] = clustering
        active_runs = [
            run
            for run, old, new in zip(active_runs, previous, updated, strict=True)
            if not _has_converged(old, new, tolerance)
        ]
    return results


def init_kmeans_plus_plus(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    num_runs: int,
    seed: int = 0,
) -> list[Centres]:
    """Sample initial centres for each run with k-means++ (Arthur and Vassilvitskii, SODA 2007).

    Takes one pass per centre. Weighted sampling with exponential variates picks each point with
    probability proportional to its squared distance from the nearest centre chosen so far. Returns
    an empty list if there are no points.
    """
    centres_by_run = [[] for _ in range(num_runs)]
    for cluster in range(num_clusters):
        exp_variate = -F.log1p(
            -uniform_hash(F.lit(seed), F.lit(cluster), "start", *features)
        )
        priority = F.try_divide(
            F.col("distance") if cluster else F.lit(1.0), exp_variate
        )
        sampled_point = F.max(F.struct(priority, F.array(*features).alias("point")))[
            "point"
        ]
        samples = (
            _assign_clusters(points, features, centres_by_run)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        )
        if not samples:
            return []
        for run, point in samples:
            centres_by_run[run].append(point)
    return centres_by_run


def _has_converged(old: Clustering, new: Clustering, tolerance: float) -> bool:
    # Compare approximately, since floating-point sums vary with task completion order.
    centres_unchanged = all(
        abs(a - b) <= 1e-12 * abs(a)
        for old_centre, new_centre in zip(old.centres, new.centres, strict=True)
        for a, b in zip(old_centre, new_centre, strict=True)
    )
    return centres_unchanged or (
        tolerance > 0 and new.cost > (1 - tolerance) * old.cost
    )


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], centres_by_run: Sequence[Centres]
) -> list[Clustering]:
    costs = [0.0] * len(centres_by_run)
    new_centres = [list(centres) for centres in centres_by_run]
    for row in sorted(_aggregate_clusters(points, features, centres_by_run).collect()):
        costs[row.start] += row.cost
        new_centres[row.start][row.cluster] = row.mean
    return list(map(Clustering, costs, new_centres))


def _aggregate_clusters(
    points: DataFrame, features: Sequence[str], centres_by_run: Sequence[Centres]
) -> DataFrame:
    means = ", ".join(f"avg(`{name}`)" for name in features)
    agg_exprs = f"array({means}) AS mean", "count(*) AS size", "sum(distance) AS cost"
    return (
        _assign_clusters(points, features, centres_by_run)
        .groupBy("start", "cluster")
        .agg(*map(F.expr, agg_exprs))
    )


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centres_by_run: Sequence[Centres]
) -> DataFrame:
    """Return the nearest ``cluster`` and squared ``distance`` for each point and run (``start``).

    For a single run, the centres are constant-folded into the generated code, which makes a pass
    over many points about three times as fast.
    """

    def squared_distance(cluster: int) -> str:
        diffs = (
            f"(`{name}` - _centres[{cluster}][{axis}])"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    if len(centres_by_run) == 1:
        run_cols = [
            F.expr("0 AS start"),
            F.expr(f"{_sql_array(centres_by_run[0])} AS _centres"),
        ]
    else:
        run_cols = [
            F.expr(f"posexplode({_sql_array(centres_by_run)}) AS (start, _centres)")
        ]
    distances = ", ".join(map(squared_distance, range(len(centres_by_run[0]))))
    return (
        points.select("*", *run_cols)
        .selectExpr("*", f"CAST(array({distances}) AS array<double>) AS _distances")
        .selectExpr(
            "*",
            "array_min(_distances) AS distance",
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster",
        )
    )


def _sql_array(values: Sequence) -> str:
    items = (
        _sql_array(item) if isinstance(item, Sequence) else f"{item!r}D"
        for item in values
    )
    return f"array({', '.join(items)})"
