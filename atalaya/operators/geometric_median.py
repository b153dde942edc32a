"""Per-group geometric medians of planar points, to a guaranteed tolerance.

Each group, regardless of size, is aggregated into the cells of a log-polar grid centred on an
estimate, and the median is solved on those cells. The distance from any location to a cell's
centroid never exceeds the mean distance to its points, so the cells also give a lower bound on the
optimum. The solution is evaluated on all points and checked against that bound. Groups that fail
the check are retried with a finer grid centred on their latest solution.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.operators.joins import lookup_join
from atalaya.sources.scratch import materialize

# Initial grid: the angular width of a cell, which is also the log-radius step between rings, and
# the minimum radius as a fraction of the group's extent. This gives at most about 400,000 cells,
# enough for tolerances of 5e-4 and above. Each further iteration doubles the number of cells.
_CELL_ANGLE = 2 * math.pi / 256
_MIN_CELL_RADIUS = 1e-17


def geometric_medians(
    df: DataFrame,
    groups: Sequence[str],
    coord_cols: tuple[str, str],
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each group's size (``points``), median (in ``coord_cols``) and ``mean_distance``.

    ``mean_distance`` is the mean distance from the points to the median, and is within a relative
    ``tolerance`` of the optimum. Coordinates must be finite and non-null.
    """
    points = df.select(*groups, *coord_cols).toDF(*groups, "x", "y")
    # To avoid overflow, divide coordinates by 4 and normalize distances by the group's extent.
    extent = "hypot(max(x) / 4 - min(x) / 4, max(y) / 4 - min(y) / 4)"
    estimates = points.groupBy(*groups).agg(
        F.percentile_approx("x", 0.5).alias("x0"),
        F.percentile_approx("y", 0.5).alias("y0"),
        F.expr(f"coalesce(nullif({extent}, 0), 1) AS unit"),
    )
    angle, converged_dfs = _CELL_ANGLE, []
    while not converged_dfs or not estimates.isEmpty():
        candidates = _solve_on_cells(points, estimates, groups, angle, tolerance / 100)
        evaluated = materialize(
            lookup_join(points, candidates, groups)
            .groupBy(candidates.columns)
            .agg(
                F.count("*").alias("points"),
                F.avg(
                    F.hypot(
                        *(_scaled_offset(axis) - F.col(f"d{axis}") for axis in "xy")
                    )
                ).alias("mean"),
            )
            .selectExpr(
                *groups,
                "points",
                "(x0 / 4 + dx * unit) * 4 AS x0",
                "(y0 / 4 + dy * unit) * 4 AS y0",
                "mean * unit * 4 AS mean_distance",
                "unit",
                f"mean <= {1 + tolerance}D * bound AS proven",
            )
        )
        converged_dfs.append(evaluated.filter("proven").drop("unit", "proven"))
        estimates = evaluated.filter("NOT proven").select(estimates.columns)
        angle /= math.sqrt(2)
    return reduce(DataFrame.union, converged_dfs).toDF(
        *groups, "points", *coord_cols, "mean_distance"
    )


def _scaled_offset(axis: str) -> Column:
    return F.expr(f"({axis} / 4 - {axis}0 / 4) / unit")


def _solve_on_cells(
    points: DataFrame,
    estimates: DataFrame,
    groups: Sequence[str],
    angle: float,
    precision: float,
) -> DataFrame:
    """Compute an update step (``dx``, ``dy``) and a lower ``bound`` for each estimate.

    The step is solved with each cell's variance added to its squared distance. This overestimates
    distances, which avoids a bias toward coarse cells that would otherwise act as tight clusters.
    """
    offsets = lookup_join(points, estimates, groups).withColumns(
        {axis: _scaled_offset(axis) for axis in "xy"}
    )
    radius = F.greatest(F.hypot("x", "y"), F.lit(_MIN_CELL_RADIUS))
    ring, sector = (
        F.floor(value / angle) for value in (F.log(radius), F.atan2("y", "x"))
    )
    cells = offsets.groupBy(*estimates.columns, ring, sector).agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count("*").alias("weight"),
        (F.var_pop("x") + F.var_pop("y")).alias("blur"),
    )
    cells_by_group = cells.groupBy(estimates.columns).agg(
        F.expr("sort_array(collect_list(struct(x, y, weight, blur))) AS cells")
    )
    centroids = F.transform("cells", lambda cell: cell.withField("blur", F.lit(0.0)))
    solved = cells_by_group.withColumns(
        {
            "step": _solve_ellipsoid(F.col("cells"), precision),
            "floor": _solve_ellipsoid(centroids, precision),
        }
    )
    return solved.selectExpr(
        *estimates.columns, "step.x AS dx", "step.y AS dy", "floor.bound"
    )


def _solve_ellipsoid(cells: Column, precision: float) -> Column:
    """Return the best ``x`` and ``y`` for a cell array, its ``mean`` distance and a lower ``bound``.

    Uses the ellipsoid method, vectorized over the rows of a batch: each iteration halves an ellipse
    containing the optimum using the gradient at its centre. Unlike Weiszfeld's algorithm, it does
    not stall on a data point or converge slowly between two clusters, and it bounds its own error.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    @F.arrow_udf("x double, y double, mean double, bound double")
    def solve(cell_arrays: pa.Array) -> pa.Array:
        x, y, weight, variance = (
            field.to_numpy() for field in cell_arrays.flatten().flatten()
        )
        sizes = cell_arrays.value_lengths().to_numpy()
        start_indices = np.cumsum(sizes) - sizes
        centroids = np.stack([x, y])
        weight = weight / np.repeat(np.add.reduceat(weight, start_indices), sizes)

        def compute_mean_and_gradient(centre):
            offsets = np.repeat(centre, sizes, axis=1) - centroids
            distance = np.sqrt(offsets[0] ** 2 + offsets[1] ** 2 + variance)
            scaled_weight = np.divide(
                weight, distance, out=np.zeros_like(distance), where=distance > 0
            )
            gradient = np.add.reduceat(offsets * scaled_weight, start_indices, axis=1)
            return np.add.reduceat(weight * distance, start_indices), gradient

        best_centre = centre = centroids[:, start_indices + sizes // 2]
        mean, gradient = compute_mean_and_gradient(centre)
        best_mean, lower_bound = mean, np.zeros_like(mean)
        shape = np.eye(2)[:, :, None] * (2 * mean)
        while True:
            cut = np.einsum("ijn,in->jn", shape, gradient)
            cut_norm = np.hypot(*cut)
            unconverged = best_mean > (1 + precision) * lower_bound
            lower_bound = np.where(
                unconverged, np.maximum(lower_bound, mean - cut_norm), lower_bound
            )
            if not unconverged.any():
                break
            cut = np.divide(
                cut,
                cut_norm,
                out=np.zeros_like(cut),
                where=unconverged & (cut_norm > 0),
            )
            axis = np.einsum("ijn,jn->in", shape, cut)
            centre = centre - axis / 3
            shape = math.sqrt(4 / 3) * (
                shape - (1 - math.sqrt(1 / 3)) * axis[:, None] * cut
            )
            mean, gradient = compute_mean_and_gradient(centre)
            best_centre = np.where(mean < best_mean, centre, best_centre)
            best_mean = np.minimum(mean, best_mean)
        return pa.StructArray.from_arrays(
            [*best_centre, best_mean, lower_bound], ["x", "y", "mean", "bound"]
        )

    return solve(cells)
