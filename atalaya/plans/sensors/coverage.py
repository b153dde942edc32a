"""Sensor coverage by municipality, and a ranking of where new sensors are needed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions import evaluate_once
from atalaya.functions.geo import EARTH_RADIUS_KM, great_circle_km
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import with_row_number
from atalaya.operators.spatial import CELL_COLUMNS, with_grid_cell
from atalaya.plans.domain import POSITION_COLUMNS
from atalaya.plans.incidents.places import match_places
from atalaya.plans.sensors.maps import filter_within_country
from atalaya.sources.scratch import materialize

_CELLS_PER_DEGREE = 5
# Upper bound on the distance between two points in the same grid cell.
_CELL_KM = 1.5 * EARTH_RADIUS_KM * math.radians(1 / _CELLS_PER_DEGREE)


def find_coverage_gaps(
    readings: DataFrame,
    municipalities: DataFrame,
    reports: DataFrame,
    radius_km: float = 10,
) -> DataFrame:
    """Return ``sensors``, ``nearest_km`` and ``total_hurtos`` for each municipality with a centre.

    A sensor counts if it ever reported from within ``radius_km`` of the centre; the nearest reading
    can be at any distance. ``gap_ordinal`` ranks the municipalities without a sensor by theft
    count, including thefts reported under a misspelt name.
    """
    centres = drop_incomplete(municipalities, POSITION_COLUMNS)
    centres = centres.select(
        "municipio_id", F.struct(*POSITION_COLUMNS).alias("centre")
    )
    positions = filter_within_country(drop_incomplete(readings, ["sensor_id"])).select(
        "sensor_id", *POSITION_COLUMNS
    )
    positions = with_grid_cell(positions, POSITION_COLUMNS, _CELLS_PER_DEGREE)
    proximity_stats = (
        lookup_join(
            positions,
            _find_candidate_cells(centres, positions, radius_km),
            CELL_COLUMNS,
        )
        .groupBy("municipio_id", "sensor_id")
        .agg(
            F.min(
                great_circle_km(_nested_position_columns("centre"), POSITION_COLUMNS)
            ).alias("km")
        )
        .groupBy("municipio_id")
        .agg(
            F.count_if(F.col("km") <= radius_km).alias("sensors"),
            F.min("km").alias("nearest_km"),
        )
    )
    thefts = match_places(reports, municipalities).groupBy("municipio_id")
    coverage = materialize(
        centres.select("municipio_id")
        .join(proximity_stats, "municipio_id", "left")
        .join(
            thefts.agg(F.sum("reports").alias("total_hurtos")), "municipio_id", "left"
        )
        .fillna(0, ["sensors", "total_hurtos"])
    )
    sort_order = [F.col("sensors") > 0, F.desc("total_hurtos"), "municipio_id"]
    gap_ordinal = F.expr("IF(sensors = 0, ordinal, NULL) AS gap_ordinal")
    return with_row_number(coverage, sort_order).select(*coverage.columns, gap_ordinal)


def _find_candidate_cells(
    centres: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Return the grid cells that may contain each centre's nearest position or one within the radius.

    Each occupied cell is represented by one position. The country has fewer than 4,000 cells
    regardless of the number of readings, so every centre can be compared with all of them.
    """
    cell_samples = positions.groupBy(*CELL_COLUMNS).agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("fix")
    )
    distances = F.transform(
        "samples",
        lambda cell: F.struct(
            great_circle_km(
                _nested_position_columns("centre"),
                [cell.fix[x] for x in POSITION_COLUMNS],
            ).alias("km"),
            *(cell[axis].alias(axis) for axis in CELL_COLUMNS),
        ),
    )
    search_radius_km = F.greatest(F.array_min("cells.km"), F.lit(radius_km)) + _CELL_KM
    return (
        centres.withColumn(
            "samples", cell_samples.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select(*centres.columns, evaluate_once(distances).alias("cells"))
        .withColumn("reach", evaluate_once(search_radius_km))
        .select(
            *centres.columns,
            F.inline(F.filter("cells", lambda x: x.km <= F.col("reach"))),
        )
        .drop("km")
    )


def _nested_position_columns(struct_column: str) -> list[str]:
    return [f"{struct_column}.{axis}" for axis in POSITION_COLUMNS]
