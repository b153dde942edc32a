"""Spatial analysis of sensor positions and alert hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.operators import kmeans, spatial
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by, frequency_sort_order
from atalaya.operators.geometric_median import geometric_medians
from atalaya.operators.spatial import CELL_COLUMNS
from atalaya.plans.domain import (
    COUNTRY_BOUNDS,
    PLACE_COLUMNS,
    POSITION_COLUMNS,
    is_alert,
)
from atalaya.sources.scratch import cached


def filter_within_country(readings: DataFrame) -> DataFrame:
    """Return the readings located within the country's bounds."""
    return readings.filter(COUNTRY_BOUNDS.contains(*POSITION_COLUMNS))


def check_locations(readings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count readings and place name mismatches per sensor and nearest municipality."""
    centres = drop_incomplete(municipalities, POSITION_COLUMNS).select(
        "municipio_id", *POSITION_COLUMNS
    )
    place_names = municipalities.select(
        "municipio_id", F.struct(*PLACE_COLUMNS).alias("nearest")
    )
    return (
        spatial.with_nearest_site(
            filter_within_country(readings), centres, POSITION_COLUMNS, COUNTRY_BOUNDS
        )
        .groupBy(
            "sensor_id", "site.municipio_id", F.struct(*PLACE_COLUMNS).alias("named")
        )
        .agg(F.count("*").alias("total"), F.sum("km").alias("km"))
        .join(place_names, "municipio_id")
        .groupBy("sensor_id", "municipio_id")
        .agg(
            F.expr("sum(total) AS readings"),
            F.expr("sum(IF(named = nearest, 0, total)) AS named_otherwise"),
            F.expr("sum(km) / sum(total) AS mean_km"),
        )
    )


def estimate_positions(readings: DataFrame) -> DataFrame:
    """Estimate each sensor's position as the outlier-robust geometric median of its fixes."""
    fixes = drop_incomplete(readings, ["sensor_id", *POSITION_COLUMNS])
    return geometric_medians(fixes, ["sensor_id"], POSITION_COLUMNS).withColumnRenamed(
        "points", "fixes"
    )


def build_alert_grid(readings: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Count events, alerts and sensors per grid cell, and the alerts in its neighbourhood."""
    cells = (
        spatial.with_grid_cell(
            filter_within_country(readings), POSITION_COLUMNS, cells_per_degree
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("total_eventos"),
            F.count_if(is_alert()).alias("alertas"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )
    return spatial.with_neighbourhood_sum(cells, "alertas", "alertas_nearby")


def find_hotspot_regions(
    readings: DataFrame, cells_per_degree: int = 100, min_alerts: int = 3
) -> DataFrame:
    """Return the grid cells with at least ``min_alerts`` alerts, labelled by connected region."""
    alerts = spatial.with_grid_cell(
        filter_within_country(readings).filter(is_alert()),
        POSITION_COLUMNS,
        cells_per_degree,
    )
    hotspots = count_by(alerts, CELL_COLUMNS, "alertas").filter(
        F.col("alertas") >= min_alerts
    )
    cells = spatial.with_region(hotspots)
    region_keys = ["region_row", "region_col"]
    region_totals = cells.groupBy(region_keys).agg(
        F.count("*").alias("region_cells"), F.sum("alertas").alias("region_alertas")
    )
    return cells.join(region_totals, region_keys).select(
        *hotspots.columns, *region_totals.columns
    )


def locate_response_centres(
    readings: DataFrame, num_centres: int = 10, max_iterations: int = 20
) -> DataFrame:
    """Locate response centres by k-means over alerts, seeded from the densest one-degree cells."""
    alerts = (
        filter_within_country(readings).filter(is_alert()).select(*POSITION_COLUMNS)
    )
    with cached(alerts):
        densest_cells = (
            spatial.with_grid_cell(alerts, POSITION_COLUMNS, cells_per_degree=1)
            .groupBy(*CELL_COLUMNS)
            .agg(
                F.count("*").alias("total"),
                F.array(*map(F.avg, POSITION_COLUMNS)).alias("middle"),
            )
            .orderBy(frequency_sort_order(CELL_COLUMNS))
        )
        initial_centres = [cell.middle for cell in densest_cells.take(num_centres)]
        (clustering,) = kmeans.run_lloyd(
            alerts, POSITION_COLUMNS, [initial_centres], max_iterations - 1
        )
    final_centres = kmeans.update_centres(alerts, POSITION_COLUMNS, clustering.centres)
    return final_centres.selectExpr(
        "cluster + 1 AS center_id", *POSITION_COLUMNS, "size AS alertas"
    )
