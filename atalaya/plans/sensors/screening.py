"""Quarantine sensor readings taken during a fault recorded in the repair log."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.functions.temporal import epoch_seconds_to_date, to_epoch_micros
from atalaya.operators.cleaning import all_present, drop_incomplete
from atalaya.operators.ordering import with_preceding_max
from atalaya.plans.domain import is_alert
from atalaya.sources.stored import overwrite_table

_MAX_EPOCH = 2**63 - 1
_BLOCK_SECONDS = 6 * 3600


class ScreeningResult(NamedTuple):
    """Trusted readings, quarantined readings with their ``repair_id``, and daily stats of both."""

    trusted: DataFrame
    quarantine: DataFrame
    statistics: DataFrame


def screen_readings(
    readings: DataFrame, repairs: DataFrame, output_dir: str
) -> ScreeningResult:
    """Store each reading once, under ``part=trusted`` or ``part=quarantine`` of ``output``.

    The statistics count both kinds by department and UTC day; their means are of trusted readings.
    """
    partition = F.expr("IF(repair_id IS NULL, 'trusted', 'quarantine')")
    stored = overwrite_table(
        with_repair_id(readings, repairs).withColumn("part", partition),
        output_dir,
        ["part"],
    )
    is_trusted = F.col("part") == "trusted"
    statistics = stored.groupBy(
        "departamento", epoch_seconds_to_date("event_epoch").alias("fecha")
    ).agg(
        F.count_if(is_trusted).alias("trusted"),
        F.count_if(~is_trusted).alias("suspect"),
        F.count_if(is_trusted & is_alert()).alias("alertas_trusted"),
        F.count_if(~is_trusted & is_alert()).alias("alertas_suspect"),
        F.avg(F.when(is_trusted, F.col("temperatura"))).alias("temp_promedio"),
        F.avg(F.when(is_trusted, F.col("humedad"))).alias("humedad_promedio"),
    )
    trusted = stored.filter(is_trusted).select(readings.columns)
    return ScreeningResult(trusted, stored.filter(~is_trusted).drop("part"), statistics)


def with_repair_id(readings: DataFrame, repairs: DataFrame) -> DataFrame:
    """Add the ``repair_id`` of a fault active on the sensor at the reading's time, if any.

    Fault intervals are half-open: [start, end). If any fault started so far is still active, the
    one that ends last is. A running maximum over the sensor's timeline finds it, which avoids a
    range join between readings and repairs, however many of each a sensor has.
    """
    faults = drop_incomplete(repairs, ["sensor_id", "fault_from"]).select(
        "sensor_id",
        _ceil_epoch_seconds("fault_from").alias("event_epoch"),
        F.struct(
            F.coalesce(_ceil_epoch_seconds("fault_until"), F.lit(_MAX_EPOCH)).alias(
                "until"
            ),
            "repair_id",
        ).alias("_fault"),
    )
    has_keys = all_present(["sensor_id", "event_epoch"])
    timeline = readings.filter(has_keys).unionByName(faults, allowMissingColumns=True)
    order = ["event_epoch", F.isnull("_fault")]
    block = floor_div("event_epoch", _BLOCK_SECONDS)
    repair_id_expr = "IF(event_epoch < _last.until, _last.repair_id, NULL) AS repair_id"
    return (
        with_preceding_max(timeline, ["sensor_id"], order, "_fault", "_last", block)
        .filter("_fault IS NULL")
        .select(*readings.columns, F.expr(repair_id_expr))
        .unionByName(readings.filter(~has_keys), allowMissingColumns=True)
    )


def _ceil_epoch_seconds(timestamp_column: str) -> Column:
    return -floor_div(-to_epoch_micros(timestamp_column), 1_000_000)
