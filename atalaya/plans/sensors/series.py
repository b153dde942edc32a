"""Resample irregular sensor readings into regular time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.functions.temporal import from_epoch_micros
from atalaya.operators.cleaning import drop_incomplete
from atalaya.plans.domain import in_normal_range

MEASURE_COLUMNS = ("temperatura", "humedad")

_SECONDS_PER_HOUR = 3600


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Average in-range temperature and humidity per sensor and UTC hour, filling short gaps.

    Missing hours between observations at most ``max_gap_hours`` apart are linearly interpolated,
    with ``readings`` set to 0. Readings are aggregated by hour first, so each window partition is
    bounded by the number of hours spanned.
    """
    valid_values = {
        name: F.when(in_normal_range(name), F.col(name)) for name in MEASURE_COLUMNS
    }
    aggregates = (
        F.struct(F.count(value).alias("count"), F.avg(value).alias("mean")).alias(name)
        for name, value in valid_values.items()
    )
    window = Window.partitionBy("sensor_id", "measure").orderBy("hour")
    gap_hours, value_delta = (
        F.lead(name).over(window) - F.col(name) for name in ("hour", "seen.mean")
    )
    micros = F.try_multiply(
        F.col("hour") + F.col("step"), F.lit(_SECONDS_PER_HOUR * 1_000_000)
    )
    return (
        drop_incomplete(readings, ["sensor_id", "event_epoch"])
        .groupBy("sensor_id", floor_div("event_epoch", _SECONDS_PER_HOUR).alias("hour"))
        .agg(*aggregates)
        .unpivot(["sensor_id", "hour"], list(MEASURE_COLUMNS), "measure", "seen")
        .filter("seen.count > 0")
        .withColumns({"gap": gap_hours, "rise": value_delta})
        .selectExpr(
            "*", f"explode(sequence(0, IF(gap <= {max_gap_hours}, gap - 1, 0))) AS step"
        )
        .select(
            "sensor_id",
            "measure",
            from_epoch_micros(micros).alias("hour_start"),
            F.expr("IF(step = 0, seen.count, 0) AS readings"),
            F.expr("seen.mean + IF(step = 0, 0, rise * step / gap) AS value"),
        )
    )
