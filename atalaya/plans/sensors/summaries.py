"""Summaries of stored readings per sensor, department and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.labels import index_to_label, label_to_index
from atalaya.functions.numeric import floor_div
from atalaya.functions.temporal import SECONDS_PER_DAY, epoch_seconds_to_date
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.medians import MAD_SCALE_FACTOR, with_medians
from atalaya.operators.ordering import with_lag_values
from atalaya.operators.sketches import approx_distinct_cube
from atalaya.plans.domain import RISK_LEVELS, is_alert

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_summary(readings: DataFrame) -> DataFrame:
    """Summarize events, alerts, temperature and humidity per sensor and UTC day."""
    return readings.groupBy(
        "sensor_id", epoch_seconds_to_date("event_epoch").alias("fecha")
    ).agg(
        F.count("*").alias("total_eventos"),
        F.count_if(is_alert()).alias("alertas"),
        F.min("temperatura").alias("temp_min"),
        F.max("temperatura").alias("temp_max"),
        F.avg("temperatura").alias("temp_promedio"),
        F.avg("humedad").alias("humedad_promedio"),
    )


def find_temperature_outliers(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the readings whose absolute per-sensor modified z-score exceeds ``threshold``.

    The score uses the median and the median absolute deviation (MAD), which are robust to outliers.
    A sensor with a MAD of zero has no outliers.
    """
    valid_readings = drop_incomplete(readings, ["sensor_id", "temperatura"])
    deviation = F.col("temperatura") - F.col("temp_median")
    with_stats = with_medians(
        valid_readings.select("sensor_id", "event_epoch", "temperatura"),
        ["sensor_id"],
        {"temp_median": F.col("temperatura"), "temp_mad": F.abs(deviation)},
    )
    scored = with_stats.withColumn(
        "score", F.try_divide(MAD_SCALE_FACTOR * deviation, "temp_mad")
    )
    return scored.filter(F.abs("score") > threshold)


def risk_transitions(readings: DataFrame) -> DataFrame:
    """Compute the frequency and mean interval of risk level transitions within a sensor.

    Readings are deduplicated per sensor and second, keeping the highest level. This bounds the size
    of a sensor's one-week block, which is the most that a single task sorts.
    """
    with_level = readings.withColumn(
        "level", label_to_index("nivel_riesgo", RISK_LEVELS)
    )
    observations = (
        drop_incomplete(with_level, ["sensor_id", "event_epoch", "level"])
        .groupBy("sensor_id", "event_epoch")
        .agg(F.max("level").alias("level"))
    )
    with_previous = with_lag_values(
        observations,
        groups=["sensor_id"],
        order=["event_epoch"],
        value=F.struct("event_epoch", "level"),
        names=["previous"],
        block=floor_div("event_epoch", 7 * SECONDS_PER_DAY),
    )
    counts = (
        with_previous.filter("previous IS NOT NULL")
        .groupBy(F.col("previous.level").alias("from"), "level")
        .agg(
            F.count("*").alias("transitions"),
            F.expr("avg(double(event_epoch) - previous.event_epoch) AS mean_seconds"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from"))
    return counts.select(
        index_to_label("from", RISK_LEVELS).alias("from_level"),
        index_to_label("level", RISK_LEVELS).alias("to_level"),
        "transitions",
        (F.col("transitions") / outgoing_total).alias("probability"),
        "mean_seconds",
    )


def estimate_active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate distinct sensor counts by department and UTC day, by each alone, and overall."""
    valid_readings = drop_incomplete(
        readings, ["sensor_id", "departamento", "event_epoch"]
    )
    with_date = valid_readings.withColumn(
        "fecha", epoch_seconds_to_date("event_epoch")
    ).filter("fecha IS NOT NULL")
    by_department = F.isnotnull("departamento")
    by_day = F.isnotnull("fecha")
    scope = (
        F.when(by_department & by_day, "department_day")
        .when(by_department, "department")
        .when(by_day, "day")
        .otherwise("all")
    )
    cube = approx_distinct_cube(
        with_date, ["departamento", "fecha"], "sensor_id"
    ).select(scope, "*")
    return cube.toDF("scope", "departamento", "fecha", "total_eventos", "sensors")


def climate_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate temperature and humidity ``QUANTILES`` per department with a mergeable sketch."""

    def summarize_measure(measure: str) -> Column:
        estimates = F.percentile_approx(
            measure, list(QUANTILES.values()), round(1 / rank_error)
        )
        quantile_columns = (
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        )
        return F.struct(F.count(measure).alias("n"), *quantile_columns).alias(measure)

    measures = ["temperatura", "humedad"]
    return (
        readings.groupBy("departamento")
        .agg(*map(summarize_measure, measures))
        .unpivot("departamento", measures, "measure", "summary")
        .select("departamento", "measure", "summary.*")
        .filter("n > 0")
    )
