"""Unsupervised detection of sensors that need repair.

There are no fault labels, so the fleet serves as the baseline. Each sensor is described by a few
symptoms, and each symptom is converted to a robust z-score against the fleet. The baseline uses the
median and the upper quartile, so up to a quarter of the fleet can share a fault without masking it.

A position is unstable if it typically changes between consecutive fixes. A few outlier fixes do not
count as instability, and neither does a relocation, which is reported but is not a fault.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.operators.cleaning import all_present, drop_incomplete
from atalaya.operators.medians import MAD_SCALE_FACTOR
from atalaya.operators.ordering import with_row_number
from atalaya.plans import domain
from atalaya.plans.domain import NORMAL_RANGES, POSITION_COLUMNS, in_normal_range
from atalaya.sources.scratch import materialize

# Z-score thresholds at which a symptom starts adding to the score, and alone triggers a repair.
NOTABLE, REPAIR = 2, 5

# Continuous symptoms, as SQL over a sensor's profile. Logarithms turn ratios into differences; the
# constants inside them are noise floors for the spread, in degrees or percent.
# Silence is the number of readings missed at the sensor's own reporting rate; the square root
# compresses the long tail seen among healthy sensors.
_SYMPTOM_EXPRESSIONS = {
    "chattering": "ln(readings)",
    "barely_reporting": "-ln(readings)",
    "gone_silent": "sqrt(silent_hours * readings / (active_hours + 24))",
    "wandering_position": "ln(0.01 + usual_step)",
    "stuck_temperature": "-ln(0.01 + temperature_spread)",
    "stuck_humidity": "-ln(0.01 + humidity_spread)",
    "reads_hot": "temperature_mean",
    "reads_cold": "-temperature_mean",
}

# Standard deviation floor for continuous symptoms, and minimum sample size for a mean or spread.
_MIN_DEVIATION = 0.3
_MIN_READINGS = 10

# A sensor counts as relocated if the medians of its first and last _END_FIXES fixes are more than
# _MOVE_STEPS median steps plus _MOVE_DEGREES apart.
_END_FIXES = 5
_MOVE_STEPS = 5
_MOVE_DEGREES = 0.01


def compute_fault_scores(readings: DataFrame) -> DataFrame:
    """Rank all sensors by descending fault score, with the rank in ``ordinal``.

    ``fault_score`` is the root sum of squares of each symptom's z-score in excess of ``NOTABLE``.
    ``main_symptom`` is the strongest symptom and ``symptom_sigmas`` its z-score. ``was_moved``
    flags sensors whose final position differs from their initial one.
    """
    anomalies = _anomaly_conditions()
    readings = drop_incomplete(readings, ["sensor_id"])
    profiles = _build_sensor_profiles(readings, anomalies).join(
        materialize(_summarize_movement(readings)), "sensor_id", "left"
    )
    # After the Anscombe transform, a proportion of n readings has sampling variance 1 / (4n + 2).
    rate_exprs = {
        name: f"asin(sqrt(({name} + 3 / 8) / (readings + 3 / 4)))" for name in anomalies
    }
    noise = dict.fromkeys(rate_exprs, "sqrt(1 / (4 * readings + 2))")
    noise |= dict.fromkeys(_SYMPTOM_EXPRESSIONS, _MIN_DEVIATION)
    symptoms = profiles.withColumns(
        {name: F.expr(sql) for name, sql in (rate_exprs | _SYMPTOM_EXPRESSIONS).items()}
    )
    squared_excess = " + ".join(
        f"pow(greatest({name} - {NOTABLE}, 0), 2)" for name in noise
    )
    symptom_structs = ", ".join(
        f"struct({name} AS sigmas, '{name}' AS name)" for name in noise
    )
    scores = (
        _standardize_symptoms(symptoms, noise)
        .selectExpr(
            "*",
            f"sqrt({squared_excess}) AS fault_score",
            f"greatest({symptom_structs}) AS main",
        )
        .selectExpr(
            "sensor_id",
            "fault_score",
            f"fault_score >= {REPAIR - NOTABLE} AS needs_repair",
            f"IF(main.sigmas >= {NOTABLE}, main.name, NULL) AS main_symptom",
            "main.sigmas AS symptom_sigmas",
            "readings",
            "silent_hours",
            "coalesce(was_moved, false) AS was_moved",
        )
    )
    order = [F.desc("fault_score"), F.desc("symptom_sigmas"), "sensor_id"]
    return with_row_number(scores, order).select("ordinal", *scores.columns)


def _anomaly_conditions() -> dict[str, Column]:
    """Return the per-reading anomaly predicates; a sensor's rate of each anomaly is a symptom."""
    return {
        "wild_temperature": ~in_normal_range("temperatura"),
        "wild_humidity": ~in_normal_range("humedad"),
        "off_the_map": ~domain.COUNTRY_BOUNDS.contains(*POSITION_COLUMNS),
        "missing_values": ~all_present(["event_epoch", *NORMAL_RANGES]),
        "wrong_clock": ~F.col("timely"),
        "unknown_risk": ~F.col("nivel_riesgo")
        .isin(*domain.RISK_LEVELS)
        .eqNullSafe(True),
        "constant_alerts": domain.is_alert(),
    }


def _build_sensor_profiles(
    readings: DataFrame, anomalies: dict[str, Column]
) -> DataFrame:
    """Return one row per sensor with its anomaly counts and statistics of its in-range values."""
    quartiles = readings.agg(
        F.percentile_approx("event_epoch", [0.25, 0.75], 1000)
    ).scalar()
    # For uniformly distributed timestamps, Tukey's outer fences allow a full period on either side.
    within_fences = F.expr(
        "event_epoch BETWEEN 4D * q[0] - 3D * q[1] AND 4D * q[1] - 3D * q[0]"
    )
    valid_epoch = F.when(F.col("timely"), F.col("event_epoch"))

    def aggregate_in_range(agg_func, measure: str) -> Column:
        valid_value = F.when(in_normal_range(measure), F.col(measure))
        return F.when(F.count(valid_value) >= _MIN_READINGS, agg_func(valid_value))

    profiles = materialize(
        readings.withColumn("q", quartiles)
        .withColumn("timely", within_fences)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.max(valid_epoch).alias("last_epoch"),
            ((F.max(valid_epoch) - F.min(valid_epoch)) / 3600).alias("active_hours"),
            aggregate_in_range(F.avg, "temperatura").alias("temperature_mean"),
            aggregate_in_range(F.stddev, "temperatura").alias("temperature_spread"),
            aggregate_in_range(F.stddev, "humedad").alias("humidity_spread"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in anomalies.items()
            ),
        )
    )
    # Use the 90th percentile of last report times as "now", so a few fast clocks cannot skew it.
    now = profiles.agg(F.percentile_approx("last_epoch", 0.9)).scalar()
    silent_seconds = F.greatest(now, "last_epoch") - F.col("last_epoch")
    return profiles.withColumn("silent_hours", silent_seconds / 3600)


def _summarize_movement(readings: DataFrame) -> DataFrame:
    """Return each sensor's median distance between fixes (``usual_step``) and ``was_moved`` flag.

    Tracks are downsampled to the last fix per hour, so they stay short even for the busiest sensor.
    """
    valid_fixes = readings.filter(
        domain.COUNTRY_BOUNDS.contains(*POSITION_COLUMNS) & F.isnotnull("event_epoch")
    )
    window = Window.partitionBy("sensor_id").orderBy("hour")
    steps = (
        valid_fixes.groupBy("sensor_id", floor_div("event_epoch", 3600).alias("hour"))
        .agg(F.max(F.struct("event_epoch", *POSITION_COLUMNS)).alias("fix"))
        .select("*", "fix.*")
        .withColumn(
            "step",
            F.hypot(
                *(F.col(axis) - F.lag(axis).over(window) for axis in POSITION_COLUMNS)
            ),
        )
        .withColumn("is_early", F.lag("hour", _END_FIXES).over(window).isNull())
        .withColumn("is_late", F.lead("hour", _END_FIXES).over(window).isNull())
    )

    def median_coordinate(flag_column: str, axis: str) -> Column:
        return F.median(F.when(F.col(flag_column), F.col(axis)))

    median_step = F.when(F.count("*") >= _MIN_READINGS, F.median("step"))
    displacement = F.hypot(
        *(
            median_coordinate("is_late", axis) - median_coordinate("is_early", axis)
            for axis in POSITION_COLUMNS
        )
    )
    was_moved = displacement > _MOVE_DEGREES + _MOVE_STEPS * median_step
    by_sensor = steps.groupBy("sensor_id")
    return by_sensor.agg(median_step.alias("usual_step"), was_moved.alias("was_moved"))


def _standardize_symptoms(
    symptoms: DataFrame, noise: dict[str, str | float]
) -> DataFrame:
    """Convert each symptom to a z-score whose scale combines the fleet's spread with ``noise``."""
    baseline_exprs = ", ".join(
        f"percentile_approx({name}, array(0.5, 0.75)) AS {name}" for name in noise
    )

    def z_score(name: str) -> Column:
        median = f"fleet.{name}[0]"
        spread = f"(fleet.{name}[1] - {median}) / {MAD_SCALE_FACTOR}"
        return F.expr(
            f"zeroifnull(({name} - {median}) / hypot({spread}, {noise[name]}))"
        )

    with_baselines = symptoms.withColumn(
        "fleet", symptoms.selectExpr(f"struct({baseline_exprs})").scalar()
    )
    return with_baselines.withColumns({name: z_score(name) for name in noise})
