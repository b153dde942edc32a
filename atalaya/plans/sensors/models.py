"""Models of sensor readings: high-risk event classification and humidity imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.operators.classification import fit_classifier
from atalaya.operators.joins import lookup_join
from atalaya.plans.domain import RISK_LEVELS, in_normal_range, is_alert


def score_alerts(readings: DataFrame, split_epoch: int) -> DataFrame:
    """Train on the readings before ``split_epoch`` and predict ``p_alert`` for those from then on.

    The model uses the event's type, zone and hour, plus a per-sensor offset. The scored reading's
    risk level is not a feature, so readings without a valid level are scored too.
    """
    features = {
        "type": F.upper(F.trim("tipo_evento")),
        "zone": F.upper(F.trim("zona")),
        "hour": F.pmod(floor_div("event_epoch", 3600), F.lit(24)),
    }
    label = F.when(F.col("nivel_riesgo").isin(*RISK_LEVELS), is_alert())
    training = readings.filter(F.col("event_epoch") < split_epoch)
    classifier = fit_classifier(training, features, label, buckets=2**12)
    classifier = classifier.with_offsets(training, ["sensor_id"], label)
    scored = classifier.score(
        readings.filter(F.col("event_epoch") >= split_epoch), "p_alert"
    )
    return scored.select(
        "sensor_id", "event_epoch", "tipo_evento", "nivel_riesgo", "p_alert"
    )


def fit_humidity_regressions(readings: DataFrame) -> DataFrame:
    """Fit a linear regression of humidity on temperature per department, on in-range readings."""
    in_range = in_normal_range("temperatura") & in_normal_range("humedad")
    return (
        readings.filter(in_range & F.isnotnull("departamento"))
        .groupBy("departamento")
        .agg(
            F.regr_slope("humedad", "temperatura").alias("slope"),
            F.regr_intercept("humedad", "temperatura").alias("intercept"),
            F.expr("min(temperatura) < max(temperatura) AS determined"),
        )
        .filter("determined")
        .drop("determined")
    )


def impute_humidity(readings: DataFrame) -> DataFrame:
    """Return the readings with null humidity, imputed where temperature and department allow."""
    missing_humidity = readings.filter("humedad IS NULL").select(
        "sensor_id", "event_epoch", "departamento", "temperatura"
    )
    estimate = F.when(
        in_normal_range("temperatura"), F.expr("intercept + slope * temperatura")
    )
    with_coefficients = lookup_join(
        missing_humidity, fit_humidity_regressions(readings), ["departamento"], "left"
    )
    return with_coefficients.select(
        *missing_humidity.columns, estimate.alias("humedad_estimada")
    )
