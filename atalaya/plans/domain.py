"""Country and sensor constants and predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions.geo import BoundingBox

# Municipality names are not unique across departments, so the key needs both columns.
PLACE_COLUMNS = ("departamento", "municipio")
POSITION_COLUMNS = ("latitud", "longitud")

COUNTRY_BOUNDS = BoundingBox(south=1, north=12, west=-79, east=-67)
UTC_OFFSET_HOURS = -5
RATE_POPULATION_BASE = 100_000

# Risk levels in ascending order of severity, and the subset that triggers an alert.
RISK_LEVELS = ("BAJO", "MEDIO", "ALTO", "CRITICO")
ALERT_LEVELS = ("ALTO", "CRITICO")

# Inclusive ranges for a working sensor: position in degrees, temperature in Celsius, humidity in %.
NORMAL_RANGES = {
    "latitud": (COUNTRY_BOUNDS.south, COUNTRY_BOUNDS.north),
    "longitud": (COUNTRY_BOUNDS.west, COUNTRY_BOUNDS.east),
    "temperatura": (15, 35),
    "humedad": (40, 90),
}


def is_alert() -> Column:
    """Check whether the risk level is in ``ALERT_LEVELS``; other spellings and null never match."""
    return F.col("nivel_riesgo").isin(*ALERT_LEVELS)


def is_critical() -> Column:
    """Check whether the risk is at the highest level."""
    return F.col("nivel_riesgo") == RISK_LEVELS[-1]


def in_normal_range(measure: str) -> Column:
    """Check whether ``measure`` is within its normal range, returning null if it is null."""
    return F.col(measure).between(*NORMAL_RANGES[measure])
