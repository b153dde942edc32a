"""Batch jobs over stored sensor readings, run on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.incidents.preparation import clean_reports, kept
from atalaya.plans.sensors import (
    coverage,
    faults,
    maps,
    models,
    screening,
    series,
    summaries,
    thefts,
)
from atalaya.sources.scratch import scratch_folder
from atalaya.sources.tables import read_table


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _read_cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(read_table(spark, data_dir, "theft_reports"))


# Summaries


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, alerts, temperature and humidity per sensor and day."""
    return summaries.daily_summary(_read_sensor_readings(spark, data_dir))


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature and humidity hourly, interpolating short gaps."""
    return series.resample_hourly(_read_sensor_readings(spark, data_dir))


def sensor_fault_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings taken during a logged fault and compute daily statistics on the rest."""
    repairs = read_table(spark, data_dir, "sensor_repairs")
    output_dir = scratch_folder(spark, "screen")
    return screening.screen_readings(
        _read_sensor_readings(spark, data_dir), repairs, output_dir
    ).statistics


def sensor_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the temperature readings that are outliers for their sensor."""
    return summaries.find_temperature_outliers(_read_sensor_readings(spark, data_dir))


def sensor_risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean interval of risk level transitions within a sensor."""
    return summaries.risk_transitions(_read_sensor_readings(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors, by department and day and overall."""
    return summaries.estimate_active_sensors(_read_sensor_readings(spark, data_dir))


def approx_climate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of temperature and humidity per department."""
    return summaries.climate_quantiles(_read_sensor_readings(spark, data_dir))


# Maps


def sensor_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipality nearest to each reading and count place name mismatches."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return maps.check_locations(_read_sensor_readings(spark, data_dir), municipalities)


def sensor_position_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's position from its noisy coordinates."""
    return maps.estimate_positions(_read_sensor_readings(spark, data_dir))


def sensor_alert_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and alerts by grid cell, with neighbourhood totals, for a heat map."""
    return maps.build_alert_grid(_read_sensor_readings(spark, data_dir))


def alert_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with repeated alerts into connected regions."""
    return maps.find_hotspot_regions(_read_sensor_readings(spark, data_dir))


def alert_response_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate ten response centres by clustering the alert locations."""
    return maps.locate_response_centres(_read_sensor_readings(spark, data_dir))


# Sensors and thefts


def sensor_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors near each municipality and rank uncovered ones by theft count."""
    municipalities = read_table(spark, data_dir, "municipalities")
    reports = kept(read_table(spark, data_dir, "theft_reports"))
    return coverage.find_coverage_gaps(
        _read_sensor_readings(spark, data_dir), municipalities, reports
    )


def alerts_vs_thefts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily event, alert and theft counts per municipality."""
    reports = _read_cleaned_reports(spark, data_dir)
    return thefts.alerts_vs_thefts_daily(
        _read_sensor_readings(spark, data_dir), reports
    )


def theft_preceding_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thefts that occurred at most six hours after an alert in the same municipality."""
    reports = _read_cleaned_reports(spark, data_dir)
    return thefts.thefts_after_alerts(reports, _read_sensor_readings(spark, data_dir))


def alert_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events followed by a theft within six hours, by type and risk level."""
    return thefts.compute_hit_rates(
        _read_sensor_readings(spark, data_dir), _read_cleaned_reports(spark, data_dir)
    )


# Models


def sensor_alert_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-risk classifier on events before 2024-12-09 and score the later ones."""
    split_epoch = int(datetime(2024, 12, 9, tzinfo=UTC).timestamp())
    return models.score_alerts(_read_sensor_readings(spark, data_dir), split_epoch)


def sensor_humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity from temperature, using a linear regression per department."""
    return models.impute_humidity(_read_sensor_readings(spark, data_dir))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by deviation from the fleet baseline and report the main symptom."""
    return faults.compute_fault_scores(_read_sensor_readings(spark, data_dir))
