"""Entry points for the theft report jobs, which run on the tables in a data directory.

Jobs that persist output write to a new directory under ``spark.checkpoint.dir``. To set the output
path or other parameters, call the underlying functions directly.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators import contingency, frequency, sampling, sketches
from atalaya.plans.domain import PLACE_COLUMNS
from atalaya.plans.incidents import (
    analysis,
    breakdowns,
    deliveries,
    models,
    outbreaks,
    places,
    preparation,
    reports,
    trends,
)
from atalaya.schemas import THEFT_REPORT_SCHEMA
from atalaya.sources import csv_files
from atalaya.sources.scratch import materialize, scratch_folder
from atalaya.sources.tables import read_table, stream_table, table_path
from atalaya.streaming.feeds import run_feeds


def _read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "theft_reports")


def _read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.kept(_read_raw_reports(spark, data_dir))


def _read_cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.clean_reports(_read_raw_reports(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "theft_csv_files")
    return files, read_table(spark, data_dir, "theft_csv_lines")


def _read_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")


# CSV ingestion


def incident_batch_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on the delivered files and return its ten reports as one table."""
    source = table_path(data_dir, "theft_csv_lines")
    output = scratch_folder(spark, "analysis")
    return analysis.run_batch_analysis(spark, source, output, layout="lines").reports


def incident_batch_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, resolving columns from each file's header, and return the valid records."""
    source = table_path(data_dir, "theft_csv_lines")
    output = scratch_folder(spark, "analysis")
    records = analysis.run_batch_by_header(
        spark, source, output, layout="lines"
    ).records
    return records.select(
        "file_id", "line_no", *THEFT_REPORT_SCHEMA.names, "fecha", "franja_horaria"
    )


def incident_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into one table using the declared schema."""
    source = table_path(data_dir, "theft_csv_lines")
    output = scratch_folder(spark, "reports")
    return deliveries.load_reports(spark, source, output, layout="lines")


def incident_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema: column names from its header and types from its values.

    Use ``csv_files.read_csv_inferred`` or ``parse_lines_inferred`` to load a file with these types.
    """
    return csv_files.infer_types(read_table(spark, data_dir, "theft_csv_lines"))


def incident_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file, quarantine invalid records, and count them by error type."""
    output = scratch_folder(spark, "validation")
    return deliveries.validate_deliveries(
        *_read_deliveries(spark, data_dir), output
    ).report


def incident_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a table; a redelivered file replaces its previous version."""
    table = deliveries.DeliveredReportsTable(spark, scratch_folder(spark, "delivered"))
    table.merge(*_read_deliveries(spark, data_dir))
    return table.read()


def incident_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added and removed in each redelivered file since its previous version."""
    return deliveries.diff_deliveries(*_read_deliveries(spark, data_dir))


def stream_incident_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into a persisted table of theft counts per department and month."""
    output = scratch_folder(spark, "stream")
    lines = stream_table(spark, data_dir, "theft_csv_lines")
    feed = deliveries.monthly_counts_feed(
        csv_files.parse_lines(lines, THEFT_REPORT_SCHEMA), output
    )
    run_feeds([feed], f"{output}/progress")
    return feed.read()


# Cleaning


def incident_clean_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete reports, log the row counts, and add the calendar and time-of-day columns."""
    raw_reports = _read_raw_reports(spark, data_dir)
    preparation.log_cleaning_summary(raw_reports)
    return preparation.clean_reports(raw_reports)


def incident_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning and the retained rows with an invalid date or hour."""
    return preparation.audit_cleaning(_read_raw_reports(spark, data_dir))


def incident_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing departments and genders with a default label."""
    return preparation.fill_defaults(_read_raw_reports(spark, data_dir))


def incident_normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the label columns of all reports."""
    return preparation.normalize_case(_read_raw_reports(spark, data_dir))


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column after cleaning: data type, null count, distinct count and mode."""
    return frequency.profile_columns(_read_valid_reports(spark, data_dir))


def incident_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate reports. The other queries do not deduplicate them."""
    return frequency.find_duplicate_rows(_read_raw_reports(spark, data_dir))


def incident_municipality_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose municipality contains the capital's name, ignoring case."""
    return preparation.filter_by_municipality(_read_valid_reports(spark, data_dir))


def incident_place_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the place names in reports to the municipality catalogue."""
    return places.match_places(
        _read_raw_reports(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def incident_standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all reports to the catalogue's place names and one spelling per label."""
    return places.standardize_labels(
        _read_raw_reports(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def incident_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 reports per department, with weights, for previews and local charts."""
    valid_reports = _read_valid_reports(spark, data_dir)
    row_id = sampling.file_position()
    return sampling.stratified_sample(
        valid_reports, ["departamento"], 200, row_id, ["genero", "zona"]
    )


# Individual exploratory reports


def incident_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table's row count, column count and schema."""
    return frequency.summarize_table(_read_cleaned_reports(spark, data_dir))


def count_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts by department, in descending order of count."""
    return frequency.ranked_counts(
        _read_valid_reports(spark, data_dir), ["departamento"], "total_hurtos"
    )


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten departments by theft count."""
    valid_reports = _read_valid_reports(spark, data_dir)
    return frequency.top_counts(
        valid_reports, ["departamento"], reports.RANKING_LIMIT, "total_hurtos"
    )


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten municipalities by theft count, disambiguating names by department."""
    valid_reports = _read_valid_reports(spark, data_dir)
    keys = ["municipio", "departamento"]
    return frequency.top_counts(
        valid_reports, keys, reports.RANKING_LIMIT, "total_hurtos"
    )


def top_gender_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent combinations of victim gender and weapon."""
    valid_reports = _read_valid_reports(spark, data_dir)
    return frequency.top_counts(
        valid_reports, ["genero", "arma_medio"], reports.RANKING_LIMIT
    )


def share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of thefts by victim gender."""
    return frequency.frequency_distribution(
        _read_valid_reports(spark, data_dir), "genero", "porcentaje"
    )


def share_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of thefts by victim age group."""
    return frequency.frequency_distribution(
        _read_valid_reports(spark, data_dir), "grupo_etario", "porcentaje"
    )


def share_by_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of thefts by weapon."""
    return frequency.frequency_distribution(
        _read_valid_reports(spark, data_dir), "arma_medio", "porcentaje"
    )


def share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of thefts in urban and rural zones."""
    return frequency.frequency_distribution(
        _read_valid_reports(spark, data_dir), "zona", "porcentaje"
    )


def share_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of thefts by time band."""
    return frequency.frequency_distribution(
        _read_cleaned_reports(spark, data_dir), "franja_horaria", "porcentaje"
    )


def series_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts by time band, in chronological order."""
    cleaned = _read_cleaned_reports(spark, data_dir)
    return frequency.count_in_label_order(
        cleaned, "franja_horaria", preparation.TIME_BANDS
    )


def incident_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts by day of the week, labelled with weekday names."""
    return breakdowns.weekday_counts(_read_cleaned_reports(spark, data_dir))


def incident_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the chart series for departments, genders, weapons and time bands."""
    ranked = reports.rank_facets(
        reports.tally_facets(_read_cleaned_reports(spark, data_dir), reports.CHARTS)
    )
    return reports.write_chart_series(
        reports.build_chart_series(ranked), scratch_folder(spark, "analysis")
    )


def incident_quick_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log sample reports and return a summary: overall and capital totals, top departments, genders."""
    valid_reports = _read_valid_reports(spark, data_dir)
    reports.log_previews(valid_reports)
    return reports.build_summary(
        materialize(reports.tally_facets(valid_reports, reports.SUMMARY_FACETS))
    )


# Victim, weapon and time-of-day breakdowns


def incident_department_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's five attribute distributions with the national ones."""
    return breakdowns.department_profiles(_read_cleaned_reports(spark, data_dir))


def incident_gender_weapon_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full gender-by-weapon contingency table, with percentages and expected counts."""
    return breakdowns.gender_weapon_crosstab(_read_valid_reports(spark, data_dir))


def incident_attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise association between attributes to show which are worth cross-tabulating."""
    attributes = ["departamento", *reports.DISTRIBUTIONS]
    return contingency.compute_associations(
        _read_cleaned_reports(spark, data_dir), attributes
    )


def incident_victim_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of theft counts over gender, age group, weapon, zone and time band."""
    return contingency.cube_shares(
        _read_cleaned_reports(spark, data_dir), reports.DISTRIBUTIONS, "porcentaje"
    )


def incident_weapon_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for frequent circumstances in which a weapon is markedly more likely."""
    return breakdowns.mine_weapon_rules(_read_cleaned_reports(spark, data_dir))


def incident_weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense weekday-by-hour grid per department, for shift planning."""
    return breakdowns.weekday_hour_heatmap(_read_cleaned_reports(spark, data_dir))


def incident_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the most thefts in each municipality."""
    return breakdowns.find_peak_hours(_read_cleaned_reports(spark, data_dir))


def approx_frequent_incident_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which combinations of place, time and weapon occur in at least 1 in 2,000 reports."""
    valid_reports = _read_valid_reports(spark, data_dir)
    keys = [*PLACE_COLUMNS, "hora_hecho", "arma_medio"]
    return sketches.find_heavy_hitters(
        valid_reports, keys, Fraction(1, 2000), "total_estimate"
    )


# Geographic analysis


def incident_top_municipalities_by_department(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List the top ten municipalities by theft count within each department."""
    return places.top_municipalities_by_department(_read_valid_reports(spark, data_dir))


def incident_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report counts and quantities at country, department, municipality and zone level."""
    valid_reports = _read_valid_reports(spark, data_dir)
    return contingency.rollup_shares(
        valid_reports, [*PLACE_COLUMNS, "zona"], "cantidad", "porcentaje"
    )


def incident_rates_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly thefts per 100,000 residents, to compare places of different sizes."""
    return places.rates_per_capita(
        _read_cleaned_reports(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def incident_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all municipalities and flag the smallest set that accounts for 80 percent of thefts."""
    return places.compute_concentration(_read_valid_reports(spark, data_dir))


def incident_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities per year and compute year-over-year rank changes."""
    return places.rank_changes(_read_cleaned_reports(spark, data_dir))


# Time series and models


def incident_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly thefts per department, with month-over-month and year-over-year changes."""
    return trends.monthly_trend(_read_cleaned_reports(spark, data_dir))


def incident_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a municipality's theft count far exceeds that of the surrounding weeks."""
    return trends.detect_daily_spikes(_read_cleaned_reports(spark, data_dir))


def incident_space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect significant theft clusters across neighbouring municipalities and consecutive days."""
    return outbreaks.find_outbreaks(
        _read_cleaned_reports(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def incident_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily thefts per department for the last four weeks of 2024, alongside actuals."""
    return trends.forecast_daily_counts(
        _read_cleaned_reports(spark, data_dir), first_day=date(2024, 12, 4)
    )


def incident_armed_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an armed theft classifier on reports before 2024 and score those from 2024 onward."""
    return models.score_armed(_read_cleaned_reports(spark, data_dir), first_year=2024)


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into four segments by time of day, zone and weapon use."""
    return models.segment_municipalities(_read_cleaned_reports(spark, data_dir))
