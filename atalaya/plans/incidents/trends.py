"""Time series analysis of thefts: monthly trends, daily spike detection and a four-week forecast.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date
range even for the highest-volume place.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.operators.frequency import count_by
from atalaya.plans.domain import PLACE_COLUMNS
from atalaya.plans.incidents.preparation import filter_valid_dates
from atalaya.sources.scratch import materialize

# Use a 52-week year so that year-over-year comparisons fall on the same weekday.
_YEAR_DAYS = 364
_LEVEL_WINDOW_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 120

# Pseudocount added to the numerator and denominator to shrink ratios of small counts toward 1.
_PRIOR_REPORTS = 50


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Count monthly thefts per department, with month-over-month and year-over-year changes."""
    month_window = Window.partitionBy("departamento").orderBy(F.expr("anio * 12 + mes"))
    ytd_window = Window.partitionBy("departamento", "anio").orderBy("mes")

    def lagged_total(months: int) -> Column:
        return F.zeroifnull(
            F.sum("total").over(month_window.rangeBetween(-months, -months))
        )

    return (
        count_by(filter_valid_dates(cleaned), ["departamento", "anio", "mes"])
        .withColumns({"prev_month": lagged_total(1), "prev_year": lagged_total(12)})
        .selectExpr(
            "*",
            "try_divide(100 * (total - prev_month), prev_month) AS change_month_pct",
            "try_divide(100 * (total - prev_year), prev_year) AS change_year_pct",
        )
        .withColumn("year_to_date", F.sum("total").over(ytd_window))
    )


def detect_daily_spikes(
    cleaned: DataFrame,
    half_window_days: int = 14,
    min_total: int = 5,
    min_ratio: int = 4,
) -> DataFrame:
    """Find days when a place has at least ``min_total`` thefts and ``min_ratio`` times its baseline.

    ``baseline`` is the place's daily mean over the ``half_window_days`` days on either side,
    including days with no reports.
    """
    day_window = Window.partitionBy(*PLACE_COLUMNS).orderBy(F.unix_date("fecha"))
    surrounding_total = F.sum("total").over(
        day_window.rangeBetween(-half_window_days, half_window_days)
    ) - F.col("total")
    return (
        count_by(filter_valid_dates(cleaned), [*PLACE_COLUMNS, "fecha"])
        .withColumn("around", surrounding_total)
        .filter(
            f"total >= {min_total} AND total * {2 * half_window_days} >= around * {min_ratio}"
        )
        .selectExpr(
            *PLACE_COLUMNS,
            "fecha",
            "total",
            f"around / {2 * half_window_days} AS baseline",
        )
    )


def forecast_daily_counts(
    cleaned: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily thefts per department from ``first_day``, alongside the ``actual`` counts.

    The forecast uses only earlier reports. Daily department counts are too noisy to estimate
    seasonality, so each department's mean is its recent share of a national forecast. The point
    forecast is the median of a Poisson distribution with that mean, which minimizes absolute error.
    """
    daily = materialize(
        count_by(filter_valid_dates(cleaned), ["departamento", "fecha"])
    )
    history = daily.withColumn("age", F.datediff(F.lit(first_day), "fecha")).filter(
        "age > 0"
    )
    history = history.selectExpr(
        "*", f"total * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS}) AS faded"
    )
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(horizon_days - 1))
    )
    share = F.try_divide("faded", "nation.faded")
    mean = (
        share
        * F.col("nation.level")
        * F.element_at("nation.weekdays", F.dayofweek("fecha"))
    )
    # Poisson median approximation from Choi, Proc. AMS 121, 1994.
    median = F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean))
    return (
        history.groupBy("departamento")
        .agg(F.sum("faded").alias("faded"))
        .withColumn(
            "nation", _forecast_national_baseline(history, horizon_days).scalar()
        )
        .withColumn("fecha", F.explode(forecast_dates))
        .join(daily, ["departamento", "fecha"], "left")
        .select(
            "departamento",
            "fecha",
            F.zeroifnull("total").alias("actual"),
            F.greatest(median, F.lit(0)).cast("double").alias("forecast"),
        )
    )


def _forecast_national_baseline(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return one struct with the expected daily count, weekday factors and time-decayed total.

    The level is the mean of the last four weeks, scaled by the seasonal change over the same period
    a year earlier.
    """

    def count_reports(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("total"))))

    def daily_mean(min_age: int, window_days: int) -> Column:
        return (
            count_reports(F.col("age").between(min_age, min_age + window_days - 1))
            / window_days
        )

    recent_mean = daily_mean(1, _LEVEL_WINDOW_DAYS)
    prior = _PRIOR_REPORTS / _LEVEL_WINDOW_DAYS
    mean_before = daily_mean(_YEAR_DAYS + 1, _LEVEL_WINDOW_DAYS)
    mean_after = daily_mean(_YEAR_DAYS + 1 - horizon_days, horizon_days)
    # Guard against history that starts within last year's window, which would look like a steep rise.
    seasonal_factor = F.when(
        mean_before >= recent_mean / 2, (mean_after + prior) / (mean_before + prior)
    ).otherwise(1.0)
    in_last_year = F.col("age") <= _YEAR_DAYS
    mean_weekday_total = count_reports(in_last_year) / 7 + _PRIOR_REPORTS
    weekday_factors = (
        (
            count_reports(in_last_year & (F.dayofweek("fecha") == weekday))
            + _PRIOR_REPORTS
        )
        / mean_weekday_total
        for weekday in range(1, 8)
    )
    baseline = F.struct(
        (recent_mean * seasonal_factor).alias("level"),
        F.array(*weekday_factors).alias("weekdays"),
        F.sum("faded").alias("faded"),
    )
    return history.agg(baseline)
