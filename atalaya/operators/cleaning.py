"""Row-level data cleaning. All operators support streaming DataFrames and need no shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DayTimeIntervalType,
    TimestampNTZType,
    TimestampType,
)

from atalaya.functions.temporal import iso_date, leading_hour


def all_present(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``required``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(all_present(required))


def fill_nulls(df: DataFrame, columns: Sequence[str], fill_value: str) -> DataFrame:
    """Replace nulls in the columns with ``fill_value``, leaving empty strings unchanged."""
    return df.fillna(fill_value, list(columns))


def uppercase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to uppercase, preserving whitespace and accents."""
    return df.withColumns({name: F.upper(name) for name in columns})


def extract_date(df: DataFrame, column: str) -> Column:
    """Extract the date from a date, timestamp or ``yyyy-MM-dd`` string column."""
    if isinstance(
        df.schema[column].dataType, DateType | TimestampType | TimestampNTZType
    ):
        return F.to_date(column)
    return iso_date(F.col(column).cast("string"))


def extract_hour(df: DataFrame, column: str) -> Column:
    """Extract the hour from a time-of-day, timestamp or ``HH:mm`` string column.

    Temporal columns must not be cast to string: a timestamp's first two characters are its century.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, DayTimeIntervalType | TimestampType | TimestampNTZType):
        return F.extract(F.lit("hour"), column).cast("int")
    return leading_hour(F.col(column).cast("string"))


def first_failed_check(checks: dict[str, Column], default: str) -> Column:
    """Return the name of the first true failure condition, or ``default``; null conditions pass."""
    return F.coalesce(
        *(F.when(failed, name) for name, failed in checks.items()), F.lit(default)
    )
