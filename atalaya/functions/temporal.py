"""Dates, clock times and UTC timestamps. Nothing here reads the session's time zone."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column
from atalaya.functions.numeric import floor_div, truncating_div
from atalaya.functions.text import is_full_match, whole_number

SECONDS_PER_DAY = 86_400
MICROSECOND = timedelta(microseconds=1)


def iso_date(text: ColumnOrName) -> Column:
    """The date if the text is a real one written exactly ``yyyy-MM-dd``, else null."""
    well_formed = is_full_match(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(well_formed, as_column(text).try_cast("date"))


def is_clock_time(text: ColumnOrName) -> Column:
    """Whether the text is exactly ``HH:mm``, from 00:00 to 23:59."""
    return is_full_match(text, r"(?:[01][0-9]|2[0-3]):[0-5][0-9]")


def minute_of_day(text: ColumnOrName) -> Column:
    """The minutes since midnight of a time written exactly ``HH:mm``, else null."""
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (1, 4))
    return F.when(is_clock_time(text), hours * 60 + minutes)


def leading_hour(text: ColumnOrName) -> Column:
    """The first two characters as a number: 7 for ``' 7:30'``, but null for ``'7:30'``."""
    return whole_number(F.trim(F.substring(text, 1, 2)))


def hour_band(hour: ColumnOrName, bands: Mapping[str, range], otherwise: str) -> Column:
    """The name of the band that holds the hour; ``otherwise`` for any other hour and for null."""
    hour = as_column(hour)
    named = (
        F.when(hour.between(span[0], span[-1]), name) for name, span in bands.items()
    )
    return F.coalesce(*named, F.lit(otherwise))


def epoch_seconds_to_date(seconds: ColumnOrName, utc_offset_hours: int = 0) -> Column:
    """The date of epoch seconds on a clock that is ``utc_offset_hours`` ahead of UTC."""
    shifted = F.try_add(seconds, F.lit(utc_offset_hours * 3600))
    return F.date_from_unix_date(floor_div(shifted, SECONDS_PER_DAY).try_cast("int"))


def interval(length: timedelta) -> Column:
    """A duration as a literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {length // MICROSECOND} MICROSECONDS")


def to_epoch_micros(utc: ColumnOrName) -> Column:
    """The microseconds since 1970 of a zoneless UTC timestamp."""
    return truncating_div(as_column(utc) - _epoch(), interval(MICROSECOND))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """The zoneless UTC timestamp of microseconds since 1970."""
    return _epoch() + interval(MICROSECOND) * as_column(micros)


def to_instant(utc: ColumnOrName) -> Column:
    """A zoneless UTC timestamp as the zoned type that watermarks and Kafka need."""
    return F.timestamp_micros(to_epoch_micros(utc))


def from_instant(instant: ColumnOrName) -> Column:
    """A zoned timestamp as a zoneless UTC one."""
    return from_epoch_micros(F.unix_micros(instant))


def time_bucket_index(utc: ColumnOrName, length: timedelta) -> Column:
    """The number of the slot that holds a timestamp, counting slots of ``length`` from 1970."""
    return floor_div(to_epoch_micros(utc), length // MICROSECOND)


def time_bucket_start(utc: ColumnOrName, length: timedelta) -> Column:
    """The timestamp cut down to a whole multiple of ``length``."""
    return _epoch() + interval(length) * time_bucket_index(utc, length)


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """The seconds from one timestamp to another, with fractions."""
    return (
        truncating_div(as_column(later) - as_column(earlier), interval(MICROSECOND))
        / 1e6
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
