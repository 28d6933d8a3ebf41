"""Expressions for Excel serial dates. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, isnan, lit, rint, timestamp_add, when, year

# Epochs of Excel's 1900 and 1904 date systems.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

# Range of plausible start years for a funding mechanism.
FIRST_START_YEAR = 1950
LAST_START_YEAR = 2099

# The 1900 date system wrongly treats 1900 as a leap year, so serials before 29 February are off by one.
_PHANTOM_LEAP_DAY = 60
_MILLISECONDS_PER_DAY = 86_400_000


def _date_to_serial(day: date) -> int:
    return (day - EPOCH_1900).days


def serial_to_timestamp(serial: Column, date1904: Column) -> Column:
    """Convert a serial date to a ``timestamp_ntz`` with millisecond precision, or null if the date is invalid."""
    days = (
        when(serial < 0, None)
        .when(date1904, serial + _date_to_serial(EPOCH_1904))
        .when(serial < _PHANTOM_LEAP_DAY, serial + 1)
        .when(serial >= _PHANTOM_LEAP_DAY + 1, serial)
    )
    elapsed_ms = when(
        days < _date_to_serial(date.max) + 1,
        rint(days * _MILLISECONDS_PER_DAY).cast("long"),
    )
    return timestamp_add(
        "MILLISECOND", elapsed_ms, lit(EPOCH_1900.isoformat()).cast("timestamp_ntz")
    )


def parse_start_date(raw: Column) -> dict[str, Column]:
    """Parse a number that is either a year or a serial date.

    Returns ``date_kind`` (missing, year, serial or invalid), ``start_year`` and ``start_date``.
    ``start_date`` is null for year-only values, because no month or day is imputed.
    """
    min_serial = _date_to_serial(date(FIRST_START_YEAR, 1, 1))
    end_serial = _date_to_serial(date(LAST_START_YEAR + 1, 1, 1))
    is_year = raw.between(FIRST_START_YEAR, LAST_START_YEAR) & (raw == rint(raw))
    is_serial = (raw >= min_serial) & (raw < end_serial)
    start_date = when(
        is_serial, date_add(lit(EPOCH_1900.isoformat()).cast("date"), raw.cast("int"))
    )
    return {
        "date_kind": when(raw.isNull() | isnan(raw), "missing")
        .when(is_year, "year")
        .when(is_serial, "serial")
        .otherwise("invalid"),
        "start_year": when(is_year, raw.cast("int")).otherwise(year(start_date)),
        "start_date": start_date,
    }
