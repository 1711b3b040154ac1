"""Event-time expressions. Epoch seconds are interpreted in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer number of epoch seconds written as text, optionally negative.
_INTEGER_TEXT = r"^-?[0-9]{1,18}$"


# Seconds that a timestamp can hold (years 1 to 9999).
_EARLIEST, _LATEST = -62_135_596_800, 253_402_300_799


def epoch_seconds(text: Column) -> Column:
    """bigint seconds from an integer written as text; null for anything else, and for times
    that a timestamp cannot hold."""
    seconds = F.when(text.rlike(_INTEGER_TEXT), text.cast("bigint"))
    return F.when(seconds.between(_EARLIEST, _LATEST), seconds)


def event_time(seconds: Column) -> Column:
    """Timestamp of an epoch second."""
    return F.timestamp_seconds(seconds)


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch second, by arithmetic (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_month(seconds: Column) -> Column:
    """'YYYY-MM' of the UTC date of an epoch second."""
    return F.date_format(utc_day(seconds), "yyyy-MM")


def utc_hour(seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch second."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
