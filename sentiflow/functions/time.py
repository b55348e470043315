"""UTC calendar days and months, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE (null for null)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_of_timestamp(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day of a timestamp; 23:59:59.999999 and 00:00:00 differ."""
    return utc_date_of_timestamp(ts).cast("string")


def utc_date_of_epoch_seconds(secs: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, as a DATE."""
    return F.date_from_unix_date(F.floor(_col(secs) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_day_of_epoch_seconds(secs: str | Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day of epoch seconds."""
    return utc_date_of_epoch_seconds(secs).cast("string")


def utc_month_of_epoch_seconds(secs: str | Column) -> Column:
    """``yyyy-MM`` of the UTC month of epoch seconds."""
    return F.substring(utc_day_of_epoch_seconds(secs), 1, 7)


def unix_date_of_timestamp(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC day of a timestamp, as an int."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
