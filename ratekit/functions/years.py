"""Calendar derivations that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratekit.functions.numbers import WHOLE_PATTERN

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """Release year read by position: the fifth-last to second-last characters.

    For ``'Name (1995)'`` these are ``1995``. Shorter titles use their first to
    second-last characters. The text is trimmed of spaces and read as a whole
    number; anything else gives NULL. It is positional on purpose: a title with
    a trailing space gives NULL and ``'Route 12345'`` gives 1234.
    """
    digits = F.trim(F.substring(_col(title), -5, 4))
    return F.when(digits.rlike(WHOLE_PATTERN), digits.try_cast("int"))


def epoch_days(seconds: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC of an epoch-seconds value, rounded down."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_add(F.lit("1970-01-01").cast("date"), epoch_days(seconds))


def epoch_year(seconds: Column | str) -> Column:
    """UTC calendar year of an epoch-seconds value, whatever the session zone."""
    return F.year(utc_day(seconds))


def utc_epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (zone independent)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")
