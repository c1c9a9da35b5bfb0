"""Strict text-to-number readers.

Spark's casts accept forms a feed must reject (``'1e3'``, ``'nan'``,
surrounding white space) and, under ANSI mode, throw on others. These readers
check the text against an explicit pattern first and return NULL instead of
failing, so one bad line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign, digits only (leading zeros allowed).
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Decimal with an optional point: 4, 4.0, 4.5, .5; no exponent, no comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Whole seconds, optionally with a zero fraction: 946684800, 946684800.0
SECONDS_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """bigint of a whole-number text, NULL if it does not read or overflows."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """double of a decimal text with an optional point, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def whole_seconds(c: Column | str) -> Column:
    """bigint of a whole number of seconds, allowing a zero fraction."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN), F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
