"""Column expressions built from ``pyspark.sql.functions`` only.

Everything here returns a ``Column`` and stays inside whole-stage codegen.
"""

from ratekit.functions.numbers import decimal_number, whole_number, whole_seconds
from ratekit.functions.years import epoch_days, epoch_year, release_year, utc_day, utc_epoch_seconds

__all__ = [
    "decimal_number", "whole_number", "whole_seconds",
    "epoch_days", "epoch_year", "release_year", "utc_day", "utc_epoch_seconds",
]
