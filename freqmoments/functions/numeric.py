"""Parameter checks and exact integer arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808
INT_MAX = 2147483647

# Exact integer type for squares and sums that may pass 64 bits.
WIDE = "decimal(38,0)"


def require_positive(name: str, value) -> int:
    """Reject a missing, non-integer or non-positive parameter before any job runs."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < 1 or value > INT_MAX:
        raise ValueError(f"{name} must lie in 1..{INT_MAX}, got {value}")
    return value


def checked_long(value: Column, what: str) -> Column:
    """Cast an exact integer to BIGINT, raising instead of wrapping on overflow."""
    out_of_range = (value > F.lit(LONG_MAX)) | (value < F.lit(LONG_MIN))
    return (F.when(out_of_range, F.raise_error(F.lit(f"{what} does not fit in 64 bits")))
            .otherwise(value).cast("bigint"))


def wide_square(value: Column) -> Column:
    """value^2 computed exactly as DECIMAL(38,0)."""
    wide = value.cast(WIDE)
    return wide * wide


def truncated_mean(total: Column, count: Column, what: str) -> Column:
    """total / count truncated toward zero, as a checked BIGINT.

    `total` is an exact DECIMAL(38,0) sum. The remainder is taken off first so
    that the division is exact and no digits are lost in decimal scaling.
    """
    t = total.cast(WIDE)
    n = count.cast(WIDE)
    quotient = (t - t % n) / n
    return checked_long(quotient, what)


def upper_median_of_array(values: Column) -> Column:
    """Value at 0-based position n div 2 of the sorted array; null when empty.

    Used where the array is bounded by a parameter, such as one value per
    trial or per group of counters.
    """
    sorted_values = F.sort_array(values)
    return F.get(sorted_values, F.floor(F.size(sorted_values) / 2).cast("int"))
