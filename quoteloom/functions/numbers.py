"""Numeric expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    log,
    nanvl,
    when,
)

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BIGINT_LIMIT = 2.0**63


def is_missing(value: Column) -> Column:
    """Return true for null and NaN. Infinity is not considered missing."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for infinity and NaN, and null for null.

    Relies on Spark ordering NaN above infinity.
    """
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Return true for finite values greater than zero."""
    return (value > 0) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow.

    A plain cast is too lenient for feed data: it accepts ``1d``, ``NaN`` and padded strings.
    """
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def truncate_to_bigint(value: Column) -> Column:
    """Truncate toward zero, returning null if the result overflows a bigint."""
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the log ratio of two positive numbers, which is finite even if the ratio overflows."""
    ratio = numerator / denominator
    return when(is_positive(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, replacing null and NaN with 0."""
    filled = coalesce(nanvl(value, lit(0.0)), lit(0.0))
    return greatest(lit(-limit), least(lit(limit), filled))
