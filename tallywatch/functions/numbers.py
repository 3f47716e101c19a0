"""Helpers for monetary amounts and floating-point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-inf. Spark orders NaN above infinity, so one check suffices."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_to_cents(amount: Column) -> Column:
    """Convert a double to a decimal amount, rounding ``amount * 100`` half to even.

    Returns null for non-finite values or on overflow.
    """
    return from_cents(rint(amount * 100).try_cast("bigint"))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount, or null on overflow."""
    return (cents.cast("decimal(20,0)") / 100).try_cast(AMOUNT_TYPE)


def is_multiple(amount: Column, divisor: int, count_cents: bool = False) -> Column:
    """Return whether the amount is divisible by ``divisor``.

    The fractional part is ignored unless ``count_cents`` is set.
    """
    return (amount if count_cents else amount.try_cast("bigint")) % divisor == 0


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))
