"""Exact decimal arithmetic on prices and money. Division by zero returns null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import MONEY_TOTAL

_LOW_BITS = 24


def decimal_lit(number: Decimal | int | float | str) -> Column:
    """Return a decimal literal. Floats are converted via ``str`` to keep comparisons exact."""
    return F.lit(Decimal(str(number)))


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0))


def to_cents(amount: Column) -> Column:
    """Convert a row-level amount to integer cents."""
    return (amount * 100).cast("long")


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of row-level amounts, or null if there are no non-null values.

    Spark sums longs much faster than high-precision decimals. The high and low bits of the cents
    are summed separately, which avoids overflow for up to half a trillion rows per group,
    regardless of the amounts.
    """
    cents = to_cents(F.col(amount) if isinstance(amount, str) else amount)
    high_sum = F.sum(F.shiftright(cents, _LOW_BITS))
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return (
        (high_sum * decimal_lit(2**_LOW_BITS) + low_sum) * decimal_lit("0.01")
    ).cast(MONEY_TOTAL)


def sum_totals(total: Column | str) -> Column:
    """Return the exact sum of pre-aggregated totals, or null if there are no non-null values."""
    return F.sum(total).cast(MONEY_TOTAL)


def percent_of(part: Column, whole: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of a row-level price or amount, rounded half away from zero.

    At this precision, Spark's quotient keeps enough digits to distinguish a rounding tie from a
    near tie. Totals have too high a precision for that, so use ``rounded_quotient`` for them.
    """
    return F.round(F.try_divide(part * 100, whole), scale)


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two totals, rounding half away from zero without double rounding.

    Spark reduces the scale of a high-precision quotient, and that rounding can turn a near tie
    into a tie. Subtracting the remainder first truncates the quotient instead, which never
    affects the final rounded result.
    """
    scaled_dividend = dividend * 10 ** (scale + 1)
    truncated = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor), divisor
    )
    return F.round(truncated * decimal_lit(Decimal(1).scaleb(-scale - 1)), scale)


def exceeds_percent(part: Column, whole: Column, limit: Column | Decimal) -> Column:
    """Check whether ``part`` exceeds ``limit`` percent of a non-zero ``whole``, in absolute value."""
    limit_col = limit if isinstance(limit, Column) else decimal_lit(limit)
    return (whole != 0) & (F.abs(part) * 100 > F.abs(whole) * limit_col)
