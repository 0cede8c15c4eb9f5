"""Column expressions for monetary amounts, totals and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Scale factor that sets the precision of sub-cent remainders in `total_amount`.
_ROUNDING_SCALE = 1e10


def revenue(
    price: ColumnOrName = "price", freight: ColumnOrName = "freight_value"
) -> Column:
    """Return per-unit revenue (price plus freight), or null if either input is null."""
    return as_column(price) + as_column(freight)


def convert(amount: ColumnOrName, rate: float) -> Column:
    """Convert an amount to a currency without minor units, rounding half-even."""
    return F.rint(as_column(amount) * rate)


def cents(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal, rounding half-up to cents."""
    return as_column(amount).cast(MONEY_TYPE)


def total(number: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))


def total_amount(amount: ColumnOrName) -> Column:
    """Sum dollar amounts stored as doubles, like `total` but independent of row order.

    A plain sum of doubles accumulates floating-point error that varies between runs and can reach
    cents on a large table. Integer values sum exactly, so whole cents (up to 90 trillion dollars)
    and scaled sub-cent remainders are summed separately as integer values.
    """
    amount = as_column(amount)
    whole_cents = F.rint(amount * 100)
    remainder = F.rint((amount - whole_cents / 100) * _ROUNDING_SCALE)
    return (
        total(whole_cents) / 100
        + F.nanvl(total(remainder), F.lit(0.0)) / _ROUNDING_SCALE
    )


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group as a decimal, rounding each to cents first."""
    return total(cents(amount)).cast(MONEY_TYPE)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double") * 100, as_column(denominator).cast("double")
    )
