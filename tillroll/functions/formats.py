"""Display formatting for numbers and dates. Rounding is half-even, and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column


def _format_fixed_point(number: ColumnOrName, decimals: int) -> Column:
    return F.replace(F.format_number(number, decimals), F.lit(","))


def format_count(number: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(number, 0)


def as_dollars(amount: ColumnOrName, *, separators: bool = True) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50``, or ``$1234.50`` without separators."""
    return F.concat(
        F.lit("$"),
        F.format_number(amount, 2) if separators else _format_fixed_point(amount, 2),
    )


def from_dollars(text: ColumnOrName) -> Column:
    """Parse a string produced by `as_dollars` into a double."""
    return F.translate(text, "$,", "").try_cast("double")


def format_rating(score: ColumnOrName) -> Column:
    """Format a score as a rating out of five, e.g. ``3.70/5.0``."""
    return F.concat(_format_fixed_point(score, 2), F.lit("/5.0"))


def as_percentage(share: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, e.g. ``87.5%``."""
    return F.concat(_format_fixed_point(share, 1), F.lit("%"))


def format_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a date range, e.g. ``2021-01-05 to 2022-03-09``."""
    return F.concat(
        as_column(start).cast("string"), F.lit(" to "), as_column(end).cast("string")
    )
