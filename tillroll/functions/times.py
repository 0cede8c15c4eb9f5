"""Timezone-naive date and time arithmetic. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

# Matches TIME_FORMAT and rejects year 0, which is invalid but accepted by Spark.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SATURDAY = 5


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour days between two second-precision timestamps, rounded down.

    Unlike ``datediff``, this ignores date boundaries: 23:00 to 01:00 is 0, and minus one hour is -1.
    """
    seconds = (as_column(end) - as_column(start)).cast("bigint")
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(time, "month")


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return F.trunc(time, "week")


def month_index(time: ColumnOrName) -> Column:
    """Return a sequential month index, so differences and ranges work across year boundaries."""
    return F.year(time) * 12 + F.month(time)


def month_name(time: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    # Formatting uses the session time zone; a mid-month date cannot shift into another month.
    return F.date_format(F.date_add(month_start(time), 14), "MMMM")


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 for Saturday or Sunday and 0 for other days."""
    return (F.weekday(time) >= _SATURDAY).cast("int")
