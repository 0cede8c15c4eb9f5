"""Helpers for quoting and referencing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.expr(quoted(column)) if isinstance(column, str) else column
