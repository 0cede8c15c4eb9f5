"""Repartition once by a string key so later aggregations and joins reuse the partitioning.

A null-safe join is partitioned differently from a groupBy, so `attach` after a groupBy shuffles
twice. Encoding the key as binary, including nulls, allows a plain equi-join instead. All rows
for a key go to one task, so skewed keys must be split out first.

Lower-case hex strings, which the shuffle codec cannot compress, are packed to half their length.
A leading FF byte marks all other values: FF alone is null, and FF00 prefixes the original string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column, quoted

_IS_HEX = "lower(hex(unhex({0}))) = {0} AND NOT startswith({0}, 'ff')"
_PACK_SQL = "coalesce(if(" + _IS_HEX + ", unhex({0}), X'FF00' || binary({0})), X'FF')"
_UNPACK_TEXT_SQL = "if({0} = X'FF', NULL, string(substr({0}, 3)))"
_UNPACK_SQL = "if(startswith({0}, X'FF'), " + _UNPACK_TEXT_SQL + ", lower(hex({0})))"


def repartition_by_packed_key(df: DataFrame, key: str) -> DataFrame:
    """Encode the key and repartition by it. Use `unpack_ids` to decode it."""
    return pack_ids(df, key).repartition(as_column(key))


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Losslessly encode the given string columns as binary, skipping columns of other types."""
    return _convert_columns(df, columns, "string", _PACK_SQL)


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Decode binary columns encoded by `pack_ids`, skipping columns of other types."""
    return _convert_columns(df, columns, "binary", _UNPACK_SQL)


def _convert_columns(
    df: DataFrame, columns: tuple[str, ...], from_type: str, template: str
) -> DataFrame:
    matching = (
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == from_type
    )
    exprs = {name: F.expr(template.format(quoted(name))) for name in matching}
    return df.withColumns(exprs) if exprs else df
