"""Exact semi and anti joins that use a Bloom filter to avoid shuffling most of the large table.

The filter has a bounded size, so it is safe to broadcast regardless of the number of keys. Rows it
rules out skip the shuffle; the remaining candidates go through an exact join against the keys.
Key comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column, quoted
from tillroll.operators.joins import attach

FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key is in `keys`. The `keys` table is read twice."""
    candidates = _apply_bloom_filter(rows, keys, key, may_occur=True)
    return attach(candidates, keys.select(as_column(key)).distinct(), key, "semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose join key is not in `keys`. Both tables are read twice."""
    candidates = _apply_bloom_filter(rows, keys, key, may_occur=True)
    false_positives = attach(
        candidates, keys.select(as_column(key)).distinct(), key, "anti"
    )
    return _apply_bloom_filter(rows, keys, key, may_occur=False).unionByName(
        false_positives
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `keys`, plus false positives that an exact join must remove.

    Returns `rows` unfiltered if automatic broadcast joins are disabled for the session.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows
    return _apply_bloom_filter(rows, keys, key, may_occur=True)


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, *, may_occur: bool
) -> DataFrame:
    # Align the key types, because equal numbers of different widths hash differently.
    keys = keys.select(as_column(key).try_cast(rows.schema[key].dataType).alias(key))
    word_index, mask = _bloom_word_and_mask(key)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    return joined_df.filter(might_contain if may_occur else ~might_contain).drop(
        "_word", "_bits"
    )


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word in the filter and its bit mask within that word."""
    hash_expr = f"xxhash64({quoted(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(f"pmod(shiftright({hash_expr}, 32), {FILTER_WORDS})"), F.expr(
        " | ".join(bit_exprs)
    )
