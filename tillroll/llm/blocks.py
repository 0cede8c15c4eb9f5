"""Corpus-wide counts for high-cardinality keys, on the order of one key per token.

Emitting one row per bigram or shingle would shuffle many times the corpus size. Instead, documents
are grouped into bounded-size *blocks*, and the hash range is partitioned into bounded-size
*shards*. A block sends each shard one row with an array of its distinct keys in that range, and
receives one row of results in the same order. Block and shard counts scale with the corpus; a task
holds one block or one shard in memory at a time. A key appears at most once per block regardless
of its frequency, so there are no hot shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll.llm.arrays import (
    as_blobs,
    as_lists,
    blob_lengths,
    slice_by_bytes,
    from_blobs,
)
from tillroll.llm.hashing import Words, combine, factorize_hashes
from tillroll.storage.scratch import ScratchTables

BLOCK_BYTES = 12 * 2**20
KEYS_PER_SHARD = 2_000_000

# Rows can be several megabytes, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def create_large_row_scratch(spark: SparkSession) -> ScratchTables:
    """Create scratch storage for tables whose rows contain full documents or large arrays."""
    return ScratchTables(spark, _LARGE_ROW_WRITE_OPTIONS)


@dataclass(frozen=True)
class Block:
    """A batch of whole documents, encoded as indices into a sorted vocabulary of word hashes."""

    number: int
    rows: pa.StructArray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row_index: int = 0) -> Block:
        """Decode a block from one row of `to_blocks` output."""
        lengths = table["lengths"][row_index].values.to_numpy()
        byte_planes = pa.decompress(
            table["tokens"][row_index].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        tokens = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        vocabulary = np.frombuffer(table["vocabulary"][row_index].as_py(), "<i8")
        block_id = table["block"][row_index].as_py()
        return cls(
            block_id, table["rows"][row_index].values, lengths, vocabulary, tokens
        )


def to_blocks(
    docs: DataFrame, text: Column, metadata: Column, block_bytes: int
) -> DataFrame:
    """Tokenize documents on ASCII whitespace, lowercase A-Z and pack them into blocks.

    Block IDs are nondeterministic, so materialize the result before using it.

    Args:
        metadata: A struct column to pass through with each document.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], block_bytes):
                yield _encode_block(batch["text"][row_slice], batch["row"][row_slice])

    input_df = docs.select(text.cast("string").alias("text"), metadata.alias("row"))
    schema = StructType.fromDDL(
        "size long, lengths array<long>, vocabulary binary, tokens binary"
    )
    schema.add("rows", ArrayType(input_df.schema["row"].dataType))
    return input_df.mapInArrow(encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _encode_block(texts: pa.Array, metadata: pa.StructArray) -> pa.RecordBatch:
    words = Words.of(texts)
    vocabulary, _, tokens = factorize_hashes(words.hashes())
    byte_planes = tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "size": [len(tokens) + len(texts)],
            "lengths": as_lists(words.per_text),
            "vocabulary": [vocabulary.astype("<i8").tobytes()],
            "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "rows": as_lists(metadata),
        }
    )


def shard_count(blocks: DataFrame) -> int:
    """Return a shard count that keeps shard size bounded even if every key is distinct."""
    max_keys = blocks.agg(F.sum("size")).first()[0] or 0
    return max(
        -(-max_keys // KEYS_PER_SHARD),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block and return the resulting rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from func(Block.read(batch, row_index)).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def scatter_to_shards(
    block_id: int, num_shards: int, keys: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Partition a block's sorted hashes, and any arrays aligned with them, into per-shard blobs."""
    shard_ids, lengths = np.unique((keys >> 32) * num_shards >> 31, return_counts=True)
    blobs = {
        name: as_blobs(array, lengths)
        for name, array in {"keys": keys, **values}.items()
    }
    return pa.table(
        {"block": np.full(len(shard_ids), block_id), "shard": shard_ids, **blobs}
    )


def gather_from_shards(
    results: pa.Table, column: str, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Concatenate a block's per-shard results in the order its keys were scattered."""
    return from_blobs(
        results.select(["shard", column]).sort_by("shard")[column].drop_null(), dtype
    )


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup two DataFrames by `key` (block or shard) and apply `func` to each pair of groups."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"


def aggregate_corpus_counts(counts: DataFrame) -> DataFrame:
    """Aggregate scattered counts (`COUNTS_SCHEMA`) into each key's ``totals`` across all blocks.

    ``owned`` is true in exactly one of the blocks containing a key, so it can be processed once.
    """
    schema = "block long, shard long, totals binary, owned binary"
    return counts.groupBy("shard").applyInArrow(_aggregate_shard_counts, schema)


def _aggregate_shard_counts(counts: pa.Table) -> pa.Table:
    # Order blocks by a per-shard hash so key ownership is spread evenly across blocks.
    sort_keys = combine(counts["block"].to_numpy(), counts["shard"].to_numpy())
    counts = counts.take(np.argsort(sort_keys))
    lengths = blob_lengths(counts["keys"])
    _, first_indices, inverse = factorize_hashes(from_blobs(counts["keys"]))
    totals = np.bincount(inverse, from_blobs(counts["counts"])).astype(np.int64)
    owned = np.zeros(len(inverse), bool)
    owned[first_indices] = True
    results = {
        "totals": as_blobs(totals[inverse], lengths),
        "owned": as_blobs(owned, lengths),
    }
    return pa.table({"block": counts["block"], "shard": counts["shard"], **results})
