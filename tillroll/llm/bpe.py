"""Byte-level BPE encoding and decoding that distributes long texts across tasks.

A long text is split into overlapping chunks, and each is pre-tokenised independently. Boundaries
near the start of a chunk may be wrong, since the chunk may begin inside a pre-token. Once it shares
a boundary with the previous chunk, their later boundaries agree; that is their *sync point*. The
segments between sync points are encoded separately, and their token ids are concatenated.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    as_lists,
    blob_lengths,
    slice_by_bytes,
    from_blobs,
    lengths_to_offsets,
)
from tillroll.llm.blocks import create_large_row_scratch
from tillroll.llm.merges import merge_pieces, build_merge_table
from tillroll.llm.patterns import compile_split_pattern
from tillroll.llm.token_ids import ID_TYPE, encode_pieces
from tillroll.storage.scratch import materialize

# Pre-tokenisation pattern used by the public byte-level vocabularies with about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# A boundary this close to the end of a chunk may be an artefact of truncation.
_LOOKAHEAD_CHARS = 4
# Bytes of text encoded at a time. Working memory is about ten times this size.
_SLICE_BYTES = 6 * 2**20
# Bytes converted to Python strings, or decoded, at a time.
_SUB_BATCH_BYTES = 2**20

_WHITE_SPACE = [
    character for character in map(chr, range(2**16)) if character.isspace()
]
_CAN_END_WHITE_SPACE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITE_SPACE]
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast map from token bytes to rank, and the pre-tokenisation pattern.

    The pattern must match at every position, use no lookbehind, and look at most four characters
    past the end of a match. Letter and number classes follow ``tiktoken``.
    """

    ranks: Broadcast
    pattern: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line.

        Raises:
            ValueError: A byte value has no token, so some texts could not be encoded.
        """
        with open(path, "rb") as lines:
            fields = filter(None, map(bytes.split, lines))
            ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{path} does not have a token for every byte")
        return cls(spark.sparkContext.broadcast(ranks), pattern)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each row's text, returning its id and token ``ids`` (see `token_ids`).

    No special tokens are used. Null or empty text yields no tokens. Duplicate rows and null ids are
    encoded normally, empty input gives an empty result, and other columns are ignored. The result
    is independent of the chunk and overlap sizes: if an overlap has no sync point, the rest of that
    text is encoded as one segment. Single-chunk texts need no sync point and are not shuffled.
    """
    if not _LOOKAHEAD_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be over {_LOOKAHEAD_CHARS} and at most one chunk"
        )
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    texts_df = docs.select(docs[id_column].alias("id"), text.alias("text"))
    max_chars = chunk_chars + overlap_chars
    # Check the byte length first: it needs no scan of the text and rules out most rows.
    is_long = (F.octet_length("text") > max_chars) & (F.length("text") > max_chars)
    encode_full_texts, encode_segments = _build_encoders(docs.sparkSession, vocabulary)
    short_df = texts_df.filter(~is_long).select(
        "id", encode_full_texts("text").alias("ids")
    )

    with create_large_row_scratch(docs.sparkSession) as scratch:
        chunks_df = scratch.store(
            _split_into_chunks(texts_df.filter(is_long), chunk_chars, overlap_chars)
        )
        segments_df = _merge_chunks(
            chunks_df,
            _find_chunk_boundaries(chunks_df, vocabulary, chunk_chars, overlap_chars),
        )
        encoded_df = segments_df.withColumn("ids", encode_segments("text", "own_chars"))
        segment_tokens_df = materialize(
            encoded_df.select("row", "id", "stretch", "ids")
        )
    long_df = segment_tokens_df.groupBy("row", "id").agg(
        _concat_in_order("stretch", "ids").cast("binary").alias("ids")
    )
    return short_df.unionByName(long_df.drop("row")).withColumnRenamed("id", id_column)


def _concat_in_order(order_column: str, value_column: str) -> Column:
    """Concatenate a group's values in order. Binary is safe, as Spark does not validate UTF-8."""
    parts = F.collect_list(
        F.struct(order_column, F.col(value_column).cast("string").alias("part"))
    )
    return F.array_join(F.sort_array(parts)["part"], "")


def _split_into_chunks(
    df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        def split_text(text: str) -> list[str]:
            starts = range(0, len(text) - overlap_chars, chunk_chars)
            return [
                text[start : start + chunk_chars + overlap_chars] for start in starts
            ]

        return pa.array(
            (split_text(text.as_py()) for text in texts), pa.list_(pa.string())
        )

    indexed_df = df.withColumn("row", F.monotonically_increasing_id())
    return indexed_df.select(
        "row", "id", F.posexplode(chunk_texts("text")).alias("chunk", "text")
    )


def _find_chunk_boundaries(
    chunks_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each chunk's segment (``stretch``) and the number of characters to ``skip`` and keep.

    ``own_chars`` is null for the last segment, which extends to the end of the text.
    """
    pattern = compile_split_pattern(vocabulary.pattern)
    max_safe_offset = overlap_chars - _LOOKAHEAD_CHARS

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find_boundaries(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts:
            offsets = np.cumsum([0, *map(len, pattern.findall(text.as_py()))])
            heads.append(offsets[offsets <= max_safe_offset])
            tails.append(offsets[offsets >= chunk_chars] - chunk_chars)
        arrays = (pa.array(side, pa.list_(pa.int32())) for side in (heads, tails))
        return pa.StructArray.from_arrays(arrays, ["head", "tail"])

    boundaries_df = chunks_df.select(
        "row", "chunk", find_boundaries("text").alias("at")
    )
    text_window = Window.partitionBy("row")
    ordered_window = Window.partitionBy("row").orderBy("chunk")
    shared_offsets = F.array_intersect("at.head", F.lag("at.tail").over(ordered_window))
    sync_df = boundaries_df.withColumn(
        "seam",
        F.when(boundaries_df.chunk == 0, 0).otherwise(F.array_min(shared_offsets)),
    )
    # A chunk without a sync point may be misaligned, and so may every chunk after it.
    last_synced_chunk = F.min(F.when(F.isnull("seam"), sync_df.chunk - 1)).over(
        text_window
    )
    assigned_df = sync_df.withColumn("stretch", F.least("chunk", last_synced_chunk))
    is_segment_start = assigned_df.stretch == assigned_df.chunk
    segment_chars = chunk_chars + F.lead("seam").over(ordered_window) - assigned_df.seam
    return assigned_df.select(
        "row",
        "chunk",
        "stretch",
        F.when(is_segment_start, assigned_df.seam)
        .otherwise(overlap_chars)
        .alias("skip"),
        F.when(is_segment_start, segment_chars).alias("own_chars"),
    )


def _merge_chunks(chunks_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Merge chunks into segments, keeping the text past ``own_chars`` for regex lookahead."""
    parts_df = chunks_df.join(boundaries_df, ["row", "chunk"]).selectExpr(
        "*", "substr(text, skip + 1) AS part"
    )
    segments_df = parts_df.groupBy("row", "id", "stretch").agg(
        _concat_in_order("chunk", "part").alias("text"),
        F.max("own_chars").alias("own_chars"),
    )
    return segments_df.withColumn(
        "own_chars", F.coalesce("own_chars", F.length("text"))
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before spaces that follow non-whitespace, as `SPLIT_PATTERN` always does."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_CAN_END_WHITE_SPACE[data[:-1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _finish(parts: list[pa.Array]) -> pa.Array:
    """Concatenate a batch's results, first releasing unused Arrow memory as workers are reused."""
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts)


def _build_encoders(spark: SparkSession, vocabulary: Vocabulary):
    """Build two encoding UDFs: one for full texts and one for segments of a given length."""
    pattern = compile_split_pattern(vocabulary.pattern)
    merge_table = spark.sparkContext.broadcast(
        build_merge_table(vocabulary.ranks.value)
    )

    def pretokenize(text: str, segment_chars: int) -> list[str]:
        pieces = pattern.findall(text)
        if segment_chars < len(text):
            del pieces[
                bisect_right(list(accumulate(map(len, pieces))), segment_chars) :
            ]
        return pieces

    def apply_merges(pieces: pa.Array) -> pa.Array:
        return merge_pieces(pieces, vocabulary.ranks.value, merge_table.value)

    def encode(texts: pa.Array, segment_chars: pa.Array | None = None) -> pa.Array:
        lengths = (
            pc.utf8_length(texts) if segment_chars is None else segment_chars
        ).to_numpy()
        batches = [pa.array([], pa.list_(pa.string()))]
        for rows in slice_by_bytes(texts, _SUB_BATCH_BYTES):
            piece_lists = map(
                pretokenize, texts[rows].to_numpy(zero_copy_only=False), lengths[rows]
            )
            batches.append(pa.array(piece_lists, batches[0].type))
        return encode_pieces(pa.concat_arrays(batches), apply_merges)

    @F.arrow_udf("binary")
    def encode_full_texts(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in slice_by_bytes(texts, _SLICE_BYTES))
        if vocabulary.pattern != SPLIT_PATTERN:
            return _finish([encode(batch) for batch in batches])
        # This pattern always splits at a word's start, so pre-tokenise each distinct word once.
        return _finish([encode_pieces(split_words(batch), encode) for batch in batches])

    @F.arrow_udf("binary")
    def encode_segments(texts: pa.Array, segment_chars: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, _SLICE_BYTES)
        return _finish([encode(texts[rows], segment_chars[rows]) for rows in slices])

    # Mark as nondeterministic so Spark does not re-encode inside each downstream Python UDF.
    return encode_full_texts.asNondeterministic(), encode_segments.asNondeterministic()


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode stored token ids into concatenated bytes, which may not be valid UTF-8.

    The result is null if the input is null or contains an out-of-vocabulary id.
    """

    @F.arrow_udf("binary")
    def decode(id_blobs: pa.Array) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.value.items()}
        unknown_id = max(tokens_by_rank) + 1
        tokens = pa.array(map(tokens_by_rank.get, range(unknown_id + 1)), pa.binary())

        def decode_batch(batch: pa.Array) -> pa.Array:
            batch = batch.fill_null(np.array([unknown_id], ID_TYPE).tobytes())
            token_bytes = tokens.take(
                np.minimum(from_blobs(batch, ID_TYPE), unknown_id)
            )
            return pc.binary_join(
                as_lists(token_bytes, blob_lengths(batch, ID_TYPE)), b""
            )

        return _finish(
            [
                decode_batch(id_blobs[rows])
                for rows in slice_by_bytes(id_blobs, _SUB_BATCH_BYTES)
            ]
        )

    return decode(ids)
