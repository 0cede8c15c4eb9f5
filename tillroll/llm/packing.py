"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are split only if they exceed the sequence length (Ding et al., 2024). `configurations`
solves the bin packing problem on the histogram of piece lengths. The resulting plan numbers the
slots of each length, and pieces are joined to slots by their row number within that length, so no
single task has to process all pieces.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import slice_by_bytes
from tillroll.llm.configurations import Configuration, plan_sequences
from tillroll.llm.token_ids import ID_BYTES, SLICE_BYTES
from tillroll.llm.tokenizing import make_text_encoder
from tillroll.operators.ranking import running_totals
from tillroll.storage.scratch import ScratchTables

_PIECES_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids binary"
_SLOTS_SCHEMA = "length long, first long, slots long, first_sequence long, each long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    *,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append `eos_id`, and split it into pieces of `capacity` tokens.

    Only the first piece may be shorter. Special token strings are encoded as ordinary text. A null
    or empty text yields one piece containing only `eos_id`. Duplicate rows and rows with null ids
    are processed like any other. Other columns are ignored.

    Args:
        tokenizer_path: Path to a ``tokenizers`` library file. It need not exist on the executors.
        with_ids: Whether to populate ``ids``. The output is much smaller without them.

    Returns:
        One row per piece: the id, ``piece`` (zero-based index), ``start`` (token offset in the
        document), ``length``, ``ids`` (see `token_ids`) and their checksum, ``ids_crc32``.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = struct.pack("<I", eos_id)
    types = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            pieces = [
                (row, *metadata, ids if with_ids else None)
                for row, encoded_text in enumerate(encode(sub_batch["text"]))
                for *metadata, ids in _split_token_ids(
                    encoded_text.as_py() + eos_bytes, capacity
                )
            ]
            row_idx, *columns = zip(*pieces)
            arrays = [
                *map(pa.array, columns, types),
                sub_batch["id"].take(list(row_idx)),
            ]
            yield pa.record_batch(arrays, names=schema.names)

    source = docs.select(docs[id_column], docs[text_column].cast("string")).toDF(
        "id", "text"
    )
    schema = StructType.fromDDL(_PIECES_SCHEMA).add(source.schema["id"])
    return source.mapInArrow(tokenize_partition, schema).select(
        F.col("id").alias(id_column), *schema.names[:-1]
    )


def _split_token_ids(
    ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, int, bytes]]:
    num_tokens, start = len(ids) // ID_BYTES, 0
    for piece_idx, end in enumerate(
        range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)
    ):
        piece_bytes = ids[start * ID_BYTES : end * ID_BYTES]
        yield piece_idx, start, end - start, zlib.crc32(piece_bytes), piece_bytes
        start = end


def pack_pieces(
    pieces: DataFrame, capacity: int, *, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a ``sequence_id`` and an ``offset`` within it.

    Sequence ids start at 0, and the pieces in a sequence are contiguous. Pieces of equal length are
    assigned to slots in order of id and piece index; duplicate rows each get their own slot. An
    empty input gives an empty result.

    Raises:
        ValueError: A piece is empty or longer than the capacity.
    """
    spark = pieces.sparkSession
    with ScratchTables(spark) as scratch:
        stored_pieces = scratch.store(pieces)
        length_counts = np.zeros(capacity + 1, np.int64)
        length_or_zero = F.when(
            F.col("length").between(1, capacity), F.col("length")
        ).otherwise(0)
        for length, count in stored_pieces.groupBy(length_or_zero).count().collect():
            length_counts[length] = count
        if length_counts[0]:
            raise ValueError(
                f"{length_counts[0]} pieces are not between 1 and {capacity} tokens long"
            )
        with_unit_count = stored_pieces.withColumn("pieces", F.lit(1))
        numbered_pieces = running_totals(
            with_unit_count, ["length"], [id_column, "piece"], ["pieces"]
        )

    # Safe to broadcast: the plan's size is bounded by the capacity and the solver's fixed step count.
    slots = F.broadcast(
        spark.createDataFrame(
            _build_slot_table(plan_sequences(length_counts)), _SLOTS_SCHEMA
        )
    )
    candidate_slots = numbered_pieces.join(slots, "length").withColumn(
        "slot", F.expr("running_pieces - 1 - first")
    )
    return candidate_slots.filter("slot BETWEEN 0 AND slots - 1").select(
        *pieces.columns,
        F.expr("first_sequence + slot div each AS sequence_id"),
        F.expr("first_offset + slot % each * length AS offset"),
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table of slot ranges, with one row per configuration and piece length."""
    rows, next_slot, first_sequence = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, slots_per_sequence in configuration:
            rows.append(
                (
                    length,
                    next_slot[length],
                    slots_per_sequence * num_sequences,
                    first_sequence,
                    slots_per_sequence,
                    offset,
                )
            )
            next_slot[length] += slots_per_sequence * num_sequences
            offset += slots_per_sequence * length
        first_sequence += num_sequences
    names = StructType.fromDDL(_SLOTS_SCHEMA).names
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)
