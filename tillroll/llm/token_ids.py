"""Serialization of token ids as contiguous little-endian unsigned 32-bit integers."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = "<u4"
ID_BYTES = 4
# Bytes of text a task encodes per batch. Larger batches have a lower fraction of distinct pieces.
SLICE_BYTES = 20 * 2**20


def serialize_ids(sequences: Iterable[Sequence[int]]) -> pa.Array:
    """Serialize each sequence of token ids to one binary value."""
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in sequences], pa.binary()
    )


def encode_pieces(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct piece once, then concatenate the serialized ids for each list."""
    dict_encoded = pieces.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), b"")
