"""BPE merges: repeatedly merge a pre-token's lowest-ranked adjacent pair, leftmost first."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.token_ids import ID_BYTES, ID_TYPE, serialize_ids

_SHORT_PIECE_BYTES = 32
_NO_TOKEN = 2**31 - 1


def build_merge_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a two-row lookup table: sorted keys of mergeable token pairs, and their merged ids."""
    merges = [
        (ranks[token[:split]] << 31 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(merges), (2**62, _NO_TOKEN)]).T.copy()


def merge_pieces(
    pieces: pa.Array, ranks: dict[bytes, int], merge_table: np.ndarray
) -> pa.Array:
    """Apply BPE merges and return the serialised token ids of each pre-token.

    Short pieces with the same token count are processed as one matrix. Each iteration applies one
    merge per row, reducing the width by one, and pieces of that byte length are then appended.
    """
    pieces = pieces.cast(pa.binary())
    sizes = pc.binary_length(pieces).to_numpy()
    is_token = pc.is_in(pieces, pa.array(list(ranks))).to_numpy(zero_copy_only=False)
    use_scalar_path = is_token | (sizes > _SHORT_PIECE_BYTES)
    result_idx = [np.flatnonzero(use_scalar_path)]
    results = [
        serialize_ids(
            merge_bytes(piece, ranks)
            for piece in pieces.filter(use_scalar_path).to_pylist()
        )
    ]

    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    piece_idx = np.empty(0, np.int64)
    token_ids = np.empty(0, np.int64)
    for width in range(_SHORT_PIECE_BYTES, 0, -1):
        new_idx = np.flatnonzero(~use_scalar_path & (sizes == width))
        raw_bytes = np.frombuffer(
            pieces.take(new_idx).buffers()[2], np.uint8, len(new_idx) * width
        )
        piece_idx = np.append(piece_idx, new_idx)
        token_ids = np.append(token_ids, byte_ids[raw_bytes]).reshape(-1, width)

        pair_keys = token_ids[:, :-1] << 31 | token_ids[:, 1:]
        table_idx = np.searchsorted(merge_table[0], pair_keys)
        merged_ids = np.full(token_ids.shape, _NO_TOKEN)
        merged_ids[:, :-1] = np.where(
            merge_table[0][table_idx] == pair_keys, merge_table[1][table_idx], _NO_TOKEN
        )
        best_idx = np.arange(len(token_ids)), merged_ids.argmin(axis=1)
        is_done = merged_ids[best_idx] == _NO_TOKEN
        result_idx.append(piece_idx[is_done])
        results.append(_rows_as_ids(token_ids[is_done]))

        token_ids[best_idx] = merged_ids[best_idx]
        keep_mask = ~is_done[:, None] & (np.arange(width) != best_idx[1][:, None] + 1)
        piece_idx = piece_idx[~is_done]
        token_ids = token_ids[keep_mask]
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_idx)))


def _rows_as_ids(rows: np.ndarray) -> pa.Array:
    data = pa.py_buffer(rows.astype(ID_TYPE).tobytes())
    row_type = pa.binary(ID_BYTES * rows.shape[1])
    return pa.Array.from_buffers(row_type, len(rows), [None, data]).cast(pa.binary())


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the token ids of one pre-token, using a heap to merge in O(n log n) time."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pair_ranks = enumerate(map(get_rank, [piece[i : i + 2] for i in range(size - 1)]))
    merge_heap = sorted(
        [(rank, i, i + 1, i + 2) for i, rank in pair_ranks if rank is not None]
    )
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
