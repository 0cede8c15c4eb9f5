"""Vectorised hashing of words and word sequences.

Every hash is a non-negative 63-bit integer, so NumPy and Spark store and sort it identically.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more 64-bit value into each sequence hash. The result is order-dependent."""
    state = hashes.view(np.uint64) * np.uint64(_GOLDEN)
    state += np.asarray(values).view(np.uint64)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state ^= state >> np.uint64(31)
    state >>= np.uint64(1)
    return state.view(np.int64)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, their first-occurrence indices and the inverse indices.

    A value sort is much faster than an argsort, so each index is packed into the low bits. The few
    hashes that differ only in those bits are then fixed by re-sorting the nearly sorted result.
    """
    bits = len(hashes).bit_length()
    order = np.sort(hashes >> bits << bits | np.arange(len(hashes))) & (2**bits - 1)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    is_first = np.diff(sorted_hashes, prepend=-1) != 0
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], order[is_first], inverse


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


WHITE_SPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into their concatenated UTF-8 bytes."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = WHITE_SPACE_TRANSLATION) -> Words:
        """Tokenise full texts with a table from `build_translation_table`. Nulls yield no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so an eight-byte read from any position in a word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(data, starts, boundaries[1::2] - boundaries[::2], word_counts)

    def _first_bytes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        starts, sizes = self.starts, self.sizes
        hashes = combine(sizes, self._first_bytes(starts, sizes))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = combine(
                hashes[pending], self._first_bytes(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for idx, start in zip(pending, starts[pending]):
            hashes[idx] = (
                xxhash.xxh3_64_intdigest(self.data[start : start + sizes[idx]]) >> 1
            )
        return hashes

    def stem_hashes(self, mask: np.ndarray, size: int) -> np.ndarray:
        """Hash the first `size` bytes (at most eight) of each word selected by `mask`."""
        starts = self.starts[mask]
        return combine(np.full(len(starts), -size), self._first_bytes(starts, size))
