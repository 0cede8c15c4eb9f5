"""Pre-tokenization patterns that split text exactly as ``tiktoken`` does.

``tiktoken`` and the ``regex`` package each bundle their own Unicode tables. A character defined only
in the newer tables is a letter in one and punctuation in the other, which changes the pre-tokens.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import groupby

import regex
import tiktoken

_SURROGATES = range(0xD800, 0xE000)


def compile_split_pattern(pattern: str) -> regex.Pattern:
    """Compile the pattern so each ``\\p{...}`` matches the same characters as in ``tiktoken``."""
    aligned = regex.sub(
        r"\\p\{\w+\}", lambda match: _align_unicode_class(match[0]), pattern
    )
    return regex.compile(aligned, regex.VERSION1)


@cache
def _align_unicode_class(name: str) -> str:
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # tiktoken drops text that the pattern does not match, so encoding yields the class members.
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
    regex_chars = set(regex.findall(name, all_chars))
    if regex_chars - tiktoken_chars:
        name = f"[{name}--{_to_character_class(regex_chars - tiktoken_chars)}]"
    return (
        f"[{name}{_to_character_class(tiktoken_chars - regex_chars)}]"
        if tiktoken_chars - regex_chars
        else name
    )


def _to_character_class(characters: set[str]) -> str:
    """Build a character class that tests its bounding range first, to reject most text quickly."""

    def format_range(code_points: list[int]) -> str:
        return rf"\U{code_points[0]:08x}-\U{code_points[-1]:08x}"

    code_points = sorted(map(ord, characters))
    runs = groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ranges = "".join(format_range([code for _, code in run]) for _, run in runs)
    return f"[[{format_range(code_points)}]&&[{ranges}]]"
