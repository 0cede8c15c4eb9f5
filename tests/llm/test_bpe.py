from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, create_df, collect_column
from tillroll.llm import bpe
from tillroll.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from tillroll.llm.documents import resolve_tokenizer_path
from tillroll.llm.merges import merge_pieces, build_merge_table
from tillroll.llm.patterns import compile_split_pattern

# Groups digits in threes, so a chunk that starts inside a long number never realigns within it.
THREE_DIGIT_SPLIT_PATTERN = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def build_tiktoken_encoding(vocabulary, pattern):
    ranks = vocabulary.ranks.value
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_match_tiktoken(vocabulary):
    rng = Random(13)
    reference_encoding = build_tiktoken_encoding(vocabulary, "(?s).+")
    pieces = [
        "".join(rng.choices("aaeeinrst é漢", k=rng.randint(1, 30))) for _ in range(3000)
    ]
    pieces = [*pieces, "a" * 20_001]
    ranks = vocabulary.ranks.value
    merged = merge_pieces(pa.array(pieces), ranks, build_merge_table(ranks))
    for piece, token_ids in zip(pieces, merged.to_pylist(), strict=True):
        assert np.frombuffer(token_ids, "<u4").tolist() == reference_encoding.encode(
            piece
        )


@pytest.mark.parametrize(
    ("pattern", "sizes"),
    [
        (SPLIT_PATTERN, {}),
        (SPLIT_PATTERN, {"chunk_chars": 23, "overlap_chars": 12}),
        (THREE_DIGIT_SPLIT_PATTERN, {"chunk_chars": 16, "overlap_chars": 16}),
    ],
    ids=["usual", "tiny chunks", "digits in threes"],
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, pattern, sizes
):
    rng = Random(14)
    fragments = [
        " ",
        " ",
        "\n",
        "'",
        "ll",
        "'re",
        "s",
        "é",
        "🙂",
        "12",
        "1234567" * 4,
        "\x1c",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        prose(rng, 20_000),
        "so " + "o" * 40_000 + " long",
        " " * 99 + "<|endoftext|>",
    ]
    texts.append("\U000323b0's a recent letter. " * 9)
    rows = [*enumerate(texts), *enumerate(texts[:5]), *EDGE_CASE_ROWS]

    encoded_df = encode_texts(
        documents(spark, rows), Vocabulary(vocabulary.ranks, pattern), **sizes
    )
    encode = build_tiktoken_encoding(vocabulary, pattern).encode_ordinary
    expected = [
        (doc_id, np.array(encode(text or ""), "<u4").tobytes(), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("back", decode_ids(encoded_df.ids, vocabulary)), expected
    )


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers(vocabulary):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # The 's suffix is a single pre-token only when it follows a letter or a number.
    text = "".join(f"{character}'s" for character in characters)
    encode_piece = build_tiktoken_encoding(vocabulary, "(?s).+").encode_ordinary
    pieces = compile_split_pattern(SPLIT_PATTERN).findall(text)
    expected = build_tiktoken_encoding(vocabulary, SPLIT_PATTERN).encode_ordinary(text)
    assert np.array_equal(
        [token for piece in pieces for token in encode_piece(piece)], expected
    )


def test_typical_text_has_a_chunk_boundary_in_every_overlap(spark, vocabulary):
    chunks_df = bpe._split_into_chunks(
        create_df(spark, "id long, text string", [(1, prose(Random(15), 999))]), 100, 20
    )
    boundaries = bpe._find_chunk_boundaries(chunks_df, vocabulary, 100, 20).collect()
    assert len(boundaries) > 30 and all(
        boundary.stretch == boundary.chunk for boundary in boundaries
    )


def test_handles_empty_input_and_unknown_token_ids(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()
    partial_utf8_ids = np.array([vocabulary.ranks.value[b"\xc3"]], "<u4").tobytes()
    df = create_df(spark, "ids binary", [(None,), (b"\xff" * 4,), (partial_utf8_ids,)])
    assert collect_column(df, decode_ids(df.ids, vocabulary)) == [None, None, b"\xc3"]


def test_partition_of_only_empty_texts_produces_no_token_ids(spark, vocabulary):
    encoded_df = encode_texts(documents(spark, [(1, ""), (2, None)]), vocabulary)
    decoded_df = encoded_df.withColumn("back", decode_ids(encoded_df.ids, vocabulary))
    assert_same_rows(decoded_df, [(1, b"", b""), (2, b"", b"")])
