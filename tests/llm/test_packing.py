import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, create_df
from tillroll.llm.configurations import (
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from tillroll.llm.documents import resolve_tokenizer_path
from tillroll.llm.packing import tokenize_and_split, pack_pieces

CAPACITY = 64


def histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def assert_covers(plan, demand):
    supply = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        assert sum(length * count for length, count in configuration) < len(demand)
        for length, count in configuration:
            supply[length] += count * num_sequences
    assert (supply == demand).all()


def test_linear_program_outperforms_best_fit_decreasing():
    # Classic worst case for best fit: 51 + 26 + 23 and 27 + 27 + 23 + 23 fill sequences exactly.
    demand = histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    plan = plan_sequences(demand)
    assert_covers(plan, demand)
    assert best_fit_decreasing(demand).total() == 1100 and plan.total() <= 902


@pytest.mark.parametrize("scale", [0, 1, 10**9])
def test_plan_covers_demand_and_stays_near_lower_bound(scale):
    demand = np.append(0, np.random.default_rng(11).integers(0, 9, 128)) * scale
    plan = plan_sequences(demand)
    assert_covers(plan, demand)
    if scale:
        lower_bound = solve_relaxation(demand).lower_bound
        assert lower_bound - 1e-6 <= plan.total() <= math.ceil(1.02 * lower_bound)


@pytest.fixture(scope="module")
def rows():
    rng = Random(12)
    fragments = [*"  \n\t\xa0\N{EM SPACE}\x1c", "'s", *"aé1!", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [prose(rng, 30_000), *(" a" * (CAPACITY + delta) for delta in (-1, 0, 63))]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, rows, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = list(range(len(token_ids), 0, -CAPACITY))[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            piece_bytes = token_ids[start:end].tobytes()
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    end - start,
                    zlib.crc32(piece_bytes),
                    piece_bytes,
                )
            )
    pieces_df = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(name), CAPACITY, 2
    )
    assert_same_rows(pieces_df, expected)


def test_packs_every_piece_once_without_gaps(spark, rows):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    pieces_df = tokenize_and_split(documents(spark, rows), tokenizer_path, CAPACITY, 2)
    packed_rows = pack_pieces(pieces_df, CAPACITY).orderBy("offset").collect()
    assert_same_rows([row[:-2] for row in packed_rows], pieces_df)
    sequence_lengths = defaultdict(int)
    for row in packed_rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= CAPACITY
    assert (
        len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / CAPACITY) + 1
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )
