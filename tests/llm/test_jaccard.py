from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import assert_same_rows
from tillroll.llm import jaccard
from tillroll.llm.jaccard import Similarity, find_near_duplicates


def reference_jaccard_groups(rows, similarity):
    def build_shingles(text):
        words = tokenize_words(text)
        width = similarity.words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{row_idx} for row_idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for row_idx in (merged := groups[i] | groups[j]):
                groups[row_idx] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[row_idx][0] for row_idx in group if rows[row_idx][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(group)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = prose(rng, 1).split()
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate clusters by editing earlier texts, with many pairs near the similarity threshold."""
    rng, texts = Random(1), []
    shared_passage = prose(rng, 60)
    for size in (3, 8, 30, 60, 120, 300):
        cluster = [prose(rng, size) + rng.choice(["", f" {shared_passage}"])]
        for _ in range(30):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + size // 30)
                )
            )
        texts += cluster
    unique_words = [f"n{i}" for i in range(30_000)]
    # An overlap of 16 of 20 shingles is exactly at the threshold; 20 of 26 is below it.
    texts += [" ".join(unique_words[:size]) for size in (20, 24, 30, 29_000, 30_000)]
    return [
        *enumerate([*texts, "la " * 9, "LA " * 50, "alone", shared_passage]),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(words=2, percent=55, orders=2)]
)
def test_groups_match_all_pairs_reference(spark, similarity):
    rows = generate_near_duplicate_texts()
    groups_df = find_near_duplicates(
        documents(spark, rows), similarity, block_bytes=20_000
    )
    assert_same_rows(
        groups_df.drop("text_hash", "kept"), reference_jaccard_groups(rows, similarity)
    )


def test_groups_match_reference_with_leaders_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_LEADERS_PER_SET", 0)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 10**6)
    rows = generate_near_duplicate_texts()
    groups_df = find_near_duplicates(documents(spark, rows))
    assert_same_rows(
        groups_df.drop("text_hash", "kept"),
        reference_jaccard_groups(rows, Similarity()),
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = Random(2)
    candidate_counts = []
    original_verify = jaccard._verify
    base_text = prose(rng, 200)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, doc_id % 2))
        for doc_id in range(3000)
    ]

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    deduplicated_df = find_near_duplicates(documents(spark, rows)).filter("kept")
    assert_same_rows(deduplicated_df.select("doc_id", "component_size"), [(0, 3000)])
    assert sum(candidate_counts) < 2 * len(rows)
