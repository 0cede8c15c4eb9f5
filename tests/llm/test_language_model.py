import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import assert_same_rows
from tillroll.llm import language_model, seating
from tillroll.llm.hashing import combine
from tillroll.llm.language_model import PitmanYor, score_texts

SHORT_CHAIN = PitmanYor(burn_in=1, samples=2)
RANDOM_KEYS = combine(np.arange(40_000), 1)


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 5 == 0


@pytest.fixture(scope="module")
def rows():
    """Generate texts in which every second word is determined by the preceding word."""
    rng = Random(3)
    sizes = [20_000 if doc_id == 1 else 20 for doc_id in range(200)]
    texts = (
        " ".join(f"{w} After{w}" for w in prose(rng, size, 300).split())
        for size in sizes
    )
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def scores(spark, rows):
    held_out = F.col("doc_id") % 5 == 0
    return score_texts(
        documents(spark, rows), held_out, SHORT_CHAIN, block_bytes=9000
    ).collect()


def test_counts_and_base_scores_match_full_corpus_reference(rows, scores):
    tokenized_docs = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        word
        for doc_id, words in tokenized_docs
        if not is_held_out(doc_id)
        for word in words
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(words),
            sum(word in counts for word in words),
            counts.total(),
            sum(math.log10((counts[word] + 1) / smoothed_total) for word in words),
        )
        for doc_id, words in tokenized_docs
    ]
    assert_same_rows([row[:6] for row in scores], expected)


def test_context_improves_held_out_likelihood(scores):
    held_out = [row for row in scores if row.held_out and row.n_tokens > 20]
    assert held_out and all(0.7 * row.base_score < row.score < 0 for row in held_out)
    assert all(
        math.isclose(row.perplexity, 10 ** (-row.score / row.n_tokens))
        for row in scores
    )


def test_sampling_is_independent_of_block_size_and_partitioning(spark, rows, scores):
    docs = documents(spark, rows[::-1], partitions=1)
    assert_same_rows(score_texts(docs, F.col("doc_id") % 5 == 0, SHORT_CHAIN), scores)


def test_averaged_probabilities_sum_to_one_per_context(spark):
    # With a one-word vocabulary, every other token is unknown or end-of-text. Texts of up to two
    # words then give every transition probability, and a normalized model must terminate with
    # total probability 1.
    training_rows = [(doc_id, "a " * (doc_id % 7)) for doc_id in range(100, 400)]
    held_out_texts = ["", "a", "?", "a a", "a ?", "? a", "? ?"]
    docs = documents(spark, [*enumerate(held_out_texts), *training_rows])
    scored_df = score_texts(docs, F.col("doc_id") < 100, SHORT_CHAIN, block_bytes=500)
    probs = [
        10**row.score
        for row in scored_df.filter("held_out").orderBy("doc_id").collect()
    ]
    one_word_probs = np.array(probs[1:3])
    two_word_probs = np.reshape(probs[3:], (2, 2))
    nonempty_probs = one_word_probs @ np.linalg.inv(
        np.eye(2) - two_word_probs / one_word_probs[:, None]
    )
    assert probs[0] + nonempty_probs.sum() == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("rows", [[(1, "a b")], []], ids=["all held out", "empty"])
def test_scores_are_zero_without_training_rows(spark, rows):
    scored_df = score_texts(
        documents(spark, rows), F.lit(True), PitmanYor(burn_in=0, samples=1)
    )
    assert_same_rows(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)][: len(rows)])


def exact_table_count_distribution(customers, rate, discount):
    """Compute the Chinese restaurant process table-count distribution, one customer at a time."""
    weights = np.array([1.0])
    for num_seated in range(1, customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * rate)
        weights /= weights.sum()
    return weights


def sample_table_counts(customers, rate, discount):
    ones = np.ones(len(RANDOM_KEYS), np.int64)
    return seating.sample_tables(customers * ones, rate * ones, discount, RANDOM_KEYS)


@pytest.mark.parametrize(("customers", "rate"), [(2, 0.1), (5, 2.0), (64, 30.0)])
def test_table_sampler_matches_exact_distribution_for_small_counts(customers, rate):
    frequencies = np.bincount(
        sample_table_counts(customers, rate, 0.8), minlength=customers + 1
    ) / len(RANDOM_KEYS)
    assert frequencies[1:] == pytest.approx(
        exact_table_count_distribution(customers, rate, 0.8), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.01, 1.0, 300.0, 3000.0, 1e7])
def test_table_sampler_approximates_exact_mean_for_large_counts(rate):
    expected_mean = exact_table_count_distribution(1000, rate, 0.8) @ np.arange(1, 1001)
    assert sample_table_counts(1000, rate, 0.8).mean() == pytest.approx(
        expected_mean, rel=0.02
    )


def test_gibbs_sweeps_converge_to_table_count_posterior(monkeypatch):
    # Many identical contexts (CRP restaurants), each with six occurrences (customers) of one word
    # whose parent probability is 0.3.
    model = PitmanYor(discount=0.5, strength=1.0)
    monkeypatch.setattr(
        language_model._SeatingState,
        "parent_probabilities",
        lambda *_, **__: np.full(len(RANDOM_KEYS), 0.3),
    )
    indices = np.arange(len(RANDOM_KEYS))
    customers = np.full(len(RANDOM_KEYS), 6)
    table_counts = customers
    for sweep in range(15):
        parent_totals = language_model._ParentTotals(sweep, 1, 1.0)
        state = language_model._SeatingState(
            model, parent_totals, RANDOM_KEYS, table_counts, table_counts, table_counts
        )
        table_counts = state.reseat(indices, indices, customers)
    posterior = exact_table_count_distribution(6, 0.3, 0.5) * np.cumprod(
        1.0 + 0.5 * np.arange(6)
    )
    frequencies = np.bincount(table_counts, minlength=7)[1:] / len(RANDOM_KEYS)
    assert frequencies == pytest.approx(posterior / posterior.sum(), abs=0.01)
