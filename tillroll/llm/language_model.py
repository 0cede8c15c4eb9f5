"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus.

The model uses the Chinese restaurant representation. Each context word has a restaurant whose
customers are the tokens that follow it, and whose dishes are word types. Every table contributes
one customer to a parent restaurant shared by all contexts, which in turn backs off to a uniform
distribution over the vocabulary plus one unknown word.

The model is fully distributed. Bigrams that occur once occupy exactly one table and need no
sampling. The others are resampled once per Gibbs sweep by the block that owns them; the word shards
then sum the customers that joined an occupied table. Because random draws are reproducible (see
`seating`), those per-word sums are the entire sampler state, and a block can reconstruct the
seating arrangements of its bigrams from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import as_blobs, blob_lengths, from_blobs, lengths_to_offsets
from tillroll.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    Block,
    aggregate_corpus_counts,
    scatter_to_shards,
    gather_from_shards,
    create_large_row_scratch,
    map_blocks,
    cogroup_apply,
    shard_count,
    to_blocks,
)
from tillroll.llm.hashing import combine, factorize_hashes
from tillroll.llm.seating import sample_gamma, sample_tables
from tillroll.storage.scratch import ScratchTables, materialize

# End-of-text token, also used as the context of a text's first word. It sorts before all words.
_END_TOKEN = 0
_PAIR_BATCH_SIZE = 2**17

_REPEATED_PAIRS_SCHEMA = (
    "block long, keys binary, contexts binary, dishes binary, customers binary"
)
_SHARED_COUNTS_SCHEMA = (
    "block long, shard long, keys binary, as_context binary, as_dish binary"
)
_WORD_SHARD_SCHEMA = (
    "shard long, keys binary, state binary, customers long, tables long"
)
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and parent restaurants, and Gibbs sampler settings.

    The chain is initialised with one table per customer. After `burn_in` sweeps, the predictive
    probabilities are averaged over the next `samples` sweeps.
    """

    discount: float = 0.9
    strength: float = 20.0
    parent_discount: float = 0.7
    parent_strength: float = 20.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class _ParentTotals:
    """Aggregate statistics of the parent restaurant after a sweep."""

    sweep: int
    dishes: int
    rate: float
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class _SeatingState:
    """Context and parent restaurant counts for a set of words after one sweep.

    Row 0 of `state` holds each word's training count. Two rows follow per retained sweep, counting
    the customers that joined an occupied table: first by context word, then by dish.
    """

    model: PitmanYor
    parent: _ParentTotals
    words: np.ndarray
    context_tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    @classmethod
    def of(
        cls,
        model: PitmanYor,
        parent: _ParentTotals,
        words: np.ndarray,
        state: np.ndarray,
    ):
        """Build the seating for the last sweep in `state`, resampling the parent's table counts."""
        customers = state[0] - state[-1]
        rates = np.full(len(words), parent.rate)
        rng_keys = _derive_random_keys(words, model, parent.sweep, 0)
        tables = sample_tables(customers, rates, model.parent_discount, rng_keys)
        return cls(model, parent, words, state[0] - state[-2], customers, tables)

    def parent_probabilities(self, drawn: bool = False) -> np.ndarray:
        """Return the parent's predictive probability per word, or a posterior sample if `drawn`."""
        model, parent = self.model, self.parent
        weights = self.parent_customers - model.parent_discount * self.parent_tables
        if drawn:
            is_known = weights > 0
            weights[is_known] = sample_gamma(
                weights[is_known],
                _derive_random_keys(self.words[is_known], model, parent.sweep, 1),
            )
        backoff = model.parent_strength + model.parent_discount * parent.tables
        return (weights + backoff / parent.dishes) / (
            model.parent_strength + parent.customers
        )

    def reseat(
        self, contexts: np.ndarray, dishes: np.ndarray, customers: np.ndarray
    ) -> np.ndarray:
        """Sample the next sweep's table counts for the given bigrams."""
        model, sweep = self.model, self.parent.sweep
        shapes = model.strength / model.discount + self.context_tables
        context_rates = model.discount * sample_gamma(
            shapes, _derive_random_keys(self.words, model, sweep, 2)
        )
        parent_probs = self.parent_probabilities(drawn=True)
        context_rng_keys = _derive_random_keys(self.words, model, sweep, 3)
        tables = np.empty_like(customers)
        for start in range(0, len(customers), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            rates = context_rates[contexts[batch]] * parent_probs[dishes[batch]]
            rng_keys = combine(
                context_rng_keys[contexts[batch]], self.words[dishes[batch]]
            )
            tables[batch] = sample_tables(
                customers[batch], rates, model.discount, rng_keys
            )
        return tables


def _derive_random_keys(
    words: np.ndarray, model: PitmanYor, sweep: int, stream: int
) -> np.ndarray:
    return combine(words, combine(np.array([model.seed]), 8 * sweep + stream))


@dataclass(frozen=True)
class _Bigrams:
    """A block's distinct bigrams, sorted by hash, and the bigram index of each token."""

    words: np.ndarray
    keys: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, block: Block) -> _Bigrams:
        words, tokens = _add_end_tokens(block)
        hashes = words[tokens]
        keys, first_idx, bigram_idx = factorize_hashes(
            combine(np.roll(hashes, 1), hashes)
        )
        return cls(words, keys, tokens[first_idx - 1], tokens[first_idx], bigram_idx)


def _add_end_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(block.tokens + 1, np.cumsum(block.lengths), 0)
    return np.append(_END_TOKEN, block.vocabulary), tokens


def _training_counts(
    block: Block, num_shards: int, keys: np.ndarray, key_idx: np.ndarray
) -> pa.Table:
    held_out = block.rows.field("held_out").to_numpy(zero_copy_only=False)
    counts = np.bincount(
        key_idx[np.repeat(~held_out, block.lengths + 1)], minlength=len(keys)
    )
    return scatter_to_shards(block.number, num_shards, keys, counts=counts)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows that are not `held_out`, then score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Words and
    bigrams are identified by 63-bit hashes. A null or empty text has only the end token. Rows where
    `held_out` is null are used for training. Duplicate rows and rows with null ids are trained on
    and scored like any other. With no training rows every score is 0, and an empty input gives an
    empty result. Other columns are ignored.

    Returns:
        One row per input row: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with
        add-one smoothing), ``score`` (log10 probability under the bigram model) and the bigram
        model's per-token ``perplexity``.
    """
    row = F.struct(
        docs[id_column].alias("id"), held_out.eqNullSafe(True).alias("held_out")
    )
    with create_large_row_scratch(docs.sparkSession) as scratch:
        blocks = scratch.store(to_blocks(docs, docs[text_column], row, block_bytes))
        num_shards = shard_count(blocks)

        def count_bigrams(block: Block) -> pa.Table:
            bigrams = _Bigrams.of(block)
            return _training_counts(block, num_shards, bigrams.keys, bigrams.of_token)

        def count_words(block: Block) -> pa.Table:
            return _training_counts(block, num_shards, *_add_end_tokens(block))

        bigram_counts = map_blocks(blocks, count_bigrams, COUNTS_SCHEMA)
        word_counts = map_blocks(blocks, count_words, COUNTS_SCHEMA)
        bigram_totals = scratch.store(aggregate_corpus_counts(bigram_counts))
        repeated_bigrams = cogroup_apply(
            blocks,
            bigram_totals,
            "block",
            _owned_repeated_pairs,
            _REPEATED_PAIRS_SCHEMA,
        )
        word_shards, parent_history = _run_gibbs_sampler(
            word_counts, repeated_bigrams, model, num_shards, scratch
        )

        responses = _lookup_word_state(word_counts, word_shards).unionByName(
            bigram_totals.drop("owned"), True
        )
        schema = StructType.fromDDL(_SCORES_SCHEMA).add(
            "row", blocks.schema["rows"].dataType.elementType
        )
        scores = cogroup_apply(
            blocks,
            responses,
            "block",
            _make_block_scorer(model, parent_history),
            schema,
        )
        return materialize(scores).select(
            F.col("row.id").alias(id_column),
            "row.held_out",
            *schema.names[:-1],
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )


def _owned_repeated_pairs(stored: pa.Table, answers: pa.Table) -> pa.Table:
    bigrams = _Bigrams.of(Block.read(stored))
    customers = gather_from_shards(answers, "totals")
    needs_sampling = gather_from_shards(answers, "owned", bool) & (customers > 1)
    word_idx = np.append(
        bigrams.contexts[needs_sampling], bigrams.dishes[needs_sampling]
    )
    is_used = np.bincount(word_idx, minlength=len(bigrams.words)) > 0
    remapped_idx = np.cumsum(is_used)[word_idx] - 1
    arrays = (
        bigrams.words[is_used],
        *np.split(remapped_idx, 2),
        customers[needs_sampling],
    )
    names = ["block", "keys", "contexts", "dishes", "customers"]
    return pa.table([stored["block"], *map(as_blobs, arrays)], names)


def _run_gibbs_sampler(
    word_counts: DataFrame,
    repeated_bigrams: DataFrame,
    model: PitmanYor,
    num_shards: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, list[_ParentTotals]]:
    """Run all sweeps; return the final word shards and the initial and per-sweep parent totals."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                yield from scatter_to_shards(
                    block_id, num_shards, from_blobs(batch["keys"].slice(row, 1))
                ).to_batches()

    repeated_bigrams = scratch.store(repeated_bigrams)
    requests = repeated_bigrams.select("block", "keys").mapInArrow(
        build_requests, "block long, shard long, keys binary"
    )
    word_shards = scratch.store(
        word_counts.groupBy("shard").applyInArrow(
            _initialize_seating, _WORD_SHARD_SCHEMA
        )
    )
    train_tokens, num_known_words = _parent_totals(word_shards)
    parent_history = [
        _ParentTotals(
            0, num_known_words + 1, model.parent_discount, train_tokens, num_known_words
        )
    ]
    for sweep in range(1, model.burn_in + model.samples + 1):
        prev_parent = parent_history[-1]
        shape = np.array(
            [model.parent_strength / model.parent_discount + prev_parent.tables]
        )
        total_rate = (
            model.parent_discount
            * sample_gamma(
                shape, _derive_random_keys(np.array([_END_TOKEN]), model, sweep, 4)
            )[0]
        )
        parent = _ParentTotals(
            sweep, prev_parent.dishes, float(total_rate) / prev_parent.dishes
        )

        latest_state = _lookup_word_state(requests, word_shards, rows=[0, -2, -1])
        shared_counts = cogroup_apply(
            repeated_bigrams,
            latest_state,
            "block",
            _make_context_sweep(model, prev_parent, num_shards),
            _SHARED_COUNTS_SCHEMA,
        )
        updated_shards = cogroup_apply(
            word_shards,
            shared_counts,
            "shard",
            _make_parent_sweep(model, parent),
            _WORD_SHARD_SCHEMA,
        )
        word_shards = scratch.replace(word_shards, updated_shards)
        parent_history.append(
            _ParentTotals(
                sweep, parent.dishes, parent.rate, *_parent_totals(word_shards)
            )
        )
    scratch.release(repeated_bigrams)
    return word_shards, parent_history


def _parent_totals(word_shards: DataFrame) -> list[int]:
    return [
        total or 0
        for total in word_shards.agg(F.sum("customers"), F.sum("tables")).first()
    ]


def _build_word_shard(
    shard_id: pa.Scalar, words: np.ndarray, state: np.ndarray, num_tables: int
) -> pa.Table:
    return pa.table(
        {
            "shard": [shard_id],
            "keys": as_blobs(words),
            "state": as_blobs(state.T.ravel()),
            "customers": [(state[0] - state[-1]).sum()],
            "tables": [num_tables],
        }
    )


def _state_rows(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    return values.reshape(len(words), -1).T


def _initialize_seating(counts: pa.Table) -> pa.Table:
    words, _, word_idx = factorize_hashes(from_blobs(counts["keys"]))
    state = np.zeros((3, len(words)), np.int64)
    state[0] = np.bincount(word_idx, from_blobs(counts["counts"]))
    return _build_word_shard(
        counts["shard"][0], words, state, np.count_nonzero(state[0])
    )


def _lookup_word_state(
    requests: DataFrame, word_shards: DataFrame, rows: list | slice = slice(None)
) -> DataFrame:
    """Look up the selected state `rows` for the sharded word keys in `requests`."""

    def lookup_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = from_blobs(shard["keys"])
        state = _state_rows(from_blobs(shard["state"]), keys)[rows]
        matched_state = state.T[
            np.searchsorted(keys, from_blobs(shard_requests["keys"]))
        ]
        values = as_blobs(
            matched_state.ravel(), blob_lengths(shard_requests["keys"]) * len(state)
        )
        return shard_requests.select(["block", "shard"]).append_column("state", values)

    request_keys = requests.select("block", "shard", "keys")
    return cogroup_apply(
        request_keys,
        word_shards,
        "shard",
        lookup_in_shard,
        "block long, shard long, state binary",
    )


def _make_context_sweep(model: PitmanYor, parent: _ParentTotals, num_shards: int):
    def resample_contexts(bigrams: pa.Table, answers: pa.Table) -> pa.Table:
        words, contexts, dishes, customers = (
            from_blobs(bigrams[name])
            for name in ("keys", "contexts", "dishes", "customers")
        )
        sums = np.zeros((2, len(words)), np.int64)
        if len(words):
            prev_seating = _SeatingState.of(
                model,
                parent,
                words,
                _state_rows(gather_from_shards(answers, "state"), words),
            )
            shared_counts = customers - prev_seating.reseat(contexts, dishes, customers)
            sums[:] = [
                np.bincount(idx, shared_counts, len(words))
                for idx in (contexts, dishes)
            ]
        return scatter_to_shards(
            bigrams["block"][0].as_py(),
            num_shards,
            words,
            as_context=sums[0],
            as_dish=sums[1],
        )

    return resample_contexts


def _make_parent_sweep(model: PitmanYor, parent: _ParentTotals):
    def resample_parent(shard: pa.Table, shared_counts: pa.Table) -> pa.Table:
        words = from_blobs(shard["keys"])
        counts, *history = _state_rows(from_blobs(shard["state"]), words)
        word_idx = np.searchsorted(words, from_blobs(shared_counts["keys"]))
        count_columns = ("as_context", "as_dish")
        latest_sums = [
            np.bincount(word_idx, from_blobs(shared_counts[name]), len(words))
            for name in count_columns
        ]
        state = np.array(
            [counts, *history[-2 * model.samples :], *latest_sums], np.int64
        )
        num_tables = _SeatingState.of(model, parent, words, state).parent_tables.sum()
        return _build_word_shard(shard["shard"][0], words, state, num_tables)

    return resample_parent


def _make_block_scorer(model: PitmanYor, parent_history: list[_ParentTotals]):
    train_tokens = parent_history[0].customers
    vocab_size = parent_history[0].dishes

    def score_block(stored: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.read(stored)
        bigrams = _Bigrams.of(block)
        state = _state_rows(gather_from_shards(answers, "state"), bigrams.words)
        bigram_probs = _mean_predictive(
            model, parent_history, bigrams, gather_from_shards(answers, "totals"), state
        )
        counts = state[0][bigrams.dishes]
        text_offsets = lengths_to_offsets(block.lengths + 1)[:-1]

        def sum_per_text(bigram_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(bigram_values[bigrams.of_token], text_offsets)

        return pa.table(
            {
                "n_tokens": block.lengths + 1,
                "n_known": sum_per_text(np.minimum(counts, 1)),
                "train_tokens": np.full(len(text_offsets), train_tokens),
                "base_score": sum_per_text(
                    np.log10((counts + 1) / (train_tokens + vocab_size))
                ),
                "score": sum_per_text(np.log10(bigram_probs)),
                "row": block.rows,
            }
        )

    return score_block


def _mean_predictive(
    model: PitmanYor,
    parent_history: list[_ParentTotals],
    bigrams: _Bigrams,
    customers: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Return P(word | context) for each bigram, averaged over the Gibbs samples."""
    seatings = (
        _SeatingState.of(model, parent, bigrams.words, state[: 2 * i + 3])
        for i, parent in enumerate(parent_history[-model.samples - 1 :])
    )
    repeated_idx = np.flatnonzero(customers > 1)
    tables = np.minimum(customers, 1)
    repeated_bigrams = (
        bigrams.contexts[repeated_idx],
        bigrams.dishes[repeated_idx],
        customers[repeated_idx],
    )
    total = np.zeros(len(customers))
    prev_seating = next(seatings)
    for seating in seatings:
        tables[repeated_idx] = prev_seating.reseat(*repeated_bigrams)
        total += customers - model.discount * tables
        backoff = model.strength + model.discount * seating.context_tables
        total += (
            backoff[bigrams.contexts] * seating.parent_probabilities()[bigrams.dishes]
        )
        prev_seating = seating
    return total / model.samples / (model.strength + state[0][bigrams.contexts])
