"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression over a text's words and word prefixes, plus the predicted
probabilities of all earlier categories. Training uses out-of-fold probabilities, so later models
learn how reliable they are on unseen texts. Features encode presence as well as relative frequency,
so a toxic passage is not diluted by a long, otherwise clean text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    as_lists,
    slice_by_bytes,
    flatten_lists,
    list_lengths,
    lengths_to_run_ids,
)
from tillroll.llm.blocks import create_large_row_scratch
from tillroll.llm.hashing import Words, build_translation_table
from tillroll.llm.logistic import DesignMatrix, fit_logistic, sigmoid

THRESHOLD = 0.5

_SPLIT_AT_PUNCTUATION = build_translation_table(
    (string.whitespace + string.punctuation).encode()
)
# Word prefix lengths in bytes. Prefixes let the model match inflected forms unseen in training.
_PREFIX_LENGTHS = range(4, 9)
# Each feature has one weight per level: (minimum count, minimum fraction of the text's words).
_FREQUENCY_THRESHOLDS = ((1, 0), (2, 0), (1, 0.0025), (2, 0.01))
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for fitting a classifier chain.

    Attributes:
        max_examples: Maximum number of training rows (distinct labelled texts, sampled by hash).
        min_evidence: Minimum likelihood-ratio statistic for a feature to be selected.
        folds: Number of folds used to compute out-of-fold probabilities.
        penalty: L2 regularisation strength, relative to the summed log loss.
    """

    max_examples: int = 40_000
    min_evidence: float = 15.0
    folds: int = 3
    penalty: float = 0.1


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, with weights for the features, a bias and the earlier categories."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        design = DesignMatrix.of(
            len(texts), *_active_feature_indices(texts, self.features)
        )
        for weights in self.weights:
            design = design.with_column(sigmoid(design.times(weights)))
        return design.dense[:, 1:]


def toxicity_scores(text: Column, chain: ClassifierChain) -> Column:
    """Return a category-to-probability map for the whole text. Null is scored as empty text."""

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.vstack(
            [
                chain.predict(texts[chunk])
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )
        return as_lists(scores.ravel(), np.full(len(scores), scores.shape[1]))

    return F.map_from_arrays(
        F.lit(list(chain.categories)), predict(text.cast("string"))
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that score above `threshold` in any of `categories`. Other rows are unchanged."""
    scores = toxicity_scores(docs[text_column], chain)
    flagged = F.map_filter(
        scores, lambda name, score: name.isin(*categories) & (score > threshold)
    )
    return docs.filter(F.size(flagged).eqNullSafe(0))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit one model per category, in the given order, on a bounded sample of labelled documents.

    `labels` has the id and one 0/1 or boolean column per category. A null label excludes the row
    from that category only. Texts that differ only in ASCII case, punctuation or whitespace are
    deduplicated, keeping the maximum label per category. Rows with a null id or text are excluded
    from training. A category without positive examples, as in an empty table, is never predicted.
    Other columns of either table are ignored.
    """
    with create_large_row_scratch(docs.sparkSession) as scratch:
        examples = _sample_examples(
            docs, labels, categories, settings, id_column, text_column
        )
        examples = scratch.store(examples)
        selected_features = _select_features(examples, len(categories), settings)
        features = np.unique(selected_features["feature"].to_numpy())
        table = _encode_examples(examples, features).toArrow()

    table = table.sort_by([("lot", "ascending"), ("digest", "ascending")])
    design = DesignMatrix.of(
        len(table),
        lengths_to_run_ids(list_lengths(table["found"])),
        flatten_lists(table["found"]),
    )
    targets = flatten_lists(table["labels"]).reshape(-1, len(categories))
    folds = table["fold"].to_numpy()

    def fit_category(category: int, held_out_fold: int) -> np.ndarray:
        model_features = selected_features.filter(
            pc.field("model") == category * (settings.folds + 1) + held_out_fold
        )
        feature_mask = np.isin(features, model_features["feature"].to_numpy()).repeat(
            len(_FREQUENCY_THRESHOLDS)
        )
        train_mask = (targets[:, category] >= 0) & (folds != held_out_fold)
        return fit_logistic(
            design.subset(train_mask, feature_mask),
            targets[train_mask, category],
            settings.penalty,
        )

    weights = []
    for category in range(len(categories)):
        weights.append(fit_category(category, held_out_fold=settings.folds))
        if category + 1 < len(categories):
            fold_logits = np.array(
                [
                    design.times(fit_category(category, fold))
                    for fold in range(settings.folds)
                ]
            )
            design = design.with_column(
                sigmoid(fold_logits[folds, np.arange(len(folds))])
            )
    return ClassifierChain(tuple(categories), features, tuple(weights))


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to `max_examples` distinct texts, each with its fold and labels (-1 if unknown).

    Deduplication runs first, so duplicates neither inflate feature counts nor displace other texts.
    """
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    texts = texts.filter("text IS NOT NULL")
    digest = _hash_words(F.col("text"))
    max_labels_per_id = (
        F.coalesce(F.max(labels[name].cast("int")), F.lit(-1)) for name in categories
    )
    labels_by_id = labels.groupBy(labels[id_column].alias("id")).agg(
        F.array(*max_labels_per_id).alias("labels")
    )
    digest_groups = (
        texts.select("id", digest.alias("digest"))
        .join(labels_by_id, "id")
        .groupBy("digest")
    )
    max_labels_per_text = (F.max(F.col("labels")[i]) for i in range(len(categories)))
    deduplicated = digest_groups.agg(
        F.min("id").alias("id"), F.array(*max_labels_per_text).alias("labels")
    )
    hash_ordered = deduplicated.withColumn("lot", F.xxhash64("id")).orderBy(
        "lot", "digest"
    )
    sampled = texts.join(F.broadcast(hash_ordered.limit(settings.max_examples)), "id")
    # An id can have several texts, so keep only those that match the sampled digest.
    examples = sampled.withColumn(
        "text", F.when(digest == F.col("digest"), F.col("text"))
    )
    unique_examples = examples.groupBy("lot", "digest", "labels").agg(
        F.min("text").alias("text")
    )
    return unique_examples.withColumn("fold", F.pmod("lot", F.lit(settings.folds)))


def _hash_words(text: Column) -> Column:
    """Compute a 128-bit hash of a text's words, normalised as for feature extraction."""

    @F.arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        word_lists = (
            value.as_py().translate(_SPLIT_AT_PUNCTUATION).split() for value in encoded
        )
        return pa.array(
            [xxhash.xxh3_128_digest(b" ".join(words)) for words in word_lists],
            pa.binary(),
        )

    return hash_texts(text)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash for each occurrence of a word or word prefix."""
    text_indices = lengths_to_run_ids(words.per_text)
    rows, hashes = [text_indices], [words.hashes()]
    for prefix_length in _PREFIX_LENGTHS:
        has_prefix = words.sizes >= prefix_length
        rows.append(text_indices[has_prefix])
        hashes.append(words.stem_hashes(has_prefix, prefix_length))
    return np.concatenate(rows), np.concatenate(hashes)


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells, counts = np.unique(rows.astype(np.int64) << 32 | columns, return_counts=True)
    return cells >> 32, cells.astype(np.int32), counts


def _active_feature_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero indices of a binary matrix of texts by (feature, frequency level)."""
    words = Words.of(texts, _SPLIT_AT_PUNCTUATION)
    rows, hashes = _extract_features(words)
    feature_indices = (
        pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    rows, feature_indices, counts = _count_cells(
        rows[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )
    frequencies = counts / words.per_text[rows]
    meets_threshold = np.column_stack(
        [
            (counts >= min_count) & (frequencies >= min_freq)
            for min_count, min_freq in _FREQUENCY_THRESHOLDS
        ]
    )
    cells, levels = np.nonzero(meets_threshold)
    return rows[cells], (
        feature_indices[cells] * len(_FREQUENCY_THRESHOLDS) + levels
    ).astype(np.int32)


def _encode_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<int>")
    def encode_features(texts: pa.Array) -> pa.Array:
        index_lists = []
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            rows, columns = _active_feature_indices(texts[chunk], features)
            index_lists.append(
                as_lists(columns, np.bincount(rows, minlength=chunk.stop - chunk.start))
            )
        return pa.concat_arrays(index_lists)

    return examples.select(
        "lot", "digest", "fold", "labels", encode_features("text").alias("found")
    )


def _select_features(
    examples: DataFrame, n_categories: int, settings: ChainSettings
) -> pa.Table:
    """Select significant features per ``model``: a category with one fold, or none, held out."""
    models = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(settings.folds + 1)
    ]
    indicator_exprs = [
        f"int(labels[{category}] = {label} AND fold != {fold}) AS class_{model}_{label}"
        for model, (category, fold) in enumerate(models)
        for label in (0, 1)
    ]
    class_indicators = examples.selectExpr("text", *indicator_exprs)
    class_columns = class_indicators.columns[1:]
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in class_columns
    ]
    class_sizes = class_indicators.agg(*sum_exprs).first()

    schema = ", ".join(["feature long", *(f"{name} int" for name in class_columns)])
    counts = (
        class_indicators.mapInArrow(_count_features, schema)
        .groupBy("feature")
        .agg(*sum_exprs)
    )
    statistics = (
        _likelihood_ratio(
            F.col(neg_column),
            F.col(pos_column),
            class_sizes[neg_column],
            class_sizes[pos_column],
        )
        for neg_column, pos_column in zip(class_columns[::2], class_columns[1::2])
    )
    scored = counts.select(
        "feature", F.posexplode(F.array(*statistics)).alias("model", "evidence")
    )
    return (
        scored.filter(F.col("evidence") >= settings.min_evidence)
        .drop("evidence")
        .toArrow()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2 * _SLICE_BYTES):
            rows, hashes = _extract_features(
                Words.of(batch["text"][chunk], _SPLIT_AT_PUNCTUATION)
            )
            features, feature_indices = np.unique(hashes, return_inverse=True)
            rows, feature_indices, _ = _count_cells(rows, feature_indices)
            counts = {"feature": features}
            for name in batch.schema.names[1:]:
                in_class = batch[name][chunk].to_numpy()[rows]
                counts[name] = np.bincount(feature_indices, in_class).astype(np.int32)
            yield pa.record_batch(counts)


def _likelihood_ratio(
    n_neg: Column, n_pos: Column, total_neg: int, total_pos: int
) -> Column:
    """Compute the likelihood-ratio statistic for a feature being more frequent in positive texts."""

    def log_likelihood(n_neg: Column, n_pos: Column) -> Column:
        total = n_neg + n_pos
        terms = (
            F.coalesce(n * F.ln(F.try_divide(n, total)), F.lit(0.0))
            for n in (n_neg, n_pos)
        )
        return sum(terms)

    alt_log_likelihood = log_likelihood(n_neg, n_pos) + log_likelihood(
        total_neg - n_neg, total_pos - n_pos
    )
    statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(total_neg), F.lit(total_pos))
    )
    return F.when(n_pos * total_neg > n_neg * total_pos, statistic)
