"""Detect poor reviews from their message text with a naive Bayes classifier."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import parse_time
from tillroll.models.holdout import mark_holdout
from tillroll.storage.scratch import materialize

POOR_SCORE_THRESHOLD = 3

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**16
# Matches a sequence of letters and digits in any script, or a single symbol such as an emoji.
_WORD = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def classify_messages(reviews: DataFrame) -> DataFrame:
    """Add ``is_poor``, ``is_holdout`` and ``poor_probability`` to each distinct review with text.

    The model is trained on scored reviews before the holdout period, using only text features.
    """
    messages = reviews.filter("review_comment_message != ''").distinct()
    prepared = messages.withColumns(
        {
            "is_poor": F.col("review_score") < POOR_SCORE_THRESHOLD,
            "reviewed_at": parse_time("review_creation_date"),
            "words": _tokenize("review_comment_message"),
        }
    )
    predictions = _with_poor_probability(
        mark_holdout(materialize(prepared), "reviewed_at")
    )
    return predictions.select(
        *reviews.columns, "is_poor", "is_holdout", "poor_probability"
    )


def _tokenize(text_col: str) -> Column:
    """Extract distinct tokens. Lowercasing then uppercasing also unifies variants like ß and SS."""
    return F.array_distinct(
        F.regexp_extract_all(F.upper(F.lower(text_col)), F.lit(_WORD), 0)
    )


def _with_poor_probability(messages: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    vectors = hashing_tf.transform(messages).withColumn(
        "label", F.col("is_poor").cast("double")
    )
    training = vectors.filter("label IS NOT NULL AND NOT is_holdout")
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        fallback_probability = 0.5 if base_rate is None else base_rate
        return messages.withColumn("poor_probability", F.lit(fallback_probability))
    predictions = NaiveBayes().fit(training).transform(vectors)
    return predictions.withColumn("poor_probability", vector_to_array("probability")[1])
