"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Frequency and monetary value are skewed by a few resellers, so both are log-transformed.
_FEATURE_EXPRS = {
    "recency_axis": "double(recency_days)",
    "frequency_axis": "log1p(frequency)",
    "monetary_axis": "log1p(greatest(monetary, 0))",
}
_MEAN_AND_STDDEV_SQL = "struct(avg({0}), if(min({0}) < max({0}), stddev({0}), 0D))"
# K-means has converged once the centres move less than this many standard deviations.
_TOLERANCE = 0.01
# A run that wastes centres on outliers leaves more than this fraction of the variance unexplained.
_GOOD_FIT_THRESHOLD = 0.35

Point = tuple[float, ...]


def segment_customers(
    rfm_df: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    max_starts: int = 4,
    max_iterations: int = 60,
) -> DataFrame:
    """Add ``segment`` to the output of `customer_values`; segment 1 has the highest mean spend.

    No segment is empty unless there are fewer distinct feature vectors than segments.
    Logs a warning if the selected model did not converge within `max_iterations`, or if none of
    the `max_starts` initialisations met the fit threshold.
    """
    features_df = _standardise_features(materialize(rfm_df))
    centres = _fit(
        features_df, num_segments, range(seed, seed + max_starts), max_iterations
    )
    ranked = _sort_centres_by_spending(features_df, centres)
    # K-means can produce empty clusters; replace each with the point farthest from its centre.
    while len(ranked) < num_segments and (
        farthest := _find_farthest_point(features_df, ranked)
    ):
        ranked = _sort_centres_by_spending(features_df, [*ranked, farthest])
    return features_df.select(
        *rfm_df.columns, _nearest_centre(ranked)["number"].alias("segment")
    )


def _standardise_features(rfm_df: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. Constant features become 0."""
    moments = rfm_df.selectExpr(
        *map(_MEAN_AND_STDDEV_SQL.format, _FEATURE_EXPRS.values())
    ).first()
    return rfm_df.withColumns(
        {
            feature: (F.expr(sql) - mean) / stddev if stddev else F.lit(0.0)
            for (feature, sql), (mean, stddev) in zip(_FEATURE_EXPRS.items(), moments)
        }
    )


def _fit(
    features_df: DataFrame, k: int, seeds: range, max_iterations: int
) -> list[Point]:
    """Return the centres of the first model to meet the fit threshold, or else the best model."""
    num_customers = features_df.count()
    if not num_customers:
        return []
    vector_df = VectorAssembler(
        inputCols=list(_FEATURE_EXPRS), outputCol="features"
    ).transform(features_df)
    models = {}
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iterations, tol=_TOLERANCE).fit(
            vector_df
        )
        models[model.summary.trainingCost / (num_customers * len(_FEATURE_EXPRS))] = (
            model
        )
        if min(models) <= _GOOD_FIT_THRESHOLD:
            break
    else:
        logger.warning(
            "the segments leave %.0f%% of the variance unexplained", 100 * min(models)
        )
    best_model = models[min(models)]
    if best_model.summary.numIter >= max_iterations:
        logger.warning(
            "the segments may not have settled in %d iterations", max_iterations
        )
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _nearest_centre(centres: Sequence[Point]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and 1-based index ``number``.

    Ties are broken by centre coordinates, so cluster membership does not depend on list order.
    """
    candidates = []
    for index, centre in enumerate(centres, start=1):
        distance = " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(_FEATURE_EXPRS, centre)
        )
        candidates.append(
            f"struct({distance}, {sorted(centres).index(centre)}, {index})"
        )
    array_type = "array<struct<distance double, tie_break int, number int>>"
    return F.array_min(F.expr(f"array({', '.join(candidates)})").cast(array_type))


def _sort_centres_by_spending(df: DataFrame, centres: Sequence[Point]) -> list[Point]:
    """Return the centres of non-empty clusters in descending order of mean spend."""
    mean_spend = (
        df.groupBy(_nearest_centre(centres)["number"]).agg(F.avg("monetary")).collect()
    )
    return [
        centres[index - 1]
        for index, _ in sorted(mean_spend, key=lambda r: (-r[1], r[0]))
    ]


def _find_farthest_point(df: DataFrame, centres: Sequence[Point]) -> Point | None:
    """Return the point farthest from its nearest centre, or None if every point is a centre."""
    distance = _nearest_centre(centres)["distance"]
    farthest = (
        df.filter(distance > 0)
        .orderBy(distance.desc(), *_FEATURE_EXPRS)
        .select(*_FEATURE_EXPRS)
        .first()
    )
    return farthest and tuple(farthest)
