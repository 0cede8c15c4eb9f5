"""Pipeline from raw documents to training sequences: toxicity filter, exact and near dedup, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.documents import read_corpus
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.queries import fit_toxicity, pack_documents
from tillroll.llm.toxicity import drop_toxic
from tillroll.storage.scratch import ScratchTables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labels in `sf_dir`.

    Null texts, empty texts and duplicate rows are kept. With no toxic examples, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity(spark, docs, sf_dir), ["toxic"])


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence. Null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, each reading the previous one's Parquet output.

    All stages except the last preserve every column. Empty input produces an empty result.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
