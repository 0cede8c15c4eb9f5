"""Predefined jobs over a directory of corpus tables, using production settings."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import Vocabulary, decode_ids, encode_texts
from tillroll.llm.documents import read_corpus, resolve_tokenizer_path
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.extraction import layout_extractor, main_text
from tillroll.llm.jaccard import find_near_duplicates
from tillroll.llm.language_model import score_texts
from tillroll.llm.packing import tokenize_and_split, pack_pieces
from tillroll.llm.search import quantise, top_inner_products
from tillroll.llm.token_ids import ID_BYTES
from tillroll.llm.toxicity import THRESHOLD, ClassifierChain, fit_chain, toxicity_scores
from tillroll.storage.folders import Location

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def sql_definition(name: str) -> str:
    """Load the DuckDB SQL that defines a job's output from ``sql/<name>.sql``."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: Location
) -> ClassifierChain:
    """Fit a classifier chain on the ``labels`` table: ``junk`` (low quality), then ``toxic``."""
    labels = read_corpus(spark, data_dir, "labels")
    category_labels = labels.select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    return fit_chain(docs, category_labels, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the category probabilities and a toxicity flag for each document."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = toxicity_scores(docs.text, fit_toxicity(spark, docs, data_dir))
    return docs.select("doc_id", scores.alias("scores")).selectExpr(
        "doc_id",
        f"scores['toxic'] > {THRESHOLD} AS toxic",
        "scores['toxic'] AS toxic_probability",
        "scores['junk'] AS junk_probability",
    )


def page_main_text(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Extract each page's main text, removing surrounding and inline boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text(pages.html, layout_extractor()).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_perplexity(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one seventh."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_texts(docs, held_out=F.crc32(docs.doc_id.cast("string")) % 7 == 2)


def nearest_embeddings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantised inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(embeddings.embedding, 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def pack_documents(docs: DataFrame, tokenizer_dir: Location | None = None) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, with_ids=False
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Run `pack_documents` on the whole corpus."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_copy_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    groups = find_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def token_round_trip(
    spark: SparkSession, data_dir: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    rank_file = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    vocabulary = Vocabulary.load(spark, rank_file)
    encoded = encode_texts(read_corpus(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.expr(f"length(ids) div {ID_BYTES} AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(encoded.ids, vocabulary), 256).alias("decoded_sha256"),
    )
