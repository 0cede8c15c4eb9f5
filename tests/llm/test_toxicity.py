from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillroll.llm.documents import read_corpus
from tillroll.llm.toxicity import ChainSettings, drop_toxic, fit_chain, toxicity_scores

LABEL_SCHEMA = "doc_id long, insult int, threat boolean"


@pytest.fixture(scope="module")
def chain(spark):
    # Synthetic nonsense words stand in for the insult and the threat.
    rng = Random(4)
    rows = []
    labels = [(None, 1, True), (7, None, None), (9001, 1, True)]
    for doc_id in range(400):
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 10 == 0
        suffix = f" Blorgh{rng.choice('aeiou')}!" * is_insult + " zapyou" * is_threat
        rows.append((doc_id, prose(rng, rng.choice([40, 600])) + suffix))
        labels += [(doc_id, int(is_insult), is_threat)] * (1 + doc_id % 2)
    docs = documents(spark, rows + rows[:9] + EDGE_CASE_ROWS)
    return fit_chain(
        docs,
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
        ["insult", "threat"],
    )


def test_detects_each_category_anywhere_in_text(chain):
    long_text = prose(Random(5), 200_000)
    texts = [long_text, f"{long_text} blorgha", "you BLORGHY, zapyou.", None, ""]
    predictions = chain.predict(pa.array(texts)) > 0.5
    assert predictions.tolist() == [[0, 0], [1, 0], [1, 1], [0, 0], [0, 0]]


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, chain):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "blorghe"), (2, "blorghe zapyou")])
    filtered_df = drop_toxic(docs, chain, ["threat"])
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, (1, "blorghe")]
    )


def test_chain_weights_reflect_out_of_fold_performance(spark, chain):
    assert chain.weights[1][-1] > 0.2
    # Labels unrelated to the texts can be memorised, but cannot be predicted out of fold.
    rows = [(doc_id, f"{doc_id:03}") for doc_id in range(300)]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, doc_id % 2, doc_id % 2 == 1) for doc_id, _ in rows],
    )
    settings = ChainSettings(max_examples=200, min_evidence=0)
    overfit_model = fit_chain(
        documents(spark, rows), labels, ["insult", "threat"], settings
    )
    assert 80 < len(overfit_model.features) < 120
    assert overfit_model.weights[1][-1] < 0


def test_duplicates_of_long_text_do_not_displace_other_features(spark):
    # Synthetic nonsense words stand in for the toxicity markers.
    rng = Random(17)
    markers = ["".join(rng.choices("bdgkqxz", k=9)) for _ in range(30)]
    long_text = f"{prose(rng, 4000, 50_000)} {markers[0]}"
    toxic = [f"{prose(rng, 60)} {marker}" for marker in markers * 15]
    toxic += [long_text] * 300 + [f"{long_text} copy{i}" for i in range(300)]
    rows = list(enumerate(toxic + [prose(rng, 60) for _ in range(1500)]))
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < len(toxic)), None) for doc_id, _ in rows],
    )
    model = fit_chain(documents(spark, rows), labels, ["insult"])

    def compute_positive_rate(suffixes):
        texts = pa.array([f"{prose(rng, 60)} {suffix}" for suffix in suffixes])
        return (model.predict(texts) > 0.5).mean()

    assert compute_positive_rate(markers * 10) > 0.95
    assert compute_positive_rate([""] * 1000) < 0.005
    assert (
        np.count_nonzero(model.weights[0][:-1].reshape(len(model.features), -1)[:, 0])
        > 2000
    )


def test_duplicates_do_not_count_toward_evidence_or_sample_size(spark):
    # Synthetic nonsense words stand in for the insults.
    duplicates = ["Zapyou," + " " * i + "NOW" for i in range(300)] + [
        "zapyou now"
    ] * 300
    unique_texts = [f"{i:03}" + " blorgh" * (i < 10) for i in range(39)]
    rows = list(enumerate(duplicates + unique_texts))
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(0 < doc_id < 610), None) for doc_id, _ in rows],
    )
    docs = documents(spark, rows)

    model = fit_chain(docs, labels, ["insult"], ChainSettings(max_examples=40))
    assert (model.predict(pa.array(["blorgh", "now"])) > 0.5).tolist() == [[1], [0]]
    # The first duplicate is labelled clean, but the text gets the maximum label across duplicates.
    model = fit_chain(
        docs, labels, ["insult"], ChainSettings(max_examples=40, min_evidence=0)
    )
    assert model.predict(pa.array(["zapyou now"])) > 0.5


def test_classifies_held_out_sample_documents(spark, sample_data):
    docs = read_corpus(spark, sample_data / "sf0.1", "documents")
    labels = read_corpus(spark, sample_data / "sf0.1", "labels")
    model = fit_chain(docs, labels.filter("doc_id % 4 > 0"), ["quality", "toxic"])
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    is_flagged = toxicity_scores(F.col("text"), model)["toxic"] > 0.5
    y_true, y_pred = np.array(
        held_out_df.select(F.col("toxic") == 1, is_flagged).collect()
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.005
