from random import Random

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, create_df


def write_corpus(spark, output_dir, rows, labels):
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    labels_df = create_df(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # A made-up word stands in for toxic content.
    rng = Random(16)
    texts = [prose(rng, 80) + " blorgh" * (i % 5 == 0) for i in range(200)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(100)] + [(101, None, None)]
    duplicates = [
        (201, texts[1].upper()),
        (202, texts[2] + " more"),
        (203, texts[1] + " more"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*enumerate(texts), *duplicates, *EDGE_CASE_ROWS], labels
    )

    clean_ids = [i for i in range(2, 200) if i % 5]
    expected_ids = [*clean_ids, 201, None, *range(9002, 9008)]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(packed_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_empty_corpus_produces_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
