import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_ascii
from tests.support import assert_same_rows, executed_plan, collect_rows
from tillroll.llm import exact_dedup, queries
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    (1, "Hello É"),
    (2, "hELLO É"),
    (3, "hello é"),
    (4, "hello  é"),
    (None, "alone"),
]
ROWS += EDGE_CASE_ROWS


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        max_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, max_id, len(ids), member_id == max_id, digest)
            for member_id in ids
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "empty"])
def test_assigns_every_row_to_its_duplicate_group(spark, rows):
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), salts=2),
        reference_exact_dedup(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups_df = find_exact_duplicates(documents(spark, ROWS), digest=F.length).drop(
        "digest"
    )
    assert_same_rows(groups_df, [row[:4] for row in reference_exact_dedup(ROWS)])


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped_rows = {(1, "Hello É"), (None, "alone"), (9001, None)}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(ROWS) - dropped_rows)


def test_aggregates_map_side_then_by_salt_then_by_digest(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "id", "string(id % 3) AS content"
    )
    plan = executed_plan(
        exact_dedup._aggregate_by_content(df.withColumn("digest", F.md5("content")), 2)
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["digest", "digest, salt, content"]
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|Pandas", plan)


def test_query_matches_reference_sql(spark, sample_data):
    sf_dir = sample_data / "sf0.001"
    with duckdb.connect() as conn:
        conn.read_parquet(str(sf_dir / "documents.parquet")).create_view("documents")
        expected = conn.sql(queries.sql_definition("exact_copy_groups")).fetchall()
    assert_same_rows(collect_rows(queries.exact_copy_groups(spark, sf_dir)), expected)
