import duckdb
import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_column
from tillroll.llm import queries
from tillroll.llm.mtree import MTree
from tillroll.llm.search import quantise, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    ("width", "spread"), [(3, 1000), (4, 2), (40, 100), (2, 2**30)]
)
def test_mtree_search_matches_brute_force(width, spread):
    vectors = np.random.default_rng(9).integers(-spread, spread, (3000, width))
    query_idx = np.arange(60)
    matches = MTree(vectors, page_size=8).search(
        vectors[query_idx], 5, np.column_stack([query_idx, query_idx + 1])
    )
    scores = vectors[query_idx] @ vectors.T
    scores[query_idx, query_idx] = -(2**63) + 1
    assert (matches.rows == np.argsort(-scores, kind="stable")[:, :5]).all()
    if width < 5:
        assert matches.products_computed < scores.size / 3


@pytest.mark.parametrize("size", [2_800, 2**12, 2**26 - 9, 2**27])
def test_scores_keep_integer_precision_at_every_magnitude(size):
    vectors = np.array([[size, offset] for offset in range(40)])
    matches = MTree(vectors, page_size=8).search(
        np.array([[size, 1]]), 3, np.zeros((1, 2), int)
    )
    assert matches.scores.tolist() == [
        [size * size + offset for offset in (39, 38, 37)]
    ]


def test_sharded_and_blocked_search_matches_brute_force(spark):
    rng = np.random.default_rng(10)
    rows = [*enumerate(rng.integers(-3, 4, (200, 4)).tolist()), (300, [9]), (301, [])]
    rows += [(i, [3, 3, 3, 3]) for i in range(400, 500)]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, [*rows, *rows[:9], (None, [99]), (302, None)])
    )
    expected = []
    for query_id, query in rows:
        candidates = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(candidates)[:3], start=1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    assert_same_rows(
        top_inner_products(df, df, 3, shard_rows=70, block_queries=99), expected
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(1, [2]), (2, [-3])])
    assert_same_rows(top_inner_products(df, df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert top_inner_products(df, df.limit(0), 5).isEmpty()


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [np.nan], [-np.inf], [3e38]]
    df = create_df(spark, "v array<float>", [(vector,) for vector in vectors])
    expected_large = [256 * int(np.float32(3e38))]
    assert collect_column(df, quantise(df.v, 256)) == [
        [128, -1],
        [],
        *[None] * 4,
        expected_large,
    ]


def test_large_magnitude_queries_and_candidates_are_scored_exactly(spark):
    rows = [(1, [2**55, 1]), (2, [0, 5, 2**100]), (3, [-(2**56), 3])]
    rows += [(i, [3, i % 7]) for i in range(4, 20)]
    float_rows = [
        (vec_id, [component / 256 for component in vector]) for vec_id, vector in rows
    ]
    df = create_df(spark, "vec_id long, v array<float>", float_rows)
    df = df.withColumn("vector", quantise(df.v, 256))
    expected = []
    for query_id, query in rows:
        candidates = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(candidates)[:4], start=1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    result_df = top_inner_products(df, df, 4, shard_rows=5, block_queries=7)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_raises_when_top_score_overflows_long(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(1, [2**32]), (2, [2**31]), (3, [1])])
    with pytest.raises(Exception, match="does not fit a long"):
        top_inner_products(df, df, 1).collect()


def test_query_matches_reference_sql(spark, sample_data):
    sf_dir = sample_data / "sf0.1"
    with duckdb.connect() as conn:
        conn.read_parquet(str(sf_dir / "embeddings.parquet")).create_view("embeddings")
        expected = conn.sql(queries.sql_definition("nearest_embeddings")).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, sf_dir), expected)
