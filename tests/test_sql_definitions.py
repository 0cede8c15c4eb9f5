"""Test that each query with a SQL definition returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.support import assert_same_rows, run_sql
from tillroll.cli import named_queries
from tillroll.queries.definitions import load_sql_definition

QUERIES = named_queries()
DEFINED = sorted(
    entry.name.removesuffix(".sql")
    for entry in resources.files("tillroll.queries").joinpath("sql").iterdir()
    if entry.is_file()
)


@pytest.fixture(scope="module")
def messy_results(request, spark, messy_dir):
    """Run the selected queries concurrently, since each one alone leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, messy_dir)
        return result_df.columns, result_df.collect()

    selected_tests = [
        test for test in request.session.items if "messy_results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", DEFINED)
def test_query_matches_sql_definition_on_dirty_data(messy_results, messy_dir, name):
    columns, rows = messy_results[name].result()
    expected_columns, expected_rows = run_sql(messy_dir, load_sql_definition(name))
    assert expected_rows
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", ["sales_fact", "summary_statistics", "cleaning_audit"])
def test_query_matches_sql_definition_on_sample_data(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_sql_definition(name))[1]
    )
