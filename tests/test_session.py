import pytest

from tillroll.session import run_concurrently, fallback_conf


def test_fallback_conf_sets_only_unset_keys_and_reverts_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_conf(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, {n: spark.range(n).count for n in (2, 5)}) == {
        2: 2,
        5: 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(1).count, "broken": lambda: 1 / 0})
