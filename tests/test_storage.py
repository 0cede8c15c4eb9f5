from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from tillroll.sources.stored import BatchTable, KeyedTable
from tillroll.sources.tables import SourceError, read_table
from tillroll.storage.scratch import (
    ScratchTables,
    materialize,
    new_scratch_path,
    staged,
)

SCHEMA = "k string, x int"


@pytest.fixture
def shared_folder(tmp_path, set_conf):
    set_conf({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    set_conf({"spark.checkpoint.dir": str(tmp_path)})
    return tmp_path


def simulate_interrupted_write(table_dir):
    """Delete the latest write's _SUCCESS marker to simulate a crash just before commit."""
    (max(table_dir.iterdir()) / "_SUCCESS").unlink()


def test_replace_upserts_and_deletes_rows_by_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "k", SCHEMA)
    assert collect_rows(table.read()) == []
    table.replace(
        create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)])
    )
    before_df = table.read()
    table.replace(create_df(spark, SCHEMA, [("a", 3), ("c", 1), ("d", 1)]))
    keys_df = create_df(spark, "k string", [("b",), ("c",), ("d",)])
    table.replace(create_df(spark, SCHEMA, [("c", 2), ("c", 2)]), keys_df)
    assert_same_rows(table.read(), [("a", 3), ("c", 2), ("c", 2), (None, 1), (None, 1)])
    assert_same_rows(before_df, [("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)])


def test_changes_are_compacted_into_a_new_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGES", 2)
    table = KeyedTable(spark, tmp_path, "k")
    for version, key in enumerate("aba"):
        table.replace(create_df(spark, SCHEMA, [(key, version)]))
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])
    assert all("4-snapshot" in path for path in table.read().inputFiles())


def test_read_ignores_uncommitted_changes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "k")
    table.overwrite(create_df(spark, SCHEMA, [("a", 1)]))
    table.replace(create_df(spark, SCHEMA, [("a", 2), ("b", 2)]))
    simulate_interrupted_write(tmp_path)
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(create_df(spark, SCHEMA, [("a", 3)]))
    assert collect_rows(table.read()) == [("a", 3)]


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    first_df, second_df = (create_df(spark, SCHEMA, [("a", n)]) for n in range(2))
    table.write(first_df, 0)
    table.write(first_df, 0)
    table.write(second_df, 1)
    simulate_interrupted_write(tmp_path)
    assert collect_rows(table.read_latest()) == [("a", 0)]
    table.write(second_df, 1)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark, shared_folder):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(shared_folder) in path for path in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_batch_is_deleted_on_exit(spark, shared_folder):
    with staged(spark.range(3), spark) as batch_df:
        assert batch_df.count() == 3
    assert list(shared_folder.iterdir()) == []


def test_scratch_tables_are_deleted_on_replace_and_on_exit(spark, shared_folder):
    def count_tables():
        return len(list(shared_folder.rglob("_SUCCESS")))

    spark.range(3).write.parquet(str(shared_folder / "input"))
    input_df = spark.read.parquet(str(shared_folder / "input"))
    with ScratchTables(spark) as scratch:
        first_df = scratch.replace(input_df, input_df)
        second_df = scratch.replace(first_df, first_df.union(first_df))
        assert (count_tables(), second_df.count()) == (2, 6)
    assert (count_tables(), input_df.count()) == (1, 3)


def test_missing_table_or_column_error_includes_source_name(spark, tmp_path):
    with pytest.raises(SourceError, match="payments"):
        read_table(spark, tmp_path, "payments")
    spark.range(1).toDF("order_id").write.parquet(str(tmp_path / "payments.parquet"))
    with pytest.raises(SourceError, match="payments lacks.*payment_type"):
        read_table(spark, tmp_path, "payments")
