"""Intermediate tables written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import fallback_conf, is_local
from tillroll.storage.folders import Location, TemporaryFolder, child, folder_until_exit

# Write options for large tables: IDs and text are about a third smaller than with the default codec.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_get_session_folder = cache(folder_until_exit)
_creation_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a local session may leave that setting out; it then uses the machine's temporary folder.
    """
    with _creation_lock:
        return child(
            _get_session_folder(spark, _get_scratch_root(spark)), uuid.uuid4().hex
        )


def resolve_output_folder(spark: SparkSession, chosen: Location | None) -> Location:
    """Return `chosen`, or a new scratch path if it is None."""
    return new_scratch_path(spark) if chosen is None else chosen


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted on application exit.

    This truncates lineage like a checkpoint, but later reads benefit from column pruning and Spark
    plans joins using the table's actual size. Use it for tables that a returned DataFrame still
    depends on; use `ScratchTables` for all others.
    """
    return _through(
        new_scratch_path(df.sparkSession), df, df.sparkSession, write_options or {}
    )


class ScratchTables:
    """Context manager for materialized tables that are deleted on exit or when released."""

    def __init__(
        self, spark: SparkSession, write_options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._write_options = write_options or {}
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> ScratchTables:
        self._root = TemporaryFolder(self._spark, _get_scratch_root(self._spark))
        return self

    def __exit__(self, *exc_info) -> None:
        self._root.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame and read it back in this context's Spark session."""
        folder = TemporaryFolder(self._spark, self._root.path)
        stored_df = _through(
            child(folder.path, "rows"), df, self._spark, self._write_options
        )
        self._tables.append((stored_df, folder))
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. Other DataFrames are ignored."""
        for stored_df, folder in self._tables:
            if any(stored_df is table for table in tables):
                folder.remove()

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Materialize `new_df`, which may depend on `old_df`, then release `old_df`."""
        stored_df = self.store(new_df)
        self.release(old_df)
        return stored_df


@contextmanager
def staged(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Stage a micro-batch as a scratch table in the main session for the duration of the block.

    Stateful streams run without adaptive query execution, so their joins would not handle key skew.
    """
    with ScratchTables(spark) as scratch:
        yield scratch.store(batch)


def _through(
    path: str, df: DataFrame, reader: SparkSession, options: Mapping[str, str]
) -> DataFrame:
    with fallback_conf(reader, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return reader.read.schema(df.schema).parquet(path)
