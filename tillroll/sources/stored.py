"""Versioned Parquet tables with atomic commits.

Each commit is a new folder that becomes visible only once Spark writes its _SUCCESS marker, so
readers never see partial writes and an interrupted writer can be retried. Concurrent writers are
not supported. Completed commits are never deleted here; expiry is left to storage retention.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import attach
from tillroll.operators.sieve import bloom_anti_join
from tillroll.storage.folders import Location, child, entries, exists

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_BATCH = "batch"
_FOLDER_NAME = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES}|{_BATCH})")


@dataclass(frozen=True)
class _Commit:
    number: int
    kind: str
    path: str


class _VersionedTable:
    """Base class for tables stored as numbered commit folders. Only completed commits are read."""

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType | str | None = None,
    ):
        """Initialize the table. `schema` is required only to read it before the first write."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._write_options: Mapping[str, str] = {}
        self._written_schemas: dict[str, StructType] = {}

    def _commit(self, version: int, kind: str) -> _Commit:
        return _Commit(version, kind, child(self._path, f"{version:010d}-{kind}"))

    def _attempts(self) -> list[_Commit]:
        matches = map(_FOLDER_NAME.fullmatch, entries(self._spark, self._path))
        return [self._commit(int(match[1]), match[2]) for match in matches if match]

    def _is_complete(self, commit: _Commit) -> bool:
        return exists(self._spark, child(commit.path, "_SUCCESS"))

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**self._write_options).mode("overwrite").parquet(commit.path)
        self._written_schemas[commit.kind] = rows.schema

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if commits:
            cached_schema = self._written_schemas.get(commits[0].kind)
            return self._spark.read.load(
                [c.path for c in commits], "parquet", cached_schema
            )
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        return self._spark.createDataFrame([], self._schema).limit(0)


class BatchTable(_VersionedTable):
    """An exactly-once streaming sink that writes one folder per micro-batch."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it is already committed."""
        commit = self._commit(batch_id, _BATCH)
        if not self._is_complete(commit):
            self._write(rows, commit)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(
            [commit for commit in self._attempts() if self._is_complete(commit)]
        )

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        latest_commit = next(
            filter(self._is_complete, reversed(self._attempts())), None
        )
        return self._read([latest_commit] if latest_commit else [])


class KeyedTable(_VersionedTable):
    """A merge-on-read table in which an upsert replaces all rows for a key.

    An upsert writes only the changed keys. Reads merge these changes with the latest snapshot,
    and every `MAX_CHANGES` upserts they are compacted into a new snapshot.
    """

    MAX_CHANGES = 16

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        key: str,
        schema: StructType | str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._write_options = write_options or {}

    def _current(self) -> list[_Commit]:
        """Return the latest committed snapshot and the changes committed after it."""
        active_commits = []
        for commit in filter(self._is_complete, reversed(self._attempts())):
            active_commits.insert(0, commit)
            if commit.kind == _SNAPSHOT:
                break
        return active_commits

    def _next(self, kind: str) -> _Commit:
        return self._commit(
            max((c.number for c in self._attempts()), default=0) + 1, kind
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with a new snapshot. `rows` may be derived from the table itself."""
        self._write(rows, self._next(_SNAPSHOT))

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Put the rows in place of those stored under their keys.

        Keys listed in `keys` lose their stored rows even if `rows` has none for them.
        """
        active_commits = self._current()
        if not active_commits:
            self.overwrite(rows)
            return
        changes = rows.withColumn("_removed", F.lit(False))
        if keys is not None:
            tombstones = keys.select(self._key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit = self._next(_CHANGES)
        self._write(changes.withColumn("_commit", F.lit(commit.number)), commit)
        if len(active_commits) >= self.MAX_CHANGES:
            self.overwrite(self.read())

    def read(self) -> DataFrame:
        """Read the current table version. Later commits do not affect the returned DataFrame."""
        active_commits = self._current()
        snapshot = self._read(active_commits[:1])
        if len(active_commits) <= 1:
            return snapshot
        changes = self._read(active_commits[1:])
        upserts = changes.filter("NOT _removed")
        if len(active_commits) > 2:
            latest_commits = changes.groupBy(self._key).agg(
                F.max("_commit").alias("_commit")
            )
            upserts = attach(upserts, latest_commits, [self._key, "_commit"], "semi")
        unchanged = bloom_anti_join(snapshot, changes, self._key)
        return unchanged.unionByName(upserts.drop("_removed", "_commit"))
