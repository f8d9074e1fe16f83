"""Merge-on-read Parquet tables, where upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, regexp_replace, row_number, substring
from pyspark.sql.types import StructType

from flowcast.functions.targets import Target, target_name
from flowcast.operators.workload import estimate_num_partitions
from flowcast.sources.commits import (
    Commit,
    list_completed_commits,
    read_commit_folders,
    get_replaced_commits,
    write_commit,
)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


def list_superseded_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the commits superseded by the latest snapshot. The table owner may delete them once no job is reading them."""
    commits = list_completed_commits(spark, path)
    snapshot, changes = _get_active_commits(spark, path, commits)
    return [commit for commit in commits if commit not in snapshot + changes]


def _get_active_commits(
    spark: SparkSession, path: str, commits: list[Commit]
) -> tuple[list[Commit], list[Commit]]:
    """Return the latest snapshot, if any, and all change commits it does not replace, regardless of sequence number."""
    snapshot = [commit for commit in commits if commit.label == _SNAPSHOT][-1:]
    superseded = get_replaced_commits(spark, path, *snapshot) if snapshot else ()
    return snapshot, [
        commit
        for commit in commits
        if commit.label != _SNAPSHOT and commit.folder not in superseded
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent change commits.

    Reads anti-join the snapshot with the changed keys, so the snapshot is not shuffled while the changes are small
    enough to broadcast. Jobs may upsert disjoint keys concurrently. Keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    batch_label: str | None = None

    def for_batch(self, label: str) -> KeyedTable:
        """Return a view of the table scoped to one micro-batch, making retries idempotent.

        Reads return the state before the batch, and only the batch's first completed upsert is applied.
        """
        return replace(self, batch_label=label)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(list_completed_commits(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._combined(
            *_get_active_commits(self.spark, self.path, self._commits())
        )

    def written_by(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits, including any that have since been superseded."""
        return self._visible(self._scan(list(commits)))

    def history(self) -> DataFrame:
        """Read all row versions from the latest snapshot onwards."""
        snapshot, changes = _get_active_commits(self.spark, self.path, self._commits())
        return self.written_by(*snapshot, *changes)

    def start_from(self, df: DataFrame) -> None:
        """Initialise the table with ``df``. Does nothing if the table already exists."""
        if not self.exists():
            self._write(df, _SNAPSHOT, sequence=0)

    def start_over(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        self._write(df, _SNAPSHOT, folds=[commit.folder for commit in self._commits()])

    def upsert(self, df: DataFrame) -> Commit:
        """Upsert ``df``, which must have one row per key. A row with ``deleted`` set to true is a tombstone for its key."""
        for commit in list_completed_commits(self.spark, self.path):
            if commit.label == self.batch_label:
                return commit
        return self._write(df, self.batch_label or _CHANGES)

    def compact(self, min_changes: int = 1) -> None:
        """Compact the change commits into a new snapshot if there are at least ``min_changes`` of them.

        The snapshot records which commits it replaces, so a concurrent upsert is not lost.
        """
        commits = self._commits()
        snapshot, changes = _get_active_commits(self.spark, self.path, commits)
        if len(changes) >= min_changes:
            self._write(
                self._combined(snapshot, changes),
                _SNAPSHOT,
                commits[-1].sequence + 1,
                [c.folder for c in commits],
            )

    def _commits(self) -> list[Commit]:
        return list(
            takewhile(
                lambda c: c.label != self.batch_label,
                list_completed_commits(self.spark, self.path),
            )
        )

    def _combined(self, snapshot: list[Commit], changes: list[Commit]) -> DataFrame:
        if not changes:
            return self.written_by(*snapshot)
        changes_df = self._scan(changes)
        df = self._newest(changes_df) if len(changes) > 1 else changes_df
        if snapshot:
            df = df.unionByName(
                self._scan(snapshot).join(
                    changes_df.select(*self.keys), list(self.keys), "left_anti"
                )
            )
        return self._visible(df)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return read_commit_folders(
            self.spark,
            self.path,
            f"{self.schema}, deleted boolean",
            [c.folder for c in commits],
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return versions.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT deleted").select(*StructType.fromDDL(self.schema).names)

    def _write(
        self,
        df: DataFrame,
        label: str,
        sequence: int | None = None,
        folds: Sequence[str] = (),
    ) -> Commit:
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        schema = StructType.fromDDL(f"{self.schema}, deleted boolean")
        return write_commit(
            df.select(*schema.names).to(schema),
            self.path,
            label,
            self.partition_by,
            sequence,
            folds,
        )


class TargetTable(KeyedTable):
    """A keyed table with ``model_type`` and ``granule`` columns, partitioned by ``target``."""

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]
    ) -> TargetTable:
        """Return the table at ``path``. Omit ``target`` from ``schema`` and ``keys``; it is added automatically."""
        return cls(
            spark,
            path,
            f"{schema}, target string",
            ("target", *keys),
            partition_by=("target",),
        )

    def read_target(self, target: Target) -> DataFrame:
        """Read the current rows of one target, scanning only its partitions."""
        return self.read().filter(
            (col("target") == self._folder_name(lit(target.name))) & target.matches()
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        sequence: int | None = None,
        folds: Sequence[str] = (),
    ) -> Commit:
        return super()._write(
            df.withColumn("target", self._folder_name(target_name())),
            label,
            sequence,
            folds,
        )

    @staticmethod
    def _folder_name(name: Column) -> Column:
        """Sanitise a partition value for any file system. If two targets collide, their rows still have distinct keys."""
        return regexp_replace(substring(name, 1, 100), r"\W", "_")


class CounterTable(KeyedTable):
    """A single-writer table of counters, where ``upsert`` increments a key's values instead of replacing them.

    Increments never read existing data, so their cost is independent of history length and of how late rows arrive;
    deltas are summed on read or compaction. The last column is the row's source record count, and keys for which it
    sums to 0 are dropped.
    """

    def _combined(self, snapshot: list[Commit], changes: list[Commit]) -> DataFrame:
        deltas_df = self.written_by(*snapshot, *changes)
        counter_columns = [name for name in deltas_df.columns if name not in self.keys]
        # A commit has one row per key, so map-side aggregation would fill memory while barely reducing the shuffle.
        repartitioned_df = deltas_df.repartition(
            estimate_num_partitions(self._scan(snapshot + changes)), *self.keys
        )
        totals_df = repartitioned_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )
        return totals_df.filter(col(counter_columns[-1]) != 0)
