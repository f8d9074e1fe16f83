"""Archive of readings partitioned by service day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowcast.session import writing_unsorted
from flowcast.sources import files, tables
from flowcast.sources.commits import (
    list_completed_commits,
    read_commit_folders,
    get_replaced_commits,
    write_commit,
)

# Day partitions that one task can write concurrently. A task receives several only if they are small.
_OPEN_DAYS = 8


@dataclass(frozen=True)
class DayPartitionedArchive:
    """An archive with one partition per service day, enabling partition pruning on ``s_date``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the archive has a completed commit."""
        return bool(list_completed_commits(self.spark, self.path))

    def write_days(self, readings: DataFrame, days: Sequence[str] = ()) -> None:
        """Atomically overwrite the partitions present in ``readings`` or listed in ``days``. Others are unchanged."""
        # Rebalancing coalesces a small day partition into one file and splits a large one across many tasks.
        rebalanced_df = readings.hint("rebalance", "s_date")
        replaced_partitions = [f"s_date={day}" for day in days]
        with writing_unsorted(self.spark, _OPEN_DAYS):
            write_commit(
                rebalanced_df,
                self.path,
                "days",
                partition_by=["s_date"],
                replaces=replaced_partitions,
            )

    def read(self) -> DataFrame:
        """Read the latest committed version of every day partition."""
        commits = list_completed_commits(self.spark, self.path)
        partitions_by_commit = {}
        for partition_dir in files.find(self.spark, self.path, "commit=*/s_date=*"):
            commit, partition = partition_dir.split("/")
            partitions_by_commit.setdefault(commit, []).append(partition)
        latest_paths = {}
        for commit in commits:
            latest_paths |= dict.fromkeys(
                get_replaced_commits(self.spark, self.path, commit)
            )
            latest_paths |= {
                partition: f"{commit.folder}/{partition}"
                for partition in partitions_by_commit.get(commit.folder, ())
            }
        df = read_commit_folders(
            self.spark,
            self.path,
            tables.READINGS_SCHEMA,
            list(filter(None, latest_paths.values())),
        )
        return df.select(*StructType.fromDDL(tables.READINGS_SCHEMA).names)
