"""Atomic writes to plain Parquet directories.

Every write goes to a new subdirectory ``commit=<sequence>-<label>-<nonce>`` and becomes visible only once Spark has
written its ``_SUCCESS`` marker. An interrupted job therefore leaves the previous state readable, and nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flowcast.sources import files


class Commit(NamedTuple):
    """A single write to a table. Commits and their directory names sort oldest first."""

    sequence: int
    label: str
    nonce: str

    @property
    def folder(self) -> str:
        return f"commit={self.sequence:010d}-{self.label}-{self.nonce}"


def list_completed_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the completed commits under ``path``, oldest first."""
    names = (
        marker.split("/")[0].removeprefix("commit=")
        for marker in files.find(spark, path, "commit=*/_SUCCESS")
    )
    return [
        Commit(int(sequence), label, nonce)
        for sequence, label, nonce in (name.split("-") for name in names)
    ]


def get_replaced_commits(spark: SparkSession, path: str, commit: Commit) -> set[str]:
    """Return the commit or partition names passed as ``replaces`` when ``commit`` was written."""
    return set(
        (files.read_text(spark, f"{path}/_replaces/{commit.folder}") or "").splitlines()
    )


def write_commit(
    rows: DataFrame,
    path: str,
    label: str,
    partition_by: Sequence[str] = (),
    sequence: int | None = None,
    replaces: Sequence[str] = (),
) -> Commit:
    """Write ``rows`` under ``path``, by default as its latest commit. ``label`` must not contain a hyphen.

    The ``replaces`` manifest is written first, so it exists by the time the commit becomes visible.
    """
    spark = rows.sparkSession
    if sequence is None:
        sequence = 1 + max(
            (commit.sequence for commit in list_completed_commits(spark, path)),
            default=0,
        )
    commit = Commit(sequence, label, uuid.uuid4().hex[:12])
    if replaces:
        files.write_text(
            spark, f"{path}/_replaces/{commit.folder}", "\n".join(replaces)
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(f"{path}/{commit.folder}")
    return commit


def read_commit_folders(
    spark: SparkSession, path: str, schema: str, subdirs: Sequence[str]
) -> DataFrame:
    """Read the given commit or partition directories under ``path``, including ``commit`` as a column."""
    schema = f"{schema}, commit string"
    if not subdirs:
        fields = StructType.fromDDL(schema)
        return (
            spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
            .filter("false")
        )
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*(f"{path}/{subdir}" for subdir in subdirs))
    )
