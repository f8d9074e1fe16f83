"""Replay stored tables through a streaming job to backfill its output or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowcast.session import checkpoint_dataframe, resolve_output_dir, writing_unsorted
from flowcast.sources import files
from flowcast.sources.commits import list_completed_commits, write_commit

NUM_REPLAY_BATCHES = 3


class InputChangedError(ValueError):
    """Raised when an input table has changed in a way that an append-only stream cannot process."""


def get_job_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a streaming job's own directory under an output directory that other jobs may share."""
    return f"{resolve_output_dir(spark, out_dir)}/streams/{job_name}"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def _replay_batch_number(table: DataFrame, num_batches: int) -> Column:
    """Return a zero-based batch number that splits ``table`` at approximate quantiles of ``received_at``."""
    if num_batches < 2:
        return lit(0)
    quantiles = percentile_approx(
        "received_at", [index / num_batches for index in range(1, num_batches)], 100
    )
    boundaries = table.agg(quantiles.cast("array<string>")).first()[0] or ()
    return sum(
        (
            (col("received_at") > lit(boundary).cast("timestamp_ntz")).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )


def _list_staged_folders(spark: SparkSession, staging_dir: str) -> list[str]:
    return [
        f"{staging_dir}/{commit.folder}"
        for commit in list_completed_commits(spark, staging_dir)
    ]


def _get_unstaged_rows(table: DataFrame, staging_dir: str, in_order: bool) -> DataFrame:
    """Return the rows appended to ``table`` since it was last staged in ``staging_dir``. Raise on any other change."""
    spark = table.sparkSession
    folders = _list_staged_folders(spark, staging_dir)
    if not folders:
        return table
    staged_df = (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", "true")
        .parquet(*folders)
    )
    if not staged_df.exceptAll(table).isEmpty():
        raise InputChangedError(
            f"rows that were replayed into {staging_dir} have been changed or removed; use a new folder"
        )
    unstaged_df = checkpoint_dataframe(table.exceptAll(staged_df))
    if (
        in_order
        and not unstaged_df.filter(
            col("received_at") <= staged_df.agg(F.max("received_at")).scalar()
        ).isEmpty()
    ):
        raise InputChangedError(
            f"new rows were received before some that were replayed into {staging_dir}; use a new folder"
        )
    return unstaged_df


def require_unchanged(
    table: DataFrame,
    job_dir: str,
    table_name: str,
    copy_fn: Callable[..., tuple | None] | None = None,
) -> None:
    """Raise ``InputChangedError`` if the rows of a static input ``table`` have changed since the first replay.

    A job that starts by copying the table can pass ``copy_fn`` to avoid an extra scan. If no checksum is stored yet, it
    is called with the checksum's aggregates and returns their values over the copied rows, or None if unavailable.
    """
    aggregates = count("*"), F.sum(xxhash64(*table.columns).cast("decimal(38, 0)"))
    spark = table.sparkSession
    path = f"{job_dir}/checksums/{table_name}"
    stored_checksum = files.read_text(spark, path)
    copy_metrics = copy_fn(*aggregates) if copy_fn and stored_checksum is None else None
    checksum = str(copy_metrics or table.agg(*aggregates).first()[:])
    if stored_checksum is None:
        files.write_text(spark, path, checksum)
    elif stored_checksum != checksum:
        raise InputChangedError(
            f"the {table_name} have changed since the replay in {job_dir} began; use a new folder"
        )


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    tables: Sequence[DataFrame],
    job_dir: str,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    num_batches: int = NUM_REPLAY_BATCHES,
    in_order: bool = False,
) -> None:
    """Replay all rows of ``tables``, unchanged, through a job in ``num_batches`` batches ordered by ``received_at``.

    ``start_queries`` takes one stream per table and returns the job's queries, which must stop once they have processed
    all available data. It is called again for each batch, so every batch after the first resumes from a checkpoint.

    Batches are staged in ``job_dir``. A later replay finishes them first, then processes any rows appended to the
    tables. It raises ``InputChangedError`` if staged rows were changed or removed, or if the job requires its rows
    ``in_order`` and the new rows are not later than all staged ones.
    """
    spark = tables[0].sparkSession
    staging_dirs = [f"{job_dir}/inbox_{index}" for index in range(len(tables))]

    def process_staged_batches() -> None:
        folders = [
            folder
            for staging_dir in staging_dirs
            for folder in _list_staged_folders(spark, staging_dir)
        ]
        for batch_number in range(num_batches):
            for folder in folders:
                for pending_partition in files.find(
                    spark, folder, f"delivery={batch_number}"
                ):
                    files.rename(
                        spark,
                        f"{folder}/{pending_partition}",
                        f"{folder}/arrived-{batch_number}",
                    )
            source_paths = (
                f"{staging_dir}/*/arrived-*" for staging_dir in staging_dirs
            )
            streams = (
                read_parquet_stream(spark, path, table.schema)
                for path, table in zip(source_paths, tables)
            )
            await_all_queries(start_queries(*streams))

    is_resuming = all(
        _list_staged_folders(spark, staging_dir) for staging_dir in staging_dirs
    )
    unstaged_dfs = [
        _get_unstaged_rows(table, staging_dir, in_order)
        for table, staging_dir in zip(tables, staging_dirs)
    ]
    if is_resuming:
        process_staged_batches()
        if all(df.isEmpty() for df in unstaged_dfs):
            return
    batch_number_col = _replay_batch_number(unstaged_dfs[0], num_batches)
    with writing_unsorted(spark, num_batches):
        for df, staging_dir in zip(unstaged_dfs, staging_dirs):
            write_commit(
                df.withColumn("delivery", batch_number_col),
                staging_dir,
                "staged",
                ["delivery"],
            )
    process_staged_batches()
