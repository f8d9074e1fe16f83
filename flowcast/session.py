"""Spark session setup and shared storage for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SETTINGS = {
    # Some streams checkpoint in every micro-batch, so have Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("flowcast").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write up to ``folders`` output partitions concurrently, avoiding a sort."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(conf_key, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="flowcast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a new unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark).rstrip('/')}/flowcast-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that later steps can reuse it even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to this application's scratch space in the shared directory, and read it back.

    Unlike a checkpoint, the result has size statistics. Spark therefore plans a broadcast join while it is below
    ``spark.sql.autoBroadcastJoinThreshold``, and a shuffle join otherwise.
    """
    spark = df.sparkSession
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/scratch-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialise_compacted(df: DataFrame, rows_per_file: int = 250_000) -> DataFrame:
    """Like ``materialise``, but coalesce first so that a small result is not written as thousands of tiny files."""
    df.persist()
    try:
        return materialise(df.coalesce(1 + df.count() // rows_per_file))
    finally:
        df.unpersist()
