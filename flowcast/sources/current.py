"""Resolve job inputs from the tables in a data directory and the output of earlier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowcast.sources import tables
from flowcast.sources.stores import MODEL_KEYS, day_archive, model_store, readings_table

RAW, ARCHIVE, MERGED = READING_SOURCES = ("raw", "archive", "merged")


def read_current_models(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the model for each model type, granule and station from ``out_dir``, falling back to ``station_models``."""
    if not out_dir or not model_store(spark, out_dir).exists():
        return tables.read_station_models(spark, data_dir)
    saved_models = (
        model_store(spark, out_dir)
        .read()
        .select(*StructType.fromDDL(tables.STATION_MODELS_SCHEMA).names)
    )
    if not tables.has_table(spark, data_dir, "station_models"):
        return saved_models
    fallback_models = tables.read_station_models(spark, data_dir).join(
        saved_models.select(*MODEL_KEYS), list(MODEL_KEYS), "left_anti"
    )
    return saved_models.unionByName(fallback_models)


def read_current_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str = RAW
) -> DataFrame:
    """Read the ``raw`` readings from ``data_dir``, or the ``archive`` or ``merged`` readings from ``out_dir``."""
    if source == RAW:
        return tables.read_readings(spark, data_dir)
    if source not in READING_SOURCES:
        raise ValueError(f"readings come from one of {READING_SOURCES}, not {source!r}")
    store = out_dir and {ARCHIVE: day_archive, MERGED: readings_table}[source](
        spark, out_dir
    )
    if not store or not store.exists():
        raise FileNotFoundError(
            f"no ingestion job has left {source} readings in {out_dir}"
        )
    return store.read().drop("message_id")
