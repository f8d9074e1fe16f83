"""Readers and explicit schemas for the input tables.

Schemas are never inferred: codes and times are strings, so that station ``0319`` never becomes ``319``. A data
directory contains one Parquet file or directory, ``<table>.parquet``, per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.sources import files

READINGS_SCHEMA = (
    "reading_id bigint, s_date string, s_time string, station_code string, gate_code string, self_in bigint, "
    "transfer_in bigint, self_out bigint, transfer_out bigint, received_at timestamp_ntz, remark string"
)
READING_FEED_SCHEMA = (
    "message_id bigint, reading_id bigint, received_at timestamp_ntz, payload string"
)
STATIONS_SCHEMA = (
    "station_code string, station_name string, is_open int, line_code string"
)
STATION_MODELS_SCHEMA = (
    "model_path string, model_type string, granule string, station_code string, saved_at timestamp_ntz, "
    "units1 int, units2 int, weights array<float>"
)
FORECAST_RUNS_SCHEMA = (
    "result_id bigint, model_type string, granule string, station_code string, last_bucket string, "
    "forecast_values array<double>, issued_at timestamp_ntz"
)
FORECAST_STORE_SCHEMA = (
    "model_type string, granule string, forecast_id string, station_code string, s_time string, num double, "
    "station_name string"
)
JOB_CALLS_SCHEMA = "call_id bigint, job_name string, args array<string>"

# Maps each declared field of a reading document to its column name and type in the readings table.
DOCUMENT_FIELDS = {
    "sDate": ("s_date", "string"),
    "sTime": ("s_time", "string"),
    "stationCode": ("station_code", "string"),
    "gateCode": ("gate_code", "string"),
    "selfIn": ("self_in", "bigint"),
    "transferIn": ("transfer_in", "bigint"),
    "selfOut": ("self_out", "bigint"),
    "transferOut": ("transfer_out", "bigint"),
}
DOCUMENT_COLUMNS = tuple(column for column, _ in DOCUMENT_FIELDS.values())


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an optional table exists in ``data_dir``."""
    return bool(files.find(spark, data_dir, f"{table}.parquet"))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw passenger counts reported by the gates."""
    return _read(spark, data_dir, "readings", READINGS_SCHEMA)


def read_side_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the side-gate readings, which are excluded from all totals and have no remarks."""
    return _read(spark, data_dir, "side_readings", READINGS_SCHEMA)


def read_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of JSON messages that upsert readings."""
    return _read(spark, data_dir, "reading_feed", READING_FEED_SCHEMA)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stations table, which may contain duplicate station codes."""
    return _read(spark, data_dir, "stations", STATIONS_SCHEMA)


def read_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored models, at most one per model type, granule and station."""
    return _read(spark, data_dir, "station_models", STATION_MODELS_SCHEMA)


def read_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpublished forecasts, each an array of values for the buckets after ``last_bucket``."""
    return _read(spark, data_dir, "forecast_runs", FORECAST_RUNS_SCHEMA)


def read_forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published forecasts, one row per target, station and bucket."""
    return _read(spark, data_dir, "forecast_store", FORECAST_STORE_SCHEMA)


def read_job_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the command-line arguments of scheduled training and forecast jobs."""
    return _read(spark, data_dir, "job_calls", JOB_CALLS_SCHEMA)
