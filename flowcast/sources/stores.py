"""Tables that jobs maintain in their output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, localtimestamp
from pyspark.sql.types import StructType

from flowcast.functions.clock import GRANULE_MINUTES
from flowcast.sources import files, tables
from flowcast.sources.archive import DayPartitionedArchive
from flowcast.sources.keyed_table import (
    KeyedTable,
    CounterTable,
    TargetTable,
    list_superseded_commits,
)

MODEL_KEYS = ("model_type", "granule", "station_code")
FORECAST_KEYS = ("model_type", "granule", "forecast_id")

_TOTALS_SCHEMA = "station_code string, s_time string, in_num bigint, out_num bigint, n_readings bigint"
_MESSAGES_SCHEMA = (
    "message_id bigint, reading_id bigint, received_at timestamp_ntz, "
    + ", ".join(
        f"{name} {data_type}" for name, data_type in tables.DOCUMENT_FIELDS.values()
    )
)
# Training metadata, all null for imported models. fitted_until is the last bucket that influenced the model.
_TRAINING_METADATA_SCHEMA = (
    "n_obs bigint, train_mean double, train_std double, status string, updates bigint, learning_rate double, "
    "loss_before double, loss_after double, zero_loss double, run_name string, attempt int, undone_epochs int, "
    "fitted_until string"
)


def model_store(spark: SparkSession, out_dir: str) -> TargetTable:
    """Return the model store, keyed by model type, granule and station."""
    return TargetTable.at(
        spark,
        f"{out_dir}/models",
        f"{tables.STATION_MODELS_SCHEMA}, {_TRAINING_METADATA_SCHEMA}",
        MODEL_KEYS,
    )


def seed_model_store(models: DataFrame, out_dir: str) -> TargetTable:
    """Insert any ``models`` whose keys are missing from the model store in ``out_dir``, and return the store."""
    store = model_store(models.sparkSession, out_dir)
    models = with_training_metadata(models)
    if not store.exists():
        store.start_from(models)
    elif not (
        missing_models := models.join(store.read(), list(MODEL_KEYS), "left_anti")
    ).isEmpty():
        store.upsert(missing_models)
    return store


def with_training_metadata(models: DataFrame) -> DataFrame:
    """Add any missing training metadata columns to ``models`` as nulls."""
    missing_fields = (
        field
        for field in StructType.fromDDL(_TRAINING_METADATA_SCHEMA)
        if field.name not in models.columns
    )
    return models.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def save_models(store: TargetTable, models: DataFrame) -> DataFrame:
    """Upsert newly fitted ``models`` and return the written rows. Other models are unchanged."""
    metadata_columns = {
        "model_path": concat_ws("/", lit("models"), *MODEL_KEYS),
        "saved_at": localtimestamp(),
    }
    if "fitted_until" not in models.columns:
        metadata_columns["fitted_until"] = col("last_bucket")
    return store.written_by(
        store.upsert(with_training_metadata(models.withColumns(metadata_columns)))
    )


def forecast_targets(spark: SparkSession, out_dir: str) -> TargetTable:
    """Return the table of published forecasts, keyed by ``forecast_id`` within each target."""
    return TargetTable.at(
        spark, f"{out_dir}/forecasts", tables.FORECAST_STORE_SCHEMA, FORECAST_KEYS
    )


def publish(store: TargetTable, forecasts: DataFrame) -> DataFrame:
    """Upsert ``forecasts`` for all targets in one atomic commit, and return the written rows."""
    return store.written_by(store.upsert(forecasts))


def message_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of valid messages, parsed into typed columns."""
    return KeyedTable(spark, f"{out_dir}/messages", _MESSAGES_SCHEMA, ("message_id",))


def feed_versions_table(spark: SparkSession, out_dir: str, sink: str) -> KeyedTable:
    """Return the table of each reading's latest valid message applied to ``sink`` (``totals`` or ``archive``) by any run."""
    return KeyedTable(
        spark, f"{out_dir}/fed_to_{sink}", _MESSAGES_SCHEMA, ("reading_id",)
    )


def day_archive(spark: SparkSession, out_dir: str) -> DayPartitionedArchive:
    """Return the archive of valid readings, partitioned by service day."""
    return DayPartitionedArchive(spark, f"{out_dir}/archive")


def repaired_series(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of ``observed`` and ``repaired`` hourly totals, with the repair ``outcome``."""
    schema = "station_code string, model_type string, s_time string, observed bigint, repaired double, outcome string"
    return KeyedTable(
        spark,
        f"{out_dir}/repaired_series",
        schema,
        ("station_code", "model_type", "s_time"),
    )


def readings_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of readings merged with the feed. ``message_id`` identifies the source message, if any."""
    return KeyedTable(
        spark,
        f"{out_dir}/readings",
        f"{tables.READINGS_SCHEMA}, message_id bigint",
        ("reading_id",),
    )


def totals_table(spark: SparkSession, out_dir: str, granule: str) -> KeyedTable:
    """Return the table of entry, exit and reading counts per station and bucket."""
    return KeyedTable(
        spark, f"{out_dir}/totals_{granule}", _TOTALS_SCHEMA, ("station_code", "s_time")
    )


def totals_counter_table(
    spark: SparkSession, out_dir: str, granule: str
) -> CounterTable:
    """Return the counter equivalent of ``totals_table``, for streams that only produce per-batch deltas."""
    return CounterTable(
        spark, f"{out_dir}/tally_{granule}", _TOTALS_SCHEMA, ("station_code", "s_time")
    )


def reading_quarantine(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for rejected readings, with all original columns and the ``reason``."""
    return KeyedTable(
        spark,
        f"{out_dir}/quarantine/readings",
        f"{tables.READINGS_SCHEMA}, reason string",
        ("reading_id",),
    )


def message_quarantine(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for invalid feed messages, with their raw payload and ``verdict``."""
    schema = f"{tables.READING_FEED_SCHEMA}, verdict string"
    return KeyedTable(spark, f"{out_dir}/quarantine/messages", schema, ("message_id",))


def model_quarantine(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the quarantine table for unusable models, with their ``verdict``."""
    schema = f"{tables.STATION_MODELS_SCHEMA}, verdict string"
    return KeyedTable(spark, f"{out_dir}/quarantine/models", schema, ("model_path",))


def compact_all(spark: SparkSession, out_dir: str) -> None:
    """Compact the tables in ``out_dir`` that batch jobs write. Streaming jobs compact their own while running."""
    result_factories = (
        model_store,
        forecast_targets,
        message_table,
        readings_table,
        repaired_series,
    )
    quarantine_factories = (reading_quarantine, message_quarantine, model_quarantine)
    for table_factory in (*result_factories, *quarantine_factories):
        table_factory(spark, out_dir).compact()
    for sink in ("totals", "archive"):
        feed_versions_table(spark, out_dir, sink).compact()
    for granule in GRANULE_MINUTES:
        totals_table(spark, out_dir, granule).compact()


def list_superseded_folders(spark: SparkSession, out_dir: str) -> list[str]:
    """List the commit directories superseded by compaction, across all tables in ``out_dir``."""
    table_patterns = ("*", "quarantine/*", "streams/*/*", "streams/*/quarantine/*")
    paths = (
        f"{out_dir}/{name}"
        for pattern in table_patterns
        for name in files.find(spark, out_dir, pattern)
    )
    return [
        f"{path}/{commit.folder}"
        for path in paths
        for commit in list_superseded_commits(spark, path)
    ]
