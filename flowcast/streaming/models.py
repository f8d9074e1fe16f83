"""Online training of per-station models as new readings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions.targets import HOURLY_ENTRIES, Target
from flowcast.operators import series
from flowcast.operators.models import get_usable_models
from flowcast.operators.totals import BUCKET_KEYS, SUMMED_COLUMNS, bucket_totals
from flowcast.operators.training import SINGLE_EPOCH_CONFIG, fit_models, trainable
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.keyed_table import KeyedTable, TargetTable
from flowcast.sources.stores import save_models, seed_model_store, totals_counter_table
from flowcast.sources.tables import read_readings, read_station_models
from flowcast.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch
from flowcast.streaming.replay import get_job_dir, replay

# The learning rate halves after this many updates, then keeps decaying down to this fraction of the base rate.
_SETTLING_UPDATES = 100
_MIN_LEARNING_RATE_FACTOR = 0.1


def training_progress_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of each station's training state for its ``weights_hash``, and the last bucket it has seen."""
    schema = (
        "station_code string, weights_hash bigint, optimiser array<float>, total_updates bigint, first_loss double, "
        "seen_until string"
    )
    return KeyedTable(spark, f"{job_dir}/learning", schema, ("station_code",))


def start_model_updates(
    readings: DataFrame,
    store: TargetTable,
    job_dir: str,
    target: Target = HOURLY_ENTRIES,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally train each usable model for ``target`` in ``store`` on new readings, using the standard config.

    Every reading is added to the totals counter table, however late it is and even if its station has no model yet.
    An update covers 33 consecutive totals and runs whenever one of them is new or has changed, so an on-time bucket
    costs one update and a late one up to 33. Totals are standardised over the station's full series to date. As in
    batch training, the latest total is excluded until another follows it. The learning rate decays with a model's
    update count, since updates at the full rate would only add noise to a converged model.

    Only the stations in a batch are trained and written. If another job replaces a model, the new one resumes from
    the same bucket with a reset optimiser state.
    """
    spark = readings.sparkSession
    totals_table = totals_counter_table(spark, job_dir, target.granule)
    progress_table = training_progress_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        bucket_deltas = totals_table.written_by(
            totals_table.for_batch(label).upsert(
                bucket_totals(batch_df, target.granule)
            )
        )

        def filter_to_batch_stations(df: DataFrame) -> DataFrame:
            return df.join(
                bucket_deltas.select("station_code"), "station_code", "left_semi"
            )

        batch_store = store.for_batch(label)
        progress_df = filter_to_batch_stations(progress_table.for_batch(label).read())
        previous_deltas = filter_to_batch_stations(
            totals_table.for_batch(label).history()
        ).withColumn("changed", lit(False))
        series_df = _with_pending_updates(
            bucket_deltas.withColumn("changed", lit(True)).unionByName(previous_deltas),
            progress_df,
            target,
        )
        weights_match = col("weights_hash") == xxhash64("weights")
        decay_factor = 1 / (1 + zeroifnull("total_updates") / _SETTLING_UPDATES)
        training_df = (
            series_df.join(
                filter_to_batch_stations(
                    get_usable_models(batch_store.read_target(target), target)
                ),
                "station_code",
            )
            .join(progress_df, "station_code", "left")
            .withColumns(
                {
                    name: when(weights_match, col(name))
                    for name in ("optimiser", "total_updates", "first_loss")
                }
            )
            .withColumn(
                "learning_rate",
                SINGLE_EPOCH_CONFIG.learning_rate
                * greatest(decay_factor, lit(_MIN_LEARNING_RATE_FACTOR)),
            )
            .drop("weights_hash")
        )
        fitted_models = checkpoint_dataframe(
            fit_models(training_df, SINGLE_EPOCH_CONFIG, measure_start=True)
        )
        save_models(batch_store, fitted_models.withColumns(target.columns()))
        progress_columns = {
            "weights_hash": xxhash64("weights"),
            "total_updates": zeroifnull("total_updates") + col("updates"),
            "first_loss": coalesce("first_loss", "loss_before"),
            "seen_until": col("last_bucket"),
        }
        progress_table.for_batch(label).upsert(
            fitted_models.withColumns(progress_columns)
        )

    return [
        start_foreach_batch(
            readings.select(*SUMMED_COLUMNS),
            job_dir,
            process_batch,
            [totals_table, progress_table],
            trigger,
        )
    ]


def _with_pending_updates(
    bucket_deltas: DataFrame, progress_df: DataFrame, target: Target
) -> DataFrame:
    """Sum ``bucket_deltas`` into trainable series, keeping those with ``due_updates`` over changed or unseen totals."""
    totals = (
        bucket_deltas.repartition("station_code")
        .groupBy(*BUCKET_KEYS)
        .agg(F.sum(target.flow).alias("total"), bool_or("changed").alias("changed"))
        .join(progress_df.select("station_code", "seen_until"), "station_code", "left")
    )
    needs_training = expr("changed OR seen_until IS NULL OR s_time >= seen_until")
    update_window = series.time_ordered_window().rowsBetween(
        Window.currentRow, series.MIN_UPDATE_LENGTH - 1
    )
    is_pending = bool_or(needs_training).over(update_window) & (
        col("pos") < series.updates_per_epoch(col("n_obs"))
    )
    flagged_df = series.with_position(totals).withColumn(
        "due", when(is_pending, col("pos"))
    )
    series_df = series.collect_series(
        flagged_df, also=[sort_array(collect_list("due")).alias("due_updates")]
    )
    return trainable(series_df).filter(size("due_updates") > 0)


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    target: Target = HOURLY_ENTRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally train a copy of the stored models (hourly entries by default) as readings arrive.

    Return one row per station that has a usable model and readings: the number of totals (``n_obs``) up to
    ``last_bucket``, the number of ``updates`` applied to the saved weights, and the loss before the first update and
    after the latest one. Each loss is measured on the full series available at the time.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    job_dir = get_job_dir(spark, out_dir, f"model_updates_{target.name}")
    store = seed_model_store(read_station_models(spark, data_dir), out_dir)
    start_queries = partial(
        start_model_updates, store=store, job_dir=job_dir, target=target
    )
    replay(
        [read_readings(spark, data_dir).select(*SUMMED_COLUMNS, "received_at")],
        job_dir,
        start_queries,
    )

    series_stats = (
        totals_counter_table(spark, job_dir, target.granule)
        .read()
        .groupBy("station_code")
        .agg(count("*").alias("n_obs"), F.max("s_time").alias("last_bucket"))
    )
    models = (
        store.read_target(target)
        .drop("n_obs")
        .withColumn("weights_hash", xxhash64("weights"))
    )
    return (
        series_stats.join(
            get_usable_models(models, target), "station_code", "left_semi"
        )
        .join(models, "station_code")
        .join(
            training_progress_table(spark, job_dir).read(),
            ["station_code", "weights_hash"],
            "left",
        )
        .withColumns(
            {"updates": zeroifnull("total_updates"), "loss_before": col("first_loss")}
        )
        .select(
            "station_code",
            "n_obs",
            "last_bucket",
            "updates",
            "loss_before",
            "loss_after",
        )
    )
