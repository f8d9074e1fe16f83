"""Incremental maintenance of an existing model store without a full retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when, zeroifnull

from flowcast.arguments import DEFAULT_START_DATE, TrainArgs
from flowcast.functions import numeric
from flowcast.functions.targets import HOURLY_ENTRIES
from flowcast.operators.changes import KEPT, with_outcome
from flowcast.operators.models import is_usable, get_usable_models
from flowcast.operators.training import (
    SINGLE_EPOCH_CONFIG,
    STANDARD_SMALL_CONFIG,
    TrainingConfig,
    fit_models,
    trainable,
)
from flowcast.plans.training.job import training_series
from flowcast.session import resolve_output_dir
from flowcast.sources.stores import MODEL_KEYS, save_models, seed_model_store
from flowcast.sources.tables import read_readings, read_station_models

RECENT_HOURLY_ENTRIES = TrainArgs(HOURLY_ENTRIES, DEFAULT_START_DATE)


def retrain_stale_models(
    spark: SparkSession,
    data_dir: str,
    call: TrainArgs = RECENT_HOURLY_ENTRIES,
    stale_before: str = "2018-02-12 00:00:00",
    recipe: TrainingConfig = STANDARD_SMALL_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Retrain only the stations whose model is missing, unusable or was saved before ``stale_before``.

    Returns the full updated store, with each model marked ``added``, ``replaced`` or ``kept``. ``kept_weight_sum`` is
    a checksum for verifying that the kept models are unchanged.
    """
    store = seed_model_store(
        read_station_models(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    previous_models = store.read()
    is_recent = col("saved_at") >= lit(stale_before).cast("timestamp_ntz")
    fresh_models = get_usable_models(
        store.read_target(call.target).filter(is_recent), call.target
    )
    series_to_train = training_series(read_readings(spark, data_dir), call).join(
        fresh_models, "station_code", "left_anti"
    )
    saved_models = save_models(store, fit_models(series_to_train, recipe))

    finite_weights = F.filter(col("weights").cast("array<double>"), numeric.is_finite)
    checksum = zeroifnull(
        aggregate(finite_weights, lit(0.0), lambda acc, weight: acc + F.abs(weight))
    )
    is_kept = col("outcome") == KEPT
    return with_outcome(
        store.read(), previous_models, saved_models, MODEL_KEYS, "added", "replaced"
    ).select(
        *MODEL_KEYS,
        "outcome",
        when(~is_kept, col("n_obs")).alias("n_obs"),
        is_usable().alias("usable"),
        when(is_kept, checksum).alias("kept_weight_sum"),
    )


def continue_stored_models(
    spark: SparkSession,
    data_dir: str,
    call: TrainArgs = RECENT_HOURLY_ENTRIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fine-tune each usable stored model for one epoch on recent readings, and return its loss before and after.

    A warm start costs a tenth of training from scratch and preserves what the model learned. Other models are unchanged.
    """
    store = seed_model_store(
        read_station_models(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    series = trainable(training_series(read_readings(spark, data_dir), call))
    series_with_models = series.join(
        get_usable_models(store.read_target(call.target), call.target), "station_code"
    )
    saved_models = save_models(
        store, fit_models(series_with_models, SINGLE_EPOCH_CONFIG, measure_start=True)
    )
    return saved_models.select(
        "station_code", "n_obs", "updates", "loss_before", "loss_after"
    )
