"""Resumable training that preserves and skips completed stations after a restart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, xxhash64

from flowcast.arguments import DEFAULT_START_DATE, TrainArgs
from flowcast.functions.targets import EXITS, Target
from flowcast.operators.readings import ExcludedReadingsCounter
from flowcast.operators.training import (
    STANDARD_SMALL_CONFIG,
    TrainingConfig,
    fit_models,
)
from flowcast.plans.training.job import training_series
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.keyed_table import TargetTable
from flowcast.sources.stores import model_store, save_models
from flowcast.sources.tables import read_readings


def _split_into_batches(series: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split stations into up to ``num_batches`` non-empty batches of similar size, and at least two if possible."""
    station_hash = xxhash64("station_code").cast("double")
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    is_assigned = lit(False)
    for upper_bound in sorted(
        set(series.agg(percentile_approx(station_hash, quantiles)).first()[0] or ())
    ):
        yield series.filter(~is_assigned & (station_hash <= upper_bound))
        is_assigned = station_hash <= upper_bound


def get_models_for_run(store: TargetTable, call: TrainArgs, run_name: str) -> DataFrame:
    """Return the models saved so far by the run ``run_name``."""
    return store.read_target(call.target).filter(col("run_name") == run_name)


def train_in_batches(
    readings: DataFrame,
    call: TrainArgs,
    store: TargetTable,
    run_name: str,
    recipe: TrainingConfig,
    waves: int = 8,
    stop_after: int | None = None,
) -> None:
    """Train the stations that have no saved model for ``run_name``, committing in up to ``waves`` batches.

    Each batch is saved atomically, and progress is derived solely from the store. After a crash, or after stopping at
    ``stop_after`` batches to fit a short maintenance window, repeating the call resumes the run. Each model records the
    ``attempt`` that saved it. A new ``run_name`` retrains all stations.
    """
    saved_models = get_models_for_run(store, call, run_name)
    excluded_counter = ExcludedReadingsCounter()
    attempt = (saved_models.agg(F.max("attempt")).first()[0] or 0) + 1
    pending_series = checkpoint_dataframe(
        training_series(readings, call, excluded_counter).join(
            saved_models, "station_code", "left_anti"
        )
    )
    excluded_counter.report()
    run_metadata = {"run_name": lit(run_name), "attempt": lit(attempt)}
    for batch in islice(_split_into_batches(pending_series, waves), stop_after):
        save_models(store, fit_models(batch, recipe).withColumns(run_metadata))


def train_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    call: TrainArgs = TrainArgs(Target(EXITS, "sixty"), DEFAULT_START_DATE),
    recipe: TrainingConfig = STANDARD_SMALL_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Train in two attempts: stop once half of the stations are saved, then resume and train the rest.

    Returns each station's stored model with the attempt that saved it and the number of times it was saved.
    """
    readings = read_readings(spark, data_dir)
    store = model_store(spark, resolve_output_dir(spark, out_dir))
    run_name = f"since {call.start_date}"
    train_in_batches(readings, call, store, run_name, recipe, waves=2, stop_after=1)
    train_in_batches(readings, call, store, run_name, recipe, waves=1)
    matches_run = call.target.matches() & (col("run_name") == run_name)
    save_counts = (
        store.history()
        .filter(matches_run)
        .groupBy("station_code")
        .agg(count("*").cast("int").alias("times_saved"))
    )
    models = get_models_for_run(store, call, run_name).join(save_counts, "station_code")
    return models.select(
        "station_code", "n_obs", "status", "times_saved", "attempt", "loss_after"
    )
