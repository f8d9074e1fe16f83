"""Training jobs that validate models on a time-based holdout set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from flowcast.functions import clock, errors
from flowcast.functions.targets import HOURLY_ENTRIES, Target
from flowcast.operators.inference import compute_backtest_errors
from flowcast.operators.models import NETWORK_COLUMNS, is_usable
from flowcast.operators.series import (
    TAIL_LENGTH,
    bucket_minutes,
    collect_series,
    time_ordered_window,
    has_distinct_values,
)
from flowcast.operators.totals import target_totals
from flowcast.operators.training import (
    QUICK_CONFIG,
    TrainingConfig,
    fit_and_predict,
    fit_models,
    fit_with_early_stopping,
)
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.stores import model_store, save_models, seed_model_store
from flowcast.sources.tables import read_readings, read_station_models

# The first bucket of the holdout set.
HOLDOUT_START = "20180215 0000"
MIN_TRAINING_TOTALS = 100


def split_series(readings: DataFrame, target: Target, held_out_from: str) -> DataFrame:
    """Split each series at ``held_out_from`` into ``n_train`` training totals and a holdout set.

    Only series with a sufficiently long, non-constant training set and a non-empty holdout set are returned.
    ``held_out`` lists the holdout buckets with their ``actual`` total and the ``naive`` baseline (the previous total).
    """
    totals = target_totals(readings, target).withColumn(
        "naive", lag("total").over(time_ordered_window())
    )
    is_holdout = col("s_time") >= held_out_from
    example = struct("s_time", col("total").alias("actual"), "naive")
    split_aggs = [
        count_if(~is_holdout).alias("n_train"),
        count_if(is_holdout).alias("n_validation"),
        sort_array(collect_list(when(is_holdout, example))).alias("held_out"),
        sqrt(avg(when(is_holdout, F.pow(col("total") - col("naive"), 2)))).alias(
            "naive_rmse"
        ),
    ]
    return (
        collect_series(totals, also=split_aggs)
        .filter((col("n_train") >= MIN_TRAINING_TOTALS) & (col("n_validation") > 0))
        .filter(has_distinct_values(F.slice("series", 1, col("n_train"))))
        .withColumns(target.columns())
    )


def holdout_station_forecasters(
    spark: SparkSession,
    data_dir: str,
    target: Target = HOURLY_ENTRIES,
    held_out_from: str = HOLDOUT_START,
    recipe: TrainingConfig = QUICK_CONFIG,
) -> DataFrame:
    """Fit each station's model on the training set, and predict every holdout bucket from the preceding 30 totals.

    Training loss is optimistic; these predictions measure out-of-sample performance. A model is only useful if it
    beats the ``naive`` baseline, the previous bucket's total.
    """
    fitted_models = fit_and_predict(
        split_series(read_readings(spark, data_dir), target, held_out_from), recipe
    )
    predictions = fitted_models.select(
        "station_code", inline(arrays_zip("held_out", "predicted"))
    )
    return predictions.select("station_code", "held_out.*", "predicted")


def tune_forecasters(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = (0.002, 0.006, 0.018),
    target: Target = HOURLY_ENTRIES,
    held_out_from: str = HOLDOUT_START,
    recipe: TrainingConfig = QUICK_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search the learning rate per station, and save the model with the lowest validation RMSE and its rate.

    No single rate suits both smooth and noisy series. All candidates share the same initial weights and are returned.
    """
    series = split_series(read_readings(spark, data_dir), target, held_out_from).drop(
        "held_out"
    )
    candidates = series.select(
        "*", posexplode(lit(list(rates))).alias("candidate", "learning_rate")
    )
    fitted_models = fit_and_predict(
        candidates.withColumn("candidate", col("candidate") + 1), recipe
    ).drop("predicted")
    rank = row_number().over(
        Window.partitionBy("station_code").orderBy("validation_rmse", "candidate")
    )
    ranked_models = checkpoint_dataframe(fitted_models.withColumn("chosen", rank == 1))
    save_models(
        model_store(spark, resolve_output_dir(spark, out_dir)),
        ranked_models.filter("chosen"),
    )
    return ranked_models.select(
        "station_code",
        "candidate",
        "learning_rate",
        "n_validation",
        "validation_rmse",
        "naive_rmse",
        "chosen",
    )


def train_until_no_gain(
    spark: SparkSession,
    data_dir: str,
    patience: int = 2,
    target: Target = HOURLY_ENTRIES,
    held_out_from: str = HOLDOUT_START,
    recipe: TrainingConfig = replace(QUICK_CONFIG, epochs=10),
    out_dir: str | None = None,
) -> DataFrame:
    """Train each station's model with early stopping, and save the weights from its best epoch.

    Training stops after ``patience`` consecutive epochs without improvement on the holdout set. A fixed number of
    epochs wastes time on easy series and overfits short ones.
    """
    series = split_series(read_readings(spark, data_dir), target, held_out_from).drop(
        "held_out"
    )
    fitted_models = checkpoint_dataframe(
        fit_with_early_stopping(series, recipe, patience)
    )
    save_models(model_store(spark, resolve_output_dir(spark, out_dir)), fitted_models)
    return fitted_models.select(
        "station_code",
        "n_train",
        "n_validation",
        "epoch_rmse",
        "best_epoch",
        "naive_rmse",
    )


def promote_better_models(
    spark: SparkSession,
    data_dir: str,
    target: Target = HOURLY_ENTRIES,
    held_out_from: str = HOLDOUT_START,
    recipe: TrainingConfig = QUICK_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a challenger model for each station, and promote it only if its holdout RMSE beats the stored model's.

    A station's holdout set starts at ``held_out_from``, or after the stored model's training cutoff if that is later.
    For an imported model, the cutoff is its save time. Both models are backtested on every holdout bucket using the
    forecast job's logic, and ``n_validation`` counts those forecasts. If there are none, the stored model is kept.
    If the station has no usable model, ``stored_rmse`` is null and the challenger is ``promoted`` by default.
    """
    store = seed_model_store(
        read_station_models(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    training_cutoff = coalesce(
        "fitted_until", clock.from_timestamp(col("saved_at"))
    ).alias("seen_until")
    stored_models = (
        store.read_target(target)
        .filter(is_usable())
        .select("station_code", *NETWORK_COLUMNS, training_cutoff)
    )

    is_train = coalesce(col("s_time") <= col("seen_until"), lit(False)) | (
        col("s_time") < held_out_from
    )
    split_aggs = [
        count_if(is_train).alias("n_train"),
        F.max(when(is_train, col("s_time"))).alias("fitted_until"),
        bool_or(isnotnull("seen_until")).alias("opposed"),
        bucket_minutes(),
    ]
    totals = target_totals(read_readings(spark, data_dir), target).join(
        stored_models.drop(*NETWORK_COLUMNS), "station_code", "left"
    )
    series = checkpoint_dataframe(
        collect_series(totals, also=split_aggs)
        .filter(col("n_train") >= MIN_TRAINING_TOTALS)
        .filter(has_distinct_values(F.slice("series", 1, col("n_train"))))
    )
    series_to_train = series.filter("n_train < n_obs OR NOT opposed").drop(
        "minutes", "opposed"
    )
    new_models = checkpoint_dataframe(
        fit_models(series_to_train, recipe).withColumns(target.columns())
    )

    # A rerun reproduces the model it already promoted; the tolerance keeps rounding error from promoting it again.
    is_better = coalesce(col("new_rmse") < col("stored_rmse") * (1 - 1e-9), lit(False))
    stored_metrics, new_metrics = (
        _compute_holdout_errors(series, models, target)
        for models in (stored_models, new_models)
    )
    comparison = checkpoint_dataframe(
        series.join(
            stored_metrics.select("station_code", col("rmse").alias("stored_rmse")),
            "station_code",
            "left",
        )
        .join(new_metrics.withColumnRenamed("rmse", "new_rmse"), "station_code", "left")
        .withColumns(
            {
                "n_validation": zeroifnull("n_scored"),
                "promoted": ~col("opposed") | is_better,
            }
        )
        .select(
            "station_code",
            "fitted_until",
            "n_validation",
            "stored_rmse",
            "new_rmse",
            "promoted",
        )
    )
    save_models(
        store,
        new_models.join(comparison.filter("promoted"), "station_code", "left_semi"),
    )
    return comparison


def _compute_holdout_errors(
    series: DataFrame, models: DataFrame, target: Target
) -> DataFrame:
    """Compute ``rmse`` and ``n_scored`` per station for one-step forecasts of the buckets after the first ``n_train``."""
    lookback_start = col("n_train") - TAIL_LENGTH + 1
    sliced_columns = {
        name: F.slice(name, lookback_start, col("n_obs"))
        for name in ("series", "minutes")
    }
    histories = series.withColumns(sliced_columns).join(
        models.select("station_code", *NETWORK_COLUMNS), "station_code"
    )
    minutes = clock.GRANULE_MINUTES.get(target.granule, 1)
    return (
        compute_backtest_errors(histories, 1, minutes, minutes)
        .groupBy("station_code")
        .agg(errors.n_scored(), errors.rmse())
    )
