"""Lightweight challenger models to compare with the per-station networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    array_repeat,
    col,
    concat,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    sqrt,
    zeroifnull,
    zip_with,
)

from flowcast.functions import clock
from flowcast.functions.targets import HOURLY_ENTRIES
from flowcast.operators import series
from flowcast.operators.linear import (
    HOURS_PER_DAY,
    fit_ridge_autoregression,
    fit_seasonal_smoothing,
)
from flowcast.operators.totals import target_totals
from flowcast.operators.training import trainable
from flowcast.plans.training.validation import HOLDOUT_START
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.keyed_table import KeyedTable
from flowcast.sources.tables import read_readings

# Number of iteratively reweighted least squares (IRLS) passes used to fit the global model.
_IRLS_ITERATIONS = 3


def _read_hourly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_totals(read_readings(spark, data_dir), HOURLY_ENTRIES)


def smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    hours: int = 3,
    alphas: Sequence[float] = (0.05, 0.2, 0.5),
) -> DataFrame:
    """Forecast hourly entries by seasonal exponential smoothing, with each station's best smoothing factor.

    It needs no training run and no stored model, so it is the baseline that a network must beat to justify its cost.
    """
    return (
        fit_seasonal_smoothing(_read_hourly_entries(spark, data_dir), alphas)
        .filter(col("n_obs") >= series.TAIL_LENGTH)
        .withColumn("step", explode(sequence(lit(1), lit(hours))))
        .withColumn("s_time", clock.add_minutes("last_bucket", col("step") * 60))
        .withColumn("num", col("level") + col("effects")[clock.hour_of_day("s_time")])
        .select(
            "station_code", "step", "s_time", "num", "alpha", sqrt("mse").alias("rmse")
        )
    )


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, penalty: float = 0.001
) -> DataFrame:
    """Forecast the next hour's entries with a linear model per station, fitted on the same windows as its network.

    The fit has a closed-form solution, so it shows how much of a network's accuracy a linear model can achieve.
    """
    fitted = fit_ridge_autoregression(
        trainable(series.collect_series(_read_hourly_entries(spark, data_dir))), penalty
    )
    s_time = clock.add_minutes("last_bucket", 60).alias("s_time")
    return fitted.select(
        "station_code", "n_windows", "coefficients", "mse", s_time, "num"
    )


def global_models_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of global model coefficients, with one model per target shared by all stations."""
    schema = "model_type string, granule string, coefficients array<double>"
    return KeyedTable(
        spark, f"{out_dir}/shared_models", schema, ("model_type", "granule")
    )


def shared_network_forecaster(
    spark: SparkSession,
    data_dir: str,
    held_out_from: str = HOLDOUT_START,
    huber_deviations: float = 2.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a global model on all stations' hours before the holdout, save it, and predict the holdout from that copy.

    Each window is standardised by its own statistics and the station is not a feature, so the model also works for
    stations with no training history. It is a ridge regression with Huber loss: errors beyond ``huber_deviations``
    are penalised linearly instead of quadratically, so that one faulty counter cannot dominate the fit.
    """
    examples = _build_global_examples(
        checkpoint_dataframe(_read_hourly_entries(spark, data_dir))
    )
    is_holdout = col("s_time") >= held_out_from
    store = global_models_table(spark, resolve_output_dir(spark, out_dir))
    coefficients = lit(
        _fit_global_model(examples.filter(~is_holdout), huber_deviations)
    ).cast("array<double>")
    store.upsert(
        spark.range(1).withColumns(
            {**HOURLY_ENTRIES.columns(), "coefficients": coefficients}
        )
    )

    saved_coefficients = (
        store.read().filter(HOURLY_ENTRIES.matches()).select("coefficients").scalar()
    )
    predicted = (
        col("naive") + _predicted_delta(col("coefficients")) * col("window_std")
    ).alias("predicted")
    holdout = examples.filter(is_holdout).withColumn("coefficients", saved_coefficients)
    return holdout.select("station_code", "s_time", "actual", "naive", predicted)


def _build_global_examples(totals: DataFrame) -> DataFrame:
    """Build one example for each total (``actual``) that follows a non-constant window of 30 totals.

    ``features`` holds the standardised window and the one-hot encoded time slot of ``actual``.
    """
    by_time = series.time_ordered_window()
    labelled = totals.withColumns(
        {
            "actual": lead("total").over(by_time),
            "next_time": lead("s_time").over(by_time),
        }
    )
    scaled = series.standardised_window(
        col("window"), 1, col("window_mean"), col("window_std")
    )
    return (
        series.trailing_windows(labelled, series.WINDOW_SIZE)
        .filter(col("actual").isNotNull() & series.has_distinct_values("window"))
        .select(
            "station_code",
            col("next_time").alias("s_time"),
            "actual",
            col("total").alias("naive"),
            "window_std",
            concat(scaled, _one_hot_time_slot("next_time")).alias("features"),
        )
    )


def _one_hot_time_slot(time_column: str) -> Column:
    """One-hot encode a time into 48 slots: 24 weekday hours followed by 24 weekend hours."""
    slot = clock.hour_of_day(time_column) + HOURS_PER_DAY * clock.is_weekend(
        time_column
    ).cast("int")
    return array_insert(
        array_repeat(lit(0.0), 2 * HOURS_PER_DAY - 1), slot + 1, lit(1.0)
    )


def _predicted_delta(coefficients: Column) -> Column:
    terms = zip_with(
        "features", coefficients, lambda feature, weight: feature * zeroifnull(weight)
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _fit_global_model(examples: DataFrame, huber_deviations: float) -> list[float]:
    """Fit coefficients that predict the change from the last total, in units of the window's standard deviation.

    The Huber loss is minimised by IRLS, with one distributed pass per iteration. Returns an empty list if there are
    no examples.
    """
    scaled_delta = (col("actual") - col("naive")) / col("window_std")
    training = examples.select("features", scaled_delta.alias("label")).persist()
    coefficients = []
    try:
        for _ in range(0 if training.isEmpty() else _IRLS_ITERATIONS):
            residual = col("label") - _predicted_delta(
                lit(coefficients).cast("array<double>")
            )
            weight = huber_deviations / greatest(F.abs(residual), lit(huber_deviations))
            weighted = training.select(
                "label",
                weight.alias("weight"),
                array_to_vector("features").alias("features"),
            )
            regression = LinearRegression(
                solver="normal", regParam=0.001, fitIntercept=False, weightCol="weight"
            )
            coefficients = regression.fit(weighted).coefficients.tolist()
        return coefficients
    finally:
        training.unpersist()
