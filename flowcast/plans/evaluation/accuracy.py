"""Score past forecasts against actual totals. A bucket without readings is treated as missing, never as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lag,
    least,
    struct,
    when,
)

from flowcast.functions import clock, errors, numeric
from flowcast.functions.targets import (
    HOURLY_ENTRIES,
    STANDARD_TARGETS,
    Target,
    is_standard_target,
)
from flowcast.operators.horizon import explode_finite_steps
from flowcast.operators.quantiles import exact_median
from flowcast.operators.totals import BUCKET_KEYS, target_totals, with_actuals
from flowcast.session import checkpoint_dataframe
from flowcast.sources.stores import MODEL_KEYS
from flowcast.sources.tables import (
    read_forecast_runs,
    read_forecast_store,
    read_readings,
)

_MINUTES_PER_WEEK = 7 * clock.MINUTES_PER_DAY


def _with_errors(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``actual`` and ``error`` to forecasts of the eight standard targets; null where a row cannot be scored."""
    joined = with_actuals(
        forecasts.filter(is_standard_target()), readings, STANDARD_TARGETS
    )
    scored = joined.withColumn(
        "actual", when(numeric.is_finite(col("num")), col("actual"))
    )
    return scored.withColumn("error", col("num") - col("actual"))


def accuracy_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the published forecasts, per target and station.

    They show which models need attention. ``wape`` is relative to station volume, so it is comparable across stations.
    """
    scored = _with_errors(
        read_forecast_store(spark, data_dir), read_readings(spark, data_dir)
    )
    return scored.groupBy(*MODEL_KEYS).agg(
        count("*").alias("n_forecasts"),
        errors.n_scored(),
        errors.mae(),
        errors.rmse(),
        errors.bias(),
        errors.wape(),
    )


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for past runs, per target and horizon step across all stations.

    They show how far ahead forecasts are worth publishing. The median is also reported because one faulty counter
    can dominate the mean.
    """
    horizon_keys = ["model_type", "granule", "step"]
    scored = checkpoint_dataframe(
        _with_errors(
            explode_finite_steps(read_forecast_runs(spark, data_dir)),
            read_readings(spark, data_dir),
        )
        .filter("actual IS NOT NULL")
        .select(*horizon_keys, "station_code", "actual", F.abs("error").alias("error"))
    )
    summary = scored.groupBy(horizon_keys).agg(
        errors.n_scored(),
        count_distinct("station_code").alias("n_stations"),
        errors.mae(),
        errors.wape(),
    )
    medians = exact_median(scored, horizon_keys, "error", "median_abs_error")
    return summary.join(medians, horizon_keys).select(
        *horizon_keys, "n_scored", "n_stations", "mae", "median_abs_error", "wape"
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later runs revise a bucket's forecast, and whether the revisions reduce its error.

    Compares the first run with the last (published) run, per target and station, over the buckets that have an actual
    total and were forecast more than once.
    """
    version = struct("issued_at", "result_id", "num")
    revised = (
        explode_finite_steps(read_forecast_runs(spark, data_dir))
        .groupBy(*MODEL_KEYS, "s_time")
        .agg(
            F.min(version)["num"].alias("first"),
            F.max(version)["num"].alias("last"),
            count("*").alias("runs"),
        )
        .filter("runs > 1")
    )
    column_pairs = {
        "mean_revision": ("last", "first"),
        "first_mae": ("first", "actual"),
        "last_mae": ("last", "actual"),
    }
    mean_abs_diffs = (
        avg(F.abs(col(left) - col(right))).alias(name)
        for name, (left, right) in column_pairs.items()
    )
    scored = with_actuals(
        revised, read_readings(spark, data_dir), STANDARD_TARGETS
    ).filter("actual IS NOT NULL")
    return scored.groupBy(*MODEL_KEYS).agg(
        count("*").alias("n_revised"), *mean_abs_diffs
    )


def skill_against_baselines(
    spark: SparkSession, data_dir: str, target: Target = HOURLY_ENTRIES
) -> DataFrame:
    """Compare each station's published forecasts with the naive (last value) and weekly seasonal naive baselines.

    ``skill`` is the model's relative MAE reduction over the better baseline; below 0 the model is worse.
    """
    by_time = Window.partitionBy("station_code").orderBy("minute")
    week_before = by_time.rangeBetween(-_MINUTES_PER_WEEK, -_MINUTES_PER_WEEK)
    history = (
        target_totals(read_readings(spark, data_dir), target)
        .withColumn("minute", clock.to_epoch_minutes("s_time"))
        .withColumns(
            {
                "last_value": lag("total").over(by_time),
                "last_week": F.max("total").over(week_before),
            }
        )
        .filter("last_week IS NOT NULL")
    )
    forecasts = read_forecast_store(spark, data_dir).filter(
        target.matches() & numeric.is_finite(col("num"))
    )
    prediction_columns = {
        "model_mae": "num",
        "last_value_mae": "last_value",
        "last_week_mae": "last_week",
    }
    maes = (
        avg(F.abs(col(column) - col("total"))).alias(name)
        for name, column in prediction_columns.items()
    )
    return (
        forecasts.join(history, list(BUCKET_KEYS))
        .groupBy("station_code")
        .agg(count("*").alias("n_scored"), *maes)
        .withColumn(
            "skill",
            1
            - numeric.safe_ratio(
                col("model_mae"), least("last_value_mae", "last_week_mae")
            ),
        )
    )
