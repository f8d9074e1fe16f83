"""Backtest stored networks on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from flowcast.arguments import DEFAULT_END_DATE, DEFAULT_START_DATE, ForecastArgs
from flowcast.functions import clock, errors
from flowcast.functions.targets import (
    EXITS,
    HOURLY_ENTRIES,
    TEN_MINUTE_ENTRIES,
    Target,
    entry_exit_targets,
)
from flowcast.operators import series
from flowcast.operators.horizon import expand_horizon
from flowcast.operators.inference import with_forecast_values, compute_backtest_errors
from flowcast.operators.models import NETWORK_COLUMNS, is_usable, get_usable_models
from flowcast.operators.readings import since
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import (
    BUCKET_KEYS,
    bucket_totals,
    target_totals,
    totals_by_target,
)
from flowcast.operators.training import score_models, trainable
from flowcast.operators.workload import repartition_by_key
from flowcast.plans.forecasting.job import get_station_tails
from flowcast.sources.current import read_current_models
from flowcast.sources.tables import read_readings, read_stations


def backtest_forecast(
    spark: SparkSession,
    data_dir: str,
    call: ForecastArgs = ForecastArgs(HOURLY_ENTRIES, 12, "20180214"),
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast from a historical end date, and compare each value with the actual total.

    The forecast uses only the data available on that date, so a past day can be examined step by step. Inputs and
    actuals come from a single scan: each station's tail includes the actual totals of the buckets that follow it.
    """
    granule = call.target.granule
    flow = col(call.target.flow)
    readings = read_readings(spark, data_dir).withColumn(
        "seen", col("s_date") <= call.end_date
    )
    last_observed = F.max(when(isnotnull("total"), col("s_time"))).over(
        series.full_series_window()
    )
    horizon_end = clock.add_minutes(
        "last_seen", clock.step_minutes(granule).cast("long") * call.steps
    )
    horizon_actual = when(
        col("s_time").between(col("last_seen"), horizon_end), struct("s_time", "actual")
    )
    totals = (
        repartition_by_key(
            bucket_totals(readings, granule, by=["seen"]), "station_code"
        )
        .groupBy(*BUCKET_KEYS)
        .agg(F.sum(when(col("seen"), flow)).alias("total"), F.sum(flow).alias("actual"))
        .withColumn("last_seen", last_observed)
        .withColumn(
            "ahead", collect_list(horizon_actual).over(series.full_series_window())
        )
        .filter("total IS NOT NULL")
    )
    actuals = map_from_entries(first("ahead")).alias("actuals")
    tails = series.collect_series_tails(
        totals, also=[actuals], feed_latest=call.feed_latest
    )
    forecasts = with_forecast_values(
        tails,
        get_usable_models(read_current_models(spark, data_dir, out_dir), call.target),
        call.steps,
    )
    return (
        expand_horizon(
            join_open_stations(forecasts, read_stations(spark, data_dir)), granule
        )
        .withColumn("actual", try_element_at("actuals", "s_time"))
        .select("station_code", "step", "s_time", "num", "station_name", "actual")
        .withColumn("error", col("num") - col("actual"))
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    target: Target = Target(EXITS, "fifteen"),
    steps: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the forecast from every full hour of history, and measure each station's error per horizon step.

    A single backtest is noisy. Hundreds of origins, at all times of day, give a reliable error estimate.
    """
    totals = target_totals(read_readings(spark, data_dir), target)
    models = get_usable_models(read_current_models(spark, data_dir, out_dir), target)
    histories = series.collect_series(totals, also=[series.bucket_minutes()]).join(
        models, "station_code"
    )
    scored = compute_backtest_errors(
        histories, steps, clock.GRANULE_MINUTES[target.granule], every_minutes=60
    )
    return scored.groupBy("station_code", "step").agg(
        errors.n_scored(), errors.mae(), errors.rmse(), errors.bias()
    )


def stored_model_loss(
    spark: SparkSession,
    data_dir: str,
    granule: str = "sixty",
    out_dir: str | None = None,
) -> DataFrame:
    """Score each stored network on all its station's training windows, alongside a naive last-value baseline.

    A network whose ``last_step_mse`` is not below ``naive_mse`` no longer fits its station and should be retrained.
    """
    keys = ["station_code", "model_type"]
    totals = totals_by_target(
        read_readings(spark, data_dir), entry_exit_targets(granule)
    )
    models = read_current_models(spark, data_dir, out_dir).filter(
        (col("granule") == granule) & is_usable()
    )
    scored = score_models(
        trainable(series.collect_series(totals, keys)).join(
            models.select(*keys, *NETWORK_COLUMNS), keys
        )
    )
    n_windows = series.window_count(col("n_obs")).alias("n_windows")
    return scored.select(*keys, n_windows, "mse", "last_step_mse", "naive_mse")


def forecast_context_variants(
    spark: SparkSession,
    data_dir: str,
    call: ForecastArgs = ForecastArgs(TEN_MINUTE_ENTRIES, 3, DEFAULT_END_DATE),
    start_date: str = DEFAULT_START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each station with all four combinations of input window and scaling, as a sensitivity analysis.

    ``context_kind`` selects the tail's ``oldest`` 30 totals, as the forecast job does, or its ``latest`` 30.
    ``stats_kind`` takes the scaling statistics from the ``tail``, as the job does, or from the training series that
    starts at ``start_date`` (``train``).
    """
    readings = read_readings(spark, data_dir)
    training_stats = series.summarise_series(
        target_totals(since(readings, start_date), call.target)
    )

    def build_stats_struct(
        stats_kind: str, mean_column: str, std_column: str
    ) -> Column:
        fields = {
            "stats_kind": lit(stats_kind),
            "tail_mean": col(mean_column),
            "tail_std": col(std_column),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    scaling_stats = array(
        build_stats_struct("tail", "tail_mean", "tail_std"),
        build_stats_struct("train", "series_mean", "series_std"),
    )
    model_input = series.standardised_window(
        col("recent"), col("skip") + 1, col("tail_mean"), col("tail_std")
    )
    variants = (
        get_station_tails(readings, call)
        .filter(col("status") == series.OK)
        .join(training_stats, "station_code", "left")
        .select(
            "station_code", "last_bucket", "status", "recent", inline(scaling_stats)
        )
        .filter("tail_std > 0")
        .select(
            "*", posexplode(lit(["oldest", "latest"])).alias("skip", "context_kind")
        )
        .withColumn("model_input", model_input)
    )
    models = get_usable_models(
        read_current_models(spark, data_dir, out_dir), call.target
    )
    forecasts = expand_horizon(
        with_forecast_values(variants, models, call.steps), call.target.granule
    )
    return forecasts.select(
        "station_code", "context_kind", "stats_kind", "step", "s_time", "num"
    )
