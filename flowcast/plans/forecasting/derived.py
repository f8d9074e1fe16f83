"""Operational outputs derived from forecasts: prediction intervals, reconciled granules, line totals and alerts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    size,
    when,
    zeroifnull,
)

from flowcast.functions import clock, numeric
from flowcast.functions.targets import STANDARD_TARGETS, TEN_MINUTE_ENTRIES, Target
from flowcast.operators.horizon import explode_finite_steps, filter_valid_runs
from flowcast.operators.lookup import look_up
from flowcast.operators.quantiles import exact_quantiles
from flowcast.operators.readings import until
from flowcast.operators.series import SERIES_KEYS, TAIL_LENGTH
from flowcast.operators.stations import join_open_stations, get_open_stations
from flowcast.operators.totals import BUCKET_KEYS, totals_by_target, with_actuals
from flowcast.session import checkpoint_dataframe
from flowcast.sources.stores import FORECAST_KEYS
from flowcast.sources.tables import (
    read_forecast_runs,
    read_forecast_store,
    read_readings,
    read_stations,
)

MIN_RESIDUALS = 10


def _read_finite_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_forecast_store(spark, data_dir)
        .filter(numeric.is_finite(col("num")))
        .drop("station_name")
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    coverage: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Compute prediction intervals for each station's latest run from its earlier runs' residuals at the same step.

    ``coverage`` is the interval's nominal coverage. The bounds are null when there are fewer than ten residuals.
    """
    runs = filter_valid_runs(
        read_forecast_runs(spark, data_dir).filter(
            target.matches() & (size("forecast_values") > 0)
        )
    )
    recency_rank = row_number().over(
        Window.partitionBy("station_code").orderBy(desc("issued_at"), desc("result_id"))
    )
    latest_runs = runs.withColumn("age", recency_rank).filter("age = 1")
    past_forecasts = explode_finite_steps(
        runs.join(latest_runs.select("result_id"), "result_id", "left_anti")
    )
    residuals = checkpoint_dataframe(
        with_actuals(past_forecasts, read_readings(spark, data_dir), [target])
        .filter("actual IS NOT NULL")
        .select("station_code", "step", (col("actual") - col("num")).alias("residual"))
    )
    quantile_levels = {"band_low": (1 - coverage) / 2, "band_high": (1 + coverage) / 2}
    residual_quantiles = exact_quantiles(
        residuals, ["station_code", "step"], "residual", quantile_levels
    )
    bounds = (
        when(col("n") >= MIN_RESIDUALS, col("num") + col(name)).alias(name)
        for name in quantile_levels
    )
    forecasts = explode_finite_steps(latest_runs).join(
        residual_quantiles, ["station_code", "step"], "left"
    )
    return forecasts.select(
        "station_code",
        "step",
        "s_time",
        "num",
        zeroifnull("n").alias("n_residuals"),
        *bounds,
    )


def reconcile_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust sub-hourly forecasts by equal amounts so that they sum to the station's hourly forecast.

    Only hours with exactly one hourly forecast and a complete set at the finer granule are adjusted.
    """
    hour_keys = ["model_type", "station_code", "hour"]
    forecasts = (
        _read_finite_forecasts(spark, data_dir)
        .filter(clock.is_bucketed(col("granule")) & clock.is_valid_time(col("s_time")))
        .withColumn("hour", clock.floor_time("s_time", 60))
    )
    is_hourly = col("granule") == "sixty"
    complete_hours = (
        forecasts.groupBy(*hour_keys, "granule")
        .agg(count("*").alias("parts"), F.sum("num").alias("fine_sum"))
        .filter(col("parts") * clock.step_minutes(col("granule")) == 60)
        .withColumn(
            "hour_num",
            F.max(when(is_hourly, col("fine_sum"))).over(Window.partitionBy(hour_keys)),
        )
        .filter(~is_hourly & col("hour_num").isNotNull())
    )
    reconciled = col("num") + (col("hour_num") - col("fine_sum")) / col("parts")
    return look_up(forecasts, complete_hours, [*hour_keys, "granule"]).select(
        *FORECAST_KEYS,
        *BUCKET_KEYS,
        "num",
        "hour_num",
        "fine_sum",
        reconciled.alias("reconciled"),
    )


def line_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open stations' published forecasts by line, with the fraction of each line's open stations covered.

    Trains are planned by line. Low ``coverage`` means the total understates demand because forecasts are missing.
    """
    stations = read_stations(spark, data_dir)
    return (
        join_open_stations(_read_finite_forecasts(spark, data_dir), stations)
        .groupBy("model_type", "granule", "line_code", "s_time")
        .agg(
            F.sum("num").alias("num_sum"),
            count_distinct("station_code").alias("n_stations"),
        )
        .join(
            get_open_stations(stations)
            .groupBy("line_code")
            .agg(count("*").alias("n_open")),
            "line_code",
        )
        .select(
            "model_type",
            "granule",
            "line_code",
            "s_time",
            "num_sum",
            "n_stations",
            "n_open",
        )
        .withColumn("coverage", col("n_stations") / col("n_open"))
    )


def crowding_alerts(
    spark: SparkSession,
    data_dir: str,
    history_until: str = "20180214",
    level: Fraction = Fraction(95, 100),
) -> DataFrame:
    """Return published forecasts above the ``level`` quantile of each open station's totals up to ``history_until``.

    Thresholds are computed per station, so unusual crowding is flagged at small stations as well as at hubs.
    Stations with fewer than 31 totals raise no alerts.
    """
    totals = totals_by_target(
        until(read_readings(spark, data_dir), history_until), STANDARD_TARGETS
    )
    window = Window.partitionBy(*SERIES_KEYS).orderBy("total")
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_obs = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Totals have low cardinality, so pre-aggregate them and sort only the distinct values.
    thresholds = (
        totals.groupBy(*SERIES_KEYS, "total")
        .count()
        .withColumns({"reached": cumulative_count, "n_obs": n_obs})
        .filter(
            (col("n_obs") >= TAIL_LENGTH)
            & (col("reached") >= numeric.quantile_rank(col("n_obs"), level))
        )
        .groupBy(*SERIES_KEYS)
        .agg(F.min("total").alias("threshold"))
    )
    above_threshold = look_up(
        _read_finite_forecasts(spark, data_dir), thresholds, SERIES_KEYS
    ).filter("num > threshold")
    excess = (col("num") - col("threshold")).alias("excess")
    alerts = join_open_stations(above_threshold, read_stations(spark, data_dir))
    return alerts.select(
        *FORECAST_KEYS, *BUCKET_KEYS, "num", "threshold", excess, "station_name"
    )
