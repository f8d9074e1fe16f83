"""Explode arrays of forecast values into rows with a timestamp and a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, posexplode

from flowcast.functions import clock, numeric


def expand_horizon(forecasts: DataFrame, granule: Column | str) -> DataFrame:
    """Explode ``forecast_values`` into one row per element. A null or empty array produces no rows.

    Adds the 1-based ``step``, the value ``num``, its time bucket ``s_time`` (``step`` intervals of ``granule`` after
    ``last_bucket``, regardless of service hours) and ``forecast_id`` (the station code concatenated with ``s_time``).
    """
    passthrough_cols = [
        column for column in forecasts.columns if column != "forecast_values"
    ]
    time_cols = {
        "origin": clock.to_epoch_minutes("last_bucket"),
        "stride": clock.step_minutes(granule).cast("bigint"),
    }
    return (
        forecasts.withColumns(time_cols)
        .select(
            *passthrough_cols,
            *time_cols,
            posexplode("forecast_values").alias("step", "num"),
        )
        .withColumn("step", col("step") + 1)
        .withColumn("s_time", clock.from_epoch_minutes(expr("origin + step * stride")))
        .withColumn("forecast_id", concat("station_code", "s_time"))
        .drop(*time_cols)
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the forecast runs with a non-null ``station_code`` and a valid ``last_bucket``."""
    return runs.filter(
        col("station_code").isNotNull() & clock.is_valid_time(col("last_bucket"))
    )


def explode_finite_steps(runs: DataFrame) -> DataFrame:
    """Explode valid runs into timestamped rows, dropping non-finite values without renumbering the other steps."""
    return expand_horizon(filter_valid_runs(runs), col("granule")).filter(
        numeric.is_finite(col("num"))
    )
