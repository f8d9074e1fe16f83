"""Parse tables of scheduled job calls with the rules that ``flowcast.arguments`` applies to a single command line."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    dense_rank,
    exists,
    explode,
    get,
    greatest,
    lit,
    size,
    when,
)

from flowcast import arguments
from flowcast.functions import clock
from flowcast.functions.targets import flow_for_model_type
from flowcast.operators.readings import get_valid_readings
from flowcast.operators.totals import aggregate_by_time
from flowcast.operators.workload import salt_skewed_stations, estimate_num_partitions


def _parse_job_calls(
    calls: DataFrame, job_name: str, arg_names: Sequence[str], defaults: Sequence[str]
) -> DataFrame:
    """Parse one job's calls into a column per resolved argument, plus ``model_type`` and a ``missing`` flag."""
    args = when(size("args") > len(defaults), lit(list(defaults))).otherwise(
        col("args")
    )
    parsed = calls.filter(col("job_name") == job_name).select(
        "call_id",
        "args",
        *(get(args, index).alias(name) for index, name in enumerate(arg_names)),
    )
    model_types = (
        when(col("model") == model, model_type)
        for model, model_type in arguments.MODEL_TYPES.items()
    )
    missing = exists(array(*arg_names), lambda argument: argument.isNull())
    return parsed.withColumns(
        {
            "model_type": coalesce(*model_types),
            "missing": missing,
            "bucketing": _normalized_granularity(),
        }
    )


def _normalized_granularity() -> Column:
    """Keep the four bucketed granularities and map all others to ``RAW``, so they share one set of totals."""
    return when(clock.is_bucketed(col("granule")), col("granule")).otherwise(clock.RAW)


def parse_train_calls(calls: DataFrame) -> DataFrame:
    """Parse training calls into resolved arguments and a ``refusal`` reason, which is null for valid calls."""
    parsed = _parse_job_calls(
        calls, "train", ("model", "start_date", "granule"), arguments.TRAIN_DEFAULTS
    )
    error = when(col("missing"), arguments.USAGE).when(
        col("model_type").isNull(), arguments.UNKNOWN_MODEL
    )
    return parsed.withColumn("refusal", error).drop("model", "missing")


def parse_forecast_calls(calls: DataFrame) -> DataFrame:
    """Parse forecast calls into resolved arguments and a ``refusal`` reason, which is null for valid calls."""
    parsed = _parse_job_calls(
        calls,
        "forecast",
        ("model", "count", "end_date", "granule"),
        arguments.FORECAST_DEFAULTS,
    )
    count = when(
        col("count").rlike(rf"\A{arguments.INTEGER_PATTERN}\z"),
        col("count").try_cast("int"),
    )
    error = (
        when(col("missing"), arguments.USAGE)
        .when(count.isNull(), arguments.BAD_COUNT)
        .when(col("model_type").isNull(), arguments.UNKNOWN_MODEL)
    )
    steps = greatest(count, lit(1))
    return parsed.withColumns({"refusal": error, "steps": steps}).drop(
        "model", "count", "missing"
    )


def _filter_latest_hours(
    sums: DataFrame, n_hours: int, *keys: Column | str
) -> DataFrame:
    """Keep the rows in the latest ``n_hours`` distinct hours for each combination of station and ``keys``."""
    window = Window.partitionBy("station_code", *keys).orderBy(
        clock.truncate_to_hour("s_time").desc()
    )
    return (
        sums.withColumn("age", dense_rank().over(window))
        .filter(col("age") <= n_hours)
        .drop("age")
    )


def _recent_sums(
    readings: DataFrame, n_partitions: int, dates: Column, n_hours: int
) -> DataFrame:
    """Aggregate salted readings by time, keeping sums that could be in the latest ``n_hours`` for any of ``dates``.

    Service days that compare the same way with every date form a period that passes or fails each date filter as a
    whole. A sum followed by ``n_hours`` later hours in the same salt ``part`` and period is too old for every date.
    """
    sums = aggregate_by_time(
        readings, ["part", "s_date"], n_partitions, spread_by=["station_code", "part"]
    )
    day = col("s_date")
    period_keys = size(F.filter(dates, lambda date: date < day)), array_contains(
        dates, day
    )
    return _filter_latest_hours(sums, n_hours, "part", *period_keys).drop("part")


def totals_for_calls(
    readings: DataFrame,
    valid_calls: DataFrame,
    date_column: str,
    date_filter: Callable[[DataFrame, Column], DataFrame],
    latest: int | None = None,
) -> DataFrame:
    """Compute the time series for each distinct ``model_type``, ``bucketing`` and date in a schedule of calls.

    ``date_filter`` selects the readings in range for a date. Regardless of schedule length, the readings are scanned
    once, and their sums per service day and time, whose row count is bounded by the calendar, are shuffled by station
    once. The join with the call configurations comes afterwards, so neither it nor later per-series operations need
    another shuffle. Set ``latest`` if only that many of each series' most recent totals are needed: hours that cannot
    contain them are pruned, mostly in the task that aggregated them.
    """
    config_cols = ["model_type", "bucketing", date_column]
    # The schedule is written by hand, so the number of configurations stays small regardless of data volume.
    configs = valid_calls.select(config_cols).distinct()
    dates = lit(sorted({row[date_column] for row in configs.collect()})).cast(
        "array<string>"
    )

    if latest:
        salted, n_partitions = salt_skewed_stations(readings)
        sums = _recent_sums(get_valid_readings(salted), n_partitions, dates, latest)
    else:
        n_partitions = estimate_num_partitions(readings)
        sums = aggregate_by_time(get_valid_readings(readings), ["s_date"], n_partitions)
    by_station = sums.repartition(n_partitions, "station_code")
    filtered = date_filter(
        by_station.withColumn(date_column, explode(dates)), col(date_column)
    )
    if latest:
        filtered = _filter_latest_hours(filtered, latest, date_column)
    return (
        filtered.join(broadcast(configs), date_column)
        .groupBy(
            "station_code",
            *config_cols,
            clock.bucket_time(col("s_time"), col("bucketing")).alias("s_time"),
        )
        .agg(F.sum(flow_for_model_type()).alias("total"))
    )
