"""Per-station time series of bucket totals, with their statistics, sliding windows and tails.

The operators expect rows with ``s_time``, ``total`` and the ``keys`` that identify a series. Gaps are never filled,
so consecutive positions may be more than one granule apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    transform,
    when,
)

from flowcast.functions import clock, numeric

# Number of totals in a network's input window.
WINDOW_SIZE = 30
# Number of totals required for a forecast: one window plus the latest total.
TAIL_LENGTH = WINDOW_SIZE + 1
# Number of overlapping windows per update in the standard training recipe.
WINDOWS_PER_UPDATE = 3
# Number of totals spanned by one update, including labels.
MIN_UPDATE_LENGTH = WINDOW_SIZE + WINDOWS_PER_UPDATE
# The latest total may be incomplete and is excluded from training, so one extra total is required.
MIN_TRAINING_LENGTH = MIN_UPDATE_LENGTH + 1

STATION_KEYS = ("station_code",)
# Keys that identify a series in a table with several targets. The station comes first as the leading sort key.
SERIES_KEYS = ("station_code", "model_type", "granule")

OK = "ok"
INSUFFICIENT_HISTORY = "insufficient_history"
CONSTANT_SERIES = "constant_series"


def time_ordered_window(keys: Sequence[str] = STATION_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by bucket time."""
    return Window.partitionBy(*keys).orderBy("s_time")


def full_series_window(keys: Sequence[str] = STATION_KEYS) -> WindowSpec:
    """Return a window spanning all rows of each series. It shares its sort with ``time_ordered_window``."""
    return time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def window_count(n_obs: Column) -> Column:
    """Return the number of training windows in a series of ``n_obs`` totals."""
    return when(n_obs >= MIN_TRAINING_LENGTH, n_obs - TAIL_LENGTH).otherwise(0)


def updates_per_epoch(n_obs: Column) -> Column:
    """Return the number of updates per epoch of the standard training recipe for a series of ``n_obs`` totals."""
    return greatest(n_obs - MIN_UPDATE_LENGTH, lit(0))


def has_distinct_values(values: Column | str) -> Column:
    """Check whether an array contains more than one distinct value."""
    return array_min(values) != array_max(values)


def with_position(totals: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Add each total's zero-based position ``pos`` and its series length ``n_obs``."""
    return totals.withColumns(
        {
            "pos": row_number().over(time_ordered_window(keys)) - 1,
            "n_obs": count("*").over(full_series_window(keys)),
        }
    )


def with_z_score(totals: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Add ``series_mean``, ``series_std`` and the standardised total ``z``, which is null for a constant series."""
    series_window = full_series_window(keys)
    is_non_constant = (
        F.min("total").over(series_window) != F.max("total").over(series_window)
    ).cast("int")
    stats_df = totals.withColumns(
        {
            "series_mean": avg("total").over(series_window),
            "series_std": stddev_samp("total").over(series_window) * is_non_constant,
        }
    )
    return stats_df.withColumn(
        "z", numeric.standardise(col("total"), col("series_mean"), col("series_std"))
    )


def trailing_windows(
    totals: DataFrame,
    length: int,
    value_col: str = "total",
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Return the rows that end a full trailing window of ``length`` values.

    Adds those values, oldest first, as the ``window`` array, along with their ``window_mean`` and ``window_std``.
    """
    frame = time_ordered_window(keys).rowsBetween(1 - length, Window.currentRow)
    aggregates = {
        "window": collect_list(value_col),
        "window_mean": avg(value_col),
        "window_std": stddev_samp(value_col),
    }
    windowed_df = totals.withColumns(
        {name: aggregate.over(frame) for name, aggregate in aggregates.items()}
    )
    return windowed_df.filter(size("window") == length)


def summarise_series(
    totals: DataFrame, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return one row per series with ``n_obs``, ``series_mean`` and the sample standard deviation ``series_std``."""
    return totals.groupBy(*keys).agg(
        count("*").alias("n_obs"),
        avg("total").alias("series_mean"),
        numeric.sample_stddev("total").alias("series_std"),
    )


def collect_series(
    totals: DataFrame, keys: Sequence[str] = STATION_KEYS, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate each series into one row, with its time-ordered totals in the ``series`` array.

    Rows include ``n_obs``, ``first_bucket``, ``last_bucket`` and any extra aggregates in ``also``. Array length is
    bounded by the time span, not by the number of readings: 52,560 ten-minute totals a year.
    """
    return totals.groupBy(*keys).agg(
        numeric.collect_ordered_list("total", by="s_time").alias("series"),
        count("*").alias("n_obs"),
        F.min("s_time").alias("first_bucket"),
        F.max("s_time").alias("last_bucket"),
        *also,
    )


def bucket_minutes() -> Column:
    """Aggregate a series' bucket start times, in epoch minutes, into the sorted ``minutes`` array."""
    return sort_array(collect_list(clock.to_epoch_minutes("s_time"))).alias("minutes")


def get_latest_records(
    df: DataFrame, limit: int, keys: Sequence[str] = STATION_KEYS, time: str = "s_time"
) -> DataFrame:
    """Return the latest ``limit`` rows of each series. Spark applies the limit per partition before the shuffle."""
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(time)))
    return df.withColumn("age", recency_rank).filter(col("age") <= limit).drop("age")


def standardised_window(
    values: Column, start: Column | int, mean: Column, std: Column
) -> Column:
    """Slice 30 array elements from the one-based position ``start`` and standardise them."""
    return transform(
        F.slice(values, start, WINDOW_SIZE),
        lambda value: numeric.standardise(value, mean, std),
    )


def collect_series_tails(
    totals: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    also: Sequence[Column] = (),
    feed_latest: bool = False,
) -> DataFrame:
    """Return one row of forecast inputs per series, with any extra aggregates in ``also`` computed over its tail.

    ``recent`` holds the last 31 totals, or all if there are fewer. ``tail_sum``, ``tail_mean`` and ``tail_std``
    summarise them, and ``last_bucket`` is the latest bucket. ``status`` indicates whether they are valid network
    input. If so, ``model_input`` holds the *oldest* 30, standardised, because the latest total may be incomplete and
    is used only in the statistics. With ``feed_latest`` it holds the latest 30 instead. It is empty for invalid tails.
    """
    recent = col("recent")
    model_input = standardised_window(
        recent, 2 if feed_latest else 1, col("tail_mean"), col("tail_std")
    )
    status = (
        when(size(recent) < TAIL_LENGTH, INSUFFICIENT_HISTORY)
        .when(~has_distinct_values(recent), CONSTANT_SERIES)
        .otherwise(OK)
    )
    return (
        get_latest_records(totals, TAIL_LENGTH, keys)
        .groupBy(*keys)
        .agg(
            F.max("s_time").alias("last_bucket"),
            numeric.collect_ordered_list("total", by="s_time").alias("recent"),
            F.sum("total").alias("tail_sum"),
            avg("total").alias("tail_mean"),
            numeric.sample_stddev("total").alias("tail_std"),
            *also,
        )
        .withColumn("status", status)
        .withColumn(
            "model_input", when(col("status") == OK, model_input).otherwise(array())
        )
    )
