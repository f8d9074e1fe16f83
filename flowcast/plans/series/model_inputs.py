"""Model inputs as DataFrames: series, summary statistics, training windows and batches, and forecast contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, rint, size, when

from flowcast.arguments import DEFAULT_END_DATE, DEFAULT_START_DATE
from flowcast.functions import numeric
from flowcast.functions.targets import (
    ENTRIES,
    EXITS,
    STANDARD_TARGETS,
    TEN_MINUTE_ENTRIES,
    Target,
    entry_exit_targets,
)
from flowcast.operators import series
from flowcast.operators.readings import since, until
from flowcast.operators.series import (
    MIN_TRAINING_LENGTH,
    TAIL_LENGTH,
    MIN_UPDATE_LENGTH,
    WINDOW_SIZE,
    WINDOWS_PER_UPDATE,
)
from flowcast.operators.totals import target_totals, totals_by_target
from flowcast.sources.tables import read_readings


def station_series(
    spark: SparkSession, data_dir: str, granule: str = "ten"
) -> DataFrame:
    """Collect each station's full entry and exit history into one time-ordered array per direction.

    This is the input format for sequence models, both here and in other tools.
    """
    totals = totals_by_target(
        read_readings(spark, data_dir), entry_exit_targets(granule)
    )
    return series.collect_series(totals, ("station_code", "model_type"))


def series_stats(
    spark: SparkSession, data_dir: str, start_date: str = DEFAULT_START_DATE
) -> DataFrame:
    """Return the mean and standard deviation used for scaling, and the training steps per epoch, for all eight targets.

    Use these before a training run to identify series that are too short or have too little variance.
    """
    totals = totals_by_target(
        since(read_readings(spark, data_dir), start_date), STANDARD_TARGETS
    )
    stats = series.summarise_series(totals, series.SERIES_KEYS)
    return stats.withColumn("steps_per_epoch", series.updates_per_epoch(col("n_obs")))


def standardised_series(
    spark: SparkSession, data_dir: str, target: Target = Target(ENTRIES, "fifteen")
) -> DataFrame:
    """Return each total with its per-station z-score (``z``) and the inverse-transformed count (``restored``).

    Z-scores make large and small stations comparable. ``restored`` confirms that scaling is lossless. Both are null
    for constant series.
    """
    scaled = series.with_z_score(
        series.with_position(target_totals(read_readings(spark, data_dir), target))
    )
    restored = numeric.unstandardise(col("z"), col("series_mean"), col("series_std"))
    return scaled.select(
        "station_code",
        "s_time",
        "pos",
        "total",
        "z",
        rint(restored).cast("long").alias("restored"),
    )


def _is_before_latest_total() -> Column:
    """Return a predicate that excludes the latest total from training examples, since it may be incomplete."""
    return col("pos") < col("n_obs") - 1


def training_windows(
    spark: SparkSession,
    data_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    start_date: str = DEFAULT_START_DATE,
) -> DataFrame:
    """Build each station's sliding training windows: 30 totals, each labelled with the next total.

    Training builds the same windows inside its tasks. This exposes them for inspection or for training other models.
    """
    totals = target_totals(since(read_readings(spark, data_dir), start_date), target)
    indexed_totals = series.with_position(totals).withColumn(
        "first_bucket", lag("s_time", WINDOW_SIZE).over(series.time_ordered_window())
    )
    return (
        series.trailing_windows(indexed_totals, WINDOW_SIZE + 1)
        .filter((col("n_obs") >= MIN_TRAINING_LENGTH) & _is_before_latest_total())
        .select(
            "station_code",
            (col("pos") - WINDOW_SIZE).alias("start_pos"),
            "first_bucket",
            col("s_time").alias("label_bucket"),
            F.slice("window", 1, WINDOW_SIZE).alias("inputs"),
            F.slice("window", 2, WINDOW_SIZE).alias("labels"),
        )
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    target: Target = Target(EXITS, "thirty"),
    start_date: str = DEFAULT_START_DATE,
) -> DataFrame:
    """Build the standardised batches of three overlapping windows for one epoch of the standard training config.

    Each row is the exact input to one training ``step``, which helps trace a bad fit back to its data.
    """

    def slice_windows(start: int) -> Column:
        return array(
            *(
                F.slice("window", start + offset, WINDOW_SIZE)
                for offset in range(WINDOWS_PER_UPDATE)
            )
        )

    totals = target_totals(since(read_readings(spark, data_dir), start_date), target)
    scaled = series.with_z_score(series.with_position(totals)).filter(
        col("z").isNotNull()
    )
    return (
        series.trailing_windows(scaled, MIN_UPDATE_LENGTH, "z")
        .filter(_is_before_latest_total())
        .select(
            "station_code",
            (col("pos") - MIN_UPDATE_LENGTH + 2).alias("step"),
            slice_windows(1).alias("inputs"),
            slice_windows(2).alias("labels"),
        )
    )


def forecast_context(
    spark: SparkSession,
    data_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    end_date: str = DEFAULT_END_DATE,
) -> DataFrame:
    """Return each station's last 31 totals as of ``end_date``, their statistics, and the resulting model input.

    Start here when debugging an unexpected or missing forecast.
    """
    tails = series.collect_series_tails(
        target_totals(
            until(read_readings(spark, data_dir), end_date), target, latest=TAIL_LENGTH
        )
    )
    is_complete = size("recent") == TAIL_LENGTH
    return tails.select(
        "station_code",
        "last_bucket",
        when(is_complete, col("recent")).otherwise(array()).alias("tail"),
        when(is_complete, col("tail_mean")).alias("tail_mean"),
        when(is_complete, col("tail_std")).alias("tail_std"),
        "status",
        "model_input",
    )
