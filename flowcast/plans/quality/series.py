"""Gaps, constant runs, outliers, drift and autocorrelation in station time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    median,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from flowcast.arguments import DEFAULT_END_DATE, DEFAULT_START_DATE
from flowcast.functions import clock, numeric
from flowcast.functions.targets import (
    ENTRIES,
    HOURLY_ENTRIES,
    Target,
    entry_exit_targets,
)
from flowcast.operators import series
from flowcast.operators.readings import ExcludedReadingsCounter, since, until
from flowcast.operators.series import MIN_TRAINING_LENGTH, TAIL_LENGTH, WINDOW_SIZE
from flowcast.operators.totals import target_totals, totals_by_target
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.reports import RunReport
from flowcast.sources.stores import repaired_series
from flowcast.sources.tables import read_readings

_DIRECTION_KEYS = ("station_code", "model_type")


def series_gaps(
    spark: SparkSession, data_dir: str, granule: str = "thirty"
) -> DataFrame:
    """Find consecutive totals more than one granule apart, and count the training windows that span each gap.

    Gaps are not filled, so a model treats the totals on either side of a night or an outage as adjacent.
    """
    buckets = series.with_position(
        target_totals(read_readings(spark, data_dir), Target(ENTRIES, granule))
    )
    gap_minutes = clock.to_epoch_minutes("resumes_at") - clock.to_epoch_minutes(
        "s_time"
    )
    first_window = greatest(col("pos") + 1 - WINDOW_SIZE, lit(0))
    last_window = least("pos", series.window_count(col("n_obs")) - 1)
    return (
        buckets.withColumn(
            "resumes_at", lead("s_time").over(series.time_ordered_window())
        )
        .select(
            "station_code",
            col("s_time").alias("gap_after"),
            "resumes_at",
            (floor(gap_minutes / clock.step_minutes(granule)) - 1).alias(
                "missing_buckets"
            ),
            greatest(last_window - first_window + 1, lit(0)).alias("windows_crossing"),
        )
        .filter("missing_buckets > 0")
    )


def flat_series_runs(
    spark: SparkSession, data_dir: str, granule: str = "ten", min_length: int = 6
) -> DataFrame:
    """Find runs of equal totals, typical of stuck counters. ``blocks_forecast`` flags runs covering the whole tail."""
    totals = totals_by_target(
        read_readings(spark, data_dir), entry_exit_targets(granule)
    )
    series_window = series.time_ordered_window(_DIRECTION_KEYS)
    total = col("total")
    boundary_flags = {
        "starts": ~total.eqNullSafe(F.lag(total).over(series_window)),
        "ends": ~total.eqNullSafe(lead(total).over(series_window)),
    }
    run_start = last(
        when(col("starts"), struct("pos", "s_time")), ignorenulls=True
    ).over(series_window)
    run_length = (col("pos") - col("start.pos") + 1).cast("long")
    return (
        series.with_position(totals, _DIRECTION_KEYS)
        .withColumns(boundary_flags)
        .withColumn("start", run_start)
        .filter(col("ends") & (run_length >= min_length))
        .select(
            *_DIRECTION_KEYS,
            col("start.s_time").alias("first_bucket"),
            col("s_time").alias("last_bucket"),
            "total",
            run_length.alias("run_length"),
            ((col("pos") == col("n_obs") - 1) & (run_length >= TAIL_LENGTH)).alias(
                "blocks_forecast"
            ),
        )
    )


def flow_anomalies(
    spark: SparkSession, data_dir: str, spreads: float = 6.0, min_peers: int = 5
) -> DataFrame:
    """Return hours whose entries are more than ``spreads`` median absolute deviations from the station's baseline.

    The baseline is the station's median for that hour of the day, computed separately for weekdays and weekends.
    """
    deviation = col("total") - col("usual")
    return (
        _with_baseline(
            target_totals(read_readings(spark, data_dir), HOURLY_ENTRIES),
            series.STATION_KEYS,
            min_peers,
        )
        .filter(_is_outlier(spreads))
        .select(
            "station_code",
            "s_time",
            "total",
            "usual",
            "spread",
            (deviation / col("spread")).alias("score"),
        )
    )


def _with_baseline(
    hourly_totals: DataFrame, keys: Sequence[str], min_peers: int
) -> DataFrame:
    """Add the median (``usual``) and median absolute deviation (``spread``) per key, hour of day and weekend flag.

    Both are null for groups with fewer than ``min_peers`` totals.
    """
    peer_window = Window.partitionBy(*keys, "hour", "weekend")
    return (
        hourly_totals.withColumns(
            {"hour": clock.hour_of_day("s_time"), "weekend": clock.is_weekend("s_time")}
        )
        .withColumn(
            "usual",
            when(
                count("total").over(peer_window) >= min_peers,
                median("total").over(peer_window),
            ),
        )
        .withColumn(
            "spread", median(F.abs(col("total") - col("usual"))).over(peer_window)
        )
    )


def _is_outlier(spreads: float) -> Column:
    return (col("spread") > 0) & (
        F.abs(col("total") - col("usual")) > spreads * col("spread")
    )


def repair_series(
    spark: SparkSession,
    data_dir: str,
    spreads: float = 6.0,
    min_peers: int = 5,
    longest_outage_hours: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean, store and return hourly series for training, so that models do not learn data errors as patterns.

    Negative totals and outliers, as defined by ``flow_anomalies``, are ``replaced`` with the hour's baseline. Missing
    hours between two totals at most ``longest_outage_hours`` apart are ``filled`` with the baseline. Hours with no
    baseline, such as overnight closures, are left unchanged.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    excluded_counter = ExcludedReadingsCounter()
    minute = col("minute")
    next_minute = col("following")
    hours_until_next = sequence(minute, next_minute - 60, lit(60))
    hour_starts = when(
        next_minute - minute <= 60 * longest_outage_hours, hours_until_next
    ).otherwise(array(minute))
    hourly_totals = (
        totals_by_target(
            read_readings(spark, data_dir),
            entry_exit_targets("sixty"),
            left_out=excluded_counter,
        )
        .withColumn("minute", clock.to_epoch_minutes("s_time"))
        .withColumn(
            "following",
            lead("minute").over(series.time_ordered_window(_DIRECTION_KEYS)),
        )
        .withColumn("at", explode(hour_starts))
        .withColumn("s_time", clock.from_epoch_minutes(col("at")))
        .withColumn("total", when(col("at") == minute, col("total")))
    )
    needs_replacement = isnotnull("usual") & ((col("total") < 0) | _is_outlier(spreads))
    repaired = checkpoint_dataframe(
        _with_baseline(hourly_totals, _DIRECTION_KEYS, min_peers)
        .filter("total IS NOT NULL OR usual IS NOT NULL")
        .withColumn(
            "outcome",
            when(isnull("total"), "filled")
            .when(needs_replacement, "replaced")
            .otherwise("kept"),
        )
        .withColumn(
            "repaired",
            when(col("outcome") == "kept", col("total")).otherwise(col("usual")),
        )
        .select(
            *_DIRECTION_KEYS,
            "s_time",
            col("total").alias("observed"),
            "repaired",
            "outcome",
        )
    )
    RunReport(spark, out_dir, "repair").add_summary(
        readings_left_out=excluded_counter.report()
    )

    table = repaired_series(spark, out_dir)
    tombstones = (
        table.read()
        .join(repaired, list(table.keys), "left_anti")
        .withColumn("deleted", lit(True))
    )
    table.upsert(repaired.withColumn("deleted", lit(False)).unionByName(tombstones))
    return table.read()


def normalisation_drift(
    spark: SparkSession,
    data_dir: str,
    granule: str = "sixty",
    start_date: str = DEFAULT_START_DATE,
    end_date: str = DEFAULT_END_DATE,
) -> DataFrame:
    """Compare the tail's mean and standard deviation, used to scale forecast inputs, with the training statistics.

    Large drift means the model receives inputs on a different scale from the one it was trained on.
    """
    readings = read_readings(spark, data_dir)
    training_totals = totals_by_target(
        since(readings, start_date), entry_exit_targets(granule)
    )
    recent_totals = totals_by_target(
        until(readings, end_date), entry_exit_targets(granule), latest=TAIL_LENGTH
    )
    training_stats = series.summarise_series(training_totals, _DIRECTION_KEYS).filter(
        "n_obs >= 2"
    )
    tails = series.collect_series_tails(recent_totals, _DIRECTION_KEYS).filter(
        size("recent") == TAIL_LENGTH
    )
    train_mean = col("series_mean")
    train_std = col("series_std")
    return training_stats.join(tails, list(_DIRECTION_KEYS)).select(
        *_DIRECTION_KEYS,
        train_mean.alias("train_mean"),
        train_std.alias("train_std"),
        "tail_mean",
        "tail_std",
        numeric.standardise(col("tail_mean"), train_mean, train_std).alias(
            "mean_shift"
        ),
        numeric.safe_ratio(col("tail_std"), train_std).alias("std_ratio"),
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, target: Target = HOURLY_ENTRIES
) -> DataFrame:
    """Compute each station's autocorrelation at lags 1 to 30, one for each position in the input window.

    If all values are near 0, the window contains little signal for a model to learn from.
    """
    totals = target_totals(read_readings(spark, data_dir), target)
    lags, z = range(1, WINDOW_SIZE + 1), col("z")
    products = {
        f"product_{lag}": z * F.lag(z, lag).over(series.time_ordered_window())
        for lag in lags
    }
    return (
        series.with_z_score(totals)
        .withColumns(products)
        .groupBy("station_code")
        .agg(
            count("*").alias("n_obs"),
            F.sum(z * z).alias("squares"),
            array(*map(F.sum, products)).alias("sums"),
        )
        .filter(col("n_obs") >= MIN_TRAINING_LENGTH)
        .select(
            "station_code",
            "n_obs",
            "squares",
            posexplode("sums").alias("index", "products"),
        )
        .select(
            "station_code",
            (col("index") + 1).alias("lag_steps"),
            (col("n_obs") - col("index") - 1).alias("n_pairs"),
            numeric.safe_ratio(col("products"), col("squares")).alias(
                "autocorrelation"
            ),
        )
    )
