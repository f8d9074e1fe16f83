"""Validity, duplication, latency and completeness metrics for raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    minute,
    second,
    sequence,
    struct,
    substring,
    unix_date,
    when,
    xxhash64,
)

from flowcast.functions import clock, numeric
from flowcast.functions.targets import flow_for_model_type, is_standard_target
from flowcast.operators.lookup import salted_lookup_join
from flowcast.operators.readings import COUNT_COLUMNS, get_valid_readings
from flowcast.operators.running import with_running_aggregates
from flowcast.operators.totals import sums
from flowcast.operators.workload import ROWS_PER_TASK, estimate_num_partitions
from flowcast.sources.tables import read_forecast_runs, read_readings

# Log2 of the number of registers per HyperLogLog sketch. The standard error is below 1%.
_SKETCH_BITS = 14

# Row count above which a (station, bucket) pair is a hot key, and the maximum number of hot keys to detect.
_CROWDED_BUCKET = ROWS_PER_TASK // 5
_MAX_CROWDED = 1000


def reading_quality_report(
    spark: SparkSession, data_dir: str, late_minutes: int = 30
) -> DataFrame:
    """Count data quality issues and passengers lost to null counts, per station and arrival day.

    If one count in a pair is null, the pair contributes 0 to the totals, so the other count is lost.
    """

    def sum_lost_passengers(self_col: str, transfer_col: str) -> Column:
        return F.sum(
            when(
                isnull(self_col) != isnull(transfer_col),
                coalesce(self_col, transfer_col),
            ).otherwise(0)
        )

    any_null = greatest(*map(isnull, COUNT_COLUMNS))
    deadline = clock.to_timestamp("s_time") + make_dt_interval(mins=lit(late_minutes))
    return (
        read_readings(spark, data_dir)
        .withColumn("timed", clock.is_valid_time(col("s_time")))
        .groupBy(
            coalesce("station_code", lit("(none)")).alias("station_code"),
            col("received_at").cast("date").alias("arrival_day"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            count_if(~col("timed")).alias("n_bad_time"),
            count_if(~clock.is_valid_date(col("s_date"))).alias("n_bad_date"),
            count_if(any_null).alias("n_null_count"),
            count_if(least(*COUNT_COLUMNS) < 0).alias("n_negative"),
            count_if(col("timed") & (col("received_at") > deadline)).alias("n_late"),
            sum_lost_passengers("self_in", "transfer_in").alias("lost_entries"),
            sum_lost_passengers("self_out", "transfer_out").alias("lost_exits"),
        )
    )


def totals_without_resends(
    spark: SparkSession, data_dir: str, granule: str = "fifteen"
) -> DataFrame:
    """Return bucket totals using the latest version of each gate reading, plus the excess that duplicates would add.

    Readings without a gate code cannot be deduplicated and are all counted.

    Duplicates are rare, so pre-aggregating before the shuffle would only widen the rows. All versions of a reading
    share a bucket, so one shuffle by station and bucket covers both deduplication and aggregation, and distributes
    large stations across partitions. Only hot keys, which are too large for one task, are pre-aggregated. They are
    detected during the count that determines the number of shuffle partitions.
    """
    readings = read_readings(spark, data_dir)
    time_cols = {
        "minute": clock.minute_of_hour("s_time"),
        "bucket": clock.bucket_time(clock.truncate_to_minute("s_time"), granule),
    }
    key_hash = xxhash64("station_code", "bucket")
    observation = Observation()
    keys = readings.withColumns(time_cols).select(key_hash.alias("key"))
    num_partitions = estimate_num_partitions(
        keys.observe(
            observation, expr(f"approx_top_k(key, {_MAX_CROWDED})").alias("fullest")
        )
    )
    is_hot_key = key_hash.isin(
        [
            value
            for value, count in observation.get["fullest"]
            if count > _CROWDED_BUCKET
        ]
    )

    flows = get_valid_readings(readings).withColumns(time_cols)
    non_skewed_flows = flows.filter(~is_hot_key).repartition(
        num_partitions, "station_code", "bucket"
    )
    return _sum_latest_versions(non_skewed_flows).unionByName(
        _sum_latest_versions(flows.filter(is_hot_key))
    )


def _sum_latest_versions(flows: DataFrame) -> DataFrame:
    """Sum the latest reading per gate and ``minute`` by station and ``bucket``, totalling older versions separately."""
    per_minute = flows.groupBy("station_code", "bucket", "gate_code", "minute").agg(
        F.max(struct("received_at", "reading_id", "in_num", "out_num")).alias("last"),
        F.count("*").alias("versions"),
        *sums("in_num", "out_num"),
    )

    def sum_superseded(total_col: str, latest_value: Column) -> Column:
        return F.sum(
            when(col("gate_code").isNotNull(), col(total_col) - latest_value).otherwise(
                0
            )
        )

    in_excess, out_excess = (
        sum_superseded(flow_col, col("last")[flow_col])
        for flow_col in ("in_num", "out_num")
    )
    # Rows are already sorted by bucket. A string aggregate makes Spark use sort aggregation instead of a hash table.
    per_bucket = per_minute.groupBy("station_code", "bucket").agg(
        F.min("bucket").alias("s_time"),
        (F.sum("in_num") - in_excess).alias("in_num"),
        (F.sum("out_num") - out_excess).alias("out_num"),
        sum_superseded("versions", lit(1)).alias("n_dropped"),
        in_excess.alias("in_excess"),
        out_excess.alias("out_excess"),
    )
    return per_bucket.drop("bucket")


def totals_known_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each past forecast run, return its last bucket's total as of the issue time alongside the final total.

    Runs and arrivals are unioned into one timeline per bucket and combined with running sums. This avoids a
    many-to-many join between runs and readings on busy buckets.
    """
    bucket_keys = ["station_code", "model_type", "granule", "bucket"]
    runs = (
        read_forecast_runs(spark, data_dir)
        .filter(
            is_standard_target()
            & isnotnull("station_code")
            & clock.is_valid_time(col("last_bucket"))
        )
        .withColumn("bucket", clock.bucket_time(col("last_bucket"), col("granule")))
        .select(*bucket_keys, col("issued_at").alias("at"), "result_id")
    )
    arrivals = _aggregate_arrivals(
        get_valid_readings(read_readings(spark, data_dir)), runs, bucket_keys
    )
    # Arrivals have a null result_id, so they sort before a run issued at the same timestamp.
    total_agg = ("sum", col("total"))
    latest_arrival_agg = ("max", col("received_at"))
    timeline = with_running_aggregates(
        runs.unionByName(arrivals, allowMissingColumns=True),
        bucket_keys,
        ["at", "result_id"],
        before={"known_total": total_agg, "known_at": latest_arrival_agg},
        after={
            "later_total": total_agg,
            "later_at": latest_arrival_agg,
            "n_later": ("sum", col("n_readings")),
        },
    )
    return timeline.filter("result_id IS NOT NULL").select(
        "result_id",
        "station_code",
        col("bucket").alias("s_time"),
        "known_total",
        (col("known_total") + col("later_total")).alias("final_total"),
        "n_later",
        greatest("known_at", "later_at").alias("complete_at"),
    )


def _aggregate_arrivals(
    flows: DataFrame, runs: DataFrame, bucket: list[str]
) -> DataFrame:
    """Aggregate the readings in each run's last bucket by bucket and arrival time ``at``.

    Readings that arrived before a bucket's first run are visible to all its runs, and those after its last run to
    none, so each of these groups is clamped to a single timestamp.
    """
    after_last_run = F.max("at") + expr("INTERVAL 1 MICROSECOND")
    flows_with_hour = flows.withColumn("hour", clock.truncate_to_hour("s_time"))
    # The collected list is bounded: an hour has 13 buckets across all granules, times two directions.
    run_buckets = (
        runs.groupBy(bucket)
        .agg(F.min("at").alias("first"), after_last_run.alias("after_last"))
        .groupBy("station_code", clock.truncate_to_hour("bucket").alias("hour"))
        .agg(
            collect_list(
                struct("model_type", "granule", "bucket", "first", "after_last")
            ).alias("asked")
        )
    )
    return (
        salted_lookup_join(
            flows_with_hour,
            run_buckets,
            ["station_code", "hour"],
            spread_by="reading_id",
        )
        .select(
            "station_code",
            "s_time",
            "received_at",
            "in_num",
            "out_num",
            inline("asked"),
        )
        .filter(col("bucket") == clock.bucket_time(col("s_time"), col("granule")))
        .groupBy(
            *bucket, least(greatest("received_at", "first"), "after_last").alias("at")
        )
        .agg(
            F.sum(flow_for_model_type()).alias("total"),
            F.count("*").alias("n_readings"),
            F.max("received_at").alias("received_at"),
        )
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's arrival delay in seconds, to decide how long a forecast run should wait for late data."""
    received_at = col("received_at")
    hour_start_minute = (
        unix_date(received_at.cast("date")).cast("long") * clock.MINUTES_PER_DAY
        + hour(received_at) * 60
    )
    delay = (
        hour_start_minute + minute(received_at) - clock.to_epoch_minutes("s_time")
    ) * 60 + second(received_at)
    return (
        get_valid_readings(read_readings(spark, data_dir))
        .withColumn("delay", delay)
        .groupBy("station_code")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("delay").alias("max_delay"),
            *numeric.approx_percentiles("delay", (50, 95, 99)),
        )
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting gates per day and trailing week, and non-empty station buckets per day.

    Gates are aggregated into one HyperLogLog sketch per day, and the weekly estimate merges seven daily sketches.
    """
    gate_hash = when(isnotnull("gate_code"), xxhash64("station_code", "gate_code"))
    station_bucket_hash = xxhash64("station_code", clock.floor_time("s_time", 10))
    daily_stats = (
        get_valid_readings(read_readings(spark, data_dir))
        .groupBy(substring("s_time", 1, 8).alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            hll_sketch_agg(gate_hash, _SKETCH_BITS).alias("gates"),
            hll_sketch_estimate(
                hll_sketch_agg(station_bucket_hash, _SKETCH_BITS)
            ).alias("station_buckets"),
        )
    )

    def get_same_day_value(metric: Column) -> Column:
        return F.max(when(col("days_ago") == 0, metric))

    return (
        daily_stats.withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add(clock.calendar_date("day"), "days_ago").alias("flow_day"))
        .agg(
            get_same_day_value(col("n_readings")).alias("n_readings"),
            get_same_day_value(hll_sketch_estimate("gates")).alias("gates"),
            hll_sketch_estimate(hll_union_agg("gates")).alias("gates_7d"),
            get_same_day_value(col("station_buckets")).alias("station_buckets"),
        )
        .filter("n_readings IS NOT NULL")
    )
