"""Streaming totals: per station and bucket, with retractions for corrections, and per line over a sliding hour."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions import clock
from flowcast.operators.changes import filter_affected_rows
from flowcast.operators.feed import (
    filter_invalid_messages,
    filter_valid_messages,
    validate_messages_for_totals,
)
from flowcast.operators.readings import rejection_reason, with_flows
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import MEASURES, SUMMED_COLUMNS, bucket_totals, sums
from flowcast.session import checkpoint_dataframe
from flowcast.sources.keyed_table import KeyedTable, CounterTable
from flowcast.sources.stores import (
    message_quarantine,
    reading_quarantine,
    totals_counter_table,
)
from flowcast.sources.tables import read_reading_feed, read_readings, read_stations
from flowcast.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch
from flowcast.streaming.replay import get_job_dir, replay, require_unchanged

_VERSION_SCHEMA = "struct<message_id bigint, station_code string, s_time string, in_num bigint, out_num bigint>"
_LINE_FLOWS_SCHEMA = "line_code string, window_start string, in_num bigint, out_num bigint, n_readings bigint"

# Reading versions are stored in at most this many partitions, with ID ranges assigned round-robin.
_NUM_ID_RANGES = 4096
IDS_PER_RANGE = 1 << 17


def start_bucket_totals(
    readings: DataFrame,
    job_dir: str,
    granule: str = "ten",
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally update ``totals_counter_table`` from a stream of readings, and quarantine invalid readings.

    Each batch writes only the buckets it increments. The table is the only state kept between batches.
    """
    spark = readings.sparkSession
    totals_table = totals_counter_table(spark, job_dir, granule)
    quarantine_table = reading_quarantine(spark, job_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        totals_table.for_batch(label).upsert(bucket_totals(batch_df, granule))
        rejected_df = batch_df.withColumn(
            "reason", rejection_reason(col("s_time"))
        ).filter("reason IS NOT NULL")
        quarantine_table.for_batch(label).upsert(rejected_df)

    return [
        start_foreach_batch(
            readings, job_dir, process_batch, [totals_table, quarantine_table], trigger
        )
    ]


def stream_bucket_totals(
    spark: SparkSession, data_dir: str, granule: str = "ten", out_dir: str | None = None
) -> DataFrame:
    """Aggregate entries and exits per station and bucket incrementally as readings arrive."""
    job_dir = get_job_dir(spark, out_dir, f"bucket_totals_{granule}")
    replay(
        [read_readings(spark, data_dir)],
        job_dir,
        lambda readings: start_bucket_totals(readings, job_dir, granule),
    )
    return totals_counter_table(spark, job_dir, granule).read()


def reading_versions_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of each reading's current version (``new``) and the one before its last message (``old``)."""
    schema = (
        f"reading_id bigint, new {_VERSION_SCHEMA}, old {_VERSION_SCHEMA}, id_range int"
    )
    return KeyedTable(
        spark,
        f"{job_dir}/versions",
        schema,
        ("id_range", "reading_id"),
        partition_by=("id_range",),
    )


def start_feed_totals(
    feed: DataFrame,
    readings: DataFrame,
    job_dir: str,
    granule: str = "sixty",
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally update ``totals_counter_table`` from a stream of messages that insert or replace readings.

    ``readings`` is read only on the first run. After that, the job stores each reading's contribution and source
    message, partitioned by ``reading_id`` range, and each batch scans only the partitions for its messages. A newer
    message retracts the old counts before adding its own; stale and duplicate messages are ignored.

    Invalid messages are quarantined, as are messages with counts too large to sum (with the verdict ``overflow``).
    """
    spark = readings.sparkSession
    totals_table = totals_counter_table(spark, job_dir, granule)
    versions_table = reading_versions_table(spark, job_dir)
    quarantine_table = message_quarantine(spark, job_dir)
    versions_table.start_from(_build_initial_versions(readings))
    totals_table.start_from(_compute_bucket_deltas(versions_table.read(), granule))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        validated_df = checkpoint_dataframe(validate_messages_for_totals(batch_df))
        quarantine_table.for_batch(label).upsert(filter_invalid_messages(validated_df))
        incoming_df = with_flows(filter_valid_messages(validated_df)).select(
            "reading_id", _version_struct().alias("new")
        )
        affected_ranges = [
            id_range
            for (id_range,) in incoming_df.select(_id_range()).distinct().collect()
        ]
        # Versions increase monotonically, so the latest one can be selected after the lookup.
        history_df = (
            versions_table.for_batch(label)
            .history()
            .filter(col("id_range").isin(affected_ranges))
        )
        existing_df = filter_affected_rows(
            history_df.select(incoming_df.columns), incoming_df, ["reading_id"]
        )
        changed_versions = versions_table.written_by(
            versions_table.for_batch(label).upsert(
                _rebalance_by_id_range(_get_changed_versions(existing_df, incoming_df))
            )
        )
        totals_table.for_batch(label).upsert(
            _compute_bucket_deltas(changed_versions, granule)
        )

    return [
        start_foreach_batch(
            feed,
            job_dir,
            process_batch,
            [totals_table, versions_table, quarantine_table],
            trigger,
        )
    ]


def _version_struct() -> Column:
    """Build a version struct ordered by ``message_id``. An initial reading's is null, so it sorts first."""
    return struct("message_id", "station_code", "s_time", "in_num", "out_num")


def _id_range() -> Column:
    return expr(f"int(pmod(reading_id div {IDS_PER_RANGE}, {_NUM_ID_RANGES}))")


def _rebalance_by_id_range(versions: DataFrame) -> DataFrame:
    return versions.withColumn("id_range", _id_range()).hint("rebalance", "id_range")


def _build_initial_versions(readings: DataFrame) -> DataFrame:
    initial_readings = with_flows(readings).withColumn(
        "message_id", lit(None).cast("bigint")
    )
    return _rebalance_by_id_range(
        initial_readings.withColumns({"new": _version_struct(), "old": lit(None)})
    )


def _seed_reading_versions(
    readings: DataFrame, job_dir: str, *aggregates: Column
) -> tuple | None:
    """Seed ``reading_versions_table`` from ``readings``. Return ``aggregates`` from the same scan, if available."""
    scan_metrics = Observation()
    write_metrics = Observation()
    versions = _build_initial_versions(
        readings.observe(scan_metrics, count("*").alias("rows"), *aggregates)
    )
    reading_versions_table(readings.sparkSession, job_dir).start_over(
        versions.observe(write_metrics, count("*").alias("rows"))
    )
    # With no readings, Spark short-circuits the plan and the observed metrics are empty or unreadable.
    with suppress(Py4JJavaError, KeyError):
        # A retried scan task is counted again, whereas a write task is counted only once.
        if scan_metrics.get["rows"] == write_metrics.get["rows"]:
            return tuple(
                value for name, value in scan_metrics.get.items() if name != "rows"
            )
    return None


def _get_changed_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return readings whose latest version is an incoming one (``new``), with the latest existing one as ``old``."""
    version = col("new")
    return (
        existing_df.withColumn("known", lit(True))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("reading_id")
        .agg(
            F.max(version).alias("new"), F.max(when(col("known"), version)).alias("old")
        )
        .filter(~col("new").eqNullSafe(col("old")))
    )


def _compute_bucket_deltas(changed_versions: DataFrame, granule: str) -> DataFrame:
    """Compute the net change per bucket by adding valid ``new`` versions and retracting valid ``old`` ones."""
    signed_versions = (
        col(version).withField("sign", lit(sign))
        for version, sign in (("new", 1), ("old", -1))
    )
    flow_deltas = (
        F.sum(col("sign") * col(flow)).alias(flow) for flow in ("in_num", "out_num")
    )
    return (
        changed_versions.select(inline(array(*signed_versions)))
        .filter(rejection_reason(col("s_time")).isNull())
        .groupBy(
            "station_code", clock.bucket_time(col("s_time"), granule).alias("s_time")
        )
        .agg(*flow_deltas, F.sum("sign").alias("n_readings"))
    )


def stream_feed_totals(
    spark: SparkSession,
    data_dir: str,
    granule: str = "sixty",
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate entries and exits per station and bucket, applying inserts and corrections from the feed."""
    job_dir = get_job_dir(spark, out_dir, f"feed_totals_{granule}")
    readings = read_readings(spark, data_dir).select("reading_id", *SUMMED_COLUMNS)
    totals_table = totals_counter_table(spark, job_dir, granule)
    # Nothing depends on the seeded versions until the totals exist, so a copy left without a checksum is rebuilt.
    copy_fn = (
        None
        if totals_table.exists()
        else partial(_seed_reading_versions, readings, job_dir)
    )
    require_unchanged(readings, job_dir, "readings", copy_fn)
    start_queries = partial(
        start_feed_totals, readings=readings, job_dir=job_dir, granule=granule
    )
    replay([read_reading_feed(spark, data_dir)], job_dir, start_queries)
    return totals_table.read()


def line_flows_table(spark: SparkSession, job_dir: str) -> CounterTable:
    """Return the table of entries and exits per line, in one-hour windows that slide every ten minutes."""
    return CounterTable(
        spark,
        f"{job_dir}/line_flows",
        _LINE_FLOWS_SCHEMA,
        ("line_code", "window_start"),
    )


def start_sliding_hour_flow(
    readings: DataFrame,
    stations: DataFrame,
    job_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally update ``line_flows_table`` from a stream of readings, counting only open stations.

    Each batch is pre-aggregated per station and then per line before each bucket is expanded into its six overlapping
    windows, so neither the station join nor the window expansion processes individual readings.
    """
    table = line_flows_table(readings.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        window_deltas = (
            join_open_stations(bucket_totals(batch_df, "ten"), stations)
            .groupBy("line_code", "s_time")
            .agg(*sums(*MEASURES))
            .withColumn("time", clock.to_timestamp("s_time"))
            .groupBy("line_code", window("time", "60 minutes", "10 minutes"))
            .agg(*sums(*MEASURES))
            .select(
                "line_code",
                clock.from_timestamp(col("window.start")).alias("window_start"),
                *MEASURES,
            )
        )
        table.for_batch(label).upsert(window_deltas)

    return [
        start_foreach_batch(
            readings.select(*SUMMED_COLUMNS), job_dir, process_batch, [table], trigger
        )
    ]


def stream_sliding_hour_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate entries and exits per line as readings arrive, in one-hour windows that slide every ten minutes."""
    job_dir = get_job_dir(spark, out_dir, "sliding_hour_flow")
    stations = read_stations(spark, data_dir)
    require_unchanged(stations, job_dir, "stations")
    start_queries = partial(start_sliding_hour_flow, stations=stations, job_dir=job_dir)
    replay(
        [read_readings(spark, data_dir).select(*SUMMED_COLUMNS, "received_at")],
        job_dir,
        start_queries,
    )
    return line_flows_table(spark, job_dir).read()
