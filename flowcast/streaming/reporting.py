"""Gate reporting monitors: late-arrival detection and sessionisation of readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions import clock
from flowcast.operators.readings import get_valid_readings
from flowcast.operators.running import with_running_aggregates
from flowcast.operators.totals import MEASURES, SUMMED_COLUMNS, sums
from flowcast.operators.workload import estimate_num_partitions
from flowcast.session import checkpoint_dataframe
from flowcast.sources.keyed_table import KeyedTable
from flowcast.sources.tables import read_readings
from flowcast.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch
from flowcast.streaming.replay import get_job_dir, replay

_LATE_READINGS_SCHEMA = "reading_id bigint, station_code string, s_time string, high_water string, minutes_late bigint"
_GATE_KEYS = ("station_code", "gate_code")
_SESSIONS_SCHEMA = (
    "station_code string, gate_code string, first_time string, last_time string, n_readings bigint, in_num bigint, "
    "out_num bigint"
)


def late_readings_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of late-arriving readings, each with its ten-minute bucket."""
    return KeyedTable(
        spark, f"{job_dir}/late_readings", _LATE_READINGS_SCHEMA, ("reading_id",)
    )


def start_late_readings(
    readings: DataFrame,
    job_dir: str,
    grace_minutes: int = 30,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append readings more than ``grace_minutes`` behind their station's high-water mark to ``late_readings_table``.

    Batches must arrive in ``received_at`` order. Rows within a batch are sorted by it, with ``reading_id`` breaking
    ties. The only state between batches is each station's high-water mark: the latest event time it has reported.
    """
    spark = readings.sparkSession
    late_table = late_readings_table(spark, job_dir)
    high_water_table = KeyedTable(
        spark,
        f"{job_dir}/high_water",
        "station_code string, mark bigint",
        ("station_code",),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        minute = col("minute")
        high_water = col("so_far")
        # A station's stored high-water mark sorts before its new readings, which avoids a join.
        state_df = (
            high_water_table.for_batch(label)
            .read()
            .withColumnRenamed("mark", "minute")
            .withColumn("arrived", lit(False))
        )
        combined_df = batch_df.withColumn("arrived", lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
        sort_keys = ["arrived", "received_at", "reading_id"]
        running_max_df = with_running_aggregates(
            combined_df,
            ["station_code"],
            sort_keys,
            {"so_far": ("max", minute)},
            slices=estimate_num_partitions(batch_df),
        )
        lateness_columns = {
            "s_time": clock.bucket_time(clock.from_epoch_minutes(minute), "ten"),
            "high_water": clock.from_epoch_minutes(high_water),
            "minutes_late": high_water - minute,
        }
        late_table.for_batch(label).upsert(
            running_max_df.filter(high_water - minute > grace_minutes).withColumns(
                lateness_columns
            )
        )
        new_state_df = running_max_df.groupBy("station_code").agg(
            F.max(minute).alias("mark"), bool_or("arrived").alias("sent")
        )
        high_water_table.for_batch(label).upsert(new_state_df.filter("sent"))

    valid_readings = get_valid_readings(readings).withColumn(
        "minute", clock.to_epoch_minutes("s_time")
    )
    stream_df = valid_readings.select(
        "station_code", "received_at", "reading_id", "minute"
    )
    return [
        start_foreach_batch(
            stream_df, job_dir, process_batch, [late_table, high_water_table], trigger
        )
    ]


def stream_late_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find readings over 30 minutes behind their station's high-water mark, whose buckets need new forecasts."""
    job_dir = get_job_dir(spark, out_dir, "late_readings")
    readings = read_readings(spark, data_dir).select(
        *SUMMED_COLUMNS, "reading_id", "received_at"
    )
    replay(
        [readings],
        job_dir,
        partial(start_late_readings, job_dir=job_dir),
        in_order=True,
    )
    return late_readings_table(spark, job_dir).read()


def reporting_sessions_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of each gate's sessions (periods of continuous reporting)."""
    return KeyedTable(
        spark, f"{job_dir}/sessions", _SESSIONS_SCHEMA, (*_GATE_KEYS, "first_time")
    )


def start_reporting_sessions(
    readings: DataFrame,
    job_dir: str,
    gap_minutes: int = 60,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally update ``reporting_sessions_table``. A gap of more than ``gap_minutes`` ends a gate's session.

    A late reading can extend a session or merge two, so each batch is merged with the stored sessions it could affect.
    """
    table = reporting_sessions_table(readings.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_table = table.for_batch(label)
        spans = checkpoint_dataframe(_aggregate_spans(batch_df, gap_minutes))
        cutoff_time = clock.from_epoch_minutes(F.min("first") - gap_minutes).alias(
            "reach"
        )
        recent_sessions = batch_table.read().filter(
            col("last_time") >= lit(spans.agg(cutoff_time).first()[0])
        )
        candidate_sessions = recent_sessions.join(
            spans.groupBy(*_GATE_KEYS).agg(cutoff_time), list(_GATE_KEYS)
        ).filter("last_time >= reach")
        batch_table.upsert(
            _merge_spans(spans, candidate_sessions.drop("reach"), gap_minutes)
        )

    gate_readings = (
        get_valid_readings(readings)
        .filter("gate_code IS NOT NULL")
        .withColumn("minute", clock.to_epoch_minutes("s_time"))
    )
    return [
        start_foreach_batch(
            gate_readings.select(*_GATE_KEYS, "minute", "in_num", "out_num"),
            job_dir,
            process_batch,
            [table],
            trigger,
        )
    ]


def _aggregate_spans(readings: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each gate's readings into spans (minute ``first`` to ``last``) too short to hold a session gap."""
    period = floor(col("minute") / (gap_minutes + 1)).alias("period")
    bounds = F.min("minute").alias("first"), F.max("minute").alias("last")
    measures = *sums("in_num", "out_num"), count("*").alias("n_readings")
    return readings.groupBy(*_GATE_KEYS, period).agg(*bounds, *measures).drop("period")


def _merge_spans(
    spans: DataFrame, stored_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sessions that contain a new span, plus a tombstone for each stored session merged into one of them."""
    bounds = {
        "first": clock.to_epoch_minutes("first_time"),
        "last": clock.to_epoch_minutes("last_time"),
    }
    gate_window = Window.partitionBy(*_GATE_KEYS).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        gate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if(col("first") - col("reached") > gap_minutes)
    return (
        spans.unionByName(stored_sessions.withColumns(bounds), allowMissingColumns=True)
        .withColumn("reached", max_previous_end)
        .withColumn("session", gap_count.over(gate_window))
        .groupBy(*_GATE_KEYS, "session")
        .agg(
            clock.from_epoch_minutes(F.min("first")).alias("start"),
            clock.from_epoch_minutes(F.max("last")).alias("last_time"),
            *sums(*MEASURES),
            collect_list("first_time").alias("stored_starts"),
            bool_or(isnull("first_time")).alias("changed"),
        )
        .filter("changed")
        .withColumn("first_time", explode(array_union(array("start"), "stored_starts")))
        .withColumn("deleted", col("first_time") != col("start"))
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each gate's reporting sessions incrementally as readings arrive. Gaps between sessions are outages."""
    job_dir = get_job_dir(spark, out_dir, "reporting_sessions")
    readings = read_readings(spark, data_dir).select(
        *SUMMED_COLUMNS, "gate_code", "received_at"
    )
    replay([readings], job_dir, partial(start_reporting_sessions, job_dir=job_dir))
    return reporting_sessions_table(spark, job_dir).read()
