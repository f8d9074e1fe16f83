"""Detect gates that have stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    collect_set,
    every,
    exp,
    flatten,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    make_dt_interval,
    size,
    sort_array,
    struct,
    when,
)

from flowcast.functions import clock, numeric
from flowcast.operators.lookup import look_up
from flowcast.operators.readings import get_valid_readings
from flowcast.operators.totals import sums
from flowcast.session import checkpoint_dataframe
from flowcast.sources.tables import has_table, read_readings, read_side_readings

# Allowed gate clock skew. An event time further ahead of its arrival time is treated as a typo.
_CLOCK_TOLERANCE_MINUTES = 60

_GATE_KEYS = ("station_code", "gate_code")


def silent_gates(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = None,
    max_chance: float = 0.003,
) -> DataFrame:
    """Return gates that have stopped reporting, leaving their station's forecast with stale or undercounted totals.

    Each gate is compared with its own history, so regular idle periods such as nights or afternoons are not flagged.
    Its probability of reporting in a given hour of the day is the number of days it did so divided by ``n_days + 1``.
    ``chance`` is the probability that a working gate would miss every full hour since its ``last_time``. A gate is
    flagged when this is below ``max_chance``, which takes two missed hours for a regular gate with three weeks of
    history. Side gates are included if ``data_dir`` contains their readings. The report is evaluated at ``as_of``,
    which defaults to the latest arrival time.

    An outage only shows as a gap in the series when the whole station is silent. For partial outages, ``entry_share``
    (the gate's share of the station's entries) estimates how much may be missing.
    """
    readings = read_readings(spark, data_dir)
    if has_table(spark, data_dir, "side_readings"):
        readings = readings.unionByName(read_side_readings(spark, data_dir))
    if as_of:
        readings = readings.filter(col("received_at") <= clock.to_timestamp(lit(as_of)))
    activity = checkpoint_dataframe(_summarise_gate_activity(readings))
    report_time = (
        lit(as_of)
        if as_of
        else activity.agg(clock.from_timestamp(F.max("received_at"))).scalar()
    )

    def log_silence_prob(hour_stats):
        # Count occurrences of this hour of the day strictly between the last reported hour and the current hour.
        first_hour = floor(col("last_minute") / 60) + 1
        last_hour = floor(col("now") / 60) - 1
        n_missed = floor((last_hour - hour_stats["hour"]) / 24) - floor(
            (first_hour - 1 - hour_stats["hour"]) / 24
        )
        return greatest(n_missed, lit(0)) * log1p(
            -hour_stats["days"] / (col("n_days") + 1)
        )

    silence_prob = exp(
        aggregate(
            "hours",
            lit(0.0),
            lambda acc, hour_stats: acc + log_silence_prob(hour_stats),
        )
    )
    gates = (
        activity.withColumn("now", report_time)
        .withColumn("now", clock.to_epoch_minutes("now"))
        .withColumn("chance", silence_prob)
    )
    is_silent = col("chance") < max_chance
    has_gate_code = isnotnull("gate_code")
    station_stats = gates.groupBy("station_code").agg(
        every(when(has_gate_code, is_silent)).alias("station_silent"),
        F.sum("in_num").alias("station_entries"),
    )
    return look_up(
        gates.filter(is_silent & has_gate_code), station_stats, ["station_code"]
    ).select(
        *_GATE_KEYS,
        clock.from_epoch_minutes(col("last_minute")).alias("last_time"),
        (col("now") - col("last_minute")).alias("minutes_silent"),
        "chance",
        "station_silent",
        numeric.safe_ratio(col("in_num"), col("station_entries")).alias("entry_share"),
    )


def _summarise_gate_activity(readings: DataFrame) -> DataFrame:
    """Return each gate's active day count (``n_days``), active days per hour (``hours``) and latest reading time."""
    tolerance = make_dt_interval(mins=lit(_CLOCK_TOLERANCE_MINUTES))
    latest_time_aggs = F.max("last_minute").alias("last_minute"), F.max(
        "received_at"
    ).alias("received_at")
    return (
        get_valid_readings(readings)
        .filter(clock.to_timestamp("s_time") <= col("received_at") + tolerance)
        .withColumn("last_minute", clock.to_epoch_minutes("s_time"))
        .groupBy(*_GATE_KEYS, clock.hour_of_day("s_time").alias("hour"))
        .agg(
            collect_set(clock.calendar_date("s_time")).alias("dates"),
            *latest_time_aggs,
            *sums("in_num"),
        )
        .groupBy(*_GATE_KEYS)
        .agg(
            size(array_distinct(flatten(collect_list("dates")))).alias("n_days"),
            sort_array(collect_list(struct("hour", size("dates").alias("days")))).alias(
                "hours"
            ),
            *latest_time_aggs,
            *sums("in_num"),
        )
    )
