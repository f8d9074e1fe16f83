"""Ridership reports: weekly profiles, peak hours, station rankings and network totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    median,
    min_by,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from flowcast.functions import clock, numeric
from flowcast.functions.targets import TEN_MINUTE_ENTRIES, entry_exit_targets
from flowcast.operators.readings import get_valid_readings
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import (
    bucket_totals,
    sums,
    target_totals,
    totals_by_target,
)
from flowcast.sources.tables import read_readings, read_stations


def weekly_profile(
    spark: SparkSession, data_dir: str, granule: str = "thirty"
) -> DataFrame:
    """Compute a seasonal forecast baseline: mean and median entries and exits by station, weekday and time of day."""
    totals = bucket_totals(read_readings(spark, data_dir), granule)
    day_of_week = clock.day_of_week("s_time").alias("week_day")
    time_slot = substring("s_time", 10, 4).alias("slot")
    return totals.groupBy("station_code", day_of_week, time_slot).agg(
        count("*").alias("n_days"),
        avg("in_num").alias("in_mean"),
        avg("out_num").alias("out_mean"),
        median("in_num").alias("in_median"),
        median("out_num").alias("out_median"),
    )


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-minute window with the most entries per station and service day, and its share of daily entries.

    The peak hour determines gate capacity and staffing. It can start on any ten-minute boundary, and ties go to the
    earliest window.
    """
    day_keys = ("station_code", "s_date")
    dated_readings = read_readings(spark, data_dir).filter("s_date IS NOT NULL")
    next_hour_window = (
        Window.partitionBy(*day_keys)
        .orderBy(clock.to_epoch_minutes("s_time"))
        .rangeBetween(Window.currentRow, 59)
    )
    return (
        target_totals(dated_readings, TEN_MINUTE_ENTRIES, by=["s_date"])
        .withColumn("hour_in", F.sum("total").over(next_hour_window))
        .groupBy(*day_keys)
        .agg(
            min_by("s_time", struct(-col("hour_in"), "s_time")).alias("peak_start"),
            F.max("hour_in").alias("peak_in"),
            F.sum("total").alias("day_in"),
        )
        .withColumn("peak_share", numeric.safe_ratio(col("peak_in"), col("day_in")))
    )


def network_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily entries, exits and the transfer share of entries by open station, line and network.

    Used for the daily ridership report. All levels come from a single aggregation, so their totals reconcile.
    """
    daily_station_totals = (
        get_valid_readings(read_readings(spark, data_dir))
        .withColumn(
            "transfers", zeroifnull(when(isnotnull("self_in"), col("transfer_in")))
        )
        .groupBy("station_code", substring("s_time", 1, 8).alias("day"))
        .agg(*sums("in_num", "out_num", "transfers"))
    )
    grouping_sets = [
        ["day", "line_code", "station_code"],
        ["day", "line_code"],
        ["day"],
    ]
    rollup_level = (
        when(isnotnull("station_code"), "station")
        .when(isnotnull("line_code"), "line")
        .otherwise("network")
    )
    return (
        join_open_stations(daily_station_totals, read_stations(spark, data_dir))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*sums("in_num", "out_num", "transfers"), count("*").alias("n_stations"))
        .select(
            clock.calendar_date("day").alias("flow_day"),
            rollup_level.alias("unit_kind"),
            coalesce("station_code", "line_code", lit("all")).alias("unit_code"),
            "in_num",
            "out_num",
            "n_stations",
            numeric.safe_ratio(col("transfers"), col("in_num")).alias("transfer_share"),
        )
    )


def busiest_stations_per_hour(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` open stations per hour by entries plus exits, with their share of the network total.

    These are the stations where a forecast error affects the most passengers in that hour.
    """
    totals = join_open_stations(
        bucket_totals(read_readings(spark, data_dir), "sixty"),
        read_stations(spark, data_dir),
    )
    flows = totals.withColumn("flow", col("in_num") + col("out_num"))
    # Aggregate the network total separately so that each partition can be pruned to its local top N rows.
    network_totals = flows.groupBy("s_time").agg(F.sum("flow").alias("network_flow"))
    rank = row_number().over(
        Window.partitionBy("s_time").orderBy(desc("flow"), "station_code")
    )
    flow_share = numeric.safe_ratio(col("flow"), col("network_flow")).alias(
        "flow_share"
    )
    top_stations = flows.withColumn("place", rank).filter(col("place") <= places)
    return top_stations.join(network_totals, "s_time").select(
        "s_time", "place", "station_code", "station_name", "flow", flow_share
    )


def approx_flow_quantiles(
    spark: SparkSession, data_dir: str, granule: str = "ten"
) -> DataFrame:
    """Estimate the p50, p90 and p99 of totals across all stations by hour of day, for setting alert thresholds."""
    totals = totals_by_target(
        read_readings(spark, data_dir), entry_exit_targets(granule)
    )
    per_hour = totals.groupBy(
        "model_type", clock.hour_of_day("s_time").alias("hour_of_day")
    )
    return per_hour.agg(
        count("*").alias("n_totals"), *numeric.approx_percentiles("total", (50, 90, 99))
    )
