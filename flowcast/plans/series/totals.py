"""Entries and exits per station and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.arguments import DEFAULT_END_DATE, DEFAULT_START_DATE
from flowcast.functions import clock
from flowcast.operators.readings import ExcludedReadingsCounter, since, until
from flowcast.operators.totals import (
    BUCKET_KEYS,
    MEASURES,
    bucket_totals,
    totals_by_granule,
)
from flowcast.session import resolve_output_dir
from flowcast.sources.reports import RunReport
from flowcast.sources.tables import read_readings


def totals_since_start(
    spark: SparkSession,
    data_dir: str,
    start_date: str = DEFAULT_START_DATE,
    granule: str = "ten",
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate entries and exits per station and bucket from ``start_date`` onwards, as the input to training.

    The totals are written to the run report along with the number of excluded readings.
    """
    report = RunReport(spark, resolve_output_dir(spark, out_dir), "totals")
    excluded_counter = ExcludedReadingsCounter()
    readings = since(read_readings(spark, data_dir), start_date)
    totals = report.add_table(
        "totals",
        bucket_totals(readings, granule, left_out=excluded_counter).drop("n_readings"),
    )
    report.add_summary(readings_left_out=excluded_counter.report())
    return totals


def totals_all_granules(
    spark: SparkSession, data_dir: str, end_date: str = DEFAULT_END_DATE
) -> DataFrame:
    """Aggregate entries, exits and reading counts per station up to ``end_date``, at all four granules and ``raw``.

    Every granule covers the same readings, so a station's overall totals match across all five.
    """
    readings = until(read_readings(spark, data_dir), end_date)
    raw, bucketed = (
        totals_by_granule(readings, granules)
        for granules in ([clock.RAW], list(clock.GRANULE_MINUTES))
    )
    return raw.unionByName(bucketed).select("granule", *BUCKET_KEYS, *MEASURES)
