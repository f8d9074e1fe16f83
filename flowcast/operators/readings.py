"""Filter and validate readings, and derive entries and exits from their four count columns."""

from __future__ import annotations

import logging
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from flowcast.functions import clock

log = logging.getLogger(__name__)

NO_STATION = "no_station"
BAD_TIME = "bad_time"

COUNT_COLUMNS = ("self_in", "transfer_in", "self_out", "transfer_out")


def since(readings: DataFrame, start_date: Column | str) -> DataFrame:
    """Keep readings on or after service day ``start_date``. Dates compare as strings; null dates are excluded."""
    return readings.filter(col("s_date") >= start_date)


def until(readings: DataFrame, end_date: Column | str) -> DataFrame:
    """Keep readings on or before service day ``end_date``. Dates compare as strings; null dates are excluded."""
    return readings.filter(col("s_date") <= end_date)


def rejection_reason(time_col: Column) -> Column:
    """Return why a row is rejected (missing station or invalid ``time_col`` string), or null if it is valid."""
    return when(col("station_code").isNull(), NO_STATION).when(
        ~clock.is_valid_time(time_col), BAD_TIME
    )


def with_flows(readings: DataFrame) -> DataFrame:
    """Add entries ``in_num`` and exits ``out_num``: street plus transfer passengers, or 0 if either count is null."""
    return readings.withColumns(
        {
            "in_num": coalesce(col("self_in") + col("transfer_in"), lit(0)),
            "out_num": coalesce(col("self_out") + col("transfer_out"), lit(0)),
        }
    )


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a station and a valid time, with entries and exits added. Duplicates are kept."""
    return with_flows(
        readings.filter(
            col("station_code").isNotNull() & clock.is_valid_time(col("s_time"))
        )
    )


class ExcludedReadingsCounter:
    """Counts the readings excluded from a job's totals, using observed metrics to avoid an extra scan."""

    def __init__(self) -> None:
        self._observation = Observation()
        self._recount: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation that sums ``n_readings`` by the rejection reason in ``fault`` (null for valid rows)."""
        counts = [
            zeroifnull(F.sum(when(col("fault") == reason, col("n_readings")))).alias(
                reason
            )
            for reason in (NO_STATION, BAD_TIME)
        ]
        self._recount = df.agg(*counts)
        return df.observe(self._observation, *counts)

    def report(self) -> dict[str, int]:
        """Log and return the counts by reason. Call this after the action that scans the readings."""
        # If no readings remain, Spark short-circuits the plan, leaving the observed metrics empty or unreadable.
        counts = None
        with suppress(Py4JJavaError):
            counts = self._observation.get
        counts = counts or self._recount.first().asDict()
        level = logging.WARNING if any(counts.values()) else logging.INFO
        log.log(
            level,
            "readings left out: %(no_station)d without a station, %(bad_time)d with an invalid time",
            counts,
        )
        return counts
