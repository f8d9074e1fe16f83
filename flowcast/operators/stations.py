"""Filters and lookups for the station directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flowcast.operators.lookup import look_up

NO_LINE = "(none)"


def filter_open_rows(stations: DataFrame) -> DataFrame:
    """Return the directory rows that mark a station as open, including duplicates."""
    return stations.filter((col("is_open") == 1) & col("station_code").isNotNull())


def get_open_stations(stations: DataFrame) -> DataFrame:
    """Deduplicate to one row per open station, taking the minimum name and line code across its open rows.

    The directory grows with the transit network, so joins against it have no broadcast hint. Spark broadcasts it
    when statistics show that it is small enough, and uses a shuffle join otherwise.
    """
    return (
        filter_open_rows(stations)
        .groupBy("station_code")
        .agg(
            F.min("station_name").alias("station_name"),
            coalesce(F.min("line_code"), lit(NO_LINE)).alias("line_code"),
        )
    )


def join_open_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join ``df`` to the open stations, adding ``station_name`` and ``line_code`` without duplicating rows."""
    return look_up(df, get_open_stations(stations), ["station_code"])
