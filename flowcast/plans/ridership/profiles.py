"""Find stations with similar daily ridership profiles that could share a model or hyperparameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    median,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from flowcast.functions import clock
from flowcast.operators.clustering import cluster_profiles
from flowcast.operators.neighbours import find_nearest_neighbours
from flowcast.operators.series import TAIL_LENGTH
from flowcast.operators.totals import bucket_totals
from flowcast.sources.tables import read_readings


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Build each station's ``profile``: an L2-normalised vector of median entries, then exits, for hours 0 to 23.

    Normalisation preserves the daily pattern and removes the effect of station size. Stations with fewer than 31
    hourly totals or with only zeros are excluded.
    """

    def normalise_hourly_medians(direction: str) -> Column:
        hours = sequence(lit(0), lit(23))
        return transform(
            hours,
            lambda hour: zeroifnull(col("medians")[hour][direction]) / col("length"),
        )

    return (
        bucket_totals(readings, "sixty")
        .repartition("station_code")
        .groupBy("station_code", clock.hour_of_day("s_time").alias("hour"))
        .agg(
            median("in_num").alias("entries"),
            median("out_num").alias("exits"),
            count("*").alias("n_obs"),
        )
        .groupBy("station_code")
        .agg(
            map_from_entries(
                collect_list(struct("hour", struct("entries", "exits")))
            ).alias("medians"),
            sqrt(F.sum(F.pow("entries", 2) + F.pow("exits", 2))).alias("length"),
            F.sum("n_obs").alias("n_obs"),
        )
        .filter((col("n_obs") >= TAIL_LENGTH) & (col("length") > 0))
        .select(
            "station_code",
            concat(
                normalise_hourly_medians("entries"), normalise_hourly_medians("exits")
            ).alias("profile"),
        )
    )


def approx_similar_stations(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each station's approximate nearest neighbours by daily profile. Similarity scores are exact.

    The neighbours are candidates for sharing a model with the station.
    """
    nearest_neighbours = find_nearest_neighbours(
        daily_profiles(read_readings(spark, data_dir)), neighbours
    )
    return nearest_neighbours.select(
        "station_code", "place", "neighbour_code", "similarity"
    )


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stations by daily profile and return each station's distance from its centroid.

    Stations in the same cluster, such as commuter suburbs or office districts, can share a model or hyperparameters.
    """
    return cluster_profiles(daily_profiles(read_readings(spark, data_dir)), clusters)
