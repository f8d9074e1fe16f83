"""Per-station state that holds the most recent bucket totals across micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, inline, lit, sort_array, struct

from flowcast.operators.totals import BUCKET_KEYS
from flowcast.operators.workload import repartition_by_key
from flowcast.session import checkpoint_dataframe

BUCKET_STATE_SCHEMA = "buckets array<struct<s_time string, total bigint>>"


def collect_buckets() -> Column:
    """Return an aggregate expression that collects a station's rows into the ``buckets`` array, oldest first."""
    return sort_array(collect_list(struct("s_time", "total"))).alias("buckets")


def merge_with_state(batch_totals: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add a batch's totals to the ``buckets`` state of its stations. ``touched`` flags the buckets in the batch."""
    batch_totals = checkpoint_dataframe(batch_totals)
    affected_state = state_df.join(
        batch_totals.select("station_code"), "station_code", "left_semi"
    )
    previous_totals = affected_state.select(
        "station_code", inline("buckets"), lit(False).alias("touched")
    )
    combined_df = repartition_by_key(
        batch_totals.withColumn("touched", lit(True)).unionByName(previous_totals),
        "station_code",
    )
    return combined_df.groupBy(*BUCKET_KEYS).agg(
        F.sum("total").alias("total"), bool_or("touched").alias("touched")
    )
