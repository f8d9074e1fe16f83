"""Running aggregates within groups that are too large for one task.

A standard window function sends a whole group to one task. This module range-partitions the rows into evenly sized
slices regardless of group boundaries. Each slice computes a local window aggregate, which is then combined with the
carry-over from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from flowcast.session import checkpoint_dataframe

# Each aggregate function and the function that merges two of its partial results. Either result may be null.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, tuple[str, Column]],
    after: Mapping[str, tuple[str, Column]] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly ``before`` and ``after`` each row in its group, sorted by ``order_by``.

    Both map an output column name to ``("sum" | "max" | "min", value)``. An empty frame gives 0 for a sum and null
    otherwise. ``keys`` must not be null, and ``order_by`` must be unique within a group. ``slices`` sets the number of
    range partitions, each with its own task; if omitted, the session configuration determines their number and size.
    """
    partitioned_df = (
        df.repartitionByRange(slices, *keys, *order_by)
        if slices
        else df.repartitionByRange(*keys, *order_by)
    )
    sliced_df = checkpoint_dataframe(
        partitioned_df.withColumn("slice", spark_partition_id())
    )
    result_df = sliced_df.repartitionById(slices, "slice") if slices else sliced_df
    for agg_specs, direction in ((before, asc), (after, desc)):
        if not agg_specs:
            continue
        local_window = _preceding_rows(
            Window.partitionBy(*keys, "slice").orderBy(*map(direction, order_by))
        )
        carry_window = _preceding_rows(
            Window.partitionBy(*keys).orderBy(direction("slice"))
        )
        partial_aggs, carry_aggs, merged_aggs = [], [], {}
        for name, (agg_type, value) in agg_specs.items():
            aggregate, merge = _AGGREGATES[agg_type]
            partial_aggs.append(aggregate(value).alias(name))
            carry_aggs.append(aggregate(name).over(carry_window).alias(name))
            merged_aggs[name] = merge(col(name), aggregate(value).over(local_window))
        carry_df = (
            sliced_df.groupBy(*keys, "slice")
            .agg(*partial_aggs)
            .select(
                *keys,
                "slice",
                *carry_aggs,
                count("*").over(carry_window).alias("slices_before"),
            )
            .filter("slices_before > 0")
            .drop("slices_before")
        )
        # Only one group can span a slice boundary, so there is at most one carry-over row per slice to broadcast.
        result_df = result_df.join(
            broadcast(carry_df), [*keys, "slice"], "left"
        ).withColumns(merged_aggs)
    return result_df.drop("slice")


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
