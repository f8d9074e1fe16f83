"""Partition data by compute cost instead of by size in bytes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat_ws,
    desc,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from flowcast.session import checkpoint_dataframe, shuffle_partitions

# The work (windows times weights) that one task completes in a few minutes. Limits the cost of losing an executor.
WORK_PER_TASK = 1e10

# The number of narrow rows that one task can group or sort in a few hundred MB, and the minimum that justifies a task.
ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000

# At most this many stations are salted. Each salt bucket is a small fraction of a task, which keeps tasks balanced.
_MAX_SALTED_STATIONS = 1000
_SALT_BUCKETS_PER_TASK = 50


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many shuffle partitions ``df`` needs so that memory per task does not grow with the row count.

    This triggers a count, which reads no columns from a plain Parquet table.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(cores, 1 + row_count // _MIN_ROWS_PER_TASK),
    )


def salt_skewed_stations(readings: DataFrame) -> tuple[DataFrame, int]:
    """Return the readings with a salt column ``part``, and their partition count from ``estimate_num_partitions``.

    Most stations have a single salt bucket. A skewed station is hashed by time into a number of buckets proportional
    to its size. Skew is detected by a fixed-size top-k sketch during the count, which reads only the station codes.
    """
    observation = Observation()
    top_stations = expr(
        f"approx_top_k(ifnull(station_code, ''), {_MAX_SALTED_STATIONS})"
    ).alias("busiest")
    num_partitions = estimate_num_partitions(
        readings.select("station_code").observe(
            observation, F.count("*").alias("rows"), top_stations
        )
    )
    metrics = observation.get
    salt_counts = [
        {
            "station_code": code,
            "parts": math.ceil(
                count / metrics["rows"] * num_partitions * _SALT_BUCKETS_PER_TASK
            ),
        }
        for code, count in metrics["busiest"]
    ]
    salt_table = pa.Table.from_pylist(
        salt_counts, pa.schema({"station_code": pa.string(), "parts": pa.int32()})
    )
    skewed_stations = broadcast(
        readings.sparkSession.createDataFrame(salt_table).filter("parts > 1")
    )
    salt = zeroifnull(pmod(xxhash64("s_time"), "parts"))
    return (
        readings.join(skewed_stations, "station_code", "left")
        .withColumn("part", salt)
        .drop("parts"),
        num_partitions,
    )


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compact rows before they are expanded. An explicit partition count prevents AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_by_workload(
    df: DataFrame,
    work: Column,
    work_per_task: float = WORK_PER_TASK,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Repartition rows to balance ``work`` across all cores.

    A series of a few hundred bytes takes seconds to train on, so by default Spark would coalesce training for all
    stations into one task. Here the number of tasks grows with the total work. Each input partition assigns its rows
    by descending work in snake order (round-robin, reversing on each pass), starting from evenly spaced offsets.

    Rows share a partition only if they have equal values in the ``alike`` columns, which must have low cardinality.
    """
    work_columns = {
        "work": work.cast("double"),
        "work_kind": concat_ws("/", lit(""), *alike),
    }
    sorted_by_work = df.withColumns(work_columns).sortWithinPartitions(
        "work_kind", desc("work")
    )
    # The low 32 bits of monotonically_increasing_id give the row index within a partition.
    position_columns = {
        "source": spark_partition_id(),
        "turn": monotonically_increasing_id().bitwiseAND(0xFFFFFFFF),
    }
    indexed = checkpoint_dataframe(sorted_by_work.withColumns(position_columns))
    group_stats = (
        indexed.groupBy("work_kind")
        .agg(F.count("*"), zeroifnull(F.sum("work")), F.max("source") + 1)
        .collect()
    )
    if not group_stats:
        return indexed.repartition(1).drop(*work_columns, *position_columns)

    # The groups with the most work get the first partitions, so that short tasks fill idle cores at the end.
    group_keys, row_counts, workloads, source_counts = zip(
        *sorted(group_stats, key=lambda row: (-row[2], row[0]))
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    total_work = sum(workloads) or 1
    target_partitions = cores * math.ceil(total_work / work_per_task / cores)
    partition_counts = [
        max(1, min(count, math.ceil(load / total_work * target_partitions)))
        for count, load in zip(row_counts, workloads)
    ]
    group_index = (
        array_position(lit(list(group_keys)), col("work_kind")).cast("int") - 1
    )
    offset = get(lit(list(accumulate(partition_counts, initial=0))), group_index)
    num_partitions = get(lit(partition_counts), group_index)
    cycle_index = (
        col("turn") + floor(col("source") * (2 * num_partitions / max(source_counts)))
    ) % (2 * num_partitions)
    partition_id = offset + least(cycle_index, 2 * num_partitions - 1 - cycle_index)
    return indexed.repartitionById(
        sum(partition_counts), partition_id.cast("int")
    ).drop(*work_columns, *position_columns)
