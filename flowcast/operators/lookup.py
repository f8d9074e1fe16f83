"""Lookup joins for data with skewed join keys.

Skew does not matter when the lookup table is small enough to broadcast. For larger tables, Spark's skew join
optimisation splits a hot key's partition across tasks, but only if both sides of the join read directly from a shuffle
and no downstream operator relies on its output partitioning. A join that reads from or feeds an aggregation on the
same keys is not split, so its hot key is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowcast.session import checkpoint_dataframe, shuffle_partitions


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, keeping the join eligible for skew optimisation."""
    return _clear_partitioning(
        rows.join(_clear_partitioning(table, keys), list(keys), how), keys
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run an inner ``look_up`` that salts hot keys with a hash of ``spread_by``, regardless of Spark's skew settings.

    A key is hot if its row count exceeds half the average partition size. There are therefore fewer than two hot keys
    per partition, few enough to broadcast. Detecting them costs an extra scan of the key columns of ``rows``.
    """
    keys, n_partitions = list(keys), shuffle_partitions(rows.sparkSession)
    key_counts = checkpoint_dataframe(rows.groupBy(keys).count())
    n_salts = ceil(
        2 * n_partitions * col("count") / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = broadcast(
        key_counts.select(*keys, n_salts.alias("salts")).filter("salts > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("salts")
        )

    left = add_salt(rows, pmod(xxhash64(spread_by), "salts"))
    right = add_salt(table, explode(sequence(lit(0), col("salts") - 1)))
    return look_up(left, right, [*keys, "salt"]).drop("salt")


def _clear_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the key columns in a no-op expression so the planner no longer relies on their existing partitioning."""
    return rows.withColumns({key: greatest(key, lit(None)) for key in keys})
