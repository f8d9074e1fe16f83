"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, zeroifnull

from flowcast.session import shuffle_partitions


def nest_columns(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``helper_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in helper_cols.items()),
    )


def unnest_columns(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``extra_cols``, replacing any with the same name."""
    if not extra_cols:
        return df.select("row.*")
    existing_names = {name.lower() for name in df.schema["row"].dataType.names}
    temp_col = "_" * (max(map(len, existing_names)) + 1)
    combined = df.select(
        "row.*",
        struct(*(value.alias(name) for name, value in extra_cols.items())).alias(
            temp_col
        ),
    )
    return combined.drop(*extra_cols).select("*", f"{temp_col}.*").drop(temp_col)


def with_offsets(
    df: DataFrame, key: str, order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``: the running total of ``amount`` over preceding rows with the same ``key``, which must be non-null.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits split each key's rows into even buckets, so a
    skewed key is spread across all tasks, and the result does not depend on the number of buckets.
    ``df`` is read twice.
    """
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumn("slice", shiftright(order_cols[0], 64 - bucket_bits))

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(value).over(window))

    bucket_offsets = (
        bucketed.groupBy(key, "slice")
        .agg(F.sum(amount).alias("total"))
        .select(
            key, "slice", sum_preceding(col("total"), [key], ["slice"]).alias("before")
        )
    )
    return (
        bucketed.join(bucket_offsets, [key, "slice"])
        .withColumn(
            "before", col("before") + sum_preceding(amount, [key, "slice"], order_cols)
        )
        .drop("slice")
    )
