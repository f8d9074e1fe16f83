"""Exact deduplication with hot-key handling, using only built-in Spark functions.

Shuffling by digest sends every copy of a text to the same task. To avoid that skew, a Misra-Gries summary first finds
the few candidate hot digests, and an exact second pass computes their group sizes and winning rows. These are
broadcast, so the other copies are resolved map-side. No shuffled group exceeds ``1 / counters`` of the rows.

Texts are duplicates if their SHA-256 digests match after removing ASCII whitespace. Within a group, the row with the
most code points is kept, with ties broken by the smallest ``doc_id`` (nulls last). Null, empty and blank texts are all
duplicates of each other. If rows tie completely, exactly one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    floor,
    isnull,
    length,
    lit,
    lower,
    nth_value,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from flowcast.llm.columns import WHITESPACE_PATTERN, text_or_empty
from flowcast.llm.frames import unnest_columns, nest_columns
from flowcast.session import checkpoint_dataframe

DEFAULT_NUM_COUNTERS = 1024

# Number of per-partition summaries merged into each intermediate summary before the final merge.
_FAN_IN = 1024


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's winner), ``group_size``, ``kept`` and ``text_sha256``.

    The texts are read once and never shuffled. Other columns are ignored.
    """
    digests = checkpoint_dataframe(
        docs.select(
            _text_digest().alias("digest"), _dedup_sort_key().alias("precedence")
        )
    )
    flagged = _with_hot_key_winners(digests, digests, counters)
    hot_key_duplicates = flagged.filter("outranked").withColumn("kept", lit(False))

    rank_window = Window.partitionBy("digest").orderBy("precedence")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = flagged.filter("NOT outranked").withColumns(
        {
            "winner": first("precedence").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return hot_key_duplicates.unionByName(ranked).select(
        "precedence.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns regardless of their names or types."""
    nested = nest_columns(docs, digest=_text_digest(), precedence=_dedup_sort_key())
    rank_window = Window.partitionBy("digest").orderBy(
        "precedence", xxhash64(col("row").cast("string"))
    )
    return unnest_columns(
        _with_hot_key_winners(
            nested, checkpoint_dataframe(nested.drop("row")), counters
        )
        .filter("NOT outranked")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
    )


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``column``, including all found in over ``1 / (counters + 1)`` of the rows.

    Each value's ``weight`` underestimates its count by at most that fraction of the rows. This uses the mergeable form
    of the summary: sum the counters, subtract the ``counters + 1``-th largest from all of them, and keep those that
    remain positive. It is applied to each input partition, then twice more to merge the summaries.
    """
    weight_window = (
        Window.partitionBy("summary")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = zeroifnull(nth_value("weight", counters + 1).over(weight_window))
    summaries = df.select(col(column).alias("item"), lit(1).alias("weight"))
    for summary_id in (
        spark_partition_id(),
        floor(col("summary") / _FAN_IN),
        col("summary") % 1,
    ):
        summaries = (
            summaries.withColumn("summary", summary_id)
            .repartition("summary")
            .groupBy("summary", "item")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("weight", col("weight") - decrement)
            .filter("weight > 0")
        )
    return summaries.select(col("item").alias(column), "weight")


def _text_digest() -> Column:
    return unhex(sha2(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, ""), 256))


def _dedup_sort_key() -> Column:
    """Build the sort key for a group of duplicates. The row with the smallest key is kept."""
    return struct(
        (-length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def _with_hot_key_winners(
    df: DataFrame, digests: DataFrame, counters: int
) -> DataFrame:
    """Add ``winner`` and ``group_size`` for hot digests, and flag rows that sort after the winner as ``outranked``.

    Both broadcasts have at most ``counters`` rows.
    """
    candidates = misra_gries(digests, "digest", counters)
    winners = checkpoint_dataframe(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("precedence").alias("winner"), count("*").alias("group_size"))
        .filter("group_size > 1")
        .repartition(1)
    )
    is_outranked = coalesce(col("winner") < col("precedence"), lit(False))
    return df.join(broadcast(winners), "digest", "left").withColumn(
        "outranked", is_outranked
    )
