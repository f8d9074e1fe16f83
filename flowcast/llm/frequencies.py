"""Spark helpers for count-based models: count the items in texts, and sum per-item values over each text.

A model's lookup table grows with the corpus and is too large to broadcast, while joining every item of every text would
shuffle many times the corpus size. Instead, a bounded number of the most frequent items is broadcast and looked up
map-side. Only the remaining items are joined. They are few and include no hot keys, and both paths give exact sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from flowcast.llm.arrays import lengths_to_offsets, split_batches
from flowcast.llm.columns import to_utf8_bytes
from flowcast.operators.lookup import look_up
from flowcast.session import materialise, materialise_compacted

# Longer items are joined regardless of frequency, so the broadcast size is also bounded in bytes.
_MAX_COMMON_ITEM_LENGTH = 48
# Approximate cap on the counts a task buffers for pre-aggregation, which is cheaper than aggregating them in Spark.
_MAX_BUFFERED_COUNTS = 1_200_000
# Batch size for integer lookups, small enough to keep the intermediate arrays in the CPU cache.
_LOOKUPS_PER_BATCH = 1 << 14
# 2^64 divided by the golden ratio, for multiplicative hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ItemSplitter(NamedTuple):
    """A tokenizer: ``split`` maps an array of about ``batch_bytes`` of UTF-8 texts to a list of ``type`` items per text.

    It may yield the items of very long texts in chunks. Each chunk contains a list for every text and continues where
    the previous chunk ended.
    """

    split: Callable[[pa.Array], Iterable[pa.Array]]
    type: DataType
    batch_bytes: int


def count_items(docs: DataFrame, splitter: ItemSplitter) -> DataFrame:
    """Return a materialised table of each ``item`` and its occurrence count ``n`` across the texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, "text", splitter.batch_bytes):
            for item_lists in splitter.split(batch["text"]):
                buffer.append(_count_values(item_lists.flatten()))
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    buffer = _merge_counts(buffer)
                    if 2 * sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                        yield from buffer
                        buffer = []
        yield from buffer

    schema = StructType(
        [StructField("item", splitter.type), StructField("n", LongType())]
    )
    partial_counts = docs.select(to_utf8_bytes().alias("text")).mapInArrow(
        count_partition, schema
    )
    return materialise_compacted(
        partial_counts.groupBy("item").agg(F.sum("n").alias("n"))
    )


def sum_over_items(
    docs: DataFrame,
    splitter: ItemSplitter,
    counts: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    max_common: int,
) -> DataFrame:
    """For each document, return its non-``text`` columns as the struct ``row``, ``n_items`` and its summed item values.

    ``evaluate`` adds double columns to a table of distinct items, and each of those columns is summed. Up to
    ``max_common`` of the most frequent items in ``counts`` are broadcast.
    """
    common_items = evaluate(_most_frequent_items(counts, max_common)).toArrow()
    value_cols = [name for name in common_items.column_names if name != "item"]
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        common_items.combine_chunks()
    )

    def sum_common_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common_broadcast.value
        find_indices = _build_index_lookup(table["item"])
        # Rare items have index -1, which selects the 0 appended here.
        lookups = [np.append(table[name].to_numpy(), 0.0) for name in value_cols]
        for batch in split_batches(batches, "text", splitter.batch_bytes):
            (n_items, n_rare), sums, rare_items = (
                np.zeros((2, len(batch)), int),
                np.zeros((len(value_cols), len(batch))),
                [],
            )
            for item_lists in splitter.split(batch["text"]):
                items, offsets = item_lists.flatten(), lengths_to_offsets(
                    item_lists.value_lengths()
                )
                indices = find_indices(items)
                rare_positions = np.flatnonzero(indices < 0)
                rare_items.append(items.take(rare_positions))
                n_items += np.diff(offsets)
                n_rare += np.diff(np.searchsorted(rare_positions, offsets))
                sums += [_sum_segments(lookup[indices], offsets) for lookup in lookups]
            rare_items = pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), pa.concat_arrays(rare_items)
            )
            yield pa.record_batch(
                [batch["row"], n_items, rare_items, *sums], schema.names
            )

    nested = docs.withColumn("text", to_utf8_bytes()).select(
        struct("*").dropFields("text").alias("row"), "text"
    )
    schema = StructType(
        [
            nested.schema["row"],
            StructField("n_items", LongType()),
            StructField("rest", ArrayType(splitter.type)),
        ]
        + [StructField(name, DoubleType()) for name in value_cols]
    )
    partial_sums = materialise(
        nested.mapInArrow(sum_common_items, schema).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )

    rare_items = partial_sums.select("row_id", explode("rest").alias("item"))
    rare_sums = (
        look_up(
            rare_items,
            evaluate(materialise_compacted(rare_items.select("item").distinct())),
            ["item"],
        )
        .groupBy("row_id")
        .agg(*(F.sum(name).alias(f"rest_{name}") for name in value_cols))
    )
    totals = [
        (col(name) + zeroifnull(col(f"rest_{name}"))).alias(name) for name in value_cols
    ]
    return partial_sums.join(rare_sums, "row_id", "left").select(
        "row", "n_items", *totals
    )


def _count_values(items: pa.Array) -> pa.RecordBatch:
    """Count each item's occurrences, using the faster method for its type: sorting integers or hashing strings."""
    if pa.types.is_integer(items.type):
        return pa.record_batch(
            list(np.unique(items.to_numpy(), return_counts=True)), ["item", "n"]
        )
    return pa.record_batch(pc.value_counts(items).flatten(), ["item", "n"])


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    summed = (
        pa.Table.from_batches(counts)
        .group_by("item", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return summed.select(["item", "n_sum"]).rename_columns(["item", "n"]).to_batches()


def _most_frequent_items(counts: DataFrame, max_items: int) -> DataFrame:
    """Return up to ``max_items`` of the most frequent items, taking the cutoff from a histogram of about 250 bins."""
    count_bin = floor(4 * log2("n"))
    min_bin, n_items = float("inf"), 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_items += bin_size
        if n_items > max_items:
            break
        min_bin = bin_id
    is_short = octet_length(col("item").cast("string")) <= _MAX_COMMON_ITEM_LENGTH
    return counts.where((count_bin >= min_bin) & is_short).select("item")


def _build_index_lookup(keys: pa.ChunkedArray) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps items to their indices in ``keys``, or -1 if absent."""
    if pa.types.is_integer(keys.type) and len(keys):
        return _build_numeric_lookup(keys.to_numpy())
    return (
        lambda items: pc.index_in(items, keys.cast(items.type)).fill_null(-1).to_numpy()
    )


def _build_numeric_lookup(keys: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """Build a hash lookup for integer keys. Most take one probe; collisions fall back to an overflow index."""
    hash_bits = len(keys).bit_length() + 2

    def hash_to_slots(numbers: np.ndarray) -> np.ndarray:
        return (
            numbers.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> (64 - hash_bits)
        ).view(np.int64)

    hash_table = np.zeros(1 << hash_bits, np.int32)
    hash_table[hash_to_slots(keys)] = np.arange(len(keys))
    collisions = np.flatnonzero(keys[hash_table[hash_to_slots(keys)]] != keys)
    overflow = pd.Index(keys[collisions])
    overflow_indices = np.append(collisions, -1)

    def find_indices(items: pa.Array) -> np.ndarray:
        numbers = items.to_numpy()
        indices = np.empty(len(items), np.intp)
        is_miss = np.empty(len(items), bool)
        for chunk in (
            slice(start, start + _LOOKUPS_PER_BATCH)
            for start in range(0, len(items), _LOOKUPS_PER_BATCH)
        ):
            indices[chunk] = hash_table.take(hash_to_slots(numbers[chunk]))
            is_miss[chunk] = keys.take(indices[chunk]) != numbers[chunk]
        misses = np.flatnonzero(is_miss)
        indices[misses] = overflow_indices[overflow.get_indexer(numbers[misses])]
        return indices

    return find_indices


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
