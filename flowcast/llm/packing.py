"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

For each sequence, a subset-sum search over the remaining lengths finds the fullest combination that fits and removes
it from the pool. The search needs only a histogram of piece lengths, which has at most ``capacity`` entries. Spark
computes the histogram, the driver builds a packing plan from it, and Spark assigns the pieces of each length to their
planned slots. Packing is therefore global and independent of how the corpus is partitioned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowcast.llm.arrays import lengths_to_offsets, split_batches
from flowcast.llm.columns import to_utf8_bytes
from flowcast.llm.frames import unnest_columns, with_offsets, nest_columns
from flowcast.llm.vocabulary import BATCH_BYTES, Vocabulary
from flowcast.session import checkpoint_dataframe

CAPACITY = 2048

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row's ``text``, append the EOS token, and split into pieces of at most ``capacity`` tokens.

    Each output row has ``doc_id``, ``piece`` (its index), ``start`` (its token offset in the document), ``length``,
    ``ids`` (token ids serialized in the vocabulary's dtype) and ``ids_crc32`` (the checksum of the ids as little-endian
    uint32). Null text yields one piece containing only the EOS token. Duplicate rows yield duplicate pieces, and other
    columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in split_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
            )
            pieces = np.split(
                ids, (offsets[row_indices] + piece_indices * capacity)[1:]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": [len(piece) for piece in pieces],
                    "ids": [piece.tobytes() for piece in pieces],
                    "ids_crc32": [zlib.crc32(piece.astype("<u4")) for piece in pieces],
                }
            )

    return docs.select(
        col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length``, adding a zero-based ``sequence_id`` and the ``offset`` within that sequence.

    Sequences are contiguous and hold at most ``capacity`` tokens. Every row gets its own slot, including duplicates.
    Rows of equal length are assigned in hash order, so the result is deterministic. Raises ``ValueError`` if a length
    is null or outside 1 to ``capacity``. Other columns may be null; those named like an added column are overwritten.
    """
    length = col("length").cast("long")
    nested_df = nest_columns(pieces, length=when(length.between(1, capacity), length))
    nested_df = checkpoint_dataframe(
        nested_df.withColumn("lot", xxhash64(col("row").cast("string")))
    )
    length_counts = dict(nested_df.groupBy("length").count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan has one row per (combination, length), so it scales with the capacity rather than the corpus size.
    plan_columns = [
        "planned_length",
        "first_rank",
        "n_places",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ]
    assignments = np.array(
        list(_plan_bin_assignments(length_counts, capacity)), np.int64
    ).reshape(-1, len(plan_columns))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(assignments.T), plan_columns)
    )

    slot_index = col("before") - col("first_rank")
    join_condition = (
        (col("length") == col("planned_length"))
        & (slot_index >= 0)
        & (slot_index < col("n_places"))
    )
    slot_in_sequence = slot_index % col("per_sequence")
    new_columns = {
        "sequence_id": col("first_sequence")
        + call_function("div", slot_index, col("per_sequence")),
        "offset": col("first_offset") + slot_in_sequence * col("length"),
    }
    return unnest_columns(
        with_offsets(nested_df, "length", ["lot"], lit(1)).join(
            broadcast(plan_df), join_condition
        ),
        new_columns,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return grouped_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Pack a length histogram into bins, yielding each ``{length: count}`` combination and its number of bins.

    A combination remains optimal while enough of its pieces are left, so it is reused without repeating the search.
    Each step at least halves the remaining count of some length, so there are at most 64 combinations per length.
    """
    remaining = dict(sorted(length_counts.items()))
    while remaining:
        combination = _find_fullest_combination(remaining, capacity)
        n_bins = min(
            remaining[length] // n_used for length, n_used in combination.items()
        )
        for length, n_used in combination.items():
            remaining[length] -= n_bins * n_used
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def _find_fullest_combination(
    length_counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the combination with the least slack. ``length_counts`` must be sorted by ascending length.

    Ties are broken in favour of longer pieces, since shorter ones can still fill gaps in later bins.
    """
    capacity_mask = (2 << capacity) - 1
    # Subset-sum bitset: bit s is set if pieces of the lengths seen so far can sum to s.
    reachable_sums, sums_history = 1, []
    for length, count in length_counts.items():
        sums_history.append((length, reachable_sums))
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            reachable_sums |= reachable_sums << (group_size * length) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size

    combination = {}
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(sums_history):
        if length > remaining_sum:
            continue
        n_used = min(length_counts[length], remaining_sum // length)
        while not previous_sums >> (remaining_sum - n_used * length) & 1:
            n_used -= 1
        if n_used:
            combination[length] = n_used
            remaining_sum -= n_used * length
    return combination


def _plan_bin_assignments(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one plan row per (combination, length), mapping a range of piece ranks to sequences and offsets."""
    next_rank = dict.fromkeys(length_counts, 0)
    next_sequence = 0
    for combination, n_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, n_used in combination.items():
            yield length, next_rank[
                length
            ], n_bins * n_used, next_sequence, n_used, offset
            next_rank[length] += n_bins * n_used
            offset += n_used * length
        next_sequence += n_bins
