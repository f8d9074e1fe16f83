"""Tests for sequence packing: each chunk is placed once, without gaps or overflow, in minimum-slack bins."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from flowcast.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    minimum_slack_bins,
    pack_pieces,
)
from flowcast.llm.queries import PACKING_VOCABULARY, packed_pieces
from flowcast.llm.vocabulary import load_vocabulary
from tests.llm.corpus import make_document, make_df, make_prose, read_table
from tests.support.compare import (
    assert_same_rows,
    collect_with_schema_check,
    collect_rows,
)


def count_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk["offset"] for chunk in sequence_chunks
        ] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def reference_chunks(rows, tokenizer, capacity=2048):
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            position = {"doc_id": row["doc_id"], "piece": chunk_index, "start": start}
            yield position | {"length": len(chunk), "ids_crc32": zlib.crc32(chunk)}


@given(st.lists(st.integers(1, 40), max_size=30))
def test_each_bin_has_minimum_slack_for_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for combination, n_bins in minimum_slack_bins(Counter(lengths), 40):
        for _ in range(n_bins):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 40
                }
            assert sum(length * count for length, count in combination.items()) == max(
                subset_sums
            )
            remaining.subtract(combination)
    assert not any(remaining.values())


def test_packs_optimally_where_best_fit_decreasing_does_not():
    assert list(minimum_slack_bins({2: 10**12, 3: 2 * 10**12}, 8)) == [
        ({3: 2, 2: 1}, 10**12)
    ]
    assert sum(n_bins for _, n_bins in minimum_slack_bins({2: 4, 3: 2}, 7)) == 2


def test_packs_all_documents_with_low_slack(spark, corpus_dir, tokenizer_named):
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    actual = collect_with_schema_check(packed_pieces(spark, corpus_dir), schema)
    expected = list(
        reference_chunks(
            read_table(corpus_dir, "documents"), tokenizer_named(PACKING_VOCABULARY)
        )
    )
    assert_same_rows(
        [{name: chunk[name] for name in expected[0]} for chunk in actual], expected
    )
    assert (
        count_sequences(actual, 2048)
        <= math.ceil(1.01 * sum(chunk["length"] for chunk in actual) / 2048) + 1
    )


def test_assembled_sequences_contain_chunk_token_ids(spark):
    docs = make_df(
        spark,
        [make_document(n, "a " * n) for n in (14, 15, 16, 31, 32)]
        + [make_document(n, make_prose(n, n)) for n in range(9)],
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs, load_vocabulary(spark, PACKING_VOCABULARY), 16), 16
    )
    chunks = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    assert count_sequences(chunks, 16) == len(sequences)
    assert Counter(chunk["doc_id"] for chunk in chunks if chunk["doc_id"] > 9) == {
        14: 1,
        15: 1,
        16: 2,
        31: 2,
        32: 3,
    }
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        assert sequence["ids"][2 * chunk["offset"] :].startswith(chunk["ids"])
        assert chunk["offset"] in sequence["offsets"]


def test_packing_spreads_skewed_lengths_and_is_partition_independent(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 64, 1 + pmod(hash(id), 64)) AS length"
    )
    baseline = collect_rows(
        pack_pieces(chunks, 64).withColumn("task", spark_partition_id())
    )
    count_sequences(baseline, 64)
    length_partition_pairs = [
        (chunk["length"], chunk.pop("task")) for chunk in baseline
    ]
    assert max(Counter(length_partition_pairs).values()) < 1200
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(pack_pieces(chunks.repartition(5), 64), baseline)


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(None,), (0,), (8,), (9,)], "length int"), 8)
