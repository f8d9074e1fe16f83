"""Tests that exact deduplication yields the same groups regardless of which digests are treated as hot keys."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from flowcast.llm.exact_dedup import drop_copies, mark_exact_duplicates, misra_gries
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    make_df,
    split_words,
)
from tests.support.compare import assert_result, assert_same_rows

ROWS = [
    *make_edge_case_documents(),
    *(make_document(1000 + n, "hot" + " " * (n % 7)) for n in range(60)),
    make_document(1006, "hot" + " " * 6),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            -len(row["text"] or ""),
            row["doc_id"] is None,
            row["doc_id"] or 0,
        ),
    ):
        groups["".join(split_words(row["text"]))].append(row)
    return groups


@pytest.mark.parametrize("counters", [1, 1024])
def test_marked_duplicates_match_python_reference(spark, counters):
    expected = [
        {
            "doc_id": row["doc_id"],
            "keep_id": group[0]["doc_id"],
            "group_size": len(group),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(normalised_text.encode()).hexdigest(),
        }
        for normalised_text, group in group_duplicates(ROWS).items()
        for rank, row in enumerate(group)
    ]
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    assert_result(
        mark_exact_duplicates(make_df(spark, ROWS).repartition(5), counters),
        schema,
        expected,
    )


def test_keeps_canonical_rows_unchanged(spark):
    assert_same_rows(
        drop_copies(make_df(spark, ROWS), counters=3),
        [group[0] for group in group_duplicates(ROWS).values()],
    )


def test_misra_gries_respects_size_and_error_bounds(spark):
    df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "int(100000 / (1 + pmod(hash(id), 100000))) AS value"
    )
    counts = Counter(df.toArrow()["value"].to_pylist())
    counters = 15
    summary = dict(misra_gries(df, "value", counters).collect())
    max_error = 30_000 / (counters + 1)
    assert 3 <= len(summary) <= counters < len(counts)
    assert all(
        count - max_error <= summary.get(value, 0) <= count
        for value, count in counts.items()
    )


def test_hot_key_rows_stay_spread_across_partitions(spark):
    docs = spark.range(0, 9000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    marked_rows = (
        mark_exact_duplicates(docs).withColumn("task", spark_partition_id()).collect()
    )
    hot_rows_per_partition = Counter(
        row.task for row in marked_rows if row.group_size == 3000
    )
    assert (
        sum(hot_rows_per_partition.values()) == 3000
        and max(hot_rows_per_partition.values()) <= 500
    )
