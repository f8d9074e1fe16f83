"""Tests for source mixing: weighted targets, exact quotas, and shards as well mixed as after a full shuffle."""

import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from flowcast.llm.mixing import (
    MixSettings,
    assign_blocks_to_shards,
    apply_mix,
    plan_mix,
    count_sampled_words,
)
from flowcast.llm.queries import source_mix
from tests.llm.corpus import make_document, make_df, read_table, split_words
from tests.support.compare import (
    assert_same_rows,
    collect_with_schema_check,
    collect_rows,
)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while True:
        words_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight int")


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = collect_with_schema_check(source_mix(spark, corpus_dir), schema)
    rows = read_table(corpus_dir, "documents")
    source_by_doc = {
        (row["doc_id"], len(split_words(row["text"]))): row["source"] for row in rows
    }
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[source_by_doc[row["doc_id"], row["size"]]].append(row)
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))

    assert len(actual) == len(rows)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in actual)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


@pytest.mark.parametrize(("n_shards", "n_trees"), [(1, 1), (7, 2), (300, 1)])
def test_assigns_each_block_once_and_balances_shards(spark, n_shards, n_trees):
    quotas = {"hot": 6000, "b": 2999, "c": 3000, "one": 1, "none": 0}
    sources = spark.createDataFrame(quotas.items(), "source string, quota long")
    assignments = assign_blocks_to_shards(
        sources, n_shards, seed=5, n_trees=n_trees
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (name, n) for name, quota in quotas.items() for n in range(quota)
    )
    sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= n_trees
    )
    if n_shards == 300:
        hot_blocks_per_shard = Counter(
            row.shard for row in assignments if row.source == "hot"
        )
        assert statistics.stdev(hot_blocks_per_shard.values()) == pytest.approx(
            math.sqrt(40 * 0.5 * 0.5), rel=0.15
        )


def test_mix_matches_plan_and_shuffles_shards_deterministically(spark, configure):
    rows = [
        make_document(n, "word " * (1 + n % 9), "aabc"[n // 200]) for n in range(800)
    ] + [make_document(800, "unwanted", "d")]
    weights = make_weights_df(
        spark, [("a", 1), ("b", 3), ("b", 3), ("c", 1), ("d", None), ("absent", 9)]
    )
    settings = MixSettings(budget=1.0, max_epochs=2, block_words=16, min_shards=4)
    plan = plan_mix(make_df(spark, rows), weights, settings)
    sampled_word_counts = collect_rows(count_sampled_words(plan))
    mixed_rows = collect_rows(
        apply_mix(make_df(spark, rows), plan).withColumn("shard", spark_partition_id())
    )

    expected_doc_counts = Counter(
        {row["doc_id"]: row["taken"] // row["size"] for row in sampled_word_counts}
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == +expected_doc_counts
    words_per_source = Counter(
        row["source"] for row in mixed_rows for _ in split_words(row["text"])
    )
    assert words_per_source == pytest.approx(
        {"a": 1000, "b": 2000, "c": 1000}, rel=0.02
    )
    for shard in range(4):
        sources = [row["source"] for row in mixed_rows if row["shard"] == shard]
        assert sum(a != b for a, b in pairwise(sources)) > len(mixed_rows) / 10

    configure({"spark.sql.shuffle.partitions": "3"})
    reordered_df = make_df(spark, rows[::-1]).repartition(5)
    rerun_rows = apply_mix(
        reordered_df, plan_mix(reordered_df, weights, settings)
    ).collect()
    assert [row.doc_id for row in rerun_rows] == [row["doc_id"] for row in mixed_rows]
    with pytest.raises(AssertionError):
        assert_same_rows(
            count_sampled_words(
                plan_mix(reordered_df, weights, settings._replace(seed=1))
            ),
            sampled_word_counts,
        )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = make_df(
        spark,
        [
            make_document(1, "a b c", None),
            make_document(2, "d", "x"),
            make_document(3, None, "wordless"),
        ],
    )
    plan = plan_mix(
        docs,
        make_weights_df(spark, [(None, 1), ("x", 1), ("wordless", 1)]),
        MixSettings(budget=9, max_epochs=3),
    )
    assert sorted(row[-2:] for row in count_sampled_words(plan).collect()) == [
        (0, 0),
        (3, 3),
        (9, 9),
    ]
