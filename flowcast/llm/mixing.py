"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order, repeated for each epoch, and split into blocks of equal word
count. A source's target determines its quota of blocks. A binary tree over the output shards distributes the quotas: at
each node, a multivariate hypergeometric draw decides how many of each source's blocks go to the left child. Per-shard
counts are therefore distributed as in a global shuffle of all blocks, and sum exactly to the quotas. Each shard takes a
disjoint range from a permutation of each source's blocks, and is then shuffled locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flowcast.llm.columns import null_safe_key, text_or_empty, split_words
from flowcast.llm.frames import unnest_columns, with_offsets, nest_columns
from flowcast.operators.lookup import look_up
from flowcast.operators.workload import repartition_by_key
from flowcast.session import materialise, materialise_compacted

# NumPy's sampler requires a population below one billion, so very large mixes use larger blocks.
_MAX_BLOCKS = 500_000_000
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2_654_435_761
# Bound task memory: sources are hashed into trees of about this size, and each task expands only this many levels.
_SOURCES_PER_TREE = 4096
_LEVELS_PER_TASK = 8


class MixSettings(NamedTuple):
    """Mix configuration. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps passes over a source."""

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    ``sized`` has one row per input row. ``sources`` holds each source's ``source_size``, ``target`` and ``quota``.
    ``draws`` has one row each time a document is sampled, with its ``shard`` and its sort key ``place`` in that shard.
    """

    sized: DataFrame
    sources: DataFrame
    draws: DataFrame
    n_shards: int
    seed: int


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source), splitting the budget according to ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times the source's word count, and the excess is redistributed to the other
    sources by weight. Documents are sampled whole, so a source can miss its target by up to half a document.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. A null text has zero words. Rows with the same ``doc_id``, ``source`` and ``text`` are sampled
    together. The plan depends on the seed, but not on row order or partitioning.
    """
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            null_safe_key("source").alias("source"),
            _shuffle_key(settings.seed).alias("lot"),
            size(split_words(text_or_empty())).cast("long").alias("size"),
        )
    )
    sources = _with_targets(doc_sizes, weights, settings)
    n_words, n_sources = sources.agg(zeroifnull(F.sum("target")), count("*")).first()
    block_words = max(settings.block_words, math.ceil(n_words / _MAX_BLOCKS))
    n_shards = max(settings.min_shards, math.ceil(n_words / settings.shard_words))
    sources = sources.withColumn("quota", ceil(col("target") / block_words))
    blocks = assign_blocks_to_shards(
        sources, n_shards, settings.seed, n_trees=1 + n_sources // _SOURCES_PER_TREE
    )

    # Assign each document to the block containing its midpoint, and sample it only if the midpoint is below the target.
    spans = doc_sizes.groupBy("source", "lot", "doc_id").agg(
        F.sum("size").alias("span")
    )
    midpoint = col("epoch") * col("source_size") + col("before") + col("span") / 2
    draws = (
        look_up(
            with_offsets(spans, "source", ["lot", "doc_id"], col("span")),
            sources,
            ["source"],
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .where(midpoint < col("target"))
        .withColumn("block", floor(midpoint / block_words))
        .transform(look_up, blocks, ["source", "block"])
        .select(
            _document_key(col("lot")).alias("identity"),
            "shard",
            xxhash64("lot", "epoch").alias("place"),
        )
    )
    return MixPlan(doc_sizes, sources, draws, n_shards, settings.seed)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return word counts per input row: ``size``, its source's ``source_size`` and ``target``, and sampled ``taken``."""
    draw_counts = plan.draws.groupBy("identity").agg(count("*").alias("times"))
    return (
        look_up(plan.sized, plan.sources, ["source"])
        .withColumn("identity", _document_key(col("lot")))
        .join(draw_counts, "identity", "left")
        .withColumn("taken", col("size") * zeroifnull("times"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per draw in ``plan``, in one randomly ordered partition per shard."""
    return unnest_columns(
        nest_columns(docs, identity=_document_key(_shuffle_key(plan.seed)))
        .join(plan.draws, "identity")
        .repartitionById(plan.n_shards, col("shard"))
        .sortWithinPartitions("place")
    )


def assign_blocks_to_shards(
    quotas: DataFrame, n_shards: int, seed: int = 0, n_trees: int = 1
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` in a source's ``quota``. Shard sizes differ by at most one block per tree."""
    nodes = quotas.where("quota > 0").select(
        pmod(xxhash64("source"), lit(n_trees)).alias("tree"),
        lit(0).alias("shard"),
        lit(n_shards).alias("width"),
        "source",
        "quota",
        lit(0).cast("long").alias("first"),
        col("quota").alias("n_blocks"),
    )

    def expand_node(node: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            _split_node(node.sort_values("source"), seed, _LEVELS_PER_TASK)
        )

    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_TASK):
        nodes = (
            repartition_by_key(nodes, "tree", "shard")
            .groupBy("tree", "shard")
            .applyInPandas(expand_node, nodes.schema)
        )

    ranks = explode(sequence("first", col("first") + col("n_blocks") - 1))
    block = pmod(col("rank") * _STRIDE + F.hash(lit(seed), "source"), "quota")
    leaves = nodes.repartition("tree", "shard")
    return leaves.withColumn("rank", ranks).select(
        "source", block.alias("block"), "shard"
    )


def _split_node(node: pd.DataFrame, seed: int, levels: int) -> Iterator[pd.DataFrame]:
    """Recursively split a node up to ``levels`` deep and yield the resulting descendants.

    A node covers ``width`` shards starting at ``shard``, and a range of each source's block ranks.
    """
    tree, shard, width = (int(node[name].iat[0]) for name in ("tree", "shard", "width"))
    if width == 1 or not levels:
        yield node
        return
    rng = np.random.default_rng([seed % 2**64, tree, shard, width])
    n_blocks = node["n_blocks"].to_numpy()
    left_width = width // 2
    left_counts = rng.multivariate_hypergeometric(
        n_blocks, (n_blocks.sum() * left_width + rng.integers(width)) // width
    )
    left = node.assign(width=left_width, n_blocks=left_counts)
    right = node.assign(
        width=width - left_width,
        n_blocks=n_blocks - left_counts,
        shard=shard + left_width,
    )
    right["first"] += left_counts
    for child in (left, right):
        if child["n_blocks"].any():
            yield from _split_node(child[child["n_blocks"] > 0], seed, levels - 1)


def _shuffle_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their source."""
    return xxhash64(lit(seed), "doc_id", null_safe_key("source"), text_or_empty())


def _document_key(shuffle_key: Column) -> Column:
    return struct("doc_id", shuffle_key.alias("lot"))


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    weights_by_source = weights.where("weight > 0").groupBy(
        null_safe_key("source").alias("source")
    )
    sources = materialise_compacted(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum(col("weight").cast("double")).alias("weight")),
            "source",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = settings.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level
