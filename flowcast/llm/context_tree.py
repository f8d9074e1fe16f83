"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each of the 255 possible decisions has a tree over the preceding bytes.
A node predicts its bits with the Krichevsky-Trofimov (KT) estimator, and its weighted probability is half that estimate
plus half the product of its children's, which mixes all context depths at once. Scoring does not update the counts, so
each text's score is independent of the other scored texts.

Texts are normalized to their words, with A-Z lower-cased and one space after each word, followed by an end marker.

The full tree is never collected. Spark counts n-grams, each a byte with its full context, and partitions them by the
last three context bytes. The weights of each such subtree (a *branch*) are computed within its partition; at the
default depth a branch has at most 256^3 n-grams. The levels above the branches (``crown``) are broadcast: they have at
most 255 * (1 + 256 + 256^2) nodes regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import LongType

from flowcast.llm.arrays import flatten_bytes
from flowcast.llm.columns import WHITE_SPACE
from flowcast.llm.frames import unnest_columns
from flowcast.llm.frequencies import ItemSplitter, count_items, sum_over_items
from flowcast.session import materialise_compacted

DEFAULT_DEPTH = 5
MAX_COMMON_NGRAMS = 1 << 20

_BRANCH_DEPTH = 3
_MAX_DEPTH = 6
_NGRAMS_PER_TASK = 250_000
_NGRAMS_PER_BATCH = 1 << 21

# This byte never occurs in UTF-8. It marks the end of a text and pads the context at the start.
_BOUNDARY_MARKER = b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(
    WHITE_SPACE.encode(), b" " * len(WHITE_SPACE)
).lower()

# A node's key is its context followed by its decision: a 1 bit, then the byte's preceding bits. Dropping the highest
# byte gives the parent's key. The weight is the fraction of the weighted probability due to the node's own estimate.
_NODE_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("zeros", "f8"),
        ("ones", "f8"),
        ("log_weighted", "f8"),
        ("weight", "f8"),
    ]
)


class ContextTree(NamedTuple):
    """A fitted model: the materialised n-gram ``counts`` that define it, and its broadcast top levels (``crown``)."""

    depth: int
    counts: DataFrame
    crown: Broadcast


def fit_context_tree(docs: DataFrame, depth: int = DEFAULT_DEPTH) -> ContextTree:
    """Fit a context tree on the ``text`` column, with contexts of up to ``depth`` bytes.

    A null text contributes only an end marker, and duplicate rows each count. A tree fitted on empty input scores
    8 bits per byte.
    """
    if not _BRANCH_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_BRANCH_DEPTH} to {_MAX_DEPTH}")
    return _build_context_tree(count_items(docs, _ngram_splitter(depth)), depth)


def context_tree_from_counts(
    counts: DataFrame, depth: int = DEFAULT_DEPTH
) -> ContextTree:
    """Build a tree from a fitted tree's saved ``counts``, or from the union of several trees' counts."""
    return _build_context_tree(
        materialise_compacted(counts.groupBy("item").agg(F.sum("n").alias("n"))), depth
    )


def _build_context_tree(counts: DataFrame, depth: int) -> ContextTree:
    sum_cols = ["zeros", "ones", "log_weighted"]

    def compute_branch_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams, gram_counts = _collect_sorted_counts(batches)
        for bit in range(8):
            roots = _compute_branch_weights(grams, gram_counts, bit, depth)[-1]
            parent_keys = _truncate_context(roots["key"], _BRANCH_DEPTH - 1)
            yield pa.record_batch(
                [parent_keys, *(roots[name] for name in sum_cols)], ["key", *sum_cols]
            )

    branch_totals = (
        _repartition_by_branch(counts)
        .mapInArrow(
            compute_branch_roots,
            "key long, zeros double, ones double, log_weighted double",
        )
        .groupBy("key")
        .sum(*sum_cols)
        .toArrow()
    )
    top_levels = _compute_level_weights(
        *(column.to_numpy() for column in branch_totals.columns),
        depths=range(_BRANCH_DEPTH - 1, -1, -1),
    )
    return ContextTree(
        depth, counts, counts.sparkSession.sparkContext.broadcast(top_levels)
    )


def score_context_tree(
    docs: DataFrame, tree: ContextTree, max_common_grams: int = MAX_COMMON_NGRAMS
) -> DataFrame:
    """Replace ``text`` with its encoded length ``n_bytes``, ``bits_per_byte`` and log10 probability ``score``.

    All rows are returned, and identical texts get the same score. A null or blank text counts as one byte, its end
    marker. Contexts unseen in training back off to shorter ones. ``docs`` must have at least one column besides
    ``text``; such columns may be null, and are overwritten if they share a name with an output column.
    """
    totals = sum_over_items(
        docs,
        _ngram_splitter(tree.depth),
        tree.counts,
        partial(code_lengths, tree),
        max_common_grams,
    )
    bits, n_bytes = col("bits"), col("n_items")
    return unnest_columns(
        totals,
        {
            "n_bytes": n_bytes,
            "bits_per_byte": bits / n_bytes,
            "score": -bits * math.log10(2),
        },
    )


def code_lengths(tree: ContextTree, grams: DataFrame) -> DataFrame:
    """For each ``item`` (a big-endian n-gram), return the code length ``bits`` of its last byte given its context."""
    depth, top_levels = tree.depth, tree.crown

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, gram_counts = _collect_sorted_counts(batches)
        query_grams = items[gram_counts == 0]
        is_training = gram_counts > 0
        bits = np.zeros(len(query_grams))
        for bit in range(8):
            levels = (
                _compute_branch_weights(
                    items[is_training], gram_counts[is_training], bit, depth
                )
                + top_levels.value
            )
            bits -= np.log2(
                _mixture_probability(levels, *_leaf_keys_and_bits(query_grams, bit))
            )
        yield pa.record_batch([query_grams, bits], ["item", "bits"])

    combined = tree.counts.unionByName(grams.select("item", lit(0).alias("n")))
    return _repartition_by_branch(combined).mapInArrow(
        score_partition, "item long, bits double"
    )


def _ngram_splitter(depth: int) -> ItemSplitter:
    return ItemSplitter(
        partial(_extract_ngrams, depth=depth),
        LongType(),
        batch_bytes=_NGRAMS_PER_BATCH * 7 // 8,
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> Iterator[pa.Array]:
    """Yield each text's n-grams. They are read as 8-byte windows, so texts are left-padded with seven markers."""
    padding = 7
    data, offsets = _normalize_texts(
        pc.binary_join_element_wise(
            _BOUNDARY_MARKER * padding,
            texts.cast(pa.binary()),
            b" " + _BOUNDARY_MARKER,
            b"",
        )
    )
    is_encoded = np.ones(len(data), bool)
    is_encoded[offsets[:-1, None] + np.arange(padding)] = False
    windows = np.ndarray(len(data) - padding, ">i8", data, strides=1)
    offsets = offsets - padding * np.arange(len(offsets))
    for chunk in (
        slice(start, start + _NGRAMS_PER_BATCH)
        for start in range(0, len(windows), _NGRAMS_PER_BATCH)
    ):
        grams = _truncate_context(windows[chunk], depth)[is_encoded[padding:][chunk]]
        yield pa.LargeListArray.from_arrays(offsets.clip(0, len(grams)), grams)
        offsets = offsets - len(grams)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of padded texts, with A-Z lower-cased and only a single space after each word."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = 1 + np.flatnonzero(
        is_space[1:] & (is_space[:-1] | (data[:-1] == ord(_BOUNDARY_MARKER)))
    )
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _repartition_by_branch(grams: DataFrame) -> DataFrame:
    n_partitions = max(
        grams.sparkSession.sparkContext.defaultParallelism,
        grams.count() // _NGRAMS_PER_TASK,
    )
    return grams.repartition(n_partitions, shiftright("item", 8) % 256**_BRANCH_DEPTH)


def _collect_sorted_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's n-grams in ascending order, along with their counts."""
    chunks = [np.stack([batch["item"], batch["n"]]) for batch in batches]
    grams, gram_counts = np.concatenate([np.empty((2, 0), np.int64), *chunks], axis=1)
    order = np.argsort(grams)
    return grams[order], gram_counts[order]


def _truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Truncate n-grams or node keys to the last ``depth`` bytes of their context."""
    return keys & (256 ** (depth + 1) - 1)


def _leaf_keys_and_bits(grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key for the given bit of each n-gram's last byte, and whether that bit is set."""
    last_byte = grams & 255
    return (
        grams - last_byte + ((256 + last_byte) >> (8 - bit)),
        (last_byte >> (7 - bit)) & 1 == 1,
    )


def _compute_branch_weights(
    grams: np.ndarray, gram_counts: np.ndarray, bit: int, depth: int
) -> list[np.ndarray]:
    keys, is_one = _leaf_keys_and_bits(grams, bit)
    return _compute_level_weights(
        keys,
        gram_counts * ~is_one,
        gram_counts * is_one,
        None,
        range(depth, _BRANCH_DEPTH - 1, -1),
    )


def _compute_level_weights(
    keys, zeros, ones, log_weighted, depths: Sequence[int]
) -> list[np.ndarray]:
    """Compute the sorted nodes at each of ``depths``, bottom-up. ``log_weighted`` is None when starting at leaves."""
    levels = []
    for depth in depths:
        keys, parent_indices = np.unique(
            _truncate_context(keys, depth), return_inverse=True
        )
        zeros = np.bincount(parent_indices, zeros)
        ones = np.bincount(parent_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_weighted is None:
            log_weighted, weight = log_kt, np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(parent_indices, log_weighted))
            log_weighted = log_total - math.log(2)
            weight = np.exp(log_kt - log_total)
        levels.append(
            np.rec.fromarrays(
                [keys, zeros, ones, log_weighted, weight], dtype=_NODE_DTYPE
            )
        )
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.fromiter(map(math.lgamma, uniques), float)[codes]


def _mixture_probability(
    levels: Sequence[np.ndarray], keys: np.ndarray, is_one: np.ndarray
) -> np.ndarray:
    """Mix the estimates along each leaf-to-root path. Nodes unseen in training predict 0.5."""
    probability = np.full(len(keys), 0.5)
    for depth, level in zip(reversed(range(len(levels))), levels):
        indices = pd.Index(level["key"]).get_indexer(_truncate_context(keys, depth))
        found = indices >= 0
        zeros, ones, weight = (
            level[name][indices[found]] for name in ("zeros", "ones", "weight")
        )
        estimate = (np.where(is_one[found], ones, zeros) + 0.5) / (zeros + ones + 1)
        probability[found] = weight * estimate + (1 - weight) * probability[found]
    return probability
