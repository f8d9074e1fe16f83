"""Approximate nearest neighbour search over unit-length profiles, avoiding an all-pairs comparison.

Stations are sorted along several randomly rotated and shifted Z-order curves, which tend to keep similar profiles
close together (Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in MapReduce", 2012). Each curve is
partitioned by rank into equal-sized blocks, even when many profiles are similar, and a task finds each station's
nearest neighbours within its block. Each station is then also compared with its neighbours' neighbours (Dong,
Charikar and Li, 2011). Recall is estimated against an exact search for a sample of stations, and both steps are
repeated with new curves until it reaches the target. Block size is independent of the number of stations.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from flowcast.operators.lookup import look_up
from flowcast.operators.running import with_running_aggregates
from flowcast.session import checkpoint_dataframe, materialise

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "station_code string, neighbour_code string, similarity double"
_CURVES_PER_PASS = 8
_CURVE_DIRECTIONS = 16
# Abort the search after this many consecutive passes with no improvement in recall.
_PATIENCE = 3


def find_nearest_neighbours(
    profiles: DataFrame,
    k: int,
    tolerance: float = 0.0005,
    target_recall: float = 0.97,
    block_size: int = 32,
    sample_size: int = 256,
) -> DataFrame:
    """Find ``k`` neighbours per station ``profile``, with their exact ``similarity`` (dot product) and rank ``place``.

    A neighbour counts towards recall if its similarity is at most ``tolerance`` below that of the true k-th neighbour.
    The search stops once recall on ``sample_size`` stations reaches ``target_recall``, and raises ``RuntimeError`` if
    it stalls below the target.
    """
    profiles = checkpoint_dataframe(profiles)
    n_stations = profiles.count()
    n_blocks = max(1, n_stations // max(block_size, k + 1))
    neighbours, recalls = None, []
    while len(recalls) <= _PATIENCE or recalls[-1] > recalls[-1 - _PATIENCE]:
        pairs = _search_blocks(
            _assign_blocks(profiles, n_stations, n_blocks, seed=len(recalls)), k
        )
        neighbours = materialise(
            _keep_top_k(
                (
                    pairs
                    if neighbours is None
                    else pairs.unionByName(neighbours.drop("place"))
                ),
                k,
            )
        )
        neighbours = materialise(
            _keep_top_k(
                _neighbours_of_neighbours(profiles, neighbours).unionByName(
                    neighbours.drop("place")
                ),
                k,
            )
        )
        recalls.append(
            _estimate_recall(profiles, neighbours, k, tolerance, sample_size)
        )
        log.info(
            "after pass %d, %.1f%% of the audited neighbours are good",
            len(recalls),
            100 * recalls[-1],
        )
        if recalls[-1] >= target_recall:
            return neighbours
    raise RuntimeError(
        f"the search stalled at a recall of {recalls[-1]:.1%}; try a larger block_size"
    )


def _neighbours_of_neighbours(profiles: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Score the pairs one or two hops apart in ``neighbours``, in both directions: at most 2k(k + 1) per station."""

    def compute_similarity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (
                np.stack(batch.pop(name).to_list()) for name in ("profile", "other")
            )
            yield batch.assign(similarity=(left * right).sum(axis=1))

    pair_keys = ["station_code", "neighbour_code"]
    one_hop = neighbours.select(pair_keys)
    two_hop = look_up(
        one_hop.toDF("station_code", "via"),
        one_hop.toDF("via", "neighbour_code"),
        ["via"],
    )
    pairs = (
        one_hop.union(two_hop.select(pair_keys))
        .where("station_code != neighbour_code")
        .distinct()
    )
    pairs = look_up(
        pairs.join(profiles, "station_code"),
        profiles.toDF("neighbour_code", "other"),
        ["neighbour_code"],
    )
    directed_pairs = (
        struct(col(a).alias(pair_keys[0]), col(b).alias(pair_keys[1]))
        for a, b in (pair_keys, pair_keys[::-1])
    )
    return pairs.mapInPandas(compute_similarity, _PAIR_SCHEMA).select(
        inline(array(*directed_pairs)), "similarity"
    )


def _top_k_candidates(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's ``k`` most similar candidates, or ``k + 1`` if there is no self-match to exclude."""
    left = np.stack(queries["profile"].to_list())
    right = np.stack(candidates["profile"].to_list())
    n_selected = min(k + 1, len(right))
    candidate_indices = np.argpartition(left @ right.T, -n_selected, axis=1)[
        :, -n_selected:
    ].ravel()
    query_indices = np.repeat(np.arange(len(left)), n_selected)
    pairs = pd.DataFrame(
        {
            "station_code": queries["station_code"].to_numpy()[query_indices],
            "neighbour_code": candidates["station_code"].to_numpy()[candidate_indices],
            # Sum each pair separately so its similarity is bit-identical in every block where it appears.
            "similarity": (left[query_indices] * right[candidate_indices]).sum(axis=1),
        }
    )
    return pairs[pairs["station_code"] != pairs["neighbour_code"]]


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("station_code").orderBy(desc("similarity"), "neighbour_code")
    )
    return (
        pairs.repartition("station_code")
        .distinct()
        .withColumn("place", rank)
        .where(col("place") <= k)
    )


def _search_blocks(blocked_profiles: DataFrame, k: int) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("station_code")
        return _top_k_candidates(block, block, k)

    return blocked_profiles.groupBy("curve", "block").applyInPandas(
        search_block, _PAIR_SCHEMA
    )


def _assign_blocks(
    profiles: DataFrame, stations: int, n_blocks: int, seed: int
) -> DataFrame:
    """Assign each station to a ``block`` on every ``curve``, returning one row per station and curve."""

    def compute_z_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["profile"].to_list())
            for curve in range(_CURVES_PER_PASS):
                rng = np.random.RandomState([seed, curve])
                directions = np.linalg.qr(
                    rng.normal(size=(points.shape[1], _CURVE_DIRECTIONS))
                )[0]
                # Projections lie in [-1, 1]; after a random shift they fit a 16-bit grid over [0, 4).
                cells = (
                    (points @ directions + 1 + 2 * rng.rand(directions.shape[1]))
                    * 2**14
                ).astype(">u2")
                bits = (
                    np.unpackbits(cells[..., None].view(np.uint8), axis=2)
                    .swapaxes(1, 2)
                    .reshape(len(points), -1)
                )
                positions = [row.tobytes() for row in np.packbits(bits, axis=1)]
                yield pd.DataFrame(
                    {
                        "station_code": batch["station_code"],
                        "curve": curve,
                        "position": positions,
                    }
                )

    positions_df = profiles.mapInPandas(
        compute_z_order, "station_code string, curve int, position binary"
    )
    ranked_df = with_running_aggregates(
        positions_df, ["curve"], ["position", "station_code"], {"rank": ("sum", lit(1))}
    )
    block = floor(col("rank") * n_blocks / stations).alias("block")
    return ranked_df.select("station_code", "curve", block).join(
        profiles, "station_code"
    )


def _estimate_recall(
    profiles: DataFrame,
    neighbours: DataFrame,
    k: int,
    tolerance: float,
    sample_size: int,
) -> float:
    """Estimate recall against an exact search for a sample of stations. Return 1 if the sample has no neighbours."""
    sample_rows = profiles.orderBy(xxhash64("station_code")).take(sample_size)
    sample_pdf = pd.DataFrame(sample_rows, columns=profiles.columns)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_top_k_candidates(sample_pdf, batch, k) for batch in batches)

    rank = row_number().over(
        Window.partitionBy("station_code").orderBy(desc("similarity"))
    )
    exact_top_k = (
        profiles.mapInPandas(search_batches, _PAIR_SCHEMA)
        .withColumn("place", rank)
        .where(col("place") <= k)
    )
    thresholds = exact_top_k.groupBy("station_code").agg(
        (F.min("similarity") - tolerance).alias("bar")
    )
    recall = avg((col("similarity") >= col("bar")).cast("int"))
    return (
        neighbours.join(thresholds, "station_code")
        .agg(coalesce(recall, lit(1.0)))
        .first()[0]
    )
