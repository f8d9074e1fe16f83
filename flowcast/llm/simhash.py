"""SimHash near-deduplication using exact, tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles of equal popcount. Tile pairs are compared in NumPy using XOR and popcount.
Pairs whose popcounts differ by more than the Hamming radius cannot contain a match and are skipped.

Popcount pruning alone would leave nearly half of all tile pairs, so banding is used too: matching fingerprints agree on
at least one of ``radius + 1`` disjoint bit bands, and tiles are built within each (band, value) bucket. Band width
grows with the corpus, keeping comparisons per fingerprint constant up to about 500 million fingerprints. Beyond that,
comparisons increase and tiles grow to keep the shuffle proportional. None of these optimisations affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from flowcast.llm.columns import text_or_empty, to_utf8_bytes
from flowcast.llm.components import connected_components, spanning_edges
from flowcast.llm.frames import unnest_columns, nest_columns
from flowcast.operators.lookup import look_up
from flowcast.operators.workload import repartition_by_key
from flowcast.session import materialise, materialise_compacted

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_SIZE = 1024

_SEED = 42
_TILES_PER_BAND_VALUE = 8
_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed integer) and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the smallest ``doc_id`` in
    the connected component. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are ignored.
    """
    members_df = _assign_components(docs, shingle_words, radius, tile_size)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return look_up(members_df, component_ids_df, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, preserving all columns regardless of name or content.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the row's contents.
    """
    canonical_version = F.min(struct(isnull("doc_id"), "doc_id", "version"))[
        "version"
    ].alias("version")
    canonical_df = (
        _assign_components(docs, shingle_words, radius, tile_size)
        .groupBy("component")
        .agg(canonical_version)
    )
    dedup_window = Window.partitionBy("version").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return unnest_columns(
        nest_columns(docs, version=_row_version())
        .join(canonical_df, "version", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    while hashes := [
        digest(b" ".join(shingle), _SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bit_counts += (
            np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all pairs within ``radius``, but far fewer in dense groups."""
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    tiles_df = materialise(
        _build_tiles(
            materialise_compacted(fingerprints_df.select("fingerprint").distinct()),
            radius,
            tile_size,
        )
    )
    candidate_popcount = explode(sequence("population", col("population") + radius))
    join_keys = ["band", "value", "other_population"]
    tile_pairs_df = (
        tiles_df.withColumn("other_population", candidate_popcount)
        .join(tiles_df.toDF(*join_keys, "other_tile", "others"), join_keys)
        .filter("population < other_population OR tile <= other_tile")
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_tiles, right_tiles = (
                (tile.values.to_numpy() for tile in column) for column in batch.columns
            )
            edges = [
                _compare_tiles(left, right, radius)
                for left, right in zip(left_tiles, right_tiles)
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    # Repartition by tile pair so that a skewed band value is not processed by a single task.
    repartitioned_df = repartition_by_key(
        tile_pairs_df, "population", "tile", *join_keys, "other_tile"
    )
    return repartitioned_df.select("members", "others").mapInArrow(
        compare_tile_pairs, "a long, b long"
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles pairwise and return edges linking each matched fingerprint to the smallest in its component.

    The result is independent of row order, so task retries produce identical edges.
    """
    edges = np.empty((2, 0), np.int64)
    chunk_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    for chunk in (
        left[start : start + chunk_size] for start in range(0, len(left), chunk_size)
    ):
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if len(rows):
            edges = spanning_edges(
                np.concatenate([edges, [chunk[rows], right[columns]]], axis=1)
            )
    return edges


def _build_tiles(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Bucket fingerprints by (``band``, ``value``, ``population``) and split each bucket into tiles of ``members``."""
    band_stride = min(64 // (radius + 1), 32)
    unbanded_tile_size = distinct_df.count() // _TILES_PER_BAND_VALUE
    band_width = min(
        band_stride, max(2, (unbanded_tile_size // tile_size).bit_length())
    )
    tile_size = max(tile_size, unbanded_tile_size >> band_width)
    band_values = [
        shiftright("fingerprint", band * band_stride).bitwiseAND(2**band_width - 1)
        for band in range(radius + 1)
    ]
    banded_df = distinct_df.select(
        "fingerprint",
        bit_count("fingerprint").alias("population"),
        posexplode(array(*band_values)).alias("band", "value"),
    )
    bucket_keys = ["band", "value", "population"]
    tile_counts_df = banded_df.groupBy(*bucket_keys).agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    return (
        look_up(banded_df, tile_counts_df, bucket_keys)
        .groupBy(*bucket_keys, pmod(xxhash64("fingerprint"), "n_tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _row_version() -> Column:
    """Build a row key from ``doc_id`` and a hash of ``text``. Rows with the same id and text share a key."""
    return concat_ws(
        "/", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``version``, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fingerprint = partial(fingerprint, shingle_words=shingle_words)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(text.as_py()) for text in texts), pa.int64()
        )

    fingerprints_df = materialise(
        docs.select(
            "doc_id",
            _row_version().alias("version"),
            fingerprint_udf(to_utf8_bytes()).alias("fingerprint"),
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, radius, tile_size)
    )
    joined_df = look_up(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))
