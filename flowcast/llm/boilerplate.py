"""Line-level deduplication by per-site frequency: lines shared by many of a site's pages are removed as boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from flowcast.llm.columns import WHITE_SPACE, null_safe_key, let, text_or_empty
from flowcast.llm.frames import unnest_columns, nest_columns
from flowcast.operators.lookup import look_up
from flowcast.session import materialise_compacted


def remove_boilerplate(
    docs: DataFrame, site: str | Column, max_ratio: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages of the same ``site``.

    ``site`` is a column name or an expression such as ``url_host(col("url"))``. A line must also appear on at least
    ``min_pages`` pages, since on a small site every line exceeds the ratio. Lines are split on ``\\n``, counted once
    per page, and compared by 64-bit hash after trimming whitespace. Blank lines are always kept.

    Every row is returned, with the cleaned ``text``, ``n_lines`` and ``n_dropped_lines``. Null text becomes an empty
    string and counts as a page, as does each duplicate row. Rows with a null site are grouped as one site. A line
    exactly at ``max_ratio`` is kept. Other columns may be null, and are overwritten by added columns of the same name.

    Counting shuffles only hashes, after partial aggregation within each task. Regardless of page count, a site has at
    most ``1 / max_ratio`` times as many boilerplate lines as its average page has lines.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages = nest_columns(
        docs, site=null_safe_key(site), lines=split(text_or_empty(), "\n")
    )
    joined = look_up(
        pages,
        materialise_compacted(_boilerplate_by_site(pages, max_ratio, min_pages)),
        ["site"],
        "left",
    )
    cleaned = joined.select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        F.filter("lines", lambda line: ~let(_line_hash(line), _is_boilerplate)).alias(
            "kept"
        ),
    )
    added_columns = {
        "text": array_join("kept", "\n"),
        "n_lines": col("n_lines"),
        "n_dropped_lines": col("n_lines") - size("kept"),
    }
    return unnest_columns(cleaned, added_columns)


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return let(
        btrim(line, lit(WHITE_SPACE)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's sorted boilerplate line ``hashes`` and the ``strides`` for a binary search over them."""
    # Emit one null sentinel per page, so the same aggregation also counts the site's pages.
    distinct_hashes = array_union(
        transform("lines", _line_hash), array(lit(None).cast("long"))
    )
    page_counts = materialise_compacted(
        pages.select("site", explode(distinct_hashes).alias("hash"))
        .groupBy("site", "hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    site_totals = page_counts.filter("hash IS NULL").select(
        "site", col("n_pages").alias("site_pages")
    )
    exponents = sequence(ceil(log2(size("hashes"))), lit(0))
    return (
        look_up(page_counts.filter("hash IS NOT NULL"), site_totals, ["site"])
        .filter(col("n_pages") / col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("hash")).alias("hashes"))
        .withColumn(
            "strides",
            transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")),
        )
    )


def _is_boilerplate(line_hash: Column) -> Column:
    """Binary search the site's ``hashes`` for ``line_hash``. A linear scan is quadratic on long duplicate pages."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get("hashes", index + stride) <= line_hash, index + stride
        ).otherwise(index)

    return coalesce(
        get("hashes", aggregate("strides", lit(0), advance)) == line_hash, lit(False)
    )
