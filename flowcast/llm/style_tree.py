"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of each host are merged into one tree. For each node, Spark counts its *styles* (the child sequences it has
across pages) and its texts. These counts give two entropy-based scores, both between 0 and 1:

- *Presentation* importance is the entropy of the node's styles.
- *Content* importance is one minus the entropy of its texts' distribution over the site's pages: 1 for text unique to
  one page, and nearly 0 for text that appears on every page.

A branch has low importance if both its styles and its texts repeat. Such branches are pruned from every page.

Entropy cannot detect user comments or rotating ads, and gives no signal for a single-page host. Elements that the
markup identifies as boilerplate, or places outside the article, are therefore also treated as unimportant.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log,
    make_valid_utf8,
    when,
)

from flowcast.llm.arrays import split_batches
from flowcast.llm.columns import text_or_empty, url_host
from flowcast.llm.dom import Element, Page, hash_text
from flowcast.llm.frames import unnest_columns, nest_columns
from flowcast.operators.lookup import look_up
from flowcast.session import materialise_compacted

IMPORTANCE_THRESHOLD = 0.4
MIN_SHARE = 0.001

# For a node with n styles, presentation importance has weight 1 - ATTENUATION^n relative to its descendants.
_ATTENUATION = 0.9
# Outside an article, elements with a link density above this are treated as menus.
_MENU_LINK_SHARE = 0.7
# A header inside an element with one of these tags, roles or names belongs to the article rather than the site.
_CONTENT_NAMES = frozenset(["article", "entry", "main", "post", "story"])

_FEATURE_COLUMNS = ["node", "parent", "is_text", "feature", "chars"]
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")


def build_site_style_trees(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Build and materialise one style tree per ``host``: its ``nodes`` and their ``content`` and ``branch`` scores.

    All rows of ``pages`` (url, html) with a host are counted, including duplicates. A node is part of the site template
    if it appears on at least two pages and at least ``min_share`` of the host's pages. Other nodes default to full
    importance and are omitted. This bounds a tree at ``1 / min_share`` times the node count of an average page,
    regardless of how many pages the host has.
    """
    features_df = (
        pages.select(
            url_host(col("url")).alias("host"),
            make_valid_utf8(text_or_empty("html")).alias("html"),
        )
        .where("host != ''")
        .mapInArrow(
            _extract_node_features,
            ", ".join(["host string", *(f"{name} long" for name in _FEATURE_COLUMNS)]),
        )
    )
    n = col("n")
    chars = col("chars")
    is_text = col("is_text") == 1
    node_stats_df = materialise_compacted(
        features_df.groupBy("host", "node", "parent", "is_text", "feature")
        .agg(count("*").alias("n"), F.sum("chars").alias("chars"))
        .groupBy("host", "node", "parent")
        .agg(
            F.sum(when(~is_text, n)).alias("n_pages"),
            count_if(~is_text).alias("n_styles"),
            F.sum(when(~is_text, n * log(n))).alias("style_repeats"),
            F.sum(when(~is_text, chars)).alias("branch_chars"),
            F.sum(when(is_text, chars * log(n)).otherwise(0.0)).alias("text_spread"),
            F.sum(when(is_text, chars).otherwise(0)).alias("own_chars"),
        )
        .where("n_pages > 1 AND branch_chars > 0")
    )
    page_counts_df = node_stats_df.where("node = 0").select(
        "host", col("n_pages").alias("site_pages")
    )

    # Use the page count plus one as the log base, so that small samples never reach maximum entropy.
    n_pages = col("n_pages")
    site_pages = col("site_pages")
    style_entropy = (log(n_pages) - col("style_repeats") / n_pages) / log(n_pages + 1)
    return materialise_compacted(
        look_up(node_stats_df, page_counts_df, ["host"])
        .where(n_pages >= min_share * site_pages)
        .withColumn(
            "presentation", style_entropy * (1 - F.pow(lit(_ATTENUATION), "n_styles"))
        )
        .withColumn("repeated_chars", col("text_spread") / log(site_pages + 1))
        .groupBy("host")
        .applyInPandas(
            _compute_importances,
            "host string, nodes array<long>, content array<double>, branch array<double>",
        )
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Add each page's main ``text``, using ``trees`` from an earlier crawl or building them from ``pages`` (url, html).

    A branch is pruned if its importance is below ``threshold`` times that of the page's main text. Because the cutoff
    is relative, duplicate pages keep their text. HTML character references are decoded, whitespace is collapsed, and
    blocks are joined with a space.

    All rows are preserved. Null html yields an empty string. If the URL is null or has no host, extraction relies on
    markup alone. Other columns may be null, and an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def main_text_udf(
        htmls: pa.Array,
        nodes: pa.Array,
        content_scores: pa.Array,
        branch_scores: pa.Array,
    ) -> pa.Array:
        def extract_page_text(html, *tree):
            node_ids, *importances = (column.as_py() or () for column in tree)
            return main_text(
                Page(html.as_py()),
                *(dict(zip(node_ids, values)) for values in importances),
                threshold,
            )

        return pa.array(
            map(extract_page_text, htmls, nodes, content_scores, branch_scores),
            pa.string(),
        )

    trees = build_site_style_trees(pages) if trees is None else trees
    joined_df = look_up(
        nest_columns(pages, host=url_host(col("url"))), trees, ["host"], "left"
    )
    html = make_valid_utf8(text_or_empty("row.html"))
    return unnest_columns(
        joined_df, {"text": main_text_udf(html, "nodes", "content", "branch")}
    )


def main_text(
    page: Page,
    content_scores: Mapping[int, float],
    branch_scores: Mapping[int, float],
    threshold: float,
) -> str:
    """Return a page's text after pruning low-importance branches. Nodes missing from a score mapping default to 1."""
    importance = {
        element: content_scores.get(element.node, 1.0)
        for element in _find_content_candidates(page)
    }
    if not importance:
        return ""
    main, headline = _find_main_and_headline(page, importance, threshold)
    min_importance = threshold * importance[main]
    main_path = set(main.lineage())

    article_elements = _descendants(page, _find_article_roots(page, main, headline))
    pruned = set()
    for element in page.elements.values():
        if element.parent in pruned or (
            element not in main_path
            and branch_scores.get(element.node, 1.0) < min_importance
        ):
            pruned.add(element)
    content_elements = {
        element
        for element in article_elements - pruned | {headline}
        if importance.get(element, -1.0) >= min_importance
    }
    # Keep a headline inside an article even if it repeats across pages. Only one outside can be the site name.
    if headline in _descendants(page, _find_by_tag_or_role(page, "article")):
        content_elements.add(headline)
    return " ".join(
        text for element, text in page.blocks if element in content_elements
    )


def _extract_node_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each node of each page, emit a style row with its subtree's text length and one row per distinct text."""
    for batch in split_batches(batches, "html", 2 << 20):
        rows = []
        for page_index, html in enumerate(batch["html"].to_pylist()):
            page, chars_by_text = Page(html), Counter()
            for element, text in page.blocks:
                # Strip digits from short texts, which often differ only by a date or counter.
                chars_by_text[
                    element,
                    hash_text(
                        text.translate(_STRIP_DIGITS_TABLE) if len(text) < 100 else text
                    ),
                ] += len(text)
            features = [
                (element, 0, element.style, chars)
                for element, chars in _count_branch_chars(page).items()
            ]
            features += [
                (element, 1, text_hash, chars)
                for (element, text_hash), chars in chars_by_text.items()
            ]
            rows += [
                (page_index, element.node, (element.parent or element).node, *rest)
                for element, *rest in features
            ]
        page_indices, *columns = np.array(rows, np.int64).T
        yield pa.record_batch(
            [batch["host"].take(page_indices), *columns], ["host", *_FEATURE_COLUMNS]
        )


def _compute_importances(tree: pd.DataFrame) -> pd.DataFrame:
    """Score one host's nodes by summing repeated text bottom-up and discounting it by presentation importance."""
    repeated_chars = dict(zip(tree["node"], tree["repeated_chars"]))
    children: dict[int, list] = {}
    for node in tree.itertuples():
        children.setdefault(node.parent if node.node else None, []).append(node)
    bfs_order = children.pop(None)
    for node in bfs_order:
        bfs_order += children.pop(node.node, [])
    for node in reversed(bfs_order):
        repeated_chars[node.node] *= 1 - node.presentation
        if node.node:
            repeated_chars[node.parent] += repeated_chars[node.node]
    importances = {
        "host": tree["host"].iat[0],
        "nodes": tree["node"].to_numpy(),
        "content": (
            1 - tree["repeated_chars"] / tree["own_chars"].clip(lower=1)
        ).to_numpy(),
        "branch": (
            1 - tree["node"].map(repeated_chars) / tree["branch_chars"]
        ).to_numpy(),
    }
    return pd.DataFrame([importances])


def _count_branch_chars(page: Page) -> dict[Element, int]:
    branch_chars = {element: element.chars for element in page.elements.values()}
    for element in reversed(page.elements.values()):
        if element.parent:
            branch_chars[element.parent] += branch_chars[element]
    return branch_chars


def _descendants(page: Page, roots) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    descendants = set(roots)
    for element in page.elements.values():
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _ancestors(page: Page, leaves) -> set[Element]:
    """Return ``leaves`` and all their ancestors."""
    ancestors = set(leaves)
    for element in reversed(page.elements.values()):
        if element in ancestors and element.parent:
            ancestors.add(element.parent)
    return ancestors


def _find_by_tag_or_role(page: Page, *tags_or_roles: str) -> list[Element]:
    """Return the elements that match any of the given tags or roles."""
    return [
        element
        for element in page.elements.values()
        if element.label.partition(" ")[0] in tags_or_roles
    ]


def _find_content_candidates(page: Page) -> list[Element]:
    """Return the elements that contain text and are not identified as boilerplate by the markup."""
    article_elements = _descendants(page, _find_by_tag_or_role(page, "article"))
    content_roots = (
        element
        for element in page.elements.values()
        if not _CONTENT_NAMES.isdisjoint(element.label.split())
    )
    content_elements = _descendants(page, content_roots)
    branch_chars = _count_branch_chars(page)
    # Some sites wrap the whole page in a form, or in an element named after a sidebar it also contains.
    h1_ancestors = _ancestors(page, _find_by_tag_or_role(page, "h1"))
    wrappers = _ancestors(
        page,
        [
            *_find_by_tag_or_role(page, "main"),
            *h1_ancestors.intersection(_find_by_tag_or_role(page, "article")),
        ],
    )
    wrappers |= {
        element
        for element in h1_ancestors
        if branch_chars[element] > 0.8 * branch_chars[page.root]
    }

    exemptions = {"certain": (), "likely": wrappers, "header": content_elements}
    boilerplate_roots = (
        e
        for e in page.elements.values()
        if e.furniture and e not in exemptions[e.furniture]
    )
    boilerplate = _descendants(page, boilerplate_roots)

    def is_menu(element: Element) -> bool:
        return (
            element.link_chars > _MENU_LINK_SHARE * element.chars
            and element not in article_elements
        )

    return [
        e
        for e in page.elements.values()
        if e.chars and e not in boilerplate and not is_menu(e)
    ]


def _find_main_and_headline(
    page: Page, importance: Mapping[Element, float], threshold: float
) -> tuple[Element, Element | None]:
    """Return the highest-scoring body text element and the first important ``h1``, falling back to ``h2``.

    For both, elements inside an explicit article that contains an ``h1`` take precedence.
    """
    h1_ancestors = _ancestors(
        page, (element for element in importance if element.tag == "h1")
    )
    h1_article_elements = _descendants(
        page, h1_ancestors.intersection(_find_by_tag_or_role(page, "article"))
    )
    main = max(
        importance,
        key=lambda e: (
            e in h1_article_elements,
            e.tag != "h1",
            importance[e] * e.chars,
        ),
    )

    min_importance = threshold * importance[main]
    before_main = takewhile(lambda e: e is not main, importance)
    headings = [e for e in importance if e.tag == "h1"] + [
        e for e in before_main if e.tag == "h2"
    ]
    headline_candidates = (
        e
        for e in headings
        if e in h1_article_elements or importance[e] >= min_importance
    )
    return main, max(
        headline_candidates,
        key=lambda element: element in h1_article_elements,
        default=None,
    )


def _find_article_roots(
    page: Page, main: Element, headline: Element | None
) -> list[Element]:
    """Return the article's root element and any siblings with the same label.

    The root is the explicit article enclosing ``main``, falling back to its lowest common ancestor with the headline.
    Unnamed ``div``, ``td`` and ``tr`` siblings cannot be told apart by label, so they are included only if they contain
    a heading of the same level as the headline.
    """
    main_path = main.lineage()
    articles = set(_find_by_tag_or_role(page, "article"))
    fallback_roots = {page.root, *_find_by_tag_or_role(page, "main")}
    if headline:
        fallback_roots.update(headline.lineage()[1:])
    root = next((e for e in reversed(main_path) if e in articles), None) or next(
        e for e in main_path if e in fallback_roots
    )
    matching_siblings = [
        e
        for e in page.elements.values()
        if e.parent is root.parent and e.label == root.label
    ]
    if root.label in ("div", "td", "tr"):
        return list(
            _ancestors(page, _find_by_tag_or_role(page, headline.tag)).intersection(
                matching_siblings
            )
            | {root}
        )
    return matching_siblings
