"""Tests that a line is removed only from sites where its page frequency exceeds the threshold."""

import pytest
from pyspark.sql.functions import col

from flowcast.llm.boilerplate import remove_boilerplate
from flowcast.llm.columns import url_host
from tests.llm.corpus import make_document, make_df


def run_boilerplate_removal(spark, sites, **settings):
    rows = [(source, text) for source, texts in sites.items() for text in texts]
    docs = make_df(
        spark,
        [
            make_document(doc_id, text, source)
            for doc_id, (source, text) in enumerate(rows)
        ],
    )
    texts_by_source = {source: [] for source in sites}
    for row in (
        remove_boilerplate(docs, "source", **settings).orderBy("doc_id").collect()
    ):
        texts_by_source[row.source].append(row.text)
    return texts_by_source


def test_removes_only_lines_exceeding_per_site_ratio(spark):
    sites = {
        "above": ["menu\na", " menu\r\nb", "c\n\nmenu\n", "d"],
        "on": ["menu\na", "menu\nb", "c", None],
        "one page": ["menu\nmenu\nmenu"],
        None: ["menu", "menu\ne"],
        "": ["menu"],
    }
    expected_changes = {
        "above": ["a", "b", "c\n\n", "d"],
        "on": ["menu\na", "menu\nb", "c", ""],
        None: ["", "e"],
    }
    assert (
        run_boilerplate_removal(spark, sites, max_ratio=0.5, min_pages=2)
        == sites | expected_changes
    )


def test_removes_all_boilerplate_lines_regardless_of_count(spark):
    sizes = (1, 2, 3, 4, 5, 8, 9, 30_000)
    sites = {
        str(size): [
            "\n".join([*map(str, range(size)), unique_line]) for unique_line in "ab"
        ]
        for size in sizes
    }
    assert run_boilerplate_removal(spark, sites, min_pages=2) == dict.fromkeys(
        sites, ["a", "b"]
    )


def test_groups_pages_by_url_host(spark):
    urls = ["http://a.example/1", "https://A.example?2", "http://b.example/1"]
    pages = spark.createDataFrame(
        [(url, f"footer\n{url}") for url in urls], "url string, text string"
    )
    result = remove_boilerplate(pages, url_host(col("url")), max_ratio=0.5, min_pages=2)
    assert {
        row.url: (row.n_lines, row.n_dropped_lines) for row in result.collect()
    } == dict(zip(urls, [(2, 1), (2, 1), (2, 0)]))


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        remove_boilerplate(make_df(spark, []), "source", max_ratio=0)
