"""Tests for longest-match URL rules and host reputation, which shrinks toward domain and suffix priors."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowcast.llm.beta import beta_lower_bound
from flowcast.llm.queries import URL_RULES, url_verdicts
from flowcast.llm.url_filter import UrlRule, compute_host_reputation, classify_urls
from tests.llm.corpus import make_df, make_page, read_table
from tests.support.compare import assert_same_rows, collect_rows


def make_pages_df(spark, urls):
    return make_df(
        spark, [make_page(*id_and_url) for id_and_url in enumerate(urls)], "pages"
    )


def get_host_outcomes(spark, host_counts):
    """Build a DataFrame of URL labels from a mapping of synthetic host to (bad, total) labelled page counts."""
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, total) in host_counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://unlabelled.example/", None)],
        "url string, bad boolean",
    )


def reference_url_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    rule, verdict = (
        (longest_match.host + longest_match.path, longest_match.verdict)
        if longest_match
        else (None, "allow")
    )
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_verdicts_match_python_reference(spark, corpus_dir):
    expected = [
        {"page_id": row["page_id"]} | reference_url_verdict(row["url"])
        for row in read_table(corpus_dir, "pages")
    ]
    assert_same_rows(url_verdicts(spark, corpus_dir).select(*expected[0]), expected)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/fr/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/#x": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/http://example.com/": (
            "net",
            "/fr/http://example.com/",
            "net/fr/",
            "block",
        ),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, cases), get_host_outcomes(spark, {}), URL_RULES
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == cases


def test_reputation_reflects_labels_and_inherits_from_domain(spark):
    host_counts = {f"{sub}.good{n}.org": (1, 30) for n in range(6) for sub in "ab"}
    host_counts |= {f"{sub}.spam.co.uk": (29, 30) for sub in "abc"} | {
        f"www.fine{n}.co.uk": (0, 30) for n in range(9)
    }
    host_counts |= {
        "rotten.good0.org": (60, 60),
        "unlucky.good1.org": (1, 1),
        "clean.spam.co.uk": (0, 4),
    }
    expected = {
        "a.good2.org": "allow",
        "unlucky.good1.org": "allow",
        "rotten.good0.org": "block",
        "me@rotten.good0.org.:8080": "block",
        "a.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "new.other.co.uk": "allow",
        "b.spam.co.uk/pardoned": "allow",
        "192.0.2.1": "allow",
    }
    pages = make_pages_df(spark, [f"http://{host}/" for host in expected])
    rules = [UrlRule("allow", "spam.co.uk", "/pardoned")]
    classified_rows = (
        classify_urls(pages, get_host_outcomes(spark, host_counts), rules)
        .orderBy("page_id")
        .collect()
    )
    assert dict(zip(expected, (row.verdict for row in classified_rows))) == expected
    assert all(0 <= row.least_bad_share < row.bad_share < 1 for row in classified_rows)


def test_shrinkage_estimates_are_more_accurate_than_raw_rates(spark):
    rng = random.Random(0)
    true_rates = {}
    host_counts = {}
    for domain in range(60):
        domain_rate = rng.betavariate(1.5, 3)
        for host in (f"h{n}.d{domain}.example" for n in range(8)):
            true_rates[host], total = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            ), rng.randint(1, 9)
            host_counts[host] = (
                sum(rng.random() < true_rates[host] for _ in range(total)),
                total,
            )
    actual = {
        row["name"]: row
        for row in collect_rows(
            compute_host_reputation(
                make_pages_df(spark, []), get_host_outcomes(spark, host_counts)
            )
        )
    }
    assert all(
        (actual[host]["n_bad"], actual[host]["n_labelled"]) == counts
        for host, counts in host_counts.items()
    )
    squared_error = sum(
        (actual[host]["bad_share"] - rate) ** 2 for host, rate in true_rates.items()
    )
    assert squared_error < 0.4 * sum(
        (n_bad / total - true_rates[host]) ** 2
        for host, (n_bad, total) in host_counts.items()
    )
    covered = [
        abs(actual[host]["bad_share"] - rate) < 2 * actual[host]["deviation"]
        for host, rate in true_rates.items()
    ]
    assert sum(covered) > 0.9 * len(covered)


def test_beta_lower_bound_maintains_coverage_for_skewed_posteriors(spark):
    shapes = [0.001, 0.1, 0.5, 1.0, 2.0, 4.0, 30.0, 1e6]
    rng = np.random.default_rng(0)
    posteriors = spark.createDataFrame(
        [(a, b) for a in shapes for b in shapes if a + b >= 2], "a double, b double"
    )
    for a, b, bound in posteriors.withColumn(
        "bound", beta_lower_bound(col("a"), col("b"), 0.95)
    ).collect():
        coverage = np.mean(rng.beta(a, b, 100_000) >= bound)
        assert coverage > 0.93
        assert min(a, b) < 1 or coverage == pytest.approx(0.95, abs=0.007)


@pytest.mark.parametrize(("n_bad", "verdict"), [(3, "allow"), (4, "block")])
def test_blocks_single_host_only_when_confidence_threshold_is_met(
    spark, n_bad, verdict
):
    """With a uniform prior and n of n pages labelled bad, the probability of a bad rate below 0.5 is 2^-(n + 1)."""
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.example/"]),
        get_host_outcomes(spark, {"a.example": (n_bad, n_bad)}),
    )
    row = classified_df.first()
    assert (row.verdict, row.least_bad_share) == (
        verdict,
        pytest.approx(0.05 ** (1 / (n_bad + 1)), abs=0.005),
    )
