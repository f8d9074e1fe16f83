"""URL filtering by explicit rules and by empirical-Bayes host reputation, in built-in functions only.

A host's share of bad pages has a beta prior centred on the rest of its registered domain. The domain's is centred on
the rest of its suffix, and the suffix's on all other pages. How strongly each level pulls is estimated from the labels.
A host with few labels is thus judged mostly by its neighbours, and one with many by its own.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from flowcast.llm.beta import beta_lower_bound
from flowcast.llm.columns import url_host, url_path
from flowcast.llm.frames import unnest_columns, nest_columns
from flowcast.operators.lookup import look_up
from flowcast.session import materialise_compacted

ALLOW, BLOCK = "allow", "block"

# Common public suffixes of more than one label. Any last label is a suffix without being listed.
PUBLIC_SUFFIXES = frozenset("""
    ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg
    com.tr com.tw com.ua edu.au edu.cn gov.au gov.cn gov.uk ne.jp net.au net.cn or.jp org.au org.br org.cn org.uk
    """.split())

# A prior counts for at least and at most this many labelled pages.
PRIOR_CONCENTRATION_BOUNDS = (2.0, 1000.0)


class UrlRule(NamedTuple):
    """A ``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Give the ``url`` of each page a ``verdict``, ``allow`` or ``block``, learning from ``outcomes`` (url, bad).

    The longest rule that fits decides; of equally long ones, the first. Without a rule, a page is blocked if its
    host's share of bad pages is above ``max_bad_share`` with that ``confidence``. Also added are ``host``, ``path``,
    ``rule``, the posterior mean ``bad_share`` and its lower bound ``least_bad_share``.

    Every page is returned, repeated ones too. A URL that is null or has no ``://`` has an empty host and path and no
    reputation, and is allowed. Outcomes without a host or a label are ignored, and repeated ones count each time.
    Other columns may be null, and are replaced if they have the name of an added one.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    url = col("url")
    parsed = nest_columns(
        pages, host=url_host(url), path=url_path(url), name=_normalize_host(url)
    )
    bound = beta_lower_bound(col("alpha"), col("beta"), confidence).alias("bound")
    reputation = materialise_compacted(
        compute_host_reputation(pages, outcomes, suffixes).select(
            "name", "bad_share", bound
        )
    )

    fitting = _match_longest_rule(rules, col("host"), col("path"))
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": fitting["rule"],
        "verdict": coalesce(
            fitting["verdict"], when(col("bound") > max_bad_share, BLOCK), lit(ALLOW)
        ),
        "bad_share": col("bad_share"),
        "least_bad_share": col("bound"),
    }
    return unnest_columns(look_up(parsed, reputation, ["name"], "left"), added)


def compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """One row for each host ``name`` in ``pages`` or ``outcomes``, with its ``domain`` and ``suffix``.

    It has the host's ``n_labelled`` and ``n_bad`` pages, the ``prior`` share that its neighbours suggest, and the
    posterior's shapes ``alpha`` and ``beta``, mean ``bad_share`` and standard ``deviation``.
    """
    sightings = pages.select("url", lit(None).cast("boolean").alias("bad")).union(
        outcomes.select("url", col("bad").cast("boolean"))
    )
    hosts = materialise_compacted(
        sightings.groupBy(_normalize_host(col("url")).alias("name"))
        .agg(F.count("bad").alias("n_labelled"), count_if("bad").alias("n_bad"))
        .filter("name != ''")
        .withColumns(_extract_domain_parts(col("name"), suffixes))
    )
    sums = [zeroifnull(F.sum(count)).alias(count) for count in ("n_labelled", "n_bad")]
    n_labelled, n_bad = hosts.agg(*sums).first()

    # Each prior leaves the member's own pages out. Otherwise a domain's only host would have them count at every level.
    overall = (n_bad - col("n_bad") + 1) / (n_labelled - col("n_labelled") + 2)
    level = materialise_compacted(
        hosts.groupBy("suffix").agg(*sums).withColumn("prior", overall)
    )
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    for members, parent in ((domains, ["suffix"]), (hosts, ["suffix", "domain"])):
        bad, total = _posterior_counts(_estimate_prior_concentration(level))
        parents = level.select(
            *parent, bad.alias("parent_bad"), total.alias("parent_total")
        )
        prior = (col("parent_bad") - col("n_bad")) / (
            col("parent_total") - col("n_labelled")
        )
        level = materialise_compacted(
            look_up(members, parents, parent).select(
                *members.columns, prior.alias("prior")
            )
        )

    bad, total = _posterior_counts(_estimate_prior_concentration(level))
    share = bad / total
    deviation = sqrt(share * (1 - share) / (total + 1))
    return level.withColumns(
        {"alpha": bad, "beta": total - bad, "bad_share": share, "deviation": deviation}
    )


def _posterior_counts(prior_pages: float) -> tuple[Column, Column]:
    """A member's bad pages and all its pages, each with what the prior adds."""
    return col("n_bad") + prior_pages * col("prior"), col("n_labelled") + prior_pages


def _estimate_prior_concentration(level: DataFrame) -> float:
    """The beta-binomial's concentration, by the method of moments: the more the members differ, the less it is."""
    n, prior = col("n_labelled"), col("prior")
    by_chance = prior * (1 - prior)
    excess = F.pow(col("n_bad") - n * prior, 2) / n - by_chance
    (correlation,) = (
        level.filter(n > 1)
        .agg(try_divide(F.sum(excess), F.sum((n - 1) * by_chance)))
        .first()
    )
    least, most = PRIOR_CONCENTRATION_BOUNDS
    if correlation is None:
        return least
    return most if correlation <= 0 else min(max(1 / correlation - 1, least), most)


def _normalize_host(url: Column) -> Column:
    """The host without user, port or final dot, none of which should buy a fresh reputation."""
    return regexp_replace(
        substring_index(url_host(url), "@", -1), r"\.?(:[0-9]*)?\z", ""
    )


def _extract_domain_parts(name: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """The longest public ``suffix`` and the ``domain`` of one more label. An IP address is its own domain."""
    suffix = substring_index(name, ".", -1)
    domain = substring_index(name, ".", -2)
    for labels in sorted({listed.count(".") + 1 for listed in suffixes}):
        ending = substring_index(name, ".", -labels)
        is_listed = ending.isin(
            sorted(listed for listed in suffixes if listed.count(".") + 1 == labels)
        )
        suffix = when(is_listed, ending).otherwise(suffix)
        domain = when(is_listed, substring_index(name, ".", -labels - 1)).otherwise(
            domain
        )
    is_address = name.rlike(r"\A([0-9.]+|\[.*\])\z")
    return {
        "suffix": when(is_address, "").otherwise(suffix),
        "domain": when(is_address, name).otherwise(domain),
    }


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    fits = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fits, lit(None).cast("struct<rule: string, verdict: string>"))
