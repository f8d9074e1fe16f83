"""Tests that quality metrics match a Python reference and that each rule's threshold is inclusive."""

import re
from collections import Counter

import pytest

from flowcast.llm.quality import QualityRule, judge_quality
from flowcast.llm.queries import quality_verdicts
from tests.llm.corpus import make_document, make_df, make_prose, read_table, split_words
from tests.support.compare import assert_result, collect_rows


def base_counts(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def failed_rules(spark, texts, **settings):
    verdicts_df = judge_quality(
        make_df(
            spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
        ),
        **settings,
    )
    rows = sorted(collect_rows(verdicts_df), key=lambda row: row["doc_id"])
    assert all(row["kept"] == (not row["failed_rules"]) for row in rows)
    return [row["failed_rules"] for row in rows]


def test_counts_match_python_reference(spark, corpus_dir):
    result = quality_verdicts(spark, corpus_dir)
    schema = (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean"
    )
    assert_result(
        result.drop("kept", "failed_rules"),
        schema,
        map(base_counts, read_table(corpus_dir, "documents")),
    )
    assert result.filter("kept AND base_failed").isEmpty()


def test_verdicts_match_quality_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    labelled_rows = [
        row
        for row in collect_rows(quality_verdicts(spark, sample_dir))
        if row["doc_id"] in labels
    ]
    assert all(
        row["kept"] == (labels[row["doc_id"]] == 1)
        for row in labelled_rows
        if not row["base_failed"]
    )


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    def make_lines(template, n_formatted):
        return "\n".join(
            template.format(make_prose(20, n)) if n < n_formatted else make_prose(20, n)
            for n in range(10)
        )

    def make_unique_words(count, start=0):
        return " ".join(f"w{n:03d}" for n in range(start, start + count))

    cases = {
        "length": (make_prose(50, 0), make_prose(49, 0)),
        "word_length": tuple(
            "the " * 2 + " ".join(f"{n:0{width}d}" for n in range(60))
            for width in (3, 2)
        ),
        "symbols": (make_prose(100, 0) + "#" * 10, make_prose(100, 0) + "#" * 11),
        "stop_words": (f"The {make_unique_words(49)}", f"The {make_unique_words(50)}"),
        "repeated_phrases": tuple(
            f"{make_unique_words(15)} the of {make_unique_words(n_filler, 50)} {make_unique_words(15)}"
            for n_filler in (28, 27)
        ),
        "repeated_lines": tuple(
            make_prose(60, 0, 60) + "\nmore" * n_repeats for n_repeats in (3, 4)
        ),
        "bullet_lines": (make_lines("•{}", 9), make_lines("  •{}", 10)),
        "ellipsis_lines": (make_lines("{}...", 3), make_lines("{}… \r", 4)),
    }
    actual = failed_rules(spark, [text for pair in cases.values() for text in pair])
    assert actual == [failed for name in cases for failed in ([], [name])]


def test_supports_custom_rules(spark):
    rules = [
        QualityRule("no_greeting", "n_stop_words", least=1),
        QualityRule("long_lines", "n_words", "n_lines", most=2),
    ]
    actual = failed_rules(
        spark, ["Hej du", "a b c", None], thresholds=rules, stop_words=["hej"]
    )
    assert actual == [[], ["no_greeting", "long_lines"], ["no_greeting"]]
    assert failed_rules(spark, [None], thresholds=[]) == [[]]
    with pytest.raises(ValueError, match="n_pages"):
        judge_quality(make_df(spark, []), [QualityRule("thin", "n_pages", least=1)])


def test_filter_plan_splits_text_once_without_shuffle_or_python_udf(
    spark, sample_dir, capsys
):
    quality_verdicts(spark, sample_dir).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("array_join(lambda") == 1
    assert not re.search("Exchange|Python", plan)
