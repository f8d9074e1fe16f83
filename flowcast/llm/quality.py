"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from flowcast.llm.columns import WHITE_SPACE, let, text_or_empty, split_words
from flowcast.llm.frames import unnest_columns, nest_columns


class QualityRule(NamedTuple):
    """A document breaks the rule ``name`` if ``count``, divided by ``per`` if given, lies outside the bounds."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")


QUALITY_RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was on as with be by are this at from have
    de la le et les des en un du une que pour est par dans qui pas sur au avec
    der die und in den von das zu mit sich des auf für ist nicht im dem eine ein als
    de la que el en y los del se las por un su con no una para es al lo
    """.split())

PHRASE_WORDS = 3


def judge_quality(
    docs: DataFrame,
    thresholds: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add to each row the counts of its ``text``, the names of the ``failed_rules``, and ``kept`` if there are none.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_stop_words``; ``n_repeat_words``, the words in three-word phrases that the text holds more than
    once; ``n_lines``, the lines with a word; and of those ``n_dup_lines``, which equal an earlier one,
    ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Every row is judged by itself, so repeated rows get the same verdict and nothing is shuffled. A null or empty text
    has counts of 0. A value on a bound passes, and so does a ratio with nothing to divide by. Time grows as n log n
    with a text's length. Other columns may be null, and are replaced if they have the name of an added one.
    """
    # A generator keeps a later filter on the verdict from being pushed down with its own copies of the counts.
    counted = nest_columns(docs, text=text_or_empty()).select(
        "row", inline(array(_compute_text_stats(col("text"), stop_words)))
    )
    counts = {name: col(name) for name in counted.columns[1:]}
    unknown = {
        name
        for rule in thresholds
        for name in (rule.count, rule.per)
        if name and name not in counts
    }
    if unknown:
        raise ValueError(
            f"unknown counts {sorted(unknown)}; choose from {list(counts)}"
        )
    failed = array_compact(
        array(*map(_name_if_violated, thresholds)).cast("array<string>")
    )
    return unnest_columns(
        counted, counts | {"failed_rules": failed, "kept": size(failed) == 0}
    )


def _name_if_violated(rule: QualityRule) -> Column:
    value = try_divide(rule.count, rule.per) if rule.per else col(rule.count)
    return when(~value.between(rule.least, rule.most), rule.name)


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_words = sorted(stop_words)

    def count(text_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(text_words),
            "word_chars": length(array_join(text_words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_stop_words": size(
                F.filter(text_words, lambda word: lower(word).isin(stop_words))
            ),
            "n_repeat_words": _count_repeated_phrase_words(text_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(
                    lines,
                    lambda line: _trim_whitespace(line)
                    .substr(1, 1)
                    .isin("-", "*", "•"),
                )
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: _trim_whitespace(line) != ""
    )
    return let(
        split_words(text),
        lambda text_words: let(
            lines_with_words, lambda lines: count(text_words, lines)
        ),
    )


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        _trim_whitespace(line),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_phrase_words(text_words: Column) -> Column:
    """Count the positions that repeated phrases cover.

    Sorting makes equal phrases neighbours. All are sorted by a cheap hash, and only those that share theirs with
    another are sorted again by their text, so the count is exact.
    """

    def phrase(start: Column) -> list[Column]:
        return [text_words[start + step] for step in range(PHRASE_WORDS)]

    def by_hash(start: Column) -> Column:
        return shiftleft(F.hash(*phrase(start)).cast("long"), 32) + start

    def by_text(hashed: Column) -> Column:
        start = hashed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(text_words) - PHRASE_WORDS)
    candidates = _find_duplicates_by_key(
        transform(starts, by_hash), lambda hashed: shiftright(hashed, 32)
    )
    repeats = _find_duplicates_by_key(
        transform(candidates, by_text), lambda candidate: candidate["phrase"]
    )
    covered = transform(
        repeats,
        lambda repeat: array(*(repeat["start"] + step for step in range(PHRASE_WORDS))),
    )
    return when(
        size(text_words) > PHRASE_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The ``items`` that share their ``key``, by which they must sort first, with another."""

    def select(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return (key(item) == key(get(ordered, place - 1))) | (
                key(item) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), select)
