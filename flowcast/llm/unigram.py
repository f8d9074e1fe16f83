"""A word-level unigram model, used as the baseline for other language models.

Each text is split into words, with A-Z lowercased, followed by one end token. A token seen ``c`` times in ``N``
training tokens with vocabulary size ``V`` has the smoothed probability ``(c + 1/2) / (N + (V + 1) / 2)``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, log10, zeroifnull
from pyspark.sql.types import StringType

from flowcast.llm.frames import unnest_columns
from flowcast.llm.frequencies import ItemSplitter, count_items, sum_over_items

MAX_COMMON_WORDS = 1 << 19


class UnigramModel(NamedTuple):
    """Per-token training ``counts``, the total token count ``n_tokens`` and the vocabulary size ``n_kinds``."""

    counts: DataFrame
    n_tokens: int
    n_kinds: int


def fit_unigram(docs: DataFrame) -> UnigramModel:
    """Count the tokens in each row's ``text``. A null text yields only the end token; rows are not deduplicated."""
    counts = count_items(docs, _TOKEN_SPLITTER)
    return UnigramModel(counts, *counts.agg(zeroifnull(F.sum("n")), count("*")).first())


def score_unigram(
    docs: DataFrame, model: UnigramModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, the in-vocabulary count ``n_known`` and the log10 ``unigram_score``."""
    log_normalizer = math.log10(model.n_tokens + 0.5 * (model.n_kinds + 1))

    def score_tokens(tokens: DataFrame) -> DataFrame:
        return tokens.join(model.counts, "item", "left").select(
            "item",
            (log10(zeroifnull(col("n")) + 0.5) - log_normalizer).alias("score"),
            isnotnull("n").cast("double").alias("known"),
        )

    doc_totals = sum_over_items(
        docs, _TOKEN_SPLITTER, model.counts, score_tokens, max_common_words
    )
    new_cols = {
        "n_tokens": col("n_items"),
        "n_known": col("known").cast("long"),
        "unigram_score": col("score"),
    }
    return unnest_columns(doc_totals, new_cols)


def _tokenize(texts: pa.Array) -> pa.Array:
    """Tokenize UTF-8 texts. The end token is the empty string, produced by splitting on an appended space."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, suffix, ""))


_TOKEN_SPLITTER = ItemSplitter(
    lambda texts: [_tokenize(texts)], StringType(), batch_bytes=8 << 20
)
