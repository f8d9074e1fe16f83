"""Tests that each corpus pipeline stage correctly transforms the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from flowcast.llm.queries import PACKING_VOCABULARY
from flowcast.llm.tables import read_documents
from flowcast.session import materialise
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    make_prose,
    split_words,
    write_corpus,
)
from tests.llm.test_packing import count_sequences, reference_chunks
from tests.support.compare import assert_same_rows, collect_rows

LONG_TEXT = make_prose(3000, 9)
# Synthetic cases: low-quality text, a near-duplicate, and a duplicate detectable only after boilerplate removal.
PLANTED_DOCUMENTS = [
    make_document(200, make_prose(99, 7).replace(" ", " | ")),
    make_document(201, LONG_TEXT),
    make_document(202, f"{LONG_TEXT} more"),
    make_document(203, make_prose(60, 100)),
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[*make_edge_case_documents(), *PLANTED_DOCUMENTS],
    )


@pytest.fixture(scope="module")
def results(spark, planted_dir):
    """Return each stage's output rows. Inputs include extra columns that collide with the operators' column names."""
    docs = read_documents(spark, planted_dir)
    stage_outputs = []
    colliding_columns = dict.fromkeys(
        ["row", "kept", "site", "version", "size", "shard", "length", "offset"],
        lit("x"),
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == read_documents(spark, planted_dir).dtypes
        docs = materialise(
            stage(spark, docs.withColumns(colliding_columns), planted_dir)
        )
        stage_outputs.append(collect_rows(docs))
    return stage_outputs


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_filters_low_quality_and_short_documents(results):
    expected = [
        row
        for row in (*make_edge_case_documents(), *PLANTED_DOCUMENTS[1:])
        if len(split_words(row["text"])) >= 50
    ]
    assert_same_rows(results[0], expected)


def test_removes_boilerplate_and_updates_char_counts(results):
    texts = [
        (row, row["text"].removeprefix("Sign up for the news\n")) for row in results[0]
    ]
    assert_same_rows(
        results[1], [row | {"text": text, "n_chars": len(text)} for row, text in texts]
    )
    assert results[1] != results[0]


def test_keeps_one_document_per_near_duplicate_group(results):
    assert all(row in results[1] for row in results[2])
    assert count_doc_ids(results[1]) - count_doc_ids(results[2]) == {
        16: 1,
        17: 1,
        101: 2,
        202: 1,
        203: 1,
    }


def test_mixing_resamples_rows_without_modifying_them(results):
    assert all(row in results[2] for row in results[3])
    assert max(Counter(row["text"] for row in results[3]).values()) == 2


def test_packs_every_sampled_row(spark, results, planted_dir, tokenizer_named):
    expected = list(reference_chunks(results[3], tokenizer_named(PACKING_VOCABULARY)))
    assert_same_rows(
        [{name: chunk[name] for name in expected[0]} for chunk in results[4]], expected
    )
    count_sequences(results[4], 2048)
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), results[4])


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
