"""Test data fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory):
    labels = [
        {"doc_id": 100, "quality": 0, "toxic": None},
        {"doc_id": 101, "quality": None, "toxic": None},
    ]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        folder,
        documents=make_edge_case_documents(),
        pages=make_edge_case_pages(),
        labels=labels,
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_named():
    return lambda name: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
