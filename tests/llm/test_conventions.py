"""Contract tests for all operators: empty tables are supported and no column names are reserved."""

import pytest
from pyspark.sql.functions import lit

from flowcast.llm import queries
from flowcast.llm.boilerplate import remove_boilerplate
from flowcast.llm.context_tree import fit_context_tree, score_context_tree
from flowcast.llm.exact_dedup import drop_copies
from flowcast.llm.mixing import apply_mix
from flowcast.llm.packing import pack_pieces
from flowcast.llm.quality import judge_quality
from flowcast.llm.simhash import drop_near_copies
from flowcast.llm.style_tree import extract_main_text
from flowcast.llm.token_files import read_token_files, write_token_files
from flowcast.llm.url_filter import classify_urls
from flowcast.llm.vocabulary import load_vocabulary
from tests.llm.corpus import write_corpus

QUERIES = [
    queries.language_model_scores,
    queries.texts_without_boilerplate,
    queries.page_texts,
    queries.url_verdicts,
    queries.token_file_contents,
    queries.exact_copies,
    queries.packed_pieces,
    queries.source_mix,
    queries.near_copies,
    queries.quality_verdicts,
]

# Operators that pass input columns through, each paired with one of the columns it adds, if any.
OPERATORS = {
    "scoring": (lambda df: score_context_tree(df, fit_context_tree(df)), "score"),
    "boilerplate": (lambda df: remove_boilerplate(df, "source"), "n_lines"),
    "extraction": (extract_main_text, None),
    "urls": (lambda df: classify_urls(df, df.withColumn("bad", lit(False))), "verdict"),
    "exact copies": (drop_copies, None),
    "packing": (pack_pieces, "offset"),
    "mixing": (lambda df: apply_mix(df, queries.plan_standard_mix(df)), None),
    "near copies": (drop_near_copies, None),
    "quality": (judge_quality, "kept"),
}
INTERNAL_COLUMN_NAMES = "row site hashes digest winner place name nodes version lot slice before identity shard item rest".split()


@pytest.fixture(scope="module")
def crowded(spark):
    """Return one row valid for every operator, with extra columns whose names may collide or need quoting."""
    base_values = {
        "doc_id": 1,
        "text": "one",
        "source": "a",
        "url": "http://a.example/",
        "html": "<p>one",
        "length": 3,
    }
    values = base_values | dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, "a.b", "with `space`"], "mine"
    )
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_columns_unless_overwritten(crowded, name):
    operator, added_column = OPERATORS[name]
    result = operator(
        crowded.withColumn(added_column.upper(), lit("mine"))
        if added_column
        else crowded
    )
    row = result.first().asDict()
    passthrough_df = crowded.drop("text")
    assert (
        result.drop("text").columns[: len(passthrough_df.columns)]
        == passthrough_df.columns
    )
    assert passthrough_df.first().asDict().items() <= row.items()
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert added_column is None or row[added_column] != "mine"


def test_token_files_ignore_extra_columns(spark, crowded, out_dir):
    write_token_files(
        crowded, load_vocabulary(spark, queries.TOKEN_FILE_VOCABULARY), out_dir
    )
    assert read_token_files(spark, out_dir).drop("ids").collect() == [(1, 0, 2)]
