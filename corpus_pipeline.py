"""Turn raw documents into packed training sequences using five stages from ``flowcast.llm``.

    python corpus_pipeline.py DATA_DIR RESULT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
only the columns of the documents table. Nulls, empty texts, ties and duplicate rows are handled as documented by each
stage's operator, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowcast.llm.boilerplate import remove_boilerplate
from flowcast.llm.mixing import apply_mix
from flowcast.llm.packing import tokenize_and_split, pack_pieces
from flowcast.llm.quality import judge_quality
from flowcast.llm.queries import PACKING_VOCABULARY, plan_standard_mix
from flowcast.llm.simhash import drop_near_copies
from flowcast.llm.tables import read_documents
from flowcast.llm.vocabulary import load_vocabulary
from flowcast.session import build_session, materialise

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are too short; duplicates get the same result."""
    return judge_quality(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. Rows are kept even if no text remains."""
    cleaned = remove_boilerplate(docs.select(COLUMNS), site="source")
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per group. Texts without words form one group."""
    return drop_near_copies(docs.select(COLUMNS), shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target share, in shuffled shards. A document sampled twice yields duplicate rows."""
    docs = docs.select(COLUMNS)
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's tokenized chunks with their ids and sequence positions. Duplicates are packed separately."""
    return pack_pieces(
        tokenize_and_split(docs, load_vocabulary(spark, PACKING_VOCABULARY))
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "result_dir", help="new folder for the packed pieces, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.result_dir)
