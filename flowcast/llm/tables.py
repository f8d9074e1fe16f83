"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain-text documents and their sources."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary ``quality`` (1 = good) and ``toxic`` (1 = toxic) labels, which cover a subset of documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")
