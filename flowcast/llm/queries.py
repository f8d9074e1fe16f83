"""Queries that run each operator over the full tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    greatest,
    isnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    struct,
    xxhash64,
)

from flowcast.llm.boilerplate import remove_boilerplate
from flowcast.llm.columns import text_or_empty, url_path
from flowcast.llm.context_tree import fit_context_tree, score_context_tree
from flowcast.llm.exact_dedup import mark_exact_duplicates
from flowcast.llm.mixing import MixPlan, MixSettings, plan_mix, count_sampled_words
from flowcast.llm.packing import tokenize_and_split, pack_pieces
from flowcast.llm.quality import judge_quality
from flowcast.llm.simhash import group_near_duplicates
from flowcast.llm.style_tree import extract_main_text
from flowcast.llm.tables import read_documents, read_labels, read_pages
from flowcast.llm.token_files import read_token_files, write_token_files
from flowcast.llm.unigram import fit_unigram, score_unigram
from flowcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from flowcast.llm.vocabulary import load_vocabulary
from flowcast.operators.lookup import look_up
from flowcast.operators.running import with_running_aggregates
from flowcast.session import resolve_output_dir

TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context tree (``score``) and a unigram model (``base_score``).

    Both models are trained on an 80% split chosen by a checksum of ``doc_id``. The rest are flagged as ``held_out``.
    """
    docs = read_documents(spark, data_dir).select(
        struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("version"),
        (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1).alias("held_out"),
        "text",
    )
    train_df = docs.filter("NOT held_out")
    unigram = fit_unigram(train_df)
    baseline_df = score_unigram(docs.drop("held_out"), unigram).dropDuplicates(
        ["version"]
    )
    return (
        score_context_tree(docs, fit_context_tree(train_df))
        .join(baseline_df, "version")
        .select(
            "version.doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(unigram.n_tokens).cast("long").alias("train_tokens"),
            col("unigram_score").alias("base_score"),
            "score",
            "n_bytes",
            "bits_per_byte",
        )
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the site key."""
    cleaned_df = remove_boilerplate(read_documents(spark, data_dir), site="source")
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate identified by its markup or its site's style tree."""
    extracted_df = extract_main_text(read_pages(spark, data_dir))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to host reputation if no rule matches.

    Labels are keyed by document and joined to pages on the id at the end of the URL path, e.g. ``/en/474.html``.
    A page is bad if that document is toxic or low quality. Unmatched pages are classified without a label.
    """
    pages = read_pages(spark, data_dir).select("page_id", "url")
    url_doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]+)(/|\.\w+)?\z", 1
    ).try_cast("long")
    labelled_df = look_up(
        pages.withColumn("doc_id", url_doc_id), read_labels(spark, data_dir), ["doc_id"]
    )
    outcomes_df = labelled_df.select(
        "url", greatest(col("quality") == 0, col("toxic") == 1).alias("bad")
    )
    return classify_urls(pages, outcomes_df, URL_RULES).drop("url")


def token_file_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    tokens_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_files(
        read_documents(spark, data_dir),
        load_vocabulary(spark, TOKEN_FILE_VOCABULARY),
        tokens_dir,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 2048 tokens, without shuffling the token ids."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), load_vocabulary(spark, PACKING_VOCABULARY)
    )
    return pack_pieces(pieces.drop("ids"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources_df = (
        docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    ranked_df = with_running_aggregates(
        sources_df, [], ["unnamed", "source"], {"rank": ("sum", lit(1))}
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("rank") % len(SOURCE_WEIGHTS)]
    return plan_mix(
        docs, ranked_df.select("source", weight.alias("weight")), MIX_SETTINGS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, along with its source's size and target."""
    return count_sampled_words(plan_standard_mix(read_documents(spark, data_dir)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its connected component of near-duplicates."""
    components_df = group_near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and results per document. ``base_failed`` flags those too short or too repetitive."""
    base_failed = arrays_overlap("failed_rules", lit(["length", "repeated_phrases"]))
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", " ").alias("failed_rules"),
    )
