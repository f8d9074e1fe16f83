"""Parse and validate the feed of JSON messages that insert or replace readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, when

from flowcast.functions import documents
from flowcast.operators.readings import rejection_reason
from flowcast.sources.tables import DOCUMENT_COLUMNS, DOCUMENT_FIELDS

VALID = "good"
OVERFLOW = "overflow"

# Entry or exit counts above this limit could overflow a 64-bit total.
_MAX_FLOW = 2**56


def validate_messages(feed: DataFrame, extra_check: Column | None = None) -> DataFrame:
    """Deduplicate redelivered messages and add a validation ``verdict`` to each.

    The verdict is the first of ``malformed``, ``wrong_type``, ``no_station``, ``bad_time`` and ``extra_check`` that
    applies, otherwise ``good``. Valid messages get typed field columns; invalid ones keep their ``payload`` instead.
    """
    document = col("document")
    types_match = documents.has_expected_types(
        document, {field: dtype for field, (_, dtype) in DOCUMENT_FIELDS.items()}
    )
    typed_cols = {
        name: documents.cast_variant(document[field], dtype)
        for field, (name, dtype) in DOCUMENT_FIELDS.items()
    }
    parse_error = when(document.isNull(), "malformed").when(~types_match, "wrong_type")
    is_valid = col("verdict") == VALID
    return (
        feed.distinct()
        .withColumn(
            "document", documents.parse_json_object(col("payload"), DOCUMENT_FIELDS)
        )
        .withColumns(typed_cols)
        .withColumn(
            "verdict",
            coalesce(
                parse_error,
                rejection_reason(col("s_time")),
                lit(extra_check),
                lit(VALID),
            ),
        )
        .select(
            "message_id",
            "reading_id",
            "received_at",
            "verdict",
            *(when(is_valid, col(name)).alias(name) for name in DOCUMENT_COLUMNS),
            when(~is_valid, col("payload")).alias("payload"),
        )
    )


def validate_messages_for_totals(feed: DataFrame) -> DataFrame:
    """Run ``validate_messages``, also assigning the verdict ``overflow`` to counts too large to sum.

    Otherwise a job that persists such a message would fail on it in every later run.
    """
    flows = (
        col(f"self_{direction}").cast("double") + col(f"transfer_{direction}")
        for direction in ("in", "out")
    )
    return validate_messages(
        feed, when(greatest(*map(F.abs, flows)) > _MAX_FLOW, OVERFLOW)
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return messages.filter(col("verdict") == VALID)


def filter_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation and should be quarantined."""
    return messages.filter(col("verdict") != VALID)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the valid message with the highest ``message_id`` per reading. Invalid messages never supersede it."""
    row_number = F.row_number().over(
        Window.partitionBy("reading_id").orderBy(desc("message_id"))
    )
    latest = (
        filter_valid_messages(messages).withColumn("age", row_number).filter("age = 1")
    )
    return latest.select("reading_id", "message_id", *DOCUMENT_COLUMNS, "received_at")
