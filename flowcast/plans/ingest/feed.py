"""Apply the feed of new, late and corrected readings. All jobs are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from flowcast.operators.changes import with_outcome
from flowcast.operators.feed import (
    VALID,
    OVERFLOW,
    filter_invalid_messages,
    filter_valid_messages,
    validate_messages_for_totals,
    validate_messages,
    get_latest_messages,
)
from flowcast.operators.totals import (
    BUCKET_KEYS,
    MEASURES,
    SUMMED_COLUMNS,
    bucket_totals,
)
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.keyed_table import KeyedTable
from flowcast.sources.stores import (
    feed_versions_table,
    message_quarantine,
    message_table,
    readings_table,
    totals_table,
)
from flowcast.sources.tables import DOCUMENT_COLUMNS, read_reading_feed, read_readings


def _quarantine_invalid_messages(validated: DataFrame, out_dir: str) -> DataFrame:
    validated = checkpoint_dataframe(validated)
    message_quarantine(validated.sparkSession, out_dir).upsert(
        filter_invalid_messages(validated)
    )
    return validated


def upsert_feed_versions(feed: DataFrame, versions: KeyedTable, out_dir: str) -> None:
    """Quarantine invalid messages, and upsert each reading's latest valid message into ``versions`` if it is newer."""
    applied_ids = versions.read().select(
        "reading_id", col("message_id").alias("applied")
    )
    candidates = get_latest_messages(
        _quarantine_invalid_messages(validate_messages_for_totals(feed), out_dir)
    ).join(applied_ids, "reading_id", "left")
    versions.upsert(candidates.filter("applied IS NULL OR message_id > applied"))


def ingest_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid feed messages in a typed table, quarantine the rest, and return each message's validation result.

    Input is untrusted: type mismatches, such as a quoted count or a numeric code, are rejected rather than coerced.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    messages = message_table(spark, out_dir)
    messages.upsert(
        filter_valid_messages(
            _quarantine_invalid_messages(
                validate_messages(read_reading_feed(spark, data_dir)), out_dir
            )
        )
    )
    valid = messages.read().withColumn("verdict", lit(VALID))
    quarantined = message_quarantine(spark, out_dir).read()
    all_messages = valid.unionByName(
        quarantined.filter(col("verdict") != OVERFLOW), allowMissingColumns=True
    )
    return all_messages.select("message_id", "reading_id", "verdict", *DOCUMENT_COLUMNS)


def merge_feed_into_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each reading's latest valid message into the readings, and return the merged table.

    A message replaces the whole reading, unless an earlier run has already merged a newer one. ``outcome`` indicates
    whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = readings_table(spark, out_dir)
    table.start_from(read_readings(spark, data_dir).withColumn("message_id", lit(None)))
    existing = table.read()
    latest_messages = get_latest_messages(
        _quarantine_invalid_messages(
            validate_messages(read_reading_feed(spark, data_dir)), out_dir
        )
    )
    applied_ids = existing.filter("message_id IS NOT NULL").select(
        "reading_id", col("message_id").alias("applied")
    )
    updates = latest_messages.join(applied_ids, "reading_id", "left").filter(
        "applied IS NULL OR message_id >= applied"
    )
    upserted = table.written_by(table.upsert(updates.withColumn("remark", lit(None))))
    merged = with_outcome(
        table.read(), existing, upserted, table.keys, "inserted", "updated"
    )
    return merged.drop("remark", "message_id")


def refresh_totals(
    readings: DataFrame, feed: DataFrame, granule: str, out_dir: str
) -> DataFrame:
    """Refresh ``totals_table`` from ``readings`` with all feed messages so far applied, and return the changes.

    ``feed_versions_table`` tracks each reading's latest message, so duplicate and out-of-order messages are safe and
    earlier ones need not be resent. New rows in ``readings`` can only be detected by a scan, so each run aggregates
    the readings once and diffs the totals against the table, which also recovers from an interrupted run.

    Only changed buckets are written. The result has one row for each, with its ``old`` and ``new`` measures; either is
    null if the bucket does not exist on that side.
    """
    spark = readings.sparkSession
    columns = ("reading_id", *SUMMED_COLUMNS)
    table = totals_table(spark, out_dir, granule)
    versions = feed_versions_table(spark, out_dir, "totals")
    table.start_from(bucket_totals(readings, granule))
    upsert_feed_versions(feed, versions, out_dir)

    unmatched_readings = readings.select(*columns).join(
        versions.history().select("reading_id"), "reading_id", "left_anti"
    )
    current_totals = bucket_totals(
        unmatched_readings.unionByName(versions.read().select(*columns)), granule
    )
    old = table.read().select(*BUCKET_KEYS, struct(*MEASURES).alias("old"))
    new = current_totals.select(*BUCKET_KEYS, struct(*MEASURES).alias("new"))
    changes = checkpoint_dataframe(
        old.join(new, list(BUCKET_KEYS), "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
    )
    table.upsert(
        changes.select(*BUCKET_KEYS, "new.*", col("new").isNull().alias("deleted"))
    )
    return changes


def refresh_totals_from_feed(
    spark: SparkSession, data_dir: str, granule: str = "ten", out_dir: str | None = None
) -> DataFrame:
    """Refresh stored totals from the feed, and return the buckets that were added, removed or changed.

    Forecasts for these buckets are stale because of late, corrected or moved readings.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    changes = refresh_totals(
        read_readings(spark, data_dir),
        read_reading_feed(spark, data_dir),
        granule,
        out_dir,
    )
    old, new = col("old"), col("new")
    has_changed = (old["in_num"] != new["in_num"]) | (old["out_num"] != new["out_num"])
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(has_changed, "changed")
    )
    return changes.select(
        *BUCKET_KEYS,
        outcome.alias("outcome"),
        old["in_num"].alias("old_in"),
        old["out_num"].alias("old_out"),
        new["in_num"].alias("new_in"),
        new["out_num"].alias("new_out"),
    ).filter("outcome IS NOT NULL")
