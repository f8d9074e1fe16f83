"""Validate raw readings and archive them, partitioned by service day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from flowcast.functions import clock
from flowcast.operators.readings import rejection_reason, with_flows
from flowcast.operators.totals import sums
from flowcast.plans.ingest.feed import upsert_feed_versions
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.archive import DayPartitionedArchive
from flowcast.sources.stores import day_archive, feed_versions_table, reading_quarantine
from flowcast.sources.tables import read_readings


def _quarantine_invalid_readings(readings: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine invalid readings, release any that have since been corrected, and return the valid readings."""
    quarantine = reading_quarantine(readings.sparkSession, out_dir)
    reason = coalesce(
        rejection_reason(col("s_time")),
        when(~clock.is_valid_date(col("s_date")), "bad_date"),
    )
    validated = readings.withColumn("reason", reason)
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    released = accepted.join(quarantine.read(), "reading_id", "left_semi")
    quarantine.upsert(
        rejected.unionByName(released).withColumn("deleted", col("reason").isNull())
    )
    return accepted.drop("reason")


def archive_readings(readings: DataFrame, out_dir: str) -> DayPartitionedArchive:
    """Archive valid readings unchanged, overwriting their day partitions, and quarantine invalid readings.

    Corrections applied by earlier ``archive_feed`` runs are preserved.
    """
    spark = readings.sparkSession
    archive = day_archive(spark, out_dir)
    archive.write_days(_quarantine_invalid_readings(readings, out_dir))
    if feed_versions_table(spark, out_dir, "archive").exists():
        _apply_feed_versions(archive, out_dir)
    return archive


def archive_feed(
    readings: DataFrame, feed: DataFrame, out_dir: str
) -> DayPartitionedArchive:
    """Archive each reading's current version: its latest valid message, falling back to its row in ``readings``.

    After the first run, only the affected day partitions are rewritten. Applying feed batches is idempotent and
    order-independent.
    """
    spark = readings.sparkSession
    archive = day_archive(spark, out_dir)
    quarantine = reading_quarantine(spark, out_dir)
    if archive.exists():
        existing_ids = (
            archive.read()
            .select("reading_id")
            .union(quarantine.read().select("reading_id"))
        )
        _upsert(
            archive,
            checkpoint_dataframe(
                readings.join(existing_ids, "reading_id", "left_anti")
            ),
            out_dir,
        )
    else:
        archive.write_days(_quarantine_invalid_readings(readings, out_dir))
    upsert_feed_versions(feed, feed_versions_table(spark, out_dir, "archive"), out_dir)
    _apply_feed_versions(archive, out_dir)
    return archive


def _apply_feed_versions(archive: DayPartitionedArchive, out_dir: str) -> None:
    versions = (
        feed_versions_table(archive.spark, out_dir, "archive").read().drop("message_id")
    )
    _upsert(archive, versions.withColumn("remark", lit(None).cast("string")), out_dir)


def _upsert(archive: DayPartitionedArchive, updates: DataFrame, out_dir: str) -> None:
    """Upsert ``updates`` into the archive by ``reading_id``, rewriting only the day partitions that change."""
    archived = archive.read()
    accepted = _quarantine_invalid_readings(updates, out_dir).select(archived.columns)
    superseded = archived.join(updates, "reading_id", "left_semi")
    changed_rows = (
        superseded.unionByName(accepted)
        .groupBy(archived.columns)
        .count()
        .filter("count = 1")
    )
    # Safe to collect: the result is bounded by the number of calendar days, regardless of the number of readings.
    changed_days = [
        day for (day,) in changed_rows.select("s_date").distinct().collect()
    ]
    if changed_days:
        merged = archived.join(updates, "reading_id", "left_anti").unionByName(accepted)
        archive.write_days(
            merged.filter(col("s_date").isin(changed_days)), changed_days
        )


def archive_readings_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the readings, and return the reading count and entry and exit totals per service day and station.

    Training and forecasting filter by service day, so they benefit from partition pruning on the archive. The returned
    totals are read back from the archive so that it can be reconciled with the source.
    """
    archived = archive_readings(
        read_readings(spark, data_dir), resolve_output_dir(spark, out_dir)
    ).read()
    by_day_and_station = with_flows(archived).groupBy("s_date", "station_code")
    return by_day_and_station.agg(
        count("*").alias("n_readings"), *sums("in_num", "out_num")
    )
