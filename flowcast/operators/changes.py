"""Find the existing rows affected by a batch of changes, and label each row with its upsert outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flowcast.operators.lookup import look_up

KEPT = "kept"


def filter_affected_rows(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose ``keys`` appear in ``changes``. Reads ``changes`` twice.

    The last key should increase over time. The scan can then skip data older than the earliest change, so the cost
    depends on how late the changes arrive rather than on the length of the history.
    """
    earliest = changes.agg(F.min(keys[-1])).first()[0]
    recent = existing.filter(col(keys[-1]) >= lit(earliest))
    return look_up(recent, changes.select(*keys).distinct(), keys, "left_semi")


def with_replaces(
    upserted: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``replaces`` flag to the ``upserted`` rows, true where the key already existed in ``before``."""
    matched_keys = (
        before.select(*keys)
        .join(upserted, list(keys), "left_semi")
        .withColumn("replaces", lit(True))
    )
    return upserted.join(matched_keys, list(keys), "left").fillna({"replaces": False})


def with_outcome(
    after: DataFrame,
    before: DataFrame,
    upserted: DataFrame,
    keys: Sequence[str],
    insert_label: str,
    update_label: str,
) -> DataFrame:
    """Add ``outcome`` to each table row: ``insert_label`` or ``update_label`` if upserted, otherwise ``kept``.

    Both large tables are joined only with the upserted keys, so neither is shuffled as long as that set is small.
    """
    outcome = when(col("replaces"), update_label).otherwise(insert_label)
    labelled = (
        with_replaces(upserted, before, keys)
        .withColumn("outcome", outcome)
        .drop("replaces")
    )
    return (
        after.join(upserted, list(keys), "left_anti")
        .withColumn("outcome", lit(KEPT))
        .unionByName(labelled)
    )
