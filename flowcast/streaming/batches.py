"""Exactly-once micro-batch writes to keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowcast.sources.keyed_table import KeyedTable

# Keyword arguments of DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Tables owned by a stream are compacted after this many batches to bound their read cost.
BATCHES_PER_SNAPSHOT = 32


def start_foreach_batch(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    owned_tables: Sequence[KeyedTable],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its label, checkpointing in ``job_dir``.

    After a failure, Spark retries the unfinished batch with the same rows and the same label. Reading and writing
    tables through ``for_batch(label)`` makes the retry idempotent, even after a failure between writes to two tables.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint and distinguishes the batches of streams that share a table.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"batch{batch_id}_{query_id[:8]}"
        for table in owned_tables:
            table.for_batch(label).compact(min_changes=BATCHES_PER_SNAPSHOT)
        process_batch(batch_df, label)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{job_dir}/progress").start()
