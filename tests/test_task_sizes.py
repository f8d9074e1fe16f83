"""Per-task memory usage stays bounded as the input grows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from flowcast.operators import workload
from flowcast.operators.readings import COUNT_COLUMNS
from flowcast.operators.totals import aggregate_by_time
from flowcast.sources.archive import DayPartitionedArchive
from flowcast.sources.keyed_table import CounterTable
from flowcast.streaming.replay import replay
from flowcast.streaming.reporting import stream_late_readings
from tests.support.tables import make_df, make_series_readings, write_tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def open_file_limits(spark, monkeypatch):
    """Record each write's open-file limit, at which a task falls back to sorting. A limit of 0 always sorts."""
    limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(self, *args, **options):
        limits.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return original_parquet(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return limits


def task_sizes(df):
    return df.withColumn("task", spark_partition_id()).toPandas().groupby("task").size()


def test_aggregate_by_time_scales_partitions_with_input_size(spark, small_tasks):
    readings = spark.range(0, 2000, numPartitions=1).selectExpr(
        "string(id div 1800) AS station_code",
        "string(id div 2) AS s_time",
        *(f"1L AS {column}" for column in COUNT_COLUMNS),
    )
    sizes = task_sizes(
        aggregate_by_time(readings).where("in_num = 4 AND n_readings = 2")
    )
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_replay_stages_batches_without_sorting(spark, out_dir, open_file_limits):
    readings = make_df(spark, "readings", make_series_readings("0101", range(30)))
    replay([readings], out_dir, lambda stream: [])
    (limit,) = open_file_limits
    assert limit > 3
    assert [
        spark.read.parquet(f"{out_dir}/inbox_0/*/arrived-{batch_id}").count()
        for batch_id in range(3)
    ] == [10] * 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_counter_table_aggregation_scales_partitions_with_table_size(
    spark, out_dir, small_tasks
):
    counter_table = CounterTable(spark, out_dir, "key bigint, value bigint", ("key",))
    for _ in range(2):
        counter_table.upsert(spark.range(1000).selectExpr("id AS key", "1L AS value"))
    sizes = task_sizes(counter_table.read().where("value = 2"))
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_archive_writes_day_partitions_without_sorting(
    spark, out_dir, open_file_limits
):
    readings = make_df(spark, "readings", make_series_readings("0101", range(300)))
    archive = DayPartitionedArchive(spark, out_dir)
    archive.write_days(readings)
    (limit,) = open_file_limits
    assert limit > 3
    assert sorted(archive.read().select(readings.columns).collect()) == sorted(
        readings.collect()
    )


def test_late_reading_detection_splits_large_batch_across_tasks(
    spark, tmp_path, out_dir, small_tasks
):
    rows = make_series_readings("0101", range(1200))
    reverse_arrival_rows = [
        row | {"received_at": other["received_at"]}
        for row, other in zip(rows, reversed(rows))
    ]
    late_readings = stream_late_readings(
        spark, write_tables(tmp_path, readings=reverse_arrival_rows), out_dir
    )
    assert sorted(row.minutes_late for row in late_readings.collect()) == list(
        range(60, 1200 * 60, 60)
    )
    # Each task writes one file.
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(out_dir).glob("*/*/late_readings/*/*.parquet")
        )
        < 200
    )
