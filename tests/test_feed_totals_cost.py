"""Streaming feed totals avoid redundant work, detect changed input and recover from a crash."""

import re
from datetime import datetime

import pytest
from pyspark.sql import Observation

from flowcast.sources import files
from flowcast.streaming.replay import InputChangedError
from flowcast.streaming.totals import stream_feed_totals
from tests.support.tables import make_payload, make_message, make_reading, write_tables

NINE, TEN = "20180215 0900", "20180215 1000"


def make_feed_message(message_id, reading_id, s_time, entries, day=19):
    return make_message(
        message_id,
        reading_id,
        make_payload("0319", s_time, entries),
        datetime(2018, 2, day),
    )


def test_first_run_scans_readings_once(
    spark, tmp_path, out_dir, written_plans, monkeypatch
):
    aggregated_files = []
    original_agg = type(spark.range(0)).agg

    def spy_agg(df, *aggregates):
        aggregated_files.extend(df.inputFiles())
        return original_agg(df, *aggregates)

    monkeypatch.setattr(type(spark.range(0)), "agg", spy_agg)
    rows = [
        make_reading("0319", NINE, 5),
        make_reading(None, NINE),
        make_reading("0319", None),
        make_reading("0319", NINE, None),
    ]
    data_dir = write_tables(tmp_path, readings=rows)
    assert stream_feed_totals(spark, data_dir, out_dir=out_dir).collect() == [
        ("0319", NINE, 5, 4, 2)
    ]
    assert len(re.findall(r"ReadSchema: .*self_in", "".join(written_plans))) == 1
    assert not any(file.endswith("/readings.parquet") for file in aggregated_files)

    assert stream_feed_totals(spark, data_dir, out_dir=out_dir).collect() == [
        ("0319", NINE, 5, 4, 2)
    ]
    assert any(file.endswith("/readings.parquet") for file in aggregated_files)


def test_micro_batch_looks_up_latest_version_only_for_its_reading_ids(
    spark, tmp_path, out_dir, written_plans
):
    duplicate = make_reading("0319", NINE, 20, reading_id=2)
    rows = [
        make_reading("0319", NINE, 1, reading_id=1),
        duplicate,
        duplicate,
        make_reading(None, NINE, 300, reading_id=3),
    ]
    feed = [
        *(
            make_feed_message(10, 1, NINE, 2),
            make_feed_message(11, 2, TEN, 40),
            make_message(12, 3, None),
        ),
        *(
            make_feed_message(30, 1, TEN, 4, day=20),
            make_feed_message(11, 2, TEN, 40, day=20),
            make_feed_message(31, 3, TEN, 500, day=20),
        ),
        *(
            make_feed_message(20, 1, NINE, 3, day=21),
            make_feed_message(40, 3, TEN, 600, day=21),
            make_feed_message(41, 4, TEN, 7000, day=21),
        ),
    ]
    totals_df = stream_feed_totals(
        spark, write_tables(tmp_path, readings=rows, reading_feed=feed), out_dir=out_dir
    )
    assert sorted(totals_df.collect()) == [
        ("0319", NINE, 20, 2, 1),
        ("0319", TEN, 7644, 8, 4),
    ]
    lookup_plans = [plan for plan in written_plans if "LeftSemi" in plan]
    assert len(lookup_plans) == 3 and not any(
        re.search("LeftAnti|Window", plan) for plan in lookup_plans
    )


def test_snapshot_without_checksum_is_rebuilt(spark, tmp_path, out_dir, monkeypatch):
    def run_stream(entries):
        rows = [
            make_reading("0319", NINE, entries, reading_id=reading_id)
            for reading_id in (1, 2)
        ]
        data_dir = write_tables(
            tmp_path / str(entries),
            readings=rows,
            reading_feed=[make_feed_message(1, 1, NINE, 100)],
        )
        return stream_feed_totals(spark, data_dir, out_dir=out_dir).collect()

    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(files, "write_text", simulate_crash)
        run_stream(5)
    assert run_stream(7) == [("0319", NINE, 107, 4, 2)]
    with pytest.raises(InputChangedError, match="readings have changed"):
        run_stream(5)


def test_double_counted_scan_does_not_corrupt_checksum(
    spark, tmp_path, out_dir, monkeypatch
):
    original_get = Observation.get.fget

    def get_doubled_metrics(observation):
        metrics = original_get(observation)
        return (
            {name: 2 * value for name, value in metrics.items()}
            if len(metrics) > 1
            else metrics
        )

    monkeypatch.setattr(Observation, "get", property(get_doubled_metrics))
    data_dir = write_tables(tmp_path, readings=[make_reading("0319", NINE, 5)])
    for _ in range(2):
        assert stream_feed_totals(spark, data_dir, out_dir=out_dir).collect() == [
            ("0319", NINE, 5, 2, 1)
        ]
