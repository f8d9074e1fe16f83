"""Resend deduplication and bucket aggregation share one shuffle, which spreads a skewed station across tasks."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from flowcast.operators import workload
from flowcast.plans.quality import readings
from flowcast.plans.quality.readings import totals_without_resends
from tests.support.tables import make_reading, make_series_readings, write_tables


def test_single_shuffle_spreads_skewed_station_across_partitions(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 150)
    rows = [
        row | {"gate_code": gate}
        for gate in "ABC"
        for row in make_series_readings("0100", range(400), minutes=15)
    ]
    totals_df = totals_without_resends(spark, write_tables(tmp_path, readings=rows))
    totals_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("Sort [") == 1
        and "HashAggregate" not in plan
    )
    partition_sizes = (
        totals_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_skewed_bucket_is_not_shuffled_to_single_task(spark, tmp_path, monkeypatch):
    shuffled_counts = []
    original_repartition = type(spark.range(0)).repartition

    def spy_repartition(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "repartition", spy_repartition)
    monkeypatch.setattr(readings, "_CROWDED_BUCKET", 50)
    rows = [make_reading("0100", "20180215 0901") for _ in range(200)] + [
        make_reading("0100", "20180215 0915")
    ]
    totals = sorted(
        totals_without_resends(spark, write_tables(tmp_path, readings=rows)).collect()
    )
    assert totals == [
        ("0100", "20180215 0900", 1, 2, 199, 199, 398),
        ("0100", "20180215 0915", 1, 2, 0, 0, 0),
    ]
    assert shuffled_counts == [1]


@pytest.mark.parametrize(
    ("granule", "expected"),
    [
        ("fifteen", [("0319", "20180215 0900", 6322, 10, 5, 28, 10)]),
        (
            "raw",
            [
                ("0319", "20180215 0901", 2, 2, 3, 8, 6),
                ("0319", "20180215 0902", 6320, 8, 2, 20, 4),
            ],
        ),
    ],
)
def test_deduplicates_dirty_readings_by_gate_and_minute(
    spark, tmp_path, granule, expected
):
    duplicate = make_reading("0319", "20180215 0902", 20)
    # The malformed timestamps and nulls are synthetic test data.
    rows = [
        make_reading("0319", "20180215 0901", 1),
        make_reading("0319", "20180215 0901:30", 2, received_at=datetime(2018, 2, 19)),
        make_reading("0319", "20180215 0901", 3, received_at=None),
        make_reading(
            "0319",
            "20180215 0901",
            4,
            received_at=datetime(2018, 2, 19),
            reading_id=None,
        ),
        duplicate,
        duplicate,
        *(
            make_reading("0319", "20180215 0902", None, gate_code="G2")
            for _ in range(2)
        ),
        *(
            make_reading("0319", "20180215 0902", entries, gate_code=None)
            for entries in (300, 6000)
        ),
        *(make_reading("0319", s_time) for s_time in (None, "", "20180215 0961")),
        make_reading(None, "20180215 0901"),
    ]
    assert (
        sorted(
            totals_without_resends(
                spark, write_tables(tmp_path, readings=rows), granule
            ).collect()
        )
        == expected
    )
