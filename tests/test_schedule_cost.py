"""Series for scheduled calls are built in the partitions that use them, regardless of the number of settings."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count

from flowcast.operators import workload
from flowcast.operators.calls import totals_for_calls
from flowcast.operators.readings import since, until
from flowcast.operators.series import TAIL_LENGTH, collect_series_tails
from tests.support.tables import make_df, make_reading, make_series_readings


def test_no_shuffle_after_joining_settings(spark, capsys, monkeypatch):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 10, raising=False)
    readings_df = make_df(spark, "readings", make_series_readings("0101", range(40)))
    setting_cols = ["model_type", "bucketing", "end_date"]
    settings = [
        ("inNum", name, date)
        for name in ("raw", "sixty", "ten")
        for date in ("20401231", "20501231")
    ]
    totals_df = totals_for_calls(
        readings_df,
        spark.createDataFrame(settings, setting_cols),
        "end_date",
        until,
        latest=TAIL_LENGTH,
    )
    result_df = collect_series_tails(totals_df, ("station_code", *setting_cols)).select(
        *setting_cols, "recent"
    )
    result_df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*station_code.*)\)", capsys.readouterr().out
    )
    assert len(shuffles) == 2 and not any("end_date" in keys for keys in shuffles)
    assert sorted(result_df.collect()) == [
        (*setting, list(range(9, 40))) for setting in settings
    ]


@pytest.mark.parametrize(("stations", "parts"), [(80, 1), (30, 2)])
def test_old_hours_are_dropped_before_shuffle_by_station(
    spark, monkeypatch, stations, parts
):
    shuffle_inputs = {}
    original_repartition = type(spark.range(0)).repartition

    def spy_repartition(df, num_partitions, *keys):
        shuffle_inputs[keys] = df
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(type(spark.range(0)), "repartition", spy_repartition)
    rows = [
        row
        for code in range(stations)
        for row in make_series_readings(str(code), range(6000 // stations))
    ]
    readings_df = make_df(spark, "readings", rows)
    calls_df = spark.createDataFrame(
        [("inNum", "sixty", "20501231")], ["model_type", "bucketing", "end_date"]
    )
    assert (
        totals_for_calls(
            readings_df, calls_df, "end_date", until, latest=TAIL_LENGTH
        ).count()
        == stations * TAIL_LENGTH
    )
    assert shuffle_inputs[("station_code",)].count() == stations * parts * TAIL_LENGTH


def test_only_skewed_stations_are_salted(spark, monkeypatch):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 1000)
    readings_df = spark.range(10_000).selectExpr(
        "if(id % 5 = 0, 'hub', nullif(string(id % 500), '1')) AS station_code",
        "string(id) AS s_time",
    )
    salted_df, num_tasks = workload.salt_skewed_stations(readings_df)
    salt_counts = (
        salted_df.groupBy("station_code", "part")
        .agg(count("*").alias("size"))
        .collect()
    )
    assert (
        num_tasks == 10
        and sum(row.size for row in salt_counts) == 10_000
        and max(row.size for row in salt_counts) < 100
    )
    assert {row.station_code for row in salt_counts if row.part} == {"hub"}


@pytest.mark.parametrize(
    ("within", "admits"), [(until, str.__le__), (since, str.__ge__)]
)
def test_latest_hourly_totals_are_complete_despite_dirty_readings(
    spark, within, admits
):
    rows = [
        row | {"gate_code": gate}
        for gate in "ABC"
        for row in make_series_readings("0100", range(600), minutes=20)
    ]
    rows += make_series_readings("0101", range(70)) + make_series_readings("", range(3))
    # Synthetic service dates that are missing, malformed or inconsistent with the timestamps.
    service_dates = (None, "", "2018-02-16", "20180215", "20180217", "99999999")
    rows += [
        row | {"s_date": s_date}
        for index, s_date in enumerate(service_dates)
        for row in rows[index::41]
    ] + rows[::7]
    dates = ["20171231", "20180215", "20180217", "20180220", "20501231", "x"]
    calls_df = spark.createDataFrame(
        [("inNum", "sixty", date) for date in dates],
        ["model_type", "bucketing", "date"],
    )
    invalid_rows = [
        make_reading(None, "20180215 0900"),
        make_reading("0101", None),
        make_reading("0101", "20180217 2500"),
    ]
    totals_df = totals_for_calls(
        make_df(spark, "readings", rows + invalid_rows),
        calls_df,
        "date",
        within,
        latest=5,
    )

    expected = []
    for code, date in ((code, date) for code in ("0100", "0101", "") for date in dates):
        hourly_totals = Counter()
        for row in rows:
            if (
                row["station_code"] == code
                and row["s_date"] is not None
                and admits(row["s_date"], date)
            ):
                hourly_totals[row["s_time"][:11] + "00"] += row["self_in"]
        expected += [
            (code, date, *bucket) for bucket in sorted(hourly_totals.items())[-5:]
        ]
    assert sorted(
        totals_df.select("station_code", "date", "s_time", "total").collect()
    ) == sorted(expected)
