"""Edge-case tests for each report, with hand-computed expected results. 2018-02-12 was a Monday."""

import math
from datetime import date, datetime, timedelta

import pytest

from flowcast.catalog import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_forecast_run,
    model,
    make_published_forecast,
    make_reading,
    make_series_readings,
    station,
    write_tables,
)

MONDAY = datetime(2018, 2, 12)
NINE_AM = "20180215 0900"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares ``columns`` with the ``expected`` tuples."""

    def assert_query_result(query_name, columns, expected, settings=None, **tables):
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path, **tables), **(settings or {})
        ).select(columns.split())
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def at(hour, minute=0, second=0, day=15):
    return datetime(2018, 2, day, hour, minute, second)


def make_weekday_9am_readings(station_code, totals):
    return [
        make_reading(station_code, f"201802{day:02d} 0900", total)
        for day, total in zip((5, 6, 7, 8, 9, 12, 13), totals)
    ]


def test_totals_filter_by_date_and_bucket_by_time(check):
    rows = [
        make_reading("a", "20180215 0909", 1),
        make_reading("a", "20180215 0910xx", 2),
        make_reading("a", "20180215 0914", 4, transfer_in=None),
        make_reading("a", "20180215 0915", -8, s_date="20180214"),
        make_reading("a", NINE_AM, 16, s_date=None),
        make_reading("a", NINE_AM, 32, s_date="20510101"),
    ]
    check(
        "totals_since_start",
        "s_time in_num out_num",
        [(NINE_AM, 33, 4), ("20180215 0910", 2, 4)],
        readings=rows,
    )
    buckets = {
        "raw": {"09": 1, "10xx": 2, "14": 0, "15": -8},
        "ten": {"00": 1, "10": -6},
        "fifteen": {"00": 3, "15": -8},
        "thirty": {"00": -5},
        "sixty": {"00": -5},
    }
    expected = [
        (granule, f"20180215 09{suffix}", total)
        for granule, totals in buckets.items()
        for suffix, total in totals.items()
    ]
    check("totals_all_granules", "granule s_time in_num", expected, readings=rows)
    expected_daily = [("20180214", 1, -8), ("20180215", 3, 3), ("20510101", 1, 32)]
    check(
        "archive_readings_by_day",
        "s_date n_readings in_num",
        expected_daily,
        readings=rows,
    )


def test_series_are_time_ordered_and_standardised_unless_constant(check):
    rows = (
        make_series_readings("a", [6, 0, 3])[::-1]
        + make_series_readings("flat", [4, 4])
        + make_series_readings("one", [9])
    )
    entries = {"a": [6, 0, 3], "flat": [4, 4], "one": [9]}
    expected_series = [
        (code, [total + offset for total in totals])
        for code, totals in entries.items()
        for offset in (0, 1)
    ]
    check("station_series", "station_code series", expected_series, readings=rows)
    expected_scaled = [(0, 6, 1.0, 6), (1, 0, -1.0, 0), (2, 3, 0.0, 3)]
    expected_scaled += [(0, 4, None, None), (1, 4, None, None), (0, 9, None, None)]
    check("standardised_series", "pos total z restored", expected_scaled, readings=rows)
    expected_stats = [(3, 3.0, 0), (2, 0.0, 0), (1, None, 0), (34, 0.0, 1)]
    check(
        "series_stats",
        "n_obs series_std steps_per_epoch",
        expected_stats * 8,
        readings=rows + make_series_readings("b", [1] * 34),
    )


def test_training_requires_34_totals_and_excludes_the_last(check):
    rows = (
        make_series_readings("33", range(33))
        + make_series_readings("34", range(34))
        + make_series_readings("flat", [1] * 34)
    )
    expected_windows = [
        (
            "34",
            start,
            list(range(start, start + 30)),
            list(range(start + 1, start + 31)),
        )
        for start in (0, 1, 2)
    ]
    expected_windows += [("flat", start, [1] * 30, [1] * 30) for start in (0, 1, 2)]
    check(
        "training_windows",
        "station_code start_pos inputs labels",
        expected_windows,
        readings=rows,
    )
    z_scores = [(total - 16.5) / math.sqrt(34 * 35 / 12) for total in range(34)]
    expected_batch = (
        "34",
        1,
        [z_scores[k : k + 30] for k in (0, 1, 2)],
        [z_scores[k : k + 30] for k in (1, 2, 3)],
    )
    check(
        "training_batches",
        "station_code step inputs labels",
        [expected_batch],
        readings=rows,
    )

    arg_lines = [
        "stationOut 20180215 sixty",
        "stationIn 20180216 odd",
        "a b c d",
        "stationIn 3 ten",
    ]
    arg_lines += ["stationIn x", "in x x"]
    calls = [
        {"call_id": call_id, "job_name": "train", "args": line.split()}
        for call_id, line in enumerate(arg_lines)
    ]
    expected_plans = [
        ("ok", 3, 1, 10, 34),
        ("ok", 3, 0, 0, 10),
        ("ok", 3, 1, 10, 34),
        ("ok", 0, 0, 0, 0),
    ]
    expected_plans += [("usage", *[None] * 4), ("unknown_model", *[None] * 4)]
    columns = "call_id outcome n_models n_trainable updates longest_series"
    check(
        "training_call_plan",
        columns,
        [(call_id, *plan) for call_id, plan in enumerate(expected_plans)],
        readings=rows,
        job_calls=calls,
    )


def test_forecast_requires_31_non_constant_totals_open_station_and_usable_model(check):
    histories = {"30": range(30), "stuck": [9] + [1] * 31} | dict.fromkeys(
        ["bare", "broken", "fine"], [0] * 30 + [31]
    )
    rows = [
        row
        for code, totals in histories.items()
        for row in make_series_readings(code, totals)
    ]
    expected_contexts = [
        ("insufficient_history", None, None, []),
        ("constant_series", 1.0, 0.0, []),
    ]
    expected_contexts += [("ok", 1.0, math.sqrt(31), [-1 / math.sqrt(31)] * 30)] * 3
    check(
        "forecast_context",
        "status tail_mean tail_std model_input",
        expected_contexts,
        readings=rows,
    )

    stations = [*map(station, histories), station("shut", is_open=2)]
    models = [model("fine"), model("broken", weights=[0.5]), model("stray")]
    expected_statuses = [
        ("30", 120, "insufficient_history"),
        ("stuck", 0, "constant_series"),
        ("bare", 60, "no_model"),
    ]
    expected_statuses += [("broken", 60, "unusable_model"), ("fine", 60, "ready")]
    expected_statuses += [("shut", None, "not_open"), ("stray", None, "unlisted")]
    tables = {"readings": rows, "stations": stations, "station_models": models}
    check(
        "forecast_readiness",
        "station_code minutes_behind status",
        expected_statuses,
        **tables,
    )


def test_model_validation_reports_first_failure(check):
    weights = [[0.0] * 30 + [3.0, 4.0], [math.nan] * 31, [math.inf] + [0.0] * 31]
    models = [
        model(code, units=(1, 1), weights=values)
        for code, values in zip("abc", weights)
    ]
    models.append(model("d", units1=0, weights=None))
    expected = [
        ("usable", 32, 5.0, False),
        ("bad_length", 31, None, True),
        ("not_finite", 32, None, True),
    ]
    expected.append(("bad_shape", 0, None, True))
    tables = {
        "station_models": models,
        "stations": [station("a"), station("b", is_open=0)],
    }
    check(
        "import_model_store",
        "verdict weight_count weight_norm orphan",
        expected,
        **tables,
    )


def test_runs_cross_month_boundary_and_publish_upserts_latest_finite_value(check):
    runs = [
        make_forecast_run("a", "20180228 2340", values, at(9))
        for values in ([1.0, 2.0], [None, 3.0])
    ]
    runs += [
        make_forecast_run("a", "20180228 2340", [4.0], at(8)),
        make_forecast_run("shut", NINE_AM, [5.0]),
    ]
    tables = {
        "forecast_runs": runs,
        "stations": [station("a", "B"), station("a", "A"), station("shut", is_open=0)],
    }
    first_id = "a20180228 2350"
    second_id = "a20180301 0000"
    values = [
        (first_id, 1.0),
        (second_id, 2.0),
        (first_id, None),
        (second_id, 3.0),
        (first_id, 4.0),
    ]
    check(
        "expand_and_label_runs",
        "forecast_id num station_name",
        [(*pair, name) for pair in values for name in "AB"],
        **tables,
    )
    store = [
        make_published_forecast("a", "20180228 2350", 9.0),
        make_published_forecast("a", NINE_AM, None),
    ]
    expected_store = [
        (first_id, 1.0, "A", "replaced"),
        (second_id, 3.0, "A", "inserted"),
        (f"a{NINE_AM}", None, "Old Name", "kept"),
    ]
    check(
        "publish_forecast_runs",
        "forecast_id num station_name outcome",
        expected_store,
        forecast_store=store,
        **tables,
    )


def test_accuracy_scores_only_finite_forecasts_with_actuals(check):
    rows = make_series_readings("a", [10, -10, 5], at(9), 10) + make_series_readings(
        "zero", [0], at(9)
    )
    store = [
        make_published_forecast("a", f"20180215 09{n}0", num)
        for n, num in enumerate([13.0, -14.0, math.nan, 7.0])
    ]
    store += [
        make_published_forecast("zero", NINE_AM, 2.0),
        make_published_forecast("unseen", NINE_AM, 1.0),
    ]
    expected_by_station = [
        (4, 2, 3.5, math.sqrt(12.5), -0.5, 0.35),
        (1, 1, 2.0, 2.0, 2.0, None),
        (1, 0, None, None, None, None),
    ]
    check(
        "accuracy_by_station",
        "n_forecasts n_scored mae rmse bias wape",
        expected_by_station,
        readings=rows,
        forecast_store=store,
    )

    values_by_issue_time = {at(8): [11.0, None, 6.0], at(7): [19.0]}
    runs = [
        make_forecast_run("a", "20180215 0850", values, issued_at)
        for issued_at, values in values_by_issue_time.items()
    ]
    runs += [
        make_forecast_run("a", NINE_AM, [-13.0]),
        make_forecast_run("zero", "20180215 0850", [2.0]),
    ]
    expected_by_horizon = [(1, 4, 2, 3.75, 2.5, 0.5), (3, 1, 1, 1.0, 1.0, 0.2)]
    tables = {"readings": rows, "forecast_runs": runs}
    check(
        "accuracy_by_horizon",
        "step n_scored n_stations mae median_abs_error wape",
        expected_by_horizon,
        **tables,
    )
    check(
        "forecast_revisions",
        "n_revised mean_revision first_mae last_mae",
        [(1, 8.0, 9.0, 1.0)],
        **tables,
    )


def test_skill_is_measured_against_the_better_baseline(check):
    histories = {"a": (2, 6, 10), "exact": (10, 6, 10)}
    times = ("20180208 0900", "20180213 2200", NINE_AM)
    rows = [
        make_reading(code, *pair)
        for code, totals in histories.items()
        for pair in zip(times, totals)
    ]
    store = [
        make_published_forecast(code, s_time, 11.0, granule="sixty")
        for code in histories
        for s_time in times
    ]
    columns = "n_scored model_mae last_value_mae last_week_mae skill"
    expected = [(1, 1.0, 4.0, 8.0, 0.75), (1, 1.0, 4.0, 0.0, None)]
    check(
        "skill_against_baselines",
        columns,
        expected,
        readings=rows,
        forecast_store=store,
    )


def test_crowding_alert_requires_31_totals_and_forecast_above_95th_percentile(check):
    rows = make_series_readings("31", range(1, 32), MONDAY) + make_series_readings(
        "30", range(1, 31), MONDAY
    )
    rows += [make_reading(code, NINE_AM, 999) for code in ("30", "31")]
    forecasts = {
        "20180216 0900": 30.0,
        "20180216 0910": 30.5,
        "20180216 0920": math.inf,
    }
    store = [
        make_published_forecast(code, s_time, num)
        for code in ("30", "31")
        for s_time, num in forecasts.items()
    ]
    tables = {
        "readings": rows,
        "forecast_store": store,
        "stations": [station("30"), station("31")],
    }
    check(
        "crowding_alerts",
        "station_code threshold excess station_name",
        [("31", 30, 0.5, "Halt")],
        **tables,
    )


def test_prediction_interval_requires_ten_residuals(check):
    runs = [
        make_forecast_run("a", "20180215 0850", [100.0 - n] * min(3, 12 - n), at(8))
        for n in range(1, 12)
    ]
    runs.append(make_forecast_run("a", "20180216 0850", [50.0, 60.0, 70.0], at(8)))
    expected = [(1, 11, 52.0, 60.0), (2, 10, 61.0, 69.0), (3, 9, None, None)]
    rows = make_series_readings("a", [100] * 3, at(9), 10)
    check(
        "forecast_intervals",
        "step n_residuals band_low band_high",
        expected,
        readings=rows,
        forecast_runs=runs,
    )


def test_only_complete_hours_are_reconciled(check):
    store = [make_published_forecast("a", NINE_AM, 10.0, granule="sixty")]
    store += [
        make_published_forecast(code, f"20180215 09{n}0", n + 1.0, granule="thirty")
        for code in "ab"
        for n in (0, 3)
    ]
    store += [
        make_published_forecast("a", f"20180215 09{n}0", 1.0 if n else math.nan)
        for n in range(6)
    ]
    expected = [("thirty", 1.0, 5.0, 3.5), ("thirty", 4.0, 5.0, 6.5)]
    check(
        "reconcile_granules",
        "granule num fine_sum reconciled",
        expected,
        forecast_store=store,
    )


def test_line_totals_count_each_open_station_once(check):
    stations = [
        station("a", line="2"),
        station("a", line="1"),
        station("b", line="1"),
        station("c", line=None),
    ]
    stations += [station("d", line="1"), station("shut", is_open=0, line="1")]
    forecasts = {"a": 5.0, "b": -1.0, "c": 2.0, "d": None, "shut": 9.0}
    tables = {
        "stations": stations,
        "forecast_store": [
            make_published_forecast(code, NINE_AM, num)
            for code, num in forecasts.items()
        ],
    }
    expected_by_line = [("1", 4.0, 2, 3, 2 / 3), ("(none)", 2.0, 1, 1, 1.0)]
    check(
        "line_forecast_totals",
        "line_code num_sum n_stations n_open coverage",
        expected_by_line,
        **tables,
    )

    rows = [
        make_reading("a", NINE_AM, 3, transfer_in=1),
        make_reading("b", NINE_AM, None, transfer_in=7),
        make_reading("c", NINE_AM, 4),
    ]
    expected_rollup = [("a", 4, 1, 0.25), ("b", 0, 1, None), ("c", 4, 1, 0.0)]
    expected_rollup += [("1", 4, 2, 0.25), ("(none)", 4, 1, 0.0), ("all", 8, 3, 0.125)]
    tables = {"stations": stations, "readings": [*rows, make_reading("shut", NINE_AM)]}
    check(
        "network_flow_rollup",
        "unit_code in_num n_stations transfer_share",
        expected_rollup,
        **tables,
    )


def test_top_ten_breaks_ties_by_code_and_computes_share_over_all_listed_stations(check):
    flows = dict.fromkeys("abcdefghij", 1) | {"k": 10}
    rows = [
        make_reading(code, NINE_AM, flow, 0)
        for code, flow in (flows | {"unlisted": 99}).items()
    ]
    expected = [
        (rank, code, flows[code] / 20) for rank, code in enumerate("kabcdefghi", 1)
    ]
    tables = {"readings": rows, "stations": map(station, flows)}
    check(
        "busiest_stations_per_hour", "place station_code flow_share", expected, **tables
    )


def test_peak_hour_uses_six_bucket_range_window_and_breaks_ties_by_earliest_start(
    check,
):
    rows = [
        make_reading("a", f"20180215 {time}", entries)
        for time, entries in {"0800": 5, "0850": 1, "0900": 5, "1200": 1}.items()
    ]
    rows += [
        make_reading("zero", NINE_AM, 0),
        make_reading("a", NINE_AM, 99, s_date=None),
    ]
    expected = [("20180215 0800", 6, 0.5), (NINE_AM, 0, None)]
    check("daily_peak_hour", "peak_start peak_in peak_share", expected, readings=rows)


def test_weekly_profile_uses_calendar_day_of_week_and_skips_missing_days(check):
    sunday_entries = {"20180107": 1, "20180121": 2, "20180204": 3, "20180211": 10}
    rows = [
        make_reading("a", f"{day} 0029", entries, s_date="x")
        for day, entries in sunday_entries.items()
    ]
    rows.append(make_reading("a", "20180212 0030", 7))
    expected = [(7, "0000", 4, 4.0, 2.5), (1, "0030", 1, 7.0, 7.0)]
    check(
        "weekly_profile",
        "week_day slot n_days in_mean in_median",
        expected,
        readings=rows,
    )


def test_quality_report_counts_every_issue_in_a_reading(check):
    rows = [
        make_reading("a", NINE_AM, received_at=at(9, 30)),
        make_reading("a", NINE_AM, 7, -1, transfer_in=None, received_at=at(9, 30, 1)),
        make_reading(
            None, "20180230 0900", None, transfer_in=None, received_at=at(9, day=16)
        ),
    ]
    columns = "station_code arrival_day n_readings n_bad_time n_bad_date n_null_count n_negative n_late lost_entries"
    expected = [
        ("a", date(2018, 2, 15), 2, 0, 0, 1, 1, 1, 7),
        ("(none)", date(2018, 2, 16), 1, 1, 1, 1, 0, 0, 0),
    ]
    check("reading_quality_report", columns, expected, readings=rows)


def test_deduplication_keeps_latest_arrival_and_known_totals_are_as_of_issue_time(
    check,
):
    arrivals = [
        (NINE_AM, 1, "G1", 5),
        (f"{NINE_AM}30", 2, "G1", 5),
        (NINE_AM, 4, "G1", 1),
    ]
    arrivals += [(NINE_AM, 8, None, 6), (NINE_AM, 16, None, 6)]
    rows = [
        make_reading("a", time, entries, gate_code=gate, received_at=at(9, minute))
        for time, entries, gate, minute in arrivals
    ]
    check(
        "totals_without_resends",
        "in_num n_dropped in_excess",
        [(26, 2, 5)],
        readings=rows,
    )
    runs = [
        make_forecast_run("a", "20180215 0907", [], at(9, minute))
        for minute in (0, 5, 6)
    ]
    tables = {
        "readings": rows,
        "forecast_runs": [*runs, make_forecast_run("b", NINE_AM, [])],
    }
    expected = [
        (NINE_AM, 0, 31, 5, at(9, 6)),
        (NINE_AM, 7, 31, 2, at(9, 6)),
        (NINE_AM, 31, 31, 0, at(9, 6)),
        (NINE_AM, 0, 0, 0, None),
    ]
    check(
        "totals_known_at_issue",
        "s_time known_total final_total n_later complete_at",
        expected,
        **tables,
    )


def test_series_gaps_counts_windows_spanning_each_gap(check):
    def make_readings_with_gaps(code, length):
        contiguous_rows = make_series_readings(code, range(length - 2), at(1), 30)
        return [
            make_reading(code, "20180215 0000"),
            *contiguous_rows,
            make_reading(code, "20180215 2000"),
        ]

    expected = [("34", 1, 1), ("34", 6, 0), ("33", 1, 0), ("33", 7, 0)]
    rows = make_readings_with_gaps("34", 34) + make_readings_with_gaps("33", 33)
    check(
        "series_gaps",
        "station_code missing_buckets windows_crossing",
        expected,
        readings=rows,
    )


def test_constant_run_requires_six_totals_and_trailing_run_of_31_blocks_forecast(check):
    histories = {"a": [1] * 5 + [0] * 6 + [2] * 31, "b": [3] * 31 + [4] * 30}
    rows = [
        row
        for code, totals in histories.items()
        for row in make_series_readings(code, totals)
    ]
    expected = [("a", 6, False), ("a", 31, True), ("b", 31, False), ("b", 30, False)]
    check(
        "flat_series_runs",
        "station_code run_length blocks_forecast",
        expected * 2,
        readings=rows,
    )


def test_anomaly_requires_five_samples_and_score_above_six(check):
    histories = {
        "a": [9, 10, 10, 11, 17],
        "on": [9, 10, 10, 11, 16],
        "few": [9, 10, 11, 99],
        "even": [5, 5, 5, 5, 99],
    }
    rows = [
        row
        for code, totals in histories.items()
        for row in make_weekday_9am_readings(code, totals)
    ]
    rows.append(make_reading("few", "20180210 0900", 10))
    check(
        "flow_anomalies",
        "station_code total usual spread score",
        [("a", 17, 10.0, 1.0, 7.0)],
        readings=rows,
    )


def test_repair_imputes_gaps_up_to_one_day_and_drops_stale_rows_on_rerun(
    spark, tmp_path, out_dir
):
    def run_repair(subdir, rows):
        result_df = QUERIES["repair_series"](
            spark, write_tables(tmp_path / subdir, readings=rows), out_dir=out_dir
        )
        return sorted(
            (row.s_time[6:], *row[3:])
            for row in result_df.filter("model_type = 'inNum'").collect()
        )

    rows = make_weekday_9am_readings("a", [-1, 8, 9, 10, 11, 22, 23])
    rows += [
        make_reading("a", f"201802{day_hour}00", -5)
        for day_hour in ("13 12", "14 12", "15 13")
    ]
    assert [row for row in run_repair("all", rows) if row[-1] != "kept"] == [
        ("05 0900", -1, 10, "replaced"),
        ("13 0900", 23, 10, "replaced"),
        ("14 0900", None, 10, "filled"),
    ]
    assert run_repair("one", rows[:1]) == [("05 0900", -1, -1, "kept")]


def test_drift_compares_series_tail_with_training_period(check):
    start = at(0) - timedelta(hours=29)
    rows = make_series_readings("a", [0] * 30 + [31], start) + make_series_readings(
        "flat", [31] + [0] * 30, start
    )
    rows += make_series_readings("short", range(30)) + make_series_readings(
        "one", range(31), start - timedelta(hours=1)
    )
    expected = [
        ("a", -14.5 * math.sqrt(2) / 31, math.sqrt(2 / 31)),
        ("flat", None, None),
    ]
    check(
        "normalisation_drift",
        "station_code mean_shift std_ratio",
        expected * 2,
        readings=rows,
    )


def test_autocorrelation_of_alternating_series(check):
    rows = (
        make_series_readings("a", [0, 2] * 17)
        + make_series_readings("flat", [1] * 34)
        + make_series_readings("short", range(33))
    )
    expected = [
        (lag, 34 - lag, value)
        for lag in range(1, 31)
        for value in ((-1) ** lag * (34 - lag) / 34, None)
    ]
    check(
        "series_autocorrelation",
        "lag_steps n_pairs autocorrelation",
        expected,
        readings=rows,
    )


def test_silent_gates_ignores_off_hours_and_flags_outage_despite_mistyped_year(check):
    def make_gate_readings(gate, days, hours):
        timestamps = (at(hour, day=day) for day in days for hour in hours)
        return [
            make_reading("a", f"{ts:%Y%m%d %H%M}", gate_code=gate, received_at=ts)
            for ts in timestamps
        ]

    main_rows = make_gate_readings("G1", range(6, 17), range(6, 24))
    side_rows = make_gate_readings(
        "morning", range(6, 17), range(6, 10)
    ) + make_gate_readings("dead", range(6, 15), range(6, 9))
    side_rows.append(
        make_reading("a", "20280210 0600", gate_code="dead", received_at=at(6, day=10))
    )
    columns = "gate_code last_time minutes_silent chance station_silent entry_share"
    expected = [("dead", "20180214 0800", 44 * 60, 0.001, False, 27 / 247)]
    check(
        "silent_gates",
        columns,
        expected,
        {"as_of": "20180216 0400"},
        readings=main_rows,
        side_readings=side_rows,
    )
