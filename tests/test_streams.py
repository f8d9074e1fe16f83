"""Streaming results match batch results regardless of arrival order or mid-batch failures."""

import random
import re
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from flowcast.functions import lstm
from flowcast.plain_sql import plain_sql
from flowcast.sources import keyed_table, stores, tables
from flowcast.sources.commits import list_completed_commits
from flowcast.streaming import batches, forecasts, models, reporting, totals
from flowcast.streaming.replay import (
    InputChangedError,
    read_parquet_stream,
    await_all_queries,
)
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    index_by_station,
    collect_rows,
    run_sql,
)
from tests.support.tables import (
    make_daily_series,
    make_payload,
    make_df,
    make_message,
    model,
    make_reading,
    make_series_readings,
    station,
    write_table,
    write_tables,
)

SCHEMAS = {
    "readings": tables.READINGS_SCHEMA,
    "reading_feed": tables.READING_FEED_SCHEMA,
    "forecast_runs": tables.FORECAST_RUNS_SCHEMA,
}


class Inbox:
    """An input directory for one table's files, and the stream that reads it."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = Path(parent_dir, table)
        self.folder.mkdir(parents=True)
        self.stream = read_parquet_stream(spark, str(self.folder), SCHEMAS[table])

    def receive(self, rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


def in_three_parts(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.fixture
def crash_when(monkeypatch):
    """Inject one failure per table, right after the first commit whose label matches a predicate."""
    write_commit = keyed_table.write_commit

    def inject_failure(predicate):
        failed_paths = []

        def write_then_fail(rows, path, label, *args):
            commit = write_commit(rows, path, label, *args)
            if predicate(label) and path not in failed_paths:
                failed_paths.append(path)
                raise RuntimeError("made-up crash")
            return commit

        monkeypatch.setattr(keyed_table, "write_commit", write_then_fail)
        return failed_paths

    return inject_failure


def restart_until_done(start_job):
    while True:
        try:
            return await_all_queries(start_job())
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch, crash_when):
    """Stream tables to a job in three micro-batches, in random row order unless ``sort_key`` is given.

    The job crashes after each write of its second batch, and compacts its tables during the run.
    """
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)

    def run(start_job, *table_names, sort_key=None):
        inboxes = [Inbox(spark, tmp_path, name) for name in table_names]
        rng = random.Random(1)
        failed_paths = []
        ordered_tables = (
            sorted(
                by_hand.table(awkward_dir, name),
                key=sort_key or (lambda _: rng.random()),
            )
            for name in table_names
        )
        for batch_id, chunks in enumerate(zip(*map(in_three_parts, ordered_tables))):
            for inbox, chunk in zip(inboxes, chunks):
                inbox.receive(chunk)
            if batch_id == 1:
                failed_paths = crash_when(lambda label: True)
            restart_until_done(partial(start_job, *(inbox.stream for inbox in inboxes)))
        assert failed_paths

    return run


def assert_matches_batch(table, query, data_dir):
    assert_same_rows(table.read(), run_sql(plain_sql(query), data_dir).to_pylist())


def test_bucket_totals(spark, awkward_dir, out_dir, run_roughly):
    run_roughly(partial(totals.start_bucket_totals, job_dir=out_dir), "readings")
    assert_matches_batch(
        stores.totals_counter_table(spark, out_dir, "ten"),
        totals.stream_bucket_totals,
        awkward_dir,
    )
    source_rows = by_hand.table(awkward_dir, "readings")
    invalid_rows = [
        row
        for row in source_rows
        if row["station_code"] is None or not by_hand.parse_time(row["s_time"])
    ]
    assert_same_rows(
        stores.reading_quarantine(spark, out_dir).read().drop("reason"), invalid_rows
    )


def test_feed_totals(spark, awkward_dir, out_dir, run_roughly):
    readings = tables.read_readings(spark, awkward_dir)
    table = stores.totals_counter_table(spark, out_dir, "sixty")
    run_roughly(
        partial(totals.start_feed_totals, readings=readings, job_dir=out_dir),
        "reading_feed",
    )
    assert_matches_batch(table, totals.stream_feed_totals, awkward_dir)
    assert any(
        folder.startswith(table.path)
        for folder in stores.list_superseded_folders(spark, out_dir)
    )
    verdicts = {
        row["verdict"]
        for row in collect_rows(stores.message_quarantine(spark, out_dir).read())
    }
    assert verdicts == {"malformed", "wrong_type", "no_station", "bad_time"}


def test_sliding_hour_flow(spark, awkward_dir, out_dir, run_roughly):
    stations = tables.read_stations(spark, awkward_dir)
    run_roughly(
        partial(totals.start_sliding_hour_flow, stations=stations, job_dir=out_dir),
        "readings",
    )
    assert_matches_batch(
        totals.line_flows_table(spark, out_dir),
        totals.stream_sliding_hour_flow,
        awkward_dir,
    )


def test_reporting_sessions(spark, awkward_dir, out_dir, run_roughly):
    run_roughly(
        partial(reporting.start_reporting_sessions, job_dir=out_dir), "readings"
    )
    assert_matches_batch(
        reporting.reporting_sessions_table(spark, out_dir),
        reporting.stream_reporting_sessions,
        awkward_dir,
    )


def test_late_readings(spark, awkward_dir, out_dir, run_roughly):
    start_job = partial(reporting.start_late_readings, job_dir=out_dir)
    run_roughly(
        start_job,
        "readings",
        sort_key=lambda row: (row["received_at"], row["reading_id"]),
    )
    assert_matches_batch(
        reporting.late_readings_table(spark, out_dir),
        reporting.stream_late_readings,
        awkward_dir,
    )


def test_forecast_errors(spark, awkward_dir, out_dir, run_roughly):
    run_roughly(
        partial(forecasts.start_forecast_errors, job_dir=out_dir),
        "readings",
        "forecast_runs",
    )
    assert_matches_batch(
        forecasts.forecast_errors_table(spark, out_dir),
        forecasts.stream_forecast_errors,
        awkward_dir,
    )


def test_live_forecast(spark, awkward_dir, out_dir, run_roughly):
    stored_models = tables.read_station_models(spark, awkward_dir)
    stations = tables.read_stations(spark, awkward_dir)
    run_roughly(
        partial(
            forecasts.start_live_forecast,
            models=stored_models,
            stations=stations,
            job_dir=out_dir,
        ),
        "readings",
    )
    live_forecasts = forecasts.read_live_forecasts(spark, out_dir)
    expected = by_hand.forecast_rows(awkward_dir, "inNum", "thirty", 4, until=None)
    assert_same_rows(
        live_forecasts,
        [{name: row[name] for name in live_forecasts.columns} for row in expected],
    )


def test_live_forecast_is_retracted_when_late_reading_makes_input_window_constant(
    spark, tmp_path, out_dir
):
    stored_models = make_df(spark, "station_models", [model("0319", granule="thirty")])
    inbox = Inbox(spark, tmp_path, "readings")
    stations = make_df(spark, "stations", [station("0319")])
    input_batches = make_series_readings("0319", [4] + [5] * 30, minutes=30), [
        make_reading("0319", "20180215 0010", 1)
    ]
    for rows, expected_steps in zip(input_batches, (4, 0)):
        inbox.receive(rows)
        await_all_queries(
            forecasts.start_live_forecast(
                inbox.stream, stored_models, stations, out_dir
            )
        )
        assert forecasts.read_live_forecasts(spark, out_dir).count() == expected_steps


def test_model_update_replay_resumes_without_duplicate_updates(
    spark, tmp_path, crash_when
):
    history = make_series_readings("0319", make_daily_series(120))
    stored_models = [model("0319", granule="sixty")]
    data_dir = write_tables(
        tmp_path / "data", readings=history, station_models=stored_models
    )

    def run_model_updates(run_name):
        out_dir = str(tmp_path / run_name)
        (progress,) = models.stream_model_updates(
            spark, data_dir, out_dir=out_dir
        ).collect()
        return (
            progress.updates,
            stores.model_store(spark, out_dir).read().first().weights,
        )

    crash_when(lambda label: label.startswith("batch1_"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_model_updates("resumed")
    crash_when(lambda label: False)
    updates, weights = run_model_updates("unbroken")
    assert (
        run_model_updates("resumed")
        == run_model_updates("resumed")
        == (updates, weights)
    )
    assert updates == 120 - 33
    assert weights != stored_models[0]["weights"]


def reference_online_training(initial_model, input_batches):
    """Return the weights, optimiser state and update count after training on batches with one reading per bucket."""
    weights, totals, seen, updates = (
        np.array([initial_model["weights"]], np.float32),
        {},
        set(),
        0,
    )
    optimiser_state = np.zeros_like(weights)
    for batch in input_batches:
        totals |= {row["s_time"]: row["self_in"] for row in batch}
        buckets = sorted(totals)
        pending_offsets = [
            j
            for j in range(len(buckets) - 33)
            if not seen.issuperset(buckets[j : j + 33])
        ]
        if pending_offsets:
            z = by_hand.standardise([totals[bucket] for bucket in buckets])
            learning_rate = 0.006 / (1 + updates / 100)
            lstm.run_epoch(
                weights,
                optimiser_state,
                (2, 3),
                [z],
                [np.add.outer(pending_offsets, range(3))],
                learning_rate,
                0.001,
                30,
            )
            seen, updates = set(buckets[:-1]), updates + len(pending_offsets)
    return weights[0].tolist(), optimiser_state[0].tolist(), updates


def test_online_training_uses_all_readings_regardless_of_arrival_order(
    spark, tmp_path, out_dir
):
    histories = {
        code: make_series_readings(code, make_daily_series(120))
        for code in ("punctual", "backwards", "shuffled", "new")
    }
    histories["backwards"].reverse()
    random.Random(0).shuffle(histories["shuffled"])
    batches_by_station = {
        code: in_three_parts(rows) for code, rows in histories.items()
    }
    inbox = Inbox(spark, tmp_path, "readings")
    for batch_id, chunks in enumerate(zip(*batches_by_station.values())):
        # The "new" station has no model until just before the last batch.
        available_models = [
            model(code, granule="sixty")
            for code in histories
            if code != "new" or batch_id == 2
        ]
        store = stores.seed_model_store(
            make_df(spark, "station_models", available_models), out_dir
        )
        inbox.receive(sum(chunks, []))
        await_all_queries(
            models.start_model_updates(inbox.stream, store, f"{out_dir}/job")
        )

    saved_models = index_by_station(store.read())
    progress = index_by_station(
        models.training_progress_table(spark, f"{out_dir}/job").read()
    )
    for code, chunks in (batches_by_station | {"new": [histories["new"]]}).items():
        weights, optimiser_state, updates = reference_online_training(
            model(code), chunks
        )
        assert (saved_models[code]["n_obs"], progress[code]["total_updates"]) == (
            120,
            updates,
        )
        assert saved_models[code]["weights"] == pytest.approx(weights, abs=1e-4)
        assert progress[code]["optimiser"] == pytest.approx(optimiser_state, abs=1e-4)
    assert (
        progress["punctual"]["total_updates"] == progress["new"]["total_updates"] == 87
    )
    assert (
        progress["backwards"]["total_updates"]
        >= 87
        < progress["shuffled"]["total_updates"]
    )


def test_single_reading_batch_writes_only_affected_station(spark, tmp_path, out_dir):
    codes = ["0319", "0320", "0321"]
    inbox = Inbox(spark, tmp_path, "readings")
    stored_models = make_df(
        spark,
        "station_models",
        [model(code, granule=g) for code in codes for g in ("thirty", "sixty")],
    )
    store = stores.seed_model_store(stored_models, out_dir)
    stations = make_df(spark, "stations", map(station, codes))
    history = [
        row
        for code in codes
        for row in make_series_readings(code, make_daily_series(40))
    ]
    for rows in (history, [make_reading("0320", "20180216 1600")]):
        inbox.receive(rows)
        await_all_queries(
            models.start_model_updates(inbox.stream, store, f"{out_dir}/a")
        )
        await_all_queries(
            forecasts.start_live_forecast(
                inbox.stream, stored_models, stations, f"{out_dir}/b"
            )
        )
    for path in (store.path, f"{out_dir}/a/learning", f"{out_dir}/b/live_forecasts"):
        last_commit_df = spark.read.parquet(
            f"{path}/{list_completed_commits(spark, path)[-1].folder}"
        )
        assert last_commit_df.select("station_code").collect() == [("0320",)]


def test_feed_batch_prunes_id_range_partitions_and_quarantines_overflows(
    spark, tmp_path, out_dir, written_plans
):
    ids = [i * totals.IDS_PER_RANGE for i in range(4)]
    readings = make_df(
        spark,
        "readings",
        [make_reading("0319", "20180215 0900", reading_id=key) for key in ids],
    )
    # The last two messages have counts chosen to overflow, one on its own and one when aggregated.
    counts = [
        {"selfIn": 5},
        {"selfIn": 7},
        {"selfIn": 2**63 - 1, "transferIn": 1},
        {"selfOut": 2**63 - 1},
    ]
    inbox = Inbox(spark, tmp_path, "reading_feed")
    payloads = [make_payload("0319", "20180215 0900", **fields) for fields in counts]
    inbox.receive(
        make_message(i, ids[3 * i % 4], payload) for i, payload in enumerate(payloads)
    )
    await_all_queries(totals.start_feed_totals(inbox.stream, readings, out_dir))

    assert stores.totals_counter_table(spark, out_dir, "sixty").read().collect() == [
        ("0319", "20180215 0900", 14, 8, 4)
    ]
    assert [
        row.verdict
        for row in stores.message_quarantine(spark, out_dir).read().collect()
    ] == ["overflow"] * 2
    (scanned_ranges,) = re.findall(
        r"PartitionFilters: .*id_range#\d+ IN \((.*?)\)", "".join(written_plans)
    )
    assert sorted(scanned_ranges.split(",")) == ["0", "3"]


def test_replay_processes_new_rows_and_rejects_other_input_changes(
    spark, tmp_path, out_dir
):
    rows = make_series_readings("0319", range(6))

    def replay(query, dir_name, input_rows):
        return query(
            spark,
            write_tables(tmp_path / dir_name, readings=input_rows),
            out_dir=out_dir,
        ).collect()

    assert len(replay(totals.stream_bucket_totals, "three", rows[1:4])) == 3
    assert sorted(
        row.in_num for row in replay(totals.stream_bucket_totals, "six", rows)
    ) == list(range(6))
    with pytest.raises(InputChangedError, match="removed"):
        replay(totals.stream_bucket_totals, "five", rows[1:])
    expected_errors = {
        reporting.stream_late_readings: "received before",
        totals.stream_feed_totals: "readings have changed",
    }
    for query, error_pattern in expected_errors.items():
        replay(query, "last", rows[5:])
        with pytest.raises(InputChangedError, match=error_pattern):
            replay(query, "all", rows)
