"""Every model inference job matches its reference implementation."""

import math
import statistics
from collections import defaultdict
from itertools import islice

import numpy as np

from flowcast.plain_sql import plain_sql
from flowcast.plans.evaluation import backtests
from flowcast.plans.forecasting import (
    challengers,
    coverage,
    hindsight,
    job,
    publishing,
    schedule,
)
from flowcast.plans.ingest.feed import merge_feed_into_readings
from flowcast.streaming.forecasts import stream_live_forecast
from tests.support import by_hand
from tests.support.by_hand import (
    forecast_rows,
    roll_out,
    step_time,
    get_tail,
    totals,
    usable_models,
)
from tests.support.compare import assert_result, run_sql
from tests.support.tables import write_tables

PUBLISHED_SCHEMA = "forecast_id string, station_code string, s_time string, num double, station_name string"
OPEN_END = "20501231"


def expected_step_rows(code, buckets, values, granule="ten", **fields):
    for step, num in enumerate(values, 1):
        s_time = step_time(max(buckets), step, granule)
        yield {
            "station_code": code,
            "step": step,
            "s_time": s_time,
            "num": num,
        } | fields


def test_forecast_entries(spark, data_dir):
    assert_result(
        job.forecast_entries(spark, data_dir),
        PUBLISHED_SCHEMA,
        forecast_rows(data_dir, "inNum", "ten", 1),
    )


def test_forecast_exits(spark, data_dir):
    assert_result(
        job.forecast_exits(spark, data_dir),
        PUBLISHED_SCHEMA,
        forecast_rows(data_dir, "outNum", "fifteen", 8),
    )


def test_forecast_nested(spark, data_dir):
    models = usable_models(data_dir, "inNum", "ten")
    expected = []
    for code, buckets in totals(data_dir, "inNum", "ten", until=OPEN_END).items():
        checks = {
            "insufficient_history": len(buckets) < 31,
            "constant_series": not get_tail(buckets),
        }
        status = next(
            (name for name, failed in checks.items() if failed),
            "ok" if code in models else "no_model",
        )
        values = roll_out(models[code], get_tail(buckets), 18) if status == "ok" else []
        expected.append(
            {
                "station_code": code,
                "last_bucket": max(buckets),
                "status": status,
                "forecast_values": values,
            }
        )
    schema = "station_code string, last_bucket string, status string, forecast_values array<double>"
    assert_result(job.forecast_nested(spark, data_dir), schema, expected)


def test_forecast_all_targets(spark, data_dir):
    def get_key(row):
        return row["model_type"], row["granule"], row["forecast_id"]

    stored_keys = set(map(get_key, by_hand.table(data_dir, "forecast_store")))
    expected = [
        row | {"replaces": get_key(row) in stored_keys}
        for model_type in ("inNum", "outNum")
        for granule, steps in {"ten": 12, "fifteen": 8, "thirty": 4, "sixty": 2}.items()
        for row in forecast_rows(data_dir, model_type, granule, steps)
    ]
    schema = f"model_type string, granule string, {PUBLISHED_SCHEMA}, replaces boolean"
    assert_result(publishing.forecast_all_targets(spark, data_dir), schema, expected)


def test_forecast_scheduled_calls(spark, data_dir, caplog):
    expected, rejection_logs = [], []
    for row in by_hand.table(data_dir, "job_calls"):
        if row["job_name"] != "forecast":
            continue
        call = by_hand.parse_forecast_call(row["args"])
        if isinstance(call, str):
            rejection_logs.append(
                f"call {row['call_id']} {row['args']} refused: {call}"
            )
            continue
        call_fields = {
            "call_id": row["call_id"],
            "target": f"predict_station_{call[0].removesuffix('Num')}_{call[1]}",
        }
        expected += [
            step_row | call_fields for step_row in forecast_rows(data_dir, *call)
        ]
    schema = "call_id bigint, station_code string, step int, target string, s_time string, num double, station_name string"
    assert_result(schedule.forecast_scheduled_calls(spark, data_dir), schema, expected)
    assert sorted(
        message for message in caplog.messages if "refused" in message
    ) == sorted(rejection_logs)


def test_forecast_with_fallback(spark, data_dir):
    expected = [
        row | {"basis": "model"} for row in forecast_rows(data_dir, "inNum", "ten", 3)
    ]
    modelled_codes = {row["station_code"] for row in expected}
    stations = by_hand.open_stations(data_dir)
    for code, buckets in totals(data_dir, "inNum", "ten", until=OPEN_END).items():
        if code in stations and code not in modelled_codes:
            mean = statistics.fmean(list(buckets.values())[-31:])
            expected += expected_step_rows(
                code,
                buckets,
                [mean] * 3,
                basis="recent_mean",
                station_name=stations[code][0],
            )
    schema = "station_code string, step int, s_time string, num double, basis string, station_name string"
    assert_result(coverage.forecast_with_fallback(spark, data_dir), schema, expected)


def test_forecast_with_borrowed_model(spark, data_dir):
    models = usable_models(data_dir, "inNum", "ten")
    stations = by_hand.open_stations(data_dir)
    series = totals(data_dir, "inNum", "ten", until=OPEN_END)
    tails = {
        code: get_tail(buckets)
        for code, buckets in series.items()
        if code in stations and get_tail(buckets)
    }
    expected = []
    for code in tails.keys() - models.keys():
        donors = [
            other
            for other in tails.keys() & models.keys()
            if stations[other][1] == stations[code][1]
        ]
        if donors:
            _, donor = min(
                (abs(sum(tails[other]) - sum(tails[code])), other) for other in donors
            )
            expected += expected_step_rows(
                code,
                series[code],
                roll_out(models[donor], tails[code], 3),
                donor_code=donor,
            )
    schema = (
        "station_code string, step int, donor_code string, s_time string, num double"
    )
    assert_result(
        coverage.forecast_with_borrowed_model(spark, data_dir), schema, expected
    )


def test_stream_live_forecast(spark, data_dir):
    schema = "station_code string, step int, last_bucket string, s_time string, num double, station_name string"
    expected = forecast_rows(data_dir, "inNum", "thirty", 4, until=None)
    assert_result(stream_live_forecast(spark, data_dir), schema, expected)


def test_backtest_forecast(spark, data_dir):
    expected = list(forecast_rows(data_dir, "inNum", "sixty", 12, until="20180214"))
    for row in expected:
        row["actual"] = totals(data_dir, "inNum", "sixty")[row["station_code"]].get(
            row["s_time"]
        )
        row["error"] = None if row["actual"] is None else row["num"] - row["actual"]
    schema = "station_code string, step int, s_time string, num double, station_name string, actual bigint, error double"
    assert_result(backtests.backtest_forecast(spark, data_dir), schema, expected)


def test_forecast_context_variants(spark, data_dir):
    expected = []
    for code, model in usable_models(data_dir, "inNum", "ten").items():
        buckets = totals(data_dir, "inNum", "ten", until=OPEN_END).get(code, {})
        train_series = list(
            totals(data_dir, "inNum", "ten", since="20180215").get(code, {}).values()
        )
        if not (tail := get_tail(buckets)):
            continue
        for context_kind, context in {"oldest": tail[:30], "latest": tail[1:]}.items():
            for stats_kind, scaling_series in {
                "tail": tail,
                "train": train_series,
            }.items():
                if len(set(scaling_series)) > 1:
                    values = roll_out(model, tail, 3, context, scaling_series)
                    expected += expected_step_rows(
                        code,
                        buckets,
                        values,
                        context_kind=context_kind,
                        stats_kind=stats_kind,
                    )
    schema = "station_code string, context_kind string, stats_kind string, step int, s_time string, num double"
    assert_result(
        backtests.forecast_context_variants(spark, data_dir), schema, expected
    )


def test_rolling_origin_backtest(spark, data_dir):
    errors_by_key = defaultdict(list)
    for code, model in usable_models(data_dir, "outNum", "fifteen").items():
        buckets = totals(data_dir, "outNum", "fifteen").get(code, {})
        series = list(buckets.values())
        tails = {
            bucket: series[max(0, end - 31) : end]
            for end, bucket in enumerate(buckets, 1)
            if bucket[11:] == "00"
        }
        tails = {
            origin: tail
            for origin, tail in tails.items()
            if len(tail) == 31 and len(set(tail)) > 1
        }
        scaling_stats = [
            (statistics.fmean(tail), statistics.stdev(tail)) for tail in tails.values()
        ]
        network = by_hand.Network(model)
        sequences = [by_hand.standardise(tail)[:30] for tail in tails.values()]
        for step in range(1, 5) if tails else ():
            sequences = network.feed(sequences)
            for origin, (mean, stddev), output in zip(
                tails, scaling_stats, sequences[:, -1]
            ):
                if (
                    actual := buckets.get(step_time(origin, step, "fifteen"))
                ) is not None:
                    errors_by_key[code, step].append(output * stddev + mean - actual)
    expected = [
        {"station_code": code, "step": step, "n_scored": len(errors)}
        | {
            "mae": np.mean(np.abs(errors)),
            "rmse": math.sqrt(np.mean(np.square(errors))),
            "bias": np.mean(errors),
        }
        for (code, step), errors in errors_by_key.items()
    ]
    schema = "station_code string, step int, n_scored bigint, mae double, rmse double, bias double"
    assert_result(backtests.rolling_origin_backtest(spark, data_dir), schema, expected)


def test_stored_model_loss(spark, data_dir):
    expected = []
    for model_type in ("inNum", "outNum"):
        for code, model in usable_models(data_dir, model_type, "sixty").items():
            series = list(totals(data_dir, model_type, "sixty").get(code, {}).values())
            if by_hand.training_status(series) == "trained":
                inputs, labels = by_hand.training_windows(series)
                sq_errors = (by_hand.Network(model).feed(inputs) - labels) ** 2
                naive_mse = np.mean((inputs[:, -1] - labels[:, -1]) ** 2)
                expected.append(
                    {
                        "station_code": code,
                        "model_type": model_type,
                        "n_windows": len(inputs),
                    }
                    | {
                        "mse": sq_errors.mean(),
                        "last_step_mse": sq_errors[:, -1].mean(),
                        "naive_mse": naive_mse,
                    }
                )
    schema = "station_code string, model_type string, n_windows bigint, mse double, last_step_mse double, naive_mse double"
    assert_result(backtests.stored_model_loss(spark, data_dir), schema, expected)


def test_smoothing_forecast(spark, data_dir):
    def fit_smoothing(buckets, alpha):
        (_, level), *remaining = buckets.items()
        seasonal, sse = [0.0] * 24, 0.0
        for bucket, total in remaining:
            error = total - level - seasonal[int(bucket[9:11])]
            level += alpha * error
            seasonal[int(bucket[9:11])] += 0.4 * (1 - alpha) * error
            sse += error * error
        return sse / len(remaining), alpha, level, seasonal

    expected = []
    for code, buckets in totals(data_dir, "inNum", "sixty").items():
        if len(buckets) >= 31:
            mse, alpha, level, seasonal = min(
                fit_smoothing(buckets, alpha) for alpha in (0.05, 0.2, 0.5)
            )
            values = [
                level + seasonal[(int(max(buckets)[9:11]) + step) % 24]
                for step in (1, 2, 3)
            ]
            expected += expected_step_rows(
                code, buckets, values, "sixty", alpha=alpha, rmse=math.sqrt(mse)
            )
    schema = "station_code string, step int, s_time string, num double, alpha double, rmse double"
    assert_result(challengers.smoothing_forecast(spark, data_dir), schema, expected)


def test_autoregressive_forecast(spark, data_dir):
    expected = []
    for code, buckets in totals(data_dir, "inNum", "sixty").items():
        series = list(buckets.values())
        if by_hand.training_status(series) != "trained":
            continue
        inputs, labels = by_hand.training_windows(series)
        ridge_matrix = np.vstack([inputs, math.sqrt(0.001 * len(inputs)) * np.eye(30)])
        coefficients = np.linalg.lstsq(
            ridge_matrix, np.append(labels[:, -1], np.zeros(30))
        )[0]
        num = by_hand.standardise(series)[-30:] @ coefficients * statistics.stdev(
            series
        ) + statistics.fmean(series)
        expected.append(
            {
                "station_code": code,
                "n_windows": len(inputs),
                "coefficients": coefficients.tolist(),
                "num": num,
            }
            | {"mse": np.mean((inputs @ coefficients - labels[:, -1]) ** 2)}
            | {"s_time": step_time(max(buckets), 1, "sixty")}
        )
    schema = "station_code string, n_windows bigint, coefficients array<double>, mse double, s_time string, num double"
    assert_result(
        challengers.autoregressive_forecast(spark, data_dir), schema, expected
    )


def test_forecast_after_feed(spark, data_dir, tmp_path):
    merged = run_sql(plain_sql(merge_feed_into_readings), data_dir).to_pylist()
    other_tables = {
        name: by_hand.table(data_dir, name) for name in ("stations", "station_models")
    }
    expected = list(
        forecast_rows(
            write_tables(tmp_path, readings=merged, **other_tables),
            "inNum",
            "ten",
            3,
            until=None,
        )
    )
    assert {row["num"] for row in expected} != {
        row["num"] for row in forecast_rows(data_dir, "inNum", "ten", 3, None)
    }
    assert_result(
        publishing.forecast_after_feed(spark, data_dir), PUBLISHED_SCHEMA, expected
    )


def test_blend_forecasts(spark, data_dir):
    models = usable_models(data_dir, "inNum", "sixty")
    expected = []
    for code, buckets in totals(data_dir, "inNum", "sixty").items():
        if not (
            code in models
            and code in by_hand.open_stations(data_dir)
            and get_tail(buckets)
        ):
            continue
        forecasts_by_step = defaultdict(list)
        for step, s_time, num in by_hand.replayed_forecasts(models[code], buckets, 3):
            forecasts_by_step[step].append(
                (s_time, num, buckets.get(step_time(s_time, -168, "sixty")))
            )
        for step, forecasts in forecasts_by_step.items():
            deltas = [
                (pred - baseline, buckets[s_time] - baseline)
                for s_time, pred, baseline in forecasts
                if s_time in buckets and baseline is not None
            ]
            weight = (
                min(
                    max(
                        sum(x * y for x, y in deltas) / sum(x * x for x, _ in deltas),
                        0.0,
                    ),
                    1.0,
                )
                if deltas
                else 1.0
            )
            s_time, pred, baseline = forecasts[-1]
            fields = {
                "n_cases": len(deltas),
                "weight": weight,
                "s_time": s_time,
                "model_num": pred,
                "week_before": baseline,
            }
            num = pred if baseline is None else weight * pred + (1 - weight) * baseline
            expected.append({"station_code": code, "step": step, "num": num} | fields)
    schema = (
        "station_code string, step int, n_cases bigint, weight double, s_time string, model_num double, "
        "week_before bigint, num double"
    )
    assert_result(hindsight.blend_forecasts(spark, data_dir), schema, expected)


def known_tails(readings_by_hour):
    """Yield each forecast hour with its point-in-time series tail, using only readings received by the hour's start.

    Skip an hour if no reading for the previous hour had arrived, or if the tail is too short or constant.
    """
    hours = sorted(readings_by_hour)
    for index, hour in enumerate(hours):
        s_time = step_time(hour, 1, "sixty")
        cutoff = by_hand.parse_time(s_time)
        available_counts = (
            [
                count
                for received_at, count in readings_by_hour[past_hour]
                if received_at <= cutoff
            ]
            for past_hour in hours[index::-1]
        )
        tail = [sum(counts) for counts in islice(filter(None, available_counts), 31)][
            ::-1
        ]
        if (
            min(readings_by_hour[hour])[0] <= cutoff
            and len(tail) == 31
            and len(set(tail)) > 1
        ):
            yield s_time, tail


def test_backfill_forecasts(spark, data_dir):
    expected = []
    stations = by_hand.open_stations(data_dir)
    for model_type, direction in (("inNum", "in"), ("outNum", "out")):
        station_readings = defaultdict(lambda: defaultdict(list))
        for row in by_hand.table(data_dir, "readings"):
            day = row["s_date"] or ""
            counts = (row[f"self_{direction}"], row[f"transfer_{direction}"])
            if (
                len(day) == 8
                and day <= "20180217"
                and all(map(by_hand.parse_time, (f"{day} 0000", row["s_time"])))
            ):
                reading = row["received_at"], 0 if None in counts else sum(counts)
                station_readings[row["station_code"]][row["s_time"][:11] + "00"].append(
                    reading
                )
        hourly_rows = (
            row
            for row in by_hand.table(data_dir, "forecast_store")
            if row["granule"] == "sixty"
        )
        stored = {
            row["forecast_id"]: row["num"]
            for row in hourly_rows
            if row["model_type"] == model_type
        }
        for code, model in usable_models(data_dir, model_type, "sixty").items():
            tails = (
                dict(known_tails(station_readings[code])) if code in stations else {}
            )
            for s_time, (num,) in zip(
                tails, by_hand.roll_out_many(model, list(tails.values()), 1)
            ):
                key = {
                    "model_type": model_type,
                    "forecast_id": code + s_time,
                    "station_code": code,
                    "s_time": s_time,
                }
                if stored.get(code + s_time) is None or not math.isfinite(
                    stored[code + s_time]
                ):
                    outcome = "replaced" if code + s_time in stored else "inserted"
                    expected.append(
                        key
                        | {
                            "num": num,
                            "station_name": stations[code][0],
                            "outcome": outcome,
                        }
                    )
    schema = f"model_type string, {PUBLISHED_SCHEMA}, outcome string"
    assert_result(hindsight.backfill_forecasts(spark, data_dir), schema, expected)
