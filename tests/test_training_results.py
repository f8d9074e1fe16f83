"""Training jobs report correct metrics for the models they save, and those models meet minimum quality thresholds."""

import math
import statistics
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from flowcast.plans.forecasting.challengers import shared_network_forecaster
from flowcast.plans.forecasting.job import train_then_forecast
from flowcast.plans.forecasting.publishing import forecast_after_retraining
from flowcast.plans.ingest.feed import merge_feed_into_readings
from flowcast.plans.training import resumable, upkeep, validation
from flowcast.sources.stores import forecast_targets, model_store
from flowcast.streaming.models import stream_model_updates
from tests.support import by_hand
from tests.support.by_hand import totals, training_status
from tests.support.compare import (
    assert_result,
    index_by_station,
    collect_with_schema_check,
    collect_rows,
)
from tests.support.tables import make_daily_series, write_tables

START_DATE = "20180215"
HELD_OUT_FROM = "20180215 0000"
PREDICTIONS_SCHEMA = (
    "station_code string, s_time string, actual bigint, naive bigint, predicted double"
)


def recent_series(data_dir, model_type, granule="sixty"):
    totals_by_station = totals(data_dir, model_type, granule, since=START_DATE)
    return {code: list(buckets.values()) for code, buckets in totals_by_station.items()}


def split_series(data_dir):
    """Yield (station code, series, training size) for each hourly entry series eligible for validation."""
    for code, buckets in totals(data_dir, "inNum", "sixty").items():
        series = list(buckets.values())
        n_train = sum(bucket < HELD_OUT_FROM for bucket in buckets)
        if 100 <= n_train < len(series) and len(set(series[:n_train])) > 1:
            yield code, series, n_train


def success_rate(outcomes):
    return statistics.fmean(outcomes)


def rmse(predicted, actual):
    return math.sqrt(np.mean((np.array(predicted, float) - actual) ** 2))


def fraction_beating_naive(rows, min_rows=1):
    error_reductions = defaultdict(list)
    for row in rows:
        error_reductions[row["station_code"]].append(
            (row["naive"] - row["actual"]) ** 2
            - (row["predicted"] - row["actual"]) ** 2
        )
    return success_rate(
        sum(reductions) > 0
        for reductions in error_reductions.values()
        if len(reductions) >= min_rows
    )


def test_train_then_forecast(spark, data_dir, out_dir):
    result = train_then_forecast(spark, data_dir, out_dir=out_dir)
    saved_models = index_by_station(model_store(spark, out_dir).read())
    series = recent_series(data_dir, "inNum")
    assert saved_models.keys() == series.keys()
    expected = list(
        by_hand.forecast_rows(data_dir, "inNum", "sixty", 3, models=saved_models)
    )
    plausible = []
    for row in expected:
        tail = by_hand.get_tail(
            totals(data_dir, "inNum", "sixty", until="20501231")[row["station_code"]]
        )
        row["trained"] = training_status(series[row["station_code"]]) == "trained"
        plausible.append(
            abs(row["num"] - statistics.fmean(tail)) <= 4 * statistics.stdev(tail)
        )
    schema = "forecast_id string, station_code string, s_time string, num double, station_name string, trained boolean"
    assert_result(result, schema, expected)
    assert success_rate(plausible) >= 0.8


def test_train_resume_after_stop(spark, data_dir, out_dir):
    result = resumable.train_resume_after_stop(spark, data_dir, out_dir=out_dir)
    saved_models = index_by_station(model_store(spark, out_dir).read())
    expected = [
        saved_models[code]
        | {"n_obs": len(series), "status": training_status(series), "times_saved": 1}
        | {
            "loss_after": (
                by_hand.loss(saved_models[code], series)
                if training_status(series) == "trained"
                else None
            )
        }
        for code, series in recent_series(data_dir, "outNum").items()
    ]
    schema = "station_code string, n_obs bigint, status string, times_saved int, attempt int, loss_after double"
    assert_result(result, schema, expected)
    assert {row["attempt"] for row in expected} == {1, 2}


def test_continue_stored_models(spark, data_dir, out_dir):
    result = upkeep.continue_stored_models(spark, data_dir, out_dir=out_dir)
    saved_models = {
        model["model_path"]: model
        for model in collect_rows(model_store(spark, out_dir).read())
    }
    resumable_models = by_hand.usable_models(data_dir, "inNum", "sixty")
    all_series = recent_series(data_dir, "inNum")
    expected = []
    for before in by_hand.table(data_dir, "station_models"):
        after, series = saved_models.pop(before["model_path"]), all_series.get(
            before["station_code"], []
        )
        if (
            before is resumable_models.get(before["station_code"])
            and training_status(series) == "trained"
        ):
            losses = {
                "loss_before": by_hand.loss(before, series),
                "loss_after": by_hand.loss(after, series),
            }
            expected.append(
                before | {"n_obs": len(series), "updates": len(series) - 33} | losses
            )
        else:
            assert repr({name: after[name] for name in before}) == repr(before)
    schema = "station_code string, n_obs bigint, updates bigint, loss_before double, loss_after double"
    assert_result(result, schema, expected)
    assert not saved_models
    assert (
        success_rate(row["loss_after"] < row["loss_before"] for row in expected) >= 0.7
    )


def test_stream_model_updates(spark, sample_dir, out_dir):
    schema = "station_code string, n_obs bigint, last_bucket string, updates bigint, loss_before double, loss_after double"
    rows = index_by_station(
        collect_with_schema_check(
            stream_model_updates(spark, sample_dir, out_dir=out_dir), schema
        )
    )
    series = totals(sample_dir, "inNum", "sixty")
    assert (
        rows.keys()
        == series.keys() & by_hand.usable_models(sample_dir, "inNum", "sixty").keys()
    )
    for code, row in rows.items():
        assert (row["n_obs"], row["last_bucket"]) == (
            len(series[code]),
            max(series[code]),
        )
        if training_status(list(series[code].values())) == "trained":
            assert row["updates"] >= len(series[code]) - 33
    assert (
        success_rate(
            row["loss_after"] < row["loss_before"]
            for row in rows.values()
            if row["updates"]
        )
        >= 0.7
    )

    original_models = by_hand.usable_models(sample_dir, "inNum", "sixty")
    updated_models = index_by_station(
        model_store(spark, out_dir)
        .read()
        .filter("model_type = 'inNum' AND granule = 'sixty'")
    )
    histories = {
        code: list(series[code].values())
        for code, row in rows.items()
        if row["updates"]
    }
    assert (
        success_rate(
            by_hand.loss(updated_models[c], x) < by_hand.loss(original_models[c], x)
            for c, x in histories.items()
        )
        >= 0.8
    )


def holdout_examples(buckets):
    series = list(buckets.values())
    for position, bucket in enumerate(buckets):
        if bucket >= HELD_OUT_FROM and position >= 30:
            yield (bucket, series[position], series[position - 1]), series[
                position - 30 : position
            ]


def without_predictions(rows):
    assert all(math.isfinite(row["predicted"]) for row in rows)
    return sorted(
        (row["station_code"], row["s_time"], row["actual"], row["naive"])
        for row in rows
    )


def test_holdout_station_forecasters(spark, data_dir):
    rows = collect_with_schema_check(
        validation.holdout_station_forecasters(spark, data_dir), PREDICTIONS_SCHEMA
    )
    assert without_predictions(rows) == sorted(
        (code, *example)
        for code, _, _ in split_series(data_dir)
        for example, _ in holdout_examples(totals(data_dir, "inNum", "sixty")[code])
    )
    assert fraction_beating_naive(rows) >= 0.6


def test_shared_network_forecaster(spark, data_dir):
    rows = collect_with_schema_check(
        shared_network_forecaster(spark, data_dir), PREDICTIONS_SCHEMA
    )
    assert without_predictions(rows) == sorted(
        (code, *example)
        for code, buckets in totals(data_dir, "inNum", "sixty").items()
        for example, window in holdout_examples(buckets)
        if len(set(window)) > 1
    )
    assert fraction_beating_naive(rows, min_rows=24) >= 0.6


def test_tune_forecasters(spark, data_dir, out_dir):
    schema = (
        "station_code string, candidate int, learning_rate double, n_validation bigint, validation_rmse double, "
        "naive_rmse double, chosen boolean"
    )
    rows = collect_with_schema_check(
        validation.tune_forecasters(spark, data_dir, out_dir=out_dir), schema
    )
    saved_models = index_by_station(model_store(spark, out_dir).read())
    splits = list(split_series(data_dir))
    assert len(rows) == 3 * len(saved_models) == 3 * len(splits)
    for code, series, n_train in splits:
        candidates = sorted(
            (row for row in rows if row["station_code"] == code),
            key=lambda row: row["candidate"],
        )
        assert [(row["candidate"], row["learning_rate"]) for row in candidates] == [
            (1, 0.002),
            (2, 0.006),
            (3, 0.018),
        ]
        best = min(candidates, key=lambda row: row["validation_rmse"])
        assert [row["chosen"] for row in candidates] == [
            row is best for row in candidates
        ]
        assert saved_models[code]["learning_rate"] == best["learning_rate"]
        assert best["n_validation"] == len(series) - n_train
        predicted = by_hand.holdout_predictions(saved_models[code], series, n_train)
        assert best["validation_rmse"] == pytest.approx(
            rmse(predicted, series[n_train:])
        )
        assert best["naive_rmse"] == pytest.approx(
            rmse(series[n_train - 1 : -1], series[n_train:])
        )
    assert (
        success_rate(
            row["validation_rmse"] < row["naive_rmse"] for row in rows if row["chosen"]
        )
        >= 0.6
    )


def test_early_stopping_saves_best_epoch(spark, data_dir, out_dir):
    def epochs_since_improvement(errors):
        return len(errors) - 1 - errors.index(min(errors))

    schema = (
        "station_code string, n_train bigint, n_validation bigint, epoch_rmse array<double>, best_epoch int, "
        "naive_rmse double"
    )
    rows = index_by_station(
        collect_with_schema_check(
            validation.train_until_no_gain(spark, data_dir, out_dir=out_dir), schema
        )
    )
    saved_models = index_by_station(model_store(spark, out_dir).read())
    splits = list(split_series(data_dir))
    assert len(rows) == len(saved_models) == len(splits)
    for code, series, n_train in splits:
        row, errors = rows[code], rows[code]["epoch_rmse"]
        assert (row["n_train"], row["n_validation"]) == (n_train, len(series) - n_train)
        assert len(errors) == 10 or (
            len(errors) < 10 and epochs_since_improvement(errors) == 2
        )
        assert all(
            epochs_since_improvement(errors[:n_epochs]) < 2
            for n_epochs in range(1, len(errors))
        )
        assert row["best_epoch"] == errors.index(min(errors)) + 1
        predicted = by_hand.holdout_predictions(saved_models[code], series, n_train)
        assert min(errors) == pytest.approx(rmse(predicted, series[n_train:]))
    assert (
        success_rate(
            min(row["epoch_rmse"]) < row["naive_rmse"] for row in rows.values()
        )
        >= 0.6
    )


def test_promote_better_models(spark, data_dir, out_dir):
    def compute_holdout_errors(model, buckets, fitted_until):
        backtest = by_hand.replayed_forecasts(
            model, buckets, 1, first_origin=fitted_until
        )
        return [
            num - buckets[s_time] for _, s_time, num in backtest if s_time in buckets
        ]

    def compute_holdout_rmse(model, *split):
        errors = model and compute_holdout_errors(model, *split)
        return rmse(errors, 0) if errors else None

    def read_saved_models():
        return index_by_station(
            model_store(spark, out_dir)
            .read()
            .filter("model_type = 'inNum' AND granule = 'sixty'")
        )

    schema = (
        "station_code string, fitted_until string, n_validation bigint, stored_rmse double, new_rmse double, "
        "promoted boolean"
    )
    rows = index_by_station(
        collect_with_schema_check(
            validation.promote_better_models(spark, data_dir, out_dir=out_dir), schema
        )
    )
    before = by_hand.usable_models(data_dir, "inNum", "sixty")
    after = read_saved_models()
    for code, buckets in totals(data_dir, "inNum", "sixty").items():
        saved_at = f"{before[code]['saved_at']:%Y%m%d %H%M}" if code in before else ""
        train_buckets = {
            bucket: total
            for bucket, total in buckets.items()
            if bucket < HELD_OUT_FROM or bucket <= saved_at
        }
        if len(train_buckets) < 100 or len(set(train_buckets.values())) == 1:
            continue
        row, split = rows.pop(code), (buckets, max(train_buckets))
        old_rmse = compute_holdout_rmse(before.get(code), *split)
        assert (row["fitted_until"], row["stored_rmse"]) == (
            max(train_buckets),
            pytest.approx(old_rmse),
        )
        assert row["promoted"] == (
            code not in before or (old_rmse is not None and row["new_rmse"] < old_rmse)
        )
        assert compute_holdout_rmse(after[code], *split) == pytest.approx(
            row["new_rmse"] if row["promoted"] else old_rmse
        )
    assert not rows

    assert (
        validation.promote_better_models(spark, data_dir, out_dir=out_dir)
        .filter("promoted")
        .isEmpty()
    )
    assert repr(sorted(read_saved_models().items())) == repr(sorted(after.items()))


def test_forecast_after_retraining(spark, data_dir, out_dir):
    result = forecast_after_retraining(spark, data_dir, out_dir=out_dir)
    saved_models = collect_rows(model_store(spark, out_dir).read())
    expected = []
    plausible = []
    for target in product(["inNum", "outNum"], by_hand.MINUTES):
        target_models = index_by_station(
            m
            for m in saved_models
            if (m["model_type"], m["granule"]) == target and by_hand.is_usable(m)
        )
        steps, series = 120 // by_hand.MINUTES[target[1]], recent_series(
            data_dir, *target
        )
        earlier_forecasts = {
            row["forecast_id"]: row["num"]
            for row in by_hand.forecast_rows(data_dir, *target, steps)
        }
        for row in by_hand.forecast_rows(
            data_dir, *target, steps, models=target_models
        ):
            code = row["station_code"]
            earlier_num = earlier_forecasts.get(row["forecast_id"])
            status = training_status(series[code]) if code in series else "earlier"
            basis = status if status in ("trained", "earlier") else "unfitted"
            expected.append(row | {"basis": basis, "earlier_num": earlier_num})
            assert (row["num"] == earlier_num) == (status == "earlier")
            if status == "trained":
                tail = by_hand.get_tail(
                    totals(data_dir, *target, until="20501231")[code]
                )
                plausible.append(
                    abs(row["num"] - statistics.fmean(tail))
                    <= 4 * statistics.stdev(tail)
                )
    schema = (
        "model_type string, granule string, station_code string, s_time string, num double, basis string, "
        "earlier_num double"
    )
    assert_result(result, schema, expected)
    assert success_rate(plausible) >= 0.8
    assert forecast_targets(spark, out_dir).read().count() == len(expected)
