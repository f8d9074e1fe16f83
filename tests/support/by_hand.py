"""Reference implementations of the domain logic: plain Python loops over rows and time steps, independent of flowcast."""

import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pyarrow.parquet as pq

MINUTES = {"ten": 10, "fifteen": 15, "thirty": 30, "sixty": 60}


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def parse_time(text):
    if text is None or not re.match(r"[0-9]{8} [0-9]{4}", text):
        return None
    try:
        return datetime(
            int(text[:4]),
            int(text[4:6]),
            int(text[6:8]),
            int(text[9:11]),
            int(text[11:13]),
        )
    except ValueError:
        return None


def step_time(last_bucket, step, granule):
    return f"{parse_time(last_bucket) + timedelta(minutes=step * MINUTES.get(granule, 1)):%Y%m%d %H%M}"


@cache
def totals(data_dir, model_type, granule, since=None, until=None):
    """Aggregate passenger counts by station and time bucket, with each station's buckets sorted."""
    self_col, transfer_col = {
        "inNum": ("self_in", "transfer_in"),
        "outNum": ("self_out", "transfer_out"),
    }[model_type]
    totals_by_station = defaultdict(lambda: defaultdict(int))
    for row in table(data_dir, "readings"):
        event_time = parse_time(row["s_time"])
        day = row["s_date"]
        if event_time is None or row["station_code"] is None:
            continue
        if (
            since is not None
            and (day is None or day < since)
            or until is not None
            and (day is None or day > until)
        ):
            continue
        bucket = row["s_time"]
        if granule in MINUTES:
            bucket = f"{bucket[:11]}{event_time.minute - event_time.minute % MINUTES[granule]:02d}"
        totals_by_station[row["station_code"]][bucket] += (
            0
            if None in (row[self_col], row[transfer_col])
            else row[self_col] + row[transfer_col]
        )
    return {
        code: dict(sorted(buckets.items()))
        for code, buckets in totals_by_station.items()
    }


def get_tail(buckets):
    """Return the last 31 totals, or None if there are fewer than 31 or they are constant."""
    tail = list(buckets.values())[-31:]
    return tail if len(tail) == 31 and len(set(tail)) > 1 else None


def training_status(series):
    return (
        "untrained"
        if len(series) < 34
        else "constant_series" if len(set(series)) == 1 else "trained"
    )


def standardise(series):
    return (np.array(series) - statistics.fmean(series)) / statistics.stdev(series)


def training_windows(series):
    """Return the standardised input and label windows of a trainable series."""
    z = standardise(series)
    starts = range(len(series) - 31)
    return np.array([z[s : s + 30] for s in starts]), np.array(
        [z[s + 1 : s + 31] for s in starts]
    )


@cache
def open_stations(data_dir):
    """Map each open station's code to its name and line code."""
    rows_by_station = defaultdict(list)
    for row in table(data_dir, "stations"):
        if row["is_open"] == 1 and row["station_code"] is not None:
            rows_by_station[row["station_code"]].append(row)

    def min_non_null(code, field, default):
        return min(
            (row[field] for row in rows_by_station[code] if row[field] is not None),
            default=default,
        )

    return {
        code: (
            min_non_null(code, "station_name", None),
            min_non_null(code, "line_code", "(none)"),
        )
        for code in rows_by_station
    }


def is_usable(model):
    a = model["units1"] or 0
    b = model["units2"] or 0
    weights = model["weights"] or []
    expected_length = 4 * a * (a + 2) + 3 * a + 4 * b * (a + b + 1) + 4 * b + 1
    return (
        min(a, b) > 0
        and len(weights) == expected_length
        and all(w is not None and math.isfinite(w) for w in weights)
    )


def usable_models(data_dir, model_type, granule):
    rows = table(data_dir, "station_models")
    target_models = (
        row
        for row in rows
        if (row["model_type"], row["granule"]) == (model_type, granule)
    )
    return {row["station_code"]: row for row in target_models if is_usable(row)}


class Network:
    """A two-layer peephole LSTM built from a stored model. State starts at zero and persists across ``feed`` calls."""

    def __init__(self, model):
        weights_iter = iter(model["weights"])

        def read_weights(*shape):
            return np.array(
                [next(weights_iter) for _ in range(math.prod(shape))]
            ).reshape(shape)

        a, b = model["units1"], model["units2"]
        self.layers = [
            (
                read_weights(d, 4 * u),
                read_weights(u, 4 * u),
                read_weights(4 * u),
                read_weights(3, u),
            )
            for d, u in ((1, a), (a, b))
        ]
        self.v, self.v0 = read_weights(b), read_weights()
        self.state = [(np.zeros(u), np.zeros(u)) for u in (a, b)]

    def feed(self, values):
        """Run a forward pass over one window, or a batch with one window per row, and return the outputs."""

        def sigmoid(x):
            with np.errstate(over="ignore"):
                return 1 / (1 + np.exp(-x))

        outputs = []
        for value in np.transpose(values):
            x = np.expand_dims(value, -1)
            for index, (w, u, bias, (p_i, p_f, p_o)) in enumerate(self.layers):
                h, c = self.state[index]
                a_i, a_f, a_o, a_g = np.split(x @ w + h @ u + bias, 4, axis=-1)
                c = sigmoid(a_f + p_f * c) * c + sigmoid(a_i + p_i * c) * np.tanh(a_g)
                x = sigmoid(a_o + p_o * c) * np.tanh(c)
                self.state[index] = x, c
            outputs.append(x @ self.v + self.v0)
        return np.transpose(outputs)


def roll_out(model, tail, steps, fed=None, scaling_series=None):
    """Forecast ``steps`` values autoregressively. By default, input the tail's oldest 30 totals and scale by the whole tail."""
    mean = statistics.fmean(scaling_series or tail)
    std = statistics.stdev(scaling_series or tail)
    network = Network(model)
    window = (np.array(fed or tail[:30]) - mean) / std
    predictions = []
    for _ in range(steps):
        window = network.feed(window)
        predictions.append(float(window[-1] * std + mean))
    return predictions


def replayed_forecasts(model, buckets, steps, first_origin=""):
    """Backtest from each hourly origin with a non-constant tail, yielding ``(step, time, value)`` for every step."""
    times = list(buckets)
    series = list(buckets.values())
    tails = {times[end]: series[end - 30 : end + 1] for end in range(30, len(times))}
    tails = {
        origin: tail
        for origin, tail in tails.items()
        if origin >= first_origin and len(set(tail)) > 1
    }
    for origin, predictions in zip(
        tails, roll_out_many(model, list(tails.values()), steps)
    ):
        yield from (
            (step, step_time(origin, step, "sixty"), num)
            for step, num in enumerate(predictions, 1)
        )


def roll_out_many(model, tails, steps):
    """Forecast like ``roll_out`` for a batch of tails."""
    tails = np.array(tails, float).reshape(-1, 31)
    mean = tails.mean(axis=1)
    std = tails.std(axis=1, ddof=1)
    network = Network(model)
    windows = (tails[:, :30] - mean[:, None]) / std[:, None]
    predictions = []
    for _ in range(steps):
        windows = network.feed(windows)
        predictions.append(windows[:, -1] * std + mean)
    return np.transpose(predictions).tolist()


def parse_forecast_call(args):
    """Return a scheduled forecast's model type, granule, steps and end date, or its rejection reason if invalid."""
    if len(args) > 4:
        return "inNum", "ten", 1, "20501231"
    if len(args) < 4 or None in args:
        return "usage"
    name, count, end_date, granule = args
    if not re.fullmatch("[+-]?[0-9]+", count) or int(count) not in range(
        -(2**31), 2**31
    ):
        return "bad_count"
    model_type = {"stationIn": "inNum", "stationOut": "outNum"}.get(name)
    return (
        (model_type, granule, max(1, int(count)), end_date)
        if model_type
        else "unknown_model"
    )


def loss(model, series):
    inputs, labels = training_windows(series)
    return float(np.mean((Network(model).feed(inputs) - labels) ** 2))


def holdout_predictions(model, series, n_train):
    """Predict each total after the first ``n_train`` from the preceding 30, scaling with the training split's statistics."""
    mean = statistics.fmean(series[:n_train])
    std = statistics.stdev(series[:n_train])
    windows = np.array([series[end - 30 : end] for end in range(n_train, len(series))])
    return Network(model).feed((windows - mean) / std)[:, -1] * std + mean


def forecast_rows(data_dir, model_type, granule, steps, until="20501231", models=None):
    """Yield the expected forecast rows, with a superset of the fields that the individual jobs report."""
    models = usable_models(data_dir, model_type, granule) if models is None else models
    for code, buckets in totals(data_dir, model_type, granule, until=until).items():
        if code in models and code in open_stations(data_dir) and get_tail(buckets):
            for step, num in enumerate(
                roll_out(models[code], get_tail(buckets), steps), 1
            ):
                s_time = step_time(max(buckets), step, granule)
                yield {
                    "model_type": model_type,
                    "granule": granule,
                    "forecast_id": code + s_time,
                    "station_code": code,
                    "step": step,
                    "last_bucket": max(buckets),
                    "s_time": s_time,
                    "num": num,
                    "station_name": open_stations(data_dir)[code][0],
                }


def daily_profiles(data_dir):
    profiles = {}
    for code, entries in totals(data_dir, "inNum", "sixty").items():
        medians = [
            statistics.median(
                [
                    total
                    for bucket, total in buckets.items()
                    if int(bucket[9:11]) == hour
                ]
                or [0]
            )
            for buckets in (entries, totals(data_dir, "outNum", "sixty")[code])
            for hour in range(24)
        ]
        if len(entries) >= 31 and any(medians):
            profiles[code] = np.array(medians) / math.hypot(*medians)
    return profiles
