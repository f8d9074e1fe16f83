"""A small station network dominated by edge cases. Invalid timestamps, codes and payloads are intentional and synthetic."""

import math
import random
from datetime import datetime, timedelta

from tests.support import tables
from tests.support.tables import (
    make_daily_series,
    make_payload,
    make_reading,
    make_series_readings,
    station,
    format_time,
)

GRANULES = {
    "ten": 10,
    "fifteen": 15,
    "thirty": 30,
    "sixty": 60,
    "one": 1,
    "": 1,
    "a/b é": 1,
}
MODEL_TYPES = ["inNum", "outNum", "lineNum"]
BUSY_STATIONS = ["0100", "0101", "101", "0101 ", "", "a/b=站", "(none)", "𝟘", "￮"]
BAD_TIMES = [
    *(
        None,
        "",
        "20180216 12",
        "20180216T1200",
        " 20180216 1200",
        "2018-02-16 12:00",
        "20180216 12xx",
    ),
    *(
        "20180216 2400",
        "20180216 1260",
        "20180230 1200",
        "20190229 1200",
        "21000229 1200",
        "２０１８0216 1200",
    ),
]
BAD_DATES = [None, "", "2018-02-16", "20180230", "20180216 ", "20180216\n", "99999999"]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -3.5, 0.0]


def _make_readings(rng):
    rows = []
    for length in (1, 2, 30, 31, 33, 34, 35):
        rows += make_series_readings(f"n{length}", make_daily_series(length))
    rows += make_series_readings("flat", [7] * 40)
    rows += make_series_readings("zero", [0] * 40)
    rows += make_series_readings("stuck", make_daily_series(20) + [5] * 31)
    rows += make_series_readings(
        "twin a", make_daily_series(40)
    ) + make_series_readings("twin b", make_daily_series(40))
    rows += make_series_readings("twin c", make_daily_series(40))
    for index in range(3):
        noisy_totals = [
            total + rng.randrange(9) + 900 * (rng.random() < 0.02)
            for total in make_daily_series(260, 50 + 40 * index)
        ]
        rows += make_series_readings(
            f"long{index}", noisy_totals, start=datetime(2018, 2, 6)
        )
    rows += make_series_readings(
        "spring", make_daily_series(40), start=datetime(2018, 3, 10, 19, 40), minutes=10
    )
    rows += make_series_readings(
        "new year", make_daily_series(36), start=datetime(2018, 12, 31, 18), minutes=10
    )
    rows += make_series_readings(
        "leap", make_daily_series(36), start=datetime(2020, 2, 28, 18, 30), minutes=10
    )

    for _ in range(2400):
        event_time = datetime(2018, 2, 14, 20) + timedelta(
            minutes=rng.randrange(0, 44 * 60, rng.choice([1, 5, 30]))
        )
        delay = rng.choice([-90.5, 0, 20.25, 1800, 1800.000001, 4000, 200_000])
        row = make_reading(
            rng.choice(BUSY_STATIONS + ["0100"] * 4 + [None]),
            format_time(event_time) + rng.choice([""] * 9 + ["30", " x\n"]),
            gate_code=rng.choice(["G1", "G1", "G2", "", None]),
            s_date=f"{event_time - timedelta(hours=3):%Y%m%d}",
            received_at=event_time + timedelta(seconds=delay),
        )
        for column in ("self_in", "transfer_in", "self_out", "transfer_out"):
            row[column] = rng.choices(
                [rng.randrange(60), None, -250, 2**32], [300, 15, 3, 0.1]
            )[0]
        if rng.random() < 0.03:
            row["s_time"] = rng.choice(BAD_TIMES)
        if rng.random() < 0.03:
            row["s_date"] = rng.choice(BAD_DATES)
        rows.append(row)
    for row in rng.sample(rows[-2400:], 200):
        redelivered_at = row["received_at"] + timedelta(seconds=rng.choice([0, 60]))
        rows.append(
            row
            | {
                "received_at": redelivered_at,
                "self_in": rng.choice([row["self_in"], 9]),
            }
        )
    rng.shuffle(rows)
    return [row | {"reading_id": reading_id} for reading_id, row in enumerate(rows, -5)]


def _make_feed(rng, readings):
    valid_payload = make_payload("0100", "20180216 0800")
    invalid_payloads = [
        *(
            None,
            "",
            "null",
            "[]",
            "heartbeat",
            "12",
            valid_payload[:40],
            valid_payload + " x",
            valid_payload + valid_payload,
            f"[{valid_payload}]",
            "{}",
        ),
        *(
            make_payload("0100", "20180216 0800", selfIn=value)
            for value in ("12", 3.5, 3.0, True, [4], 2**63)
        ),
        *(
            make_payload("0100", "20180216 0800", stationCode=value)
            for value in (100, None, {"code": "0100"})
        ),
        make_payload("0100", "20180230 0800"),
    ]
    existing_ids = [row["reading_id"] for row in rng.sample(readings, 60)]
    existing_ids += [
        row["reading_id"] for row in readings if row["station_code"] in ("n1", "n2")
    ]
    rows = []
    for index, payload in enumerate(invalid_payloads + [None] * 200):
        if index >= len(invalid_payloads):
            s_time = format_time(
                datetime(2018, 2, 15) + timedelta(minutes=rng.randrange(3000))
            )
            payload = make_payload(
                rng.choice(BUSY_STATIONS),
                s_time,
                rng.choice([None, 0, 5, -2]),
                extra={"selfIn": "ignored"},
            )
        received_at = datetime(2018, 2, 19) + timedelta(minutes=rng.randrange(50))
        rows.append(
            tables.make_message(
                index * 37 % 223,
                rng.choice(existing_ids + [90_001, 90_002, 90_003]),
                payload,
                received_at,
            )
        )
    return rows + rng.sample(rows, 30)


def _make_stations():
    default_line_stations = [
        "0100",
        "101",
        "",
        "a/b=站",
        "n1",
        "n30",
        "n31",
        "n34",
        "flat",
        "stuck",
        "spring",
        "new year",
        "leap",
    ]
    return [
        *(station(code, f"Halt {code}") for code in default_line_stations),
        *(
            station(code, line="02")
            for code in ("twin a", "twin b", "twin c", "n35", "long0")
        ),
        *(
            station(code, None, line=None)
            for code in ("𝟘", "￮", "long1", "no readings")
        ),
        station("0100", "Halt 0100"),
        station("0101", "Beta", line="03"),
        station("0101", "Alpha", line=None),
        station("0101", "Aaa", is_open=0, line="00"),
        station("(none)", line="(none)"),
        station("n33", is_open=2),
        station("n2", is_open=None),
        station("long2", is_open=0),
        station(None),
    ]


def _make_models(rng, codes):
    rows = []
    for code in codes:
        for model_type in MODEL_TYPES:
            for granule in GRANULES:
                saved_at = datetime(2018, 2, 12) + timedelta(
                    seconds=rng.choice([-1, 0, 9])
                )
                units = rng.choice([(1, 1), (2, 3), (4, 2)])
                row = tables.model(
                    code,
                    model_type,
                    granule,
                    units,
                    rng.randrange(1000),
                    saved_at=saved_at,
                )
                weights = row["weights"]
                invalid_overrides = [
                    {"units1": None},
                    {"units2": 0},
                    {"units1": 2**31 - 1, "units2": 2**31 - 1},
                ]
                invalid_overrides += [
                    {"weights": invalid_weights}
                    for invalid_weights in (None, [], weights[:-1])
                ]
                invalid_overrides += [
                    {"weights": weights[:-1] + [value]}
                    for value in EDGE_CASE_VALUES[:4]
                ]
                if code.startswith("twin"):
                    rows += [row] if code != "twin a" else []
                elif rng.random() < 0.9:
                    rows.append(
                        row | rng.choice(invalid_overrides)
                        if rng.random() < 0.15
                        else row
                    )
    return rows


def _random_value(rng):
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.06
        else rng.choice([rng.uniform(0, 300), 100.0])
    )


def _make_forecast_runs(rng):
    rows = []
    for _ in range(900):
        model_type, granule = rng.choice(
            [("inNum", "ten"), (rng.choice(MODEL_TYPES), rng.choice(list(GRANULES)))]
        )
        origin_time = datetime(2018, 2, 15, 20) + timedelta(
            minutes=rng.randrange(0, 360, rng.choice([7, 30, 30, 60]))
        )
        last_bucket = (
            rng.choice(BAD_TIMES)
            if rng.random() < 0.05
            else format_time(origin_time) + rng.choice(["", "", "15"])
        )
        values = rng.choice(
            [
                None,
                [],
                *(
                    [_random_value(rng) for _ in range(length)]
                    for length in (1, 3, 3, 4, 9)
                ),
            ]
        )
        issued_at = origin_time + timedelta(
            seconds=rng.choice([-600, 0, 20.25, 1800, 5000])
        )
        code = rng.choice(BUSY_STATIONS + ["0100"] * 8 + [None, "long0", "nowhere"])
        rows.append(
            tables.make_forecast_run(
                code, last_bucket, values, issued_at, model_type, granule
            )
        )
    for last_bucket in (
        "20180311 0150",
        "20181104 0050",
        "20181231 2350",
        "20200228 2350",
    ):
        rows.append(
            tables.make_forecast_run(
                "0101", last_bucket, [1.0, 2.0, 3.0], datetime(2018, 2, 1)
            )
        )
    return rows


def _make_forecast_store(rng):
    rows = []
    for code in ("0100", "0101", "", "long0", "long1", "long2", "zero", "nowhere"):
        for model_type in MODEL_TYPES:
            for granule, minutes in GRANULES.items():
                for offset in range(0, 300, max(minutes, 10)):
                    s_time = format_time(
                        datetime(2018, 2, 15, 21) + timedelta(minutes=offset)
                    )
                    if rng.random() < 0.95:
                        rows.append(
                            tables.make_published_forecast(
                                code, s_time, _random_value(rng), model_type, granule
                            )
                        )
    rows += [
        row | {"forecast_id": "other " + row["forecast_id"]}
        for row in rng.sample(rows, 40)
    ]
    rows += [
        tables.make_published_forecast("zero", "20180215 0300", 4.0, granule="sixty")
    ]
    return rows + [
        tables.make_published_forecast("0100", s_time, 1.0)
        for s_time in [*BAD_TIMES[1:], "20180215 210015"]
    ]


def _make_job_calls():
    forecast_args = [
        *(
            ["stationIn", count, "20501231", "ten"]
            for count in ("3", "3", "+2", "0", "-4", "007", "-2147483648")
        ),
        *(
            ["stationIn", count, "20501231", "ten"]
            for count in ("six", "2.0", " 2", "2\n", "２", "", "2147483648")
        ),
        *(
            ["stationOut", "2", "20180215", granule]
            for granule in (*GRANULES, "Ten", "raw", None)
        ),
        *([model, "1", "20501231", "sixty"] for model in ("stationin", "lineIn", None)),
        *(
            [],
            ["stationIn", "1", "20501231"],
            ["stationIn", "1", "2017", "ten"],
            ["x", None, "x", "x", "x"],
        ),
    ]
    train_args = [
        *(
            ["stationOut", "20180215", granule]
            for granule in ("ten", "sixty", "sixty", "one", "", None)
        ),
        *(["stationIn", start, "thirty"] for start in ("", "20180216", "3", None)),
        *(
            [],
            ["stationIn", "20180215"],
            ["StationIn", "20180215", "ten"],
            [None, "x", "x", "x"],
        ),
    ]
    jobs = [("forecast", args) for args in forecast_args] + [
        ("train", args) for args in train_args
    ]
    jobs += [("Train", train_args[0]), ("report", forecast_args[0])]
    return [
        {"call_id": call_id, "job_name": job, "args": args}
        for call_id, (job, args) in enumerate(jobs)
    ]


def write_edge_case_network(data_dir, seed=7):
    """Write all tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    readings = _make_readings(rng)
    codes = sorted({row["station_code"] for row in readings} - {None}) + ["model only"]
    return tables.write_tables(
        data_dir,
        readings=readings,
        reading_feed=_make_feed(rng, readings),
        stations=_make_stations(),
        station_models=_make_models(rng, codes),
        forecast_runs=_make_forecast_runs(rng),
        forecast_store=_make_forecast_store(rng),
        job_calls=_make_job_calls(),
    )
