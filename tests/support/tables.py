"""Row factories and writers for small input tables. All stations and counts in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_MOMENT = pa.timestamp("us")
_KEY_FIELDS = {"model_type": _TEXT, "granule": _TEXT, "station_code": _TEXT}
SCHEMAS = {
    "readings": {
        "reading_id": _LONG,
        **dict.fromkeys(["s_date", "s_time", "station_code", "gate_code"], _TEXT),
        **dict.fromkeys(["self_in", "transfer_in", "self_out", "transfer_out"], _LONG),
        "received_at": _MOMENT,
        "remark": _TEXT,
    },
    "reading_feed": {
        "message_id": _LONG,
        "reading_id": _LONG,
        "received_at": _MOMENT,
        "payload": _TEXT,
    },
    "stations": {
        "station_code": _TEXT,
        "station_name": _TEXT,
        "is_open": _INT,
        "line_code": _TEXT,
    },
    "station_models": {
        "model_path": _TEXT,
        **_KEY_FIELDS,
        "saved_at": _MOMENT,
        "units1": _INT,
        "units2": _INT,
        "weights": pa.list_(pa.float32()),
    },
    "forecast_runs": {
        "result_id": _LONG,
        **_KEY_FIELDS,
        "last_bucket": _TEXT,
        "forecast_values": pa.list_(pa.float64()),
        "issued_at": _MOMENT,
    },
    "forecast_store": {
        "forecast_id": _TEXT,
        **_KEY_FIELDS,
        "s_time": _TEXT,
        "num": pa.float64(),
        "station_name": _TEXT,
    },
    "job_calls": {"call_id": _LONG, "job_name": _TEXT, "args": pa.list_(_TEXT)},
}
SCHEMAS["side_readings"] = {
    name: data_type
    for name, data_type in SCHEMAS["readings"].items()
    if name != "remark"
}

_ids = count(1_000_000)


def format_time(timestamp):
    return f"{timestamp:%Y%m%d %H%M}"


def write_table(path, table, rows):
    """Write ``rows`` as one Parquet file with the schema of ``table``. Missing fields are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table])), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(f"{data_dir}/{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def make_df(spark, table, rows):
    """Create a DataFrame from ``rows`` with the schema of ``table``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table])),
        _spark_schema(table),
    )


def _spark_schema(table):
    return from_arrow_schema(pa.schema(SCHEMAS[table]), prefer_timestamp_ntz=True)


def make_reading(station, s_time, entries=1, exits=2, **fields):
    """Build a reading with no transfer passengers. ``fields`` override the defaults."""
    defaults = {
        "reading_id": next(_ids),
        "s_date": s_time and s_time[:8],
        "s_time": s_time,
        "station_code": station,
        "gate_code": "G1",
        "self_in": entries,
        "transfer_in": 0,
        "self_out": exits,
        "transfer_out": 0,
        "received_at": datetime(2018, 2, 18),
    }
    return defaults | fields


def make_series_readings(station, totals, start=datetime(2018, 2, 15), minutes=60):
    """Build one on-time reading per bucket, with entries from ``totals`` and exits equal to entries plus one."""
    event_times = (start + timedelta(minutes=minutes * index) for index in count())
    return [
        make_reading(
            station,
            format_time(event_time),
            int(total),
            int(total) + 1,
            received_at=event_time + timedelta(seconds=40),
        )
        for total, event_time in zip(totals, event_times)
    ]


def make_daily_series(length, amplitude=100):
    """Generate hourly totals with sinusoidal daily seasonality."""
    return (
        np.rint(amplitude * (1.2 + np.sin(np.arange(length) * 2 * np.pi / 24)))
        .astype(int)
        .tolist()
    )


def station(code, name="Halt", is_open=1, line="01"):
    return {
        "station_code": code,
        "station_name": name,
        "is_open": is_open,
        "line_code": line,
    }


def model(code, model_type="inNum", granule="ten", units=(2, 3), seed=0, **fields):
    """Build a usable model row with random weights. ``fields`` override the defaults."""
    a, b = units
    n_weights = (1 + a + 1) * 4 * a + 3 * a + (a + b + 1) * 4 * b + 3 * b + b + 1
    defaults = {
        "model_path": f"models/{model_type}/{granule}/{code}",
        "model_type": model_type,
        "granule": granule,
        "station_code": code,
        "saved_at": datetime(2018, 2, 14),
        "units1": a,
        "units2": b,
        "weights": np.random.RandomState(seed)
        .normal(0, 0.5, n_weights)
        .astype(np.float32)
        .tolist(),
    }
    return defaults | fields


def make_forecast_run(
    code,
    last_bucket,
    values,
    issued_at=datetime(2018, 2, 18),
    model_type="inNum",
    granule="ten",
):
    key = {
        "result_id": next(_ids),
        "model_type": model_type,
        "granule": granule,
        "station_code": code,
    }
    return key | {
        "last_bucket": last_bucket,
        "forecast_values": values,
        "issued_at": issued_at,
    }


def make_published_forecast(
    code, s_time, num, model_type="inNum", granule="ten", **fields
):
    key = {
        "forecast_id": code + s_time,
        "model_type": model_type,
        "granule": granule,
        "station_code": code,
    }
    return key | {"s_time": s_time, "num": num, "station_name": "Old Name"} | fields


def make_payload(code, s_time, entries=1, exits=2, **fields):
    """Build the JSON payload for a reading."""
    key = {"sDate": s_time[:8], "sTime": s_time, "stationCode": code, "gateCode": "G1"}
    return json.dumps(
        key
        | {"selfIn": entries, "transferIn": 0, "selfOut": exits, "transferOut": 0}
        | fields
    )


def make_message(message_id, reading_id, payload, received_at=datetime(2018, 2, 19)):
    return {
        "message_id": message_id,
        "reading_id": reading_id,
        "received_at": received_at,
        "payload": payload,
    }
