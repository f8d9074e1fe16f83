"""Streaming jobs that update forecasts and forecast errors as readings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions.targets import ENTRIES, TEN_MINUTE_ENTRIES, Target
from flowcast.operators.changes import filter_affected_rows
from flowcast.operators.horizon import expand_horizon, explode_finite_steps
from flowcast.operators.inference import with_forecast_values
from flowcast.operators.lookup import look_up
from flowcast.operators.models import get_usable_models
from flowcast.operators.series import TAIL_LENGTH, collect_series_tails
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import (
    BUCKET_KEYS,
    SUMMED_COLUMNS,
    bucket_totals,
    target_totals,
)
from flowcast.sources.current import read_current_models
from flowcast.sources.keyed_table import KeyedTable
from flowcast.sources.stores import totals_counter_table
from flowcast.sources.tables import read_forecast_runs, read_readings, read_stations
from flowcast.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch
from flowcast.streaming.recent import (
    BUCKET_STATE_SCHEMA,
    collect_buckets,
    merge_with_state,
)
from flowcast.streaming.replay import get_job_dir, replay, require_unchanged

HALF_HOURLY_ENTRIES = Target(ENTRIES, "thirty")

_LIVE_FORECASTS_SCHEMA = (
    f"station_code string, {BUCKET_STATE_SCHEMA}, granule string, last_bucket string, forecast_values array<double>, "
    "station_name string"
)
_ISSUED_FORECASTS_SCHEMA = (
    "result_id bigint, step int, station_code string, s_time string, num double"
)
_STEP_KEYS = ("result_id", "step")


def _live_forecasts_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{job_dir}/live_forecasts", _LIVE_FORECASTS_SCHEMA, ("station_code",)
    )


def read_live_forecasts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the current forecast for each open station, one row per step."""
    steps_df = expand_horizon(
        _live_forecasts_table(spark, job_dir).read(), col("granule")
    )
    return steps_df.select(
        "station_code", "step", "last_bucket", "s_time", "num", "station_name"
    )


def start_live_forecast(
    readings: DataFrame,
    models: DataFrame,
    stations: DataFrame,
    job_dir: str,
    target: Target = HALF_HOURLY_ENTRIES,
    steps: int = 4,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Upsert an open station's live forecast whenever a batch of readings changes the tail of its series.

    A station's tail and forecast are stored in one row, so they are always consistent. A bucket evicted from the tail
    can never re-enter it, so the state only needs 31 totals per station. Read the output with ``read_live_forecasts``.
    """
    table = _live_forecasts_table(readings.sparkSession, job_dir)
    usable_models = get_usable_models(models, target)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_table = table.for_batch(label)
        merged_df = merge_with_state(
            target_totals(batch_df, target, latest=TAIL_LENGTH), batch_table.read()
        )
        changed_tails = collect_series_tails(
            merged_df, also=[collect_buckets(), bool_or("touched").alias("changed")]
        ).filter("changed")
        updated_forecasts = with_forecast_values(
            join_open_stations(changed_tails, stations), usable_models, steps
        )
        batch_table.upsert(updated_forecasts.withColumns(target.columns()))

    return [
        start_foreach_batch(
            readings.select(*SUMMED_COLUMNS), job_dir, process_batch, [table], trigger
        )
    ]


def stream_live_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each open station's entries for the next two hours, updating whenever its readings change."""
    job_dir = get_job_dir(spark, out_dir, "live_forecast")
    models = read_current_models(spark, data_dir, out_dir)
    stations = read_stations(spark, data_dir)
    require_unchanged(stations, job_dir, "stations")
    start_queries = partial(
        start_live_forecast, models=models, stations=stations, job_dir=job_dir
    )
    replay(
        [read_readings(spark, data_dir).select(*SUMMED_COLUMNS, "received_at")],
        job_dir,
        start_queries,
    )
    return read_live_forecasts(spark, job_dir)


def forecast_errors_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of forecast values whose buckets have readings, with the current ``actual`` and ``error``."""
    return KeyedTable(
        spark,
        f"{job_dir}/errors",
        f"{_ISSUED_FORECASTS_SCHEMA}, actual bigint, error double",
        _STEP_KEYS,
    )


def start_forecast_errors(
    readings: DataFrame,
    runs: DataFrame,
    job_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally update ``forecast_errors_table`` from a stream of readings and a stream of forecast runs.

    Either side may arrive first. A stream-stream join cannot update rows it has emitted, so both sides are persisted
    as tables, and each batch recomputes the join for the buckets in which it has readings or forecasts.
    """
    spark = readings.sparkSession
    totals_table = totals_counter_table(spark, job_dir, target.granule)
    errors_table = forecast_errors_table(spark, job_dir)
    issued_table = KeyedTable(
        spark,
        f"{job_dir}/issued",
        _ISSUED_FORECASTS_SCHEMA,
        (*BUCKET_KEYS, *_STEP_KEYS),
    )
    join_keys = list(BUCKET_KEYS)
    actual = col(target.flow)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_readings = batch_df.filter("result_id IS NULL")
        batch_forecasts = batch_df.filter("result_id IS NOT NULL")
        bucket_deltas = totals_table.written_by(
            totals_table.for_batch(label).upsert(
                bucket_totals(batch_readings, target.granule)
            )
        )
        new_forecasts = issued_table.written_by(
            issued_table.for_batch(label).upsert(batch_forecasts)
        )
        affected_keys = bucket_deltas.select(join_keys).unionByName(
            new_forecasts.select(join_keys)
        )
        forecasts, actuals = (
            filter_affected_rows(table.read(), affected_keys, join_keys)
            for table in (issued_table, totals_table)
        )
        matched_df = look_up(forecasts, actuals, join_keys)
        errors_table.for_batch(label).upsert(
            matched_df.withColumns({"actual": actual, "error": col("num") - actual})
        )

    forecast_steps = explode_finite_steps(runs.filter(target.matches())).select(
        *_STEP_KEYS, *join_keys, "num"
    )
    combined_df = readings.select(*SUMMED_COLUMNS).unionByName(
        forecast_steps, allowMissingColumns=True
    )
    return [
        start_foreach_batch(
            combined_df,
            job_dir,
            process_batch,
            [totals_table, issued_table, errors_table],
            trigger,
        )
    ]


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the error of every ten-minute entry forecast, updating it as late readings change the totals."""
    job_dir = get_job_dir(spark, out_dir, "forecast_errors")
    readings = read_readings(spark, data_dir).select(*SUMMED_COLUMNS, "received_at")
    runs = read_forecast_runs(spark, data_dir).withColumnRenamed(
        "issued_at", "received_at"
    )
    replay([readings, runs], job_dir, partial(start_forecast_errors, job_dir=job_dir))
    return forecast_errors_table(spark, job_dir).read()
