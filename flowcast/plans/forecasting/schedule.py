"""Run all scheduled forecast calls in a single batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowcast.functions.targets import target_name
from flowcast.operators.calls import parse_forecast_calls, totals_for_calls
from flowcast.operators.horizon import expand_horizon
from flowcast.operators.inference import with_forecast_values
from flowcast.operators.models import is_usable
from flowcast.operators.readings import until
from flowcast.operators.series import TAIL_LENGTH, collect_series_tails
from flowcast.operators.stations import join_open_stations
from flowcast.session import resolve_output_dir
from flowcast.sources.current import read_current_models
from flowcast.sources.reports import RunReport
from flowcast.sources.stores import MODEL_KEYS
from flowcast.sources.tables import read_job_calls, read_readings, read_stations

log = logging.getLogger(__name__)


def forecast_scheduled_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the forecasts for every scheduled call from a single scan of the readings.

    Rejected calls do not block the others: they are logged and listed with their reasons in the run report. Calls that
    differ only in step count share one rollout, since the shorter forecast is a prefix of the longer one.
    """
    report = RunReport(spark, resolve_output_dir(spark, out_dir), "schedule")
    calls = report.add_table(
        "calls", parse_forecast_calls(read_job_calls(spark, data_dir))
    )
    for rejected_call in calls.filter("refusal IS NOT NULL").toLocalIterator():
        log.warning(
            "call %d %s refused: %s",
            rejected_call.call_id,
            rejected_call.args,
            rejected_call.refusal,
        )
    valid_calls = calls.filter("refusal IS NULL")

    request_keys = ["model_type", "granule", "end_date"]
    totals_keys = ["model_type", "bucketing", "end_date"]
    requests = valid_calls.groupBy(*request_keys, "bucketing").agg(
        F.max("steps").alias("steps")
    )
    totals = totals_for_calls(
        read_readings(spark, data_dir),
        valid_calls,
        "end_date",
        until,
        latest=TAIL_LENGTH,
    )
    tails = (
        collect_series_tails(totals, ("station_code", *totals_keys))
        .join(requests, totals_keys)
        .drop("bucketing")
    )
    open_station_tails = join_open_stations(tails, read_stations(spark, data_dir))
    models = read_current_models(spark, data_dir, out_dir).filter(is_usable())
    call_forecasts = (
        with_forecast_values(open_station_tails, models, col("steps"), on=MODEL_KEYS)
        .join(valid_calls, request_keys)
        .withColumn("forecast_values", F.slice("forecast_values", 1, col("steps")))
    )
    return expand_horizon(call_forecasts, col("granule")).select(
        "call_id",
        "station_code",
        "step",
        target_name().alias("target"),
        "s_time",
        "num",
        "station_name",
    )
