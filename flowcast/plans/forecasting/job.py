"""The forecast job: generate and publish forecasts for open stations from readings and stored models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from flowcast.arguments import (
    FORECAST_DEFAULTS,
    DEFAULT_END_DATE,
    DEFAULT_START_DATE,
    ForecastArgs,
    TrainArgs,
)
from flowcast.functions.targets import HOURLY_ENTRIES, TEN_MINUTE_ENTRIES
from flowcast.operators.horizon import expand_horizon
from flowcast.operators.inference import NO_MODEL, with_forecast_values
from flowcast.operators.models import get_usable_models
from flowcast.operators.readings import ExcludedReadingsCounter, until
from flowcast.operators.series import (
    CONSTANT_SERIES,
    INSUFFICIENT_HISTORY,
    TAIL_LENGTH,
    collect_series_tails,
)
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import target_totals
from flowcast.operators.training import STANDARD_SMALL_CONFIG, TRAINED, TrainingConfig
from flowcast.plans.training.job import run_training
from flowcast.session import resolve_output_dir
from flowcast.sources.current import read_current_models
from flowcast.sources.databases import LiveSystems
from flowcast.sources.reports import RunReport
from flowcast.sources.stores import forecast_targets, model_store, publish
from flowcast.sources.tables import read_readings, read_stations

log = logging.getLogger(__name__)

FORECAST_COLUMNS = ("forecast_id", "station_code", "s_time", "num", "station_name")
_SKIP_REASONS = (INSUFFICIENT_HISTORY, CONSTANT_SERIES, NO_MODEL)


def get_station_tails(
    readings: DataFrame,
    call: ForecastArgs,
    exclusions: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Return each station's most recent totals for the target and end date in ``call``."""
    totals = target_totals(
        until(readings, call.end_date),
        call.target,
        latest=TAIL_LENGTH,
        left_out=exclusions,
    )
    return collect_series_tails(totals, feed_latest=call.feed_latest)


def forecast_stations(
    readings: DataFrame,
    models: DataFrame,
    call: ForecastArgs,
    exclusions: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Return ``last_bucket``, ``status`` and the ``forecast_values`` array for every station with readings."""
    nested = with_forecast_values(
        get_station_tails(readings, call, exclusions),
        get_usable_models(models, call.target),
        call.steps,
    )
    return nested.select("station_code", "last_bucket", "status", "forecast_values")


def write_run_report(
    nested: DataFrame, exclusions: ExcludedReadingsCounter, out_dir: str
) -> DataFrame:
    """Write the ``nested`` forecasts and exclusion counts to a new run report, and return the forecasts."""
    report = RunReport(nested.sparkSession, out_dir, "forecast")
    skip_metrics = Observation()
    counts = (
        count_if(col("status") == reason).alias(reason) for reason in _SKIP_REASONS
    )
    nested = report.add_table("stations", nested.observe(skip_metrics, *counts))
    report.add_summary(
        readings_left_out=exclusions.report(), stations_skipped=skip_metrics.get
    )
    log.log(
        logging.WARNING if any(skip_metrics.get.values()) else logging.INFO,
        "stations skipped: %s",
        skip_metrics.get,
    )
    return nested


def run_forecast(
    readings: DataFrame,
    models: DataFrame,
    stations: DataFrame,
    call: ForecastArgs,
    out_dir: str,
) -> DataFrame:
    """Forecast every eligible open station, upsert the rows into the call's target and return them.

    The run report lists every station with its status, and counts excluded readings and skipped stations.
    """
    spark = readings.sparkSession
    exclusions = ExcludedReadingsCounter()
    nested = write_run_report(
        forecast_stations(readings, models, call, exclusions), exclusions, out_dir
    )
    forecasts = expand_horizon(
        join_open_stations(nested, stations), call.target.granule
    )
    return publish(
        forecast_targets(spark, out_dir), forecasts.withColumns(call.target.columns())
    ).select(*FORECAST_COLUMNS)


def forecast_from_databases(
    systems: LiveSystems, models: DataFrame, call: ForecastArgs, out_dir: str
) -> DataFrame:
    """Forecast from the live readings and stations, write the rows back to the call's collection and return them.

    Rows are first published in ``out_dir`` and copied from there, so a retried task writes the same documents even if
    the source readings have changed.
    """
    spark = models.sparkSession
    forecasts = run_forecast(
        systems.readings(spark), models, systems.stations(spark), call, out_dir
    )
    systems.publish(forecasts, call.target)
    return forecasts


def _forecast_from_tables(
    spark: SparkSession, data_dir: str, call: ForecastArgs, out_dir: str | None
) -> DataFrame:
    readings = read_readings(spark, data_dir)
    models = read_current_models(spark, data_dir, out_dir)
    return run_forecast(
        readings,
        models,
        read_stations(spark, data_dir),
        call,
        resolve_output_dir(spark, out_dir),
    )


def forecast_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each open station's entry forecast for the next ten minutes, using the job's default arguments.

    Equivalent to ``forecast stationIn 1 20501231 ten``, intended to run every ten minutes for station staff.
    """
    return _forecast_from_tables(
        spark, data_dir, ForecastArgs.parse(FORECAST_DEFAULTS), out_dir
    )


def forecast_exits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each open station's exit forecasts for the next two hours, in 15-minute buckets.

    Equivalent to ``forecast stationOut 8 20501231 fifteen``, which gives enough lead time to reassign staff.
    """
    return _forecast_from_tables(
        spark,
        data_dir,
        ForecastArgs.parse(["stationOut", "8", DEFAULT_END_DATE, "fifteen"]),
        out_dir,
    )


def forecast_nested(
    spark: SparkSession,
    data_dir: str,
    call: ForecastArgs = ForecastArgs(TEN_MINUTE_ENTRIES, 18, DEFAULT_END_DATE),
    out_dir: str | None = None,
) -> DataFrame:
    """Return a forecast array for every station, open or not, or an empty array and the skip reason.

    Nothing is published, so this can be used as a dry run to test stored models.
    """
    return forecast_stations(
        read_readings(spark, data_dir),
        read_current_models(spark, data_dir, out_dir),
        call,
    )


def train_then_forecast(
    spark: SparkSession,
    data_dir: str,
    recipe: TrainingConfig = STANDARD_SMALL_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload hourly entry models, then publish a three-hour forecast for each open station.

    ``trained`` is false when the forecast comes from a model that still has its initial weights.
    """
    readings = read_readings(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    fit_results = run_training(
        readings, TrainArgs(HOURLY_ENTRIES, DEFAULT_START_DATE), out_dir, recipe
    )
    models = model_store(spark, out_dir).read_target(HOURLY_ENTRIES)
    stations = read_stations(spark, data_dir)
    published = run_forecast(
        readings,
        models,
        stations,
        ForecastArgs(HOURLY_ENTRIES, 3, DEFAULT_END_DATE),
        out_dir,
    )
    return published.join(fit_results, "station_code").select(
        *FORECAST_COLUMNS, (col("status") == TRAINED).alias("trained")
    )
