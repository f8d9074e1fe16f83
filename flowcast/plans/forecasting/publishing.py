"""Publish forecasts to the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import ceil, col, desc, isnull, row_number, when

from flowcast.arguments import DEFAULT_END_DATE, DEFAULT_START_DATE
from flowcast.functions import clock
from flowcast.functions.targets import STANDARD_TARGETS, TEN_MINUTE_ENTRIES, Target
from flowcast.operators.changes import with_outcome, with_replaces
from flowcast.operators.horizon import (
    expand_horizon,
    explode_finite_steps,
    filter_valid_runs,
)
from flowcast.operators.inference import with_forecast_values
from flowcast.operators.models import is_usable, get_usable_models
from flowcast.operators.readings import ExcludedReadingsCounter, until
from flowcast.operators.series import OK, SERIES_KEYS, TAIL_LENGTH, collect_series_tails
from flowcast.operators.stations import join_open_stations, filter_open_rows
from flowcast.operators.totals import totals_by_target
from flowcast.operators.training import QUICK_CONFIG, TRAINED, TrainingConfig
from flowcast.operators.workload import repartition_by_key
from flowcast.plans.forecasting.job import FORECAST_COLUMNS, write_run_report
from flowcast.plans.ingest.feed import refresh_totals
from flowcast.plans.training.job import train_all_targets
from flowcast.session import resolve_output_dir
from flowcast.sources import tables
from flowcast.sources.current import RAW, read_current_models, read_current_readings
from flowcast.sources.keyed_table import TargetTable
from flowcast.sources.stores import (
    FORECAST_KEYS,
    MODEL_KEYS,
    forecast_targets,
    publish,
    seed_model_store,
    totals_table,
)


def seed_forecast_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TargetTable:
    """Return the forecast targets in ``out_dir``, seeding them from ``forecast_store`` if they do not exist."""
    targets = forecast_targets(spark, resolve_output_dir(spark, out_dir))
    targets.start_from(tables.read_forecast_store(spark, data_dir))
    return targets


def expand_and_label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode unpublished runs into one row per value, with its timestamp, forecast key and station name.

    Values are not cleaned, so runs can be inspected as is: non-finite values are retained, and duplicate entries in
    the station directory produce duplicate rows.
    """
    station_names = filter_open_rows(tables.read_stations(spark, data_dir)).select(
        "station_code", "station_name"
    )
    labelled = filter_valid_runs(tables.read_forecast_runs(spark, data_dir)).join(
        station_names, "station_code"
    )
    return expand_horizon(labelled, col("granule")).select(
        "result_id", "step", *FORECAST_COLUMNS
    )


def publish_forecast_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert finite values from open stations' unpublished runs into the targets, using the latest run per key.

    Returns all target rows after the upsert, each marked ``inserted``, ``replaced`` or ``kept``.
    """
    targets = seed_forecast_targets(spark, data_dir, out_dir)
    existing = targets.read()
    runs = tables.read_forecast_runs(spark, data_dir)
    stations = tables.read_stations(spark, data_dir)
    candidates = explode_finite_steps(join_open_stations(runs, stations))
    recency_rank = row_number().over(
        Window.partitionBy(*FORECAST_KEYS).orderBy(desc("issued_at"), desc("result_id"))
    )
    published = publish(
        targets, candidates.withColumn("age", recency_rank).filter("age = 1")
    )
    return with_outcome(
        targets.read(), existing, published, FORECAST_KEYS, "inserted", "replaced"
    ).drop("target")


def _collect_all_tails(
    readings: DataFrame, exclusions: ExcludedReadingsCounter | None = None
) -> DataFrame:
    return collect_series_tails(
        totals_by_target(
            readings, STANDARD_TARGETS, latest=TAIL_LENGTH, left_out=exclusions
        ),
        SERIES_KEYS,
    )


def _forecast_ahead(
    tails: DataFrame, models: DataFrame, minutes_ahead: int
) -> DataFrame:
    steps = ceil(minutes_ahead / clock.step_minutes(col("granule")))
    return with_forecast_values(tails, models.filter(is_usable()), steps, MODEL_KEYS)


def forecast_all_targets(
    spark: SparkSession,
    data_dir: str,
    minutes_ahead: int = 120,
    end_date: str = DEFAULT_END_DATE,
    out_dir: str | None = None,
    readings_from: str = RAW,
) -> DataFrame:
    """Forecast and publish entries and exits at all four granules from one scan, and return the new rows.

    ``replaces`` indicates whether a row overwrote an existing forecast.
    """
    targets = seed_forecast_targets(spark, data_dir, out_dir)
    existing = targets.read()
    readings = until(
        read_current_readings(spark, data_dir, out_dir, readings_from), end_date
    )
    open_station_tails = join_open_stations(
        _collect_all_tails(readings), tables.read_stations(spark, data_dir)
    )
    nested = _forecast_ahead(
        open_station_tails, read_current_models(spark, data_dir, out_dir), minutes_ahead
    )
    published = publish(targets, expand_horizon(nested, col("granule")))
    return with_replaces(published, existing, FORECAST_KEYS).select(
        "model_type", "granule", *FORECAST_COLUMNS, "replaces"
    )


def forecast_after_retraining(
    spark: SparkSession,
    data_dir: str,
    start_date: str = DEFAULT_START_DATE,
    minutes_ahead: int = 120,
    recipe: TrainingConfig = QUICK_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Retrain and store models for all targets, then publish forecasts using the current model for each key.

    ``basis`` identifies the model: newly ``trained``, new but ``unfitted``, or the ``earlier`` one when there was no
    training data. ``earlier_num`` is the forecast that ``station_models`` would have produced, for comparison.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    previous_models = tables.read_station_models(spark, data_dir)
    store = seed_model_store(previous_models, out_dir)
    keys = list(MODEL_KEYS)
    exclusions = ExcludedReadingsCounter()
    fit_results = train_all_targets(spark, data_dir, start_date, recipe, out_dir)

    readings = until(tables.read_readings(spark, data_dir), DEFAULT_END_DATE)
    tails = _collect_all_tails(readings, exclusions).withColumn(
        "fed", col("model_input")
    )
    run_results = write_run_report(
        _forecast_ahead(tails, store.read(), minutes_ahead), exclusions, out_dir
    )
    nested = join_open_stations(
        run_results.filter(col("status") == OK), tables.read_stations(spark, data_dir)
    )
    published = publish(
        forecast_targets(spark, out_dir), expand_horizon(nested, col("granule"))
    )

    baseline_inputs = nested.withColumnRenamed("fed", "model_input").drop(
        "forecast_values"
    )
    baseline = expand_horizon(
        _forecast_ahead(baseline_inputs, previous_models, minutes_ahead), col("granule")
    )
    basis = (
        when(isnull("status"), "earlier")
        .when(col("status") == TRAINED, TRAINED)
        .otherwise("unfitted")
    )
    return (
        published.join(fit_results.select(*keys, "status"), keys, "left")
        .join(
            baseline.select(*keys, "s_time", col("num").alias("earlier_num")),
            [*keys, "s_time"],
            "left",
        )
        .select(*keys, "s_time", "num", basis.alias("basis"), "earlier_num")
    )


def forecast_after_feed(
    spark: SparkSession,
    data_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    steps: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish forecasts that reflect the feed, without waiting for it to be merged into the readings.

    The stored totals are refreshed from the feed and used as model input.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    readings = tables.read_readings(spark, data_dir)
    feed = tables.read_reading_feed(spark, data_dir)
    refresh_totals(readings, feed, target.granule, out_dir)
    totals = (
        totals_table(spark, out_dir, target.granule)
        .read()
        .withColumn("total", col(target.flow))
    )
    open_station_tails = join_open_stations(
        collect_series_tails(repartition_by_key(totals, "station_code")),
        tables.read_stations(spark, data_dir),
    )
    nested = with_forecast_values(
        open_station_tails,
        get_usable_models(read_current_models(spark, data_dir, out_dir), target),
        steps,
    )
    forecasts = expand_horizon(nested, target.granule).withColumns(target.columns())
    return publish(forecast_targets(spark, out_dir), forecasts).select(
        *FORECAST_COLUMNS
    )
