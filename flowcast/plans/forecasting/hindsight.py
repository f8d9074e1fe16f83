"""Forecasts based on historical replay: point-in-time backfills and backtest-weighted blends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from flowcast.functions import clock, numeric
from flowcast.functions.targets import FLOW_COLUMNS, HOURLY_ENTRIES
from flowcast.operators import series
from flowcast.operators.changes import with_replaces
from flowcast.operators.inference import forecast_point_in_time, backtest_forecasts
from flowcast.operators.models import NETWORK_COLUMNS, is_usable, get_usable_models
from flowcast.operators.readings import until, with_flows
from flowcast.operators.stations import join_open_stations, filter_open_rows
from flowcast.operators.totals import target_totals
from flowcast.plans.forecasting.job import FORECAST_COLUMNS
from flowcast.plans.forecasting.publishing import seed_forecast_targets
from flowcast.plans.ingest.archive import archive_readings
from flowcast.session import checkpoint_dataframe, resolve_output_dir
from flowcast.sources.current import read_current_models
from flowcast.sources.stores import FORECAST_KEYS
from flowcast.sources.tables import read_forecast_store, read_readings, read_stations

_SERIES_KEYS = ["station_code", "model_type"]


def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    end_date: str = "20180217",
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill gaps in the hourly targets, using only the readings received by the start of each missing hour.

    Accuracy reports and line totals need a forecast for every hour, without look-ahead bias. A gap is an hour with no
    finite value in ``forecast_store``, even though readings for the previous hour had arrived by its start.
    Each row is marked ``inserted``, or ``replaced`` if the stored value was unusable. Values published since by another
    job are preserved. Readings are archived first, and only archive partitions up to ``end_date`` are scanned.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    stations = read_stations(spark, data_dir)
    archived = until(
        archive_readings(read_readings(spark, data_dir), out_dir).read(), end_date
    )
    stored = read_forecast_store(spark, data_dir).filter("granule = 'sixty'")
    models = read_current_models(spark, data_dir, out_dir).filter(
        (col("granule") == "sixty") & is_usable()
    )

    # An hour can be forecast if some readings for the previous hour had arrived by its start.
    is_origin = col("known_from") == col("hour") + 1
    forecast_id = concat(
        "station_code", clock.from_epoch_minutes(60 * (col("hour") + 1))
    )
    existing_keys = (
        _filter_finite_forecasts(stored)
        .select("model_type", "forecast_id", lit(True).alias("filled"))
        .distinct()
    )
    histories = (
        _partial_totals_by_arrival(archived)
        .withColumn("forecast_id", forecast_id)
        .join(existing_keys, ["model_type", "forecast_id"], "left")
        .groupBy(_SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct("known_from", "hour", "total"))).alias(
                "parts"
            ),
            sort_array(
                collect_list(when(is_origin & isnull("filled"), col("known_from")))
            ).alias("wanted"),
        )
        .join(filter_open_rows(stations), "station_code", "left_semi")
        .join(models.select(*_SERIES_KEYS, *NETWORK_COLUMNS), _SERIES_KEYS)
    )
    forecasts = checkpoint_dataframe(
        join_open_stations(forecast_point_in_time(histories), stations)
        .withColumns(
            {
                "granule": lit("sixty"),
                "s_time": clock.from_epoch_minutes(60 * col("hour")),
            }
        )
        .withColumn("forecast_id", concat("station_code", "s_time"))
    )
    targets = seed_forecast_targets(spark, data_dir, out_dir)
    targets.upsert(
        forecasts.join(
            _filter_finite_forecasts(targets.read().filter("granule = 'sixty'")),
            list(FORECAST_KEYS),
            "left_anti",
        )
    )
    outcome = when(col("replaces"), "replaced").otherwise("inserted").alias("outcome")
    return with_replaces(forecasts, stored, FORECAST_KEYS).select(
        "model_type", *FORECAST_COLUMNS, outcome
    )


def _filter_finite_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(numeric.is_finite(col("num")))


def _partial_totals_by_arrival(readings: DataFrame) -> DataFrame:
    """Sum readings by series, ``hour`` and ``known_from``, the first later hour by whose start they had arrived."""
    event_hour = floor(clock.to_epoch_minutes("s_time") / 60)
    just_before_arrival = col("received_at") - expr("INTERVAL 1 MICROSECOND")
    arrival_hour = 24 * unix_date(just_before_arrival.cast("date")).cast("long") + hour(
        just_before_arrival
    )
    keys = ["station_code", "hour", "known_from"]
    return (
        with_flows(readings)
        .withColumns(
            {"hour": event_hour, "known_from": greatest(event_hour, arrival_hour) + 1}
        )
        .groupBy(keys)
        .agg(
            *(
                F.sum(flow).alias(model_type)
                for model_type, flow in FLOW_COLUMNS.items()
            )
        )
        .unpivot(keys, list(FLOW_COLUMNS), "model_type", "total")
    )


def blend_forecasts(
    spark: SparkSession, data_dir: str, steps: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Forecast each open station's hourly entries by blending its model with a weekly seasonal naive baseline.

    The model's ``weight``, between 0 and 1, is fitted per station and step to minimise squared error over the
    ``n_cases`` backtest cases in which both can be evaluated. The model is used alone when the weight is undetermined
    or there is no total for the same hour a week earlier.
    """
    totals = target_totals(read_readings(spark, data_dir), HOURLY_ENTRIES)
    histories = (
        series.collect_series(totals, also=[series.bucket_minutes()])
        .filter(
            series.has_distinct_values(
                F.slice("series", -series.TAIL_LENGTH, series.TAIL_LENGTH)
            )
        )
        .join(
            filter_open_rows(read_stations(spark, data_dir)),
            "station_code",
            "left_semi",
        )
        .join(
            get_usable_models(
                read_current_models(spark, data_dir, out_dir), HOURLY_ENTRIES
            ),
            "station_code",
        )
    )

    def subtract_baseline(column: str) -> Column:
        return when(
            isnotnull("actual"), col(column).cast("double") - col("week_before")
        )

    forecast_diff = subtract_baseline("num")
    actual_diff = subtract_baseline("actual")
    ols_weight = coalesce(
        try_divide(
            F.sum(forecast_diff * actual_diff), F.sum(forecast_diff * forecast_diff)
        ),
        lit(1.0),
    )
    weight = col("weight")
    model_num = col("last.num")
    baseline = col("last.week_before")
    return (
        backtest_forecasts(histories, steps, step_minutes=60, every_minutes=60)
        .groupBy("station_code", "step")
        .agg(
            count(actual_diff).alias("n_cases"),
            greatest(lit(0.0), least(ols_weight, lit(1.0))).alias("weight"),
            F.max(struct("minute", "num", "week_before")).alias("last"),
        )
        .select(
            "station_code",
            "step",
            "n_cases",
            "weight",
            clock.from_epoch_minutes(col("last.minute")).alias("s_time"),
            model_num.alias("model_num"),
            baseline.alias("week_before"),
            coalesce(weight * model_num + (1 - weight) * baseline, model_num).alias(
                "num"
            ),
        )
    )
