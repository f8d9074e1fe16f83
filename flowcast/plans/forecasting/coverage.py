"""Forecast coverage checks and two fallback strategies for stations that the forecast job skips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    count,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowcast.arguments import DEFAULT_END_DATE, ForecastArgs
from flowcast.functions import clock
from flowcast.functions.targets import TEN_MINUTE_ENTRIES, Target
from flowcast.operators.horizon import expand_horizon
from flowcast.operators.inference import NO_MODEL, with_forecast_values
from flowcast.operators.lookup import look_up
from flowcast.operators.models import is_usable, get_usable_models
from flowcast.operators.readings import until
from flowcast.operators.running import with_running_aggregates
from flowcast.operators.series import (
    INSUFFICIENT_HISTORY,
    OK,
    collect_series_tails,
    full_series_window,
)
from flowcast.operators.stations import join_open_stations
from flowcast.operators.totals import target_totals
from flowcast.plans.forecasting.job import get_station_tails
from flowcast.session import checkpoint_dataframe, shuffle_partitions
from flowcast.sources.current import read_current_models
from flowcast.sources.tables import read_readings, read_stations

NEXT_HALF_HOUR = ForecastArgs(TEN_MINUTE_ENTRIES, 3, DEFAULT_END_DATE)


def forecast_readiness(
    spark: SparkSession,
    data_dir: str,
    target: Target = TEN_MINUTE_ENTRIES,
    end_date: str = DEFAULT_END_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the forecast readiness of every station code in the readings, station directory or models.

    ``status`` is ``ready`` or the reason the station cannot be forecast. ``minutes_behind`` is how far the station's
    last bucket lags behind the latest bucket across all stations.
    """
    totals = target_totals(until(read_readings(spark, data_dir), end_date), target)
    totals_with_counts = totals.withColumn(
        "n_obs", count("*").over(full_series_window())
    )
    tails = collect_series_tails(
        totals_with_counts, also=[F.max("n_obs").alias("n_obs")]
    )
    series = checkpoint_dataframe(
        tails.select("station_code", "n_obs", "last_bucket", "status")
    )
    station_flags = (
        read_stations(spark, data_dir)
        .filter("station_code IS NOT NULL")
        .groupBy("station_code")
        .agg(bool_or(col("is_open").eqNullSafe(1)).alias("open"))
    )
    models = read_current_models(spark, data_dir, out_dir).filter(target.matches())
    model_flags = models.groupBy("station_code").agg(
        bool_or(is_usable()).alias("usable")
    )

    latest_bucket = series.agg(F.max("last_bucket")).scalar()
    status = (
        when(isnull("open"), "unlisted")
        .when(~col("open"), "not_open")
        .when(isnull("status"), INSUFFICIENT_HISTORY)
        .when(col("status") != OK, col("status"))
        .when(isnull("usable"), NO_MODEL)
        .when(~col("usable"), "unusable_model")
        .otherwise("ready")
    )
    all_stations = series.join(station_flags, "station_code", "full").join(
        model_flags, "station_code", "full"
    )
    return all_stations.withColumn("latest", latest_bucket).select(
        "station_code",
        zeroifnull("n_obs").alias("n_obs"),
        "last_bucket",
        (
            clock.to_epoch_minutes("latest") - clock.to_epoch_minutes("last_bucket")
        ).alias("minutes_behind"),
        status.alias("status"),
    )


def _tails_of_open_stations(
    spark: SparkSession, data_dir: str, call: ForecastArgs
) -> DataFrame:
    return join_open_stations(
        get_station_tails(read_readings(spark, data_dir), call),
        read_stations(spark, data_dir),
    )


def forecast_with_fallback(
    spark: SparkSession,
    data_dir: str,
    call: ForecastArgs = NEXT_HALF_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast every open station with readings, falling back to its recent mean when no model applies.

    Intended for displays and planning that need a value for every station. ``basis`` identifies the method used.
    """
    tails = _tails_of_open_stations(spark, data_dir, call)
    models = get_usable_models(
        read_current_models(spark, data_dir, out_dir), call.target
    )
    nested = with_forecast_values(tails, models, call.steps)
    has_model_forecast = col("status") == OK
    values = when(has_model_forecast, col("forecast_values")).otherwise(
        array_repeat("tail_mean", call.steps)
    )
    basis = when(has_model_forecast, "model").otherwise("recent_mean")
    forecasts = expand_horizon(
        nested.withColumns({"forecast_values": values, "basis": basis}),
        call.target.granule,
    )
    return forecasts.select(
        "station_code", "step", "s_time", "num", "basis", "station_name"
    )


def forecast_with_borrowed_model(
    spark: SparkSession,
    data_dir: str,
    call: ForecastArgs = NEXT_HALF_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast open stations that have no model, using the model of the same-line station closest in traffic volume.

    Models operate on standardised totals, so another station can reuse one until it has its own. Only stations that
    use a donor model are returned, each with its ``donor_code``.
    """
    models = get_usable_models(
        read_current_models(spark, data_dir, out_dir), call.target
    )
    tails = checkpoint_dataframe(
        _tails_of_open_stations(spark, data_dir, call)
        .filter(col("status") == OK)
        .join(
            models.select("station_code", lit(True).alias("is_donor")),
            "station_code",
            "left",
        )
    )
    recipients = look_up(
        tails.filter("is_donor IS NULL"),
        _nearest_donors(tails),
        ["line_code", "tail_sum"],
    )
    # One donor may serve a whole line, so salt the key to avoid skew and replicate the model for each salt value.
    salted_keys = ["donor_code", "lot"]
    salted = checkpoint_dataframe(
        recipients.withColumn(
            "lot", xxhash64("station_code") % shuffle_partitions(spark)
        )
    )
    donor_models = (
        salted.select(salted_keys)
        .distinct()
        .join(models.withColumnRenamed("station_code", "donor_code"), "donor_code")
    )
    forecasts = expand_horizon(
        with_forecast_values(salted, donor_models, call.steps, on=salted_keys),
        call.target.granule,
    )
    return forecasts.select("station_code", "step", "donor_code", "s_time", "num")


def _nearest_donors(tails: DataFrame) -> DataFrame:
    """Return the donor with the closest tail sum for each line and tail sum, breaking ties by lowest station code.

    When sorted by tail sum, the nearest donor is an exact match, the preceding donor or the following donor, which
    avoids a pairwise self-join of stations.
    """
    tail_sums = tails.groupBy("line_code", "tail_sum").agg(
        F.min(when(col("is_donor"), struct("tail_sum", "station_code"))).alias("level")
    )
    neighbours = with_running_aggregates(
        tail_sums,
        ["line_code"],
        ["tail_sum"],
        {"below": ("max", col("level"))},
        {"above": ("min", col("level"))},
    )

    def build_sort_key(donor: Column) -> Column:
        distance = F.abs(donor["tail_sum"] - col("tail_sum"))
        return when(
            donor.isNotNull(),
            struct(distance.alias("gap"), donor["station_code"].alias("code")),
        )

    nearest = least(
        *(build_sort_key(col(column)) for column in ("level", "below", "above"))
    )
    return neighbours.select(
        "line_code", "tail_sum", nearest["code"].alias("donor_code")
    ).filter("donor_code IS NOT NULL")
