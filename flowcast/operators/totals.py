"""Aggregate readings into time buckets. Readings without a station or a valid time are dropped; duplicates count.

This step removes skew. Sums are partially aggregated before the shuffle and the shuffle key includes the hour, so a
station with thousands of gates ends up with no more rows than a station with one. Every downstream grouping or sort
by station relies on that bound: a station has at most one total per time bucket.

No bucket spans two hours. Readings are therefore pivoted into one row per station and hour, with a column for each
of the hour's buckets, and these *hourly rows* are what is shuffled, ranked and joined. There are several times fewer
of them than totals, and each one covers all four granularities and both directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    when,
)

from flowcast.functions import clock
from flowcast.functions.targets import Target
from flowcast.operators.lookup import look_up
from flowcast.operators.readings import (
    COUNT_COLUMNS,
    ExcludedReadingsCounter,
    rejection_reason,
    with_flows,
)
from flowcast.operators.series import get_latest_records
from flowcast.operators.workload import repartition_by_key, estimate_num_partitions

BUCKET_KEYS = ("station_code", "s_time")
MEASURES = ("in_num", "out_num", "n_readings")
# The only reading columns needed to compute totals.
SUMMED_COLUMNS = (*BUCKET_KEYS, *COUNT_COLUMNS)


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def _ensure_measures(readings: DataFrame) -> DataFrame:
    return (
        readings
        if "n_readings" in readings.columns
        else with_flows(readings).withColumn("n_readings", lit(1))
    )


def aggregate_by_time(
    readings: DataFrame,
    by: Sequence[str] = (),
    num_partitions: int | None = None,
    spread_by: Sequence[str] = BUCKET_KEYS,
) -> DataFrame:
    """Sum the measures per ``by``, station and time string. Every operator here accepts the result as its readings.

    Few readings share a time, so map-side aggregation would hold nearly a whole input split in memory. The readings
    are instead shuffled first, into ``num_partitions`` partitions (by default estimated from the row count). The
    result is partitioned by ``spread_by``, a subset of the grouping keys.
    """
    partitioned = _ensure_measures(readings).repartition(
        num_partitions or estimate_num_partitions(readings), *spread_by
    )
    return partitioned.groupBy(*by, *BUCKET_KEYS).agg(*sums(*MEASURES))


def _bucket_suffixes(granule: str) -> list[str]:
    """Return the minute suffix of each bucket in an hour. Unbucketed times get their own row and an empty suffix."""
    width = clock.GRANULE_MINUTES.get(granule)
    return [f"{minute:02d}" for minute in range(0, 60, width)] if width else [""]


def _pivot_column_name(measure: str, granule: str, suffix: str) -> str:
    """Return the name of the pivot column that holds one measure of one bucket."""
    return f"{measure}_{clock.normalize_granularity(granule)}{suffix}"


def _pivot_column_sum(measure: str, granule: str, suffix: str) -> Column:
    """Build the aggregate for one pivot column. The readings need a ``minute`` column with the minute of the hour."""
    in_bucket = (
        f"minute >= {suffix} AND minute < {suffix} + {clock.GRANULE_MINUTES[granule]}"
        if suffix
        else "true"
    )
    return F.expr(
        f"sum({measure}) FILTER (WHERE {in_bucket}) AS {_pivot_column_name(measure, granule, suffix)}"
    )


def _all_bucketed(granules: Iterable[str]) -> bool:
    bucketed_flags = {granule in clock.GRANULE_MINUTES for granule in granules}
    if len(bucketed_flags) != 1:
        raise ValueError("one pass sums either bucketed or unbucketed times")
    return bucketed_flags.pop()


def _pivot_by_hour(
    readings: DataFrame,
    pivot_specs: Sequence[tuple[str, str]],
    by: Sequence[str],
    left_out: ExcludedReadingsCounter | None,
) -> DataFrame:
    """Pivot the given (measure, granule) pairs to one row per ``by``, station and ``hour``. Empty buckets are null."""
    agg_exprs = [
        _pivot_column_sum(measure, granule, suffix)
        for measure, granule in pivot_specs
        for suffix in _bucket_suffixes(granule)
    ]
    hour, time = col("s_time"), col("hour")
    if _all_bucketed(granule for _, granule in pivot_specs):
        # Readings without a valid minute are grouped under an invalid hour, which is filtered out below.
        hour = coalesce(
            when(isnotnull("minute"), clock.truncate_to_hour("s_time")), lit("")
        )
        time = concat("hour", lit("00"))
    hourly = (
        _ensure_measures(readings)
        .withColumn("minute", clock.minute_of_hour("s_time"))
        .groupBy(*by, "station_code", hour.alias("hour"))
        .agg(*sums("n_readings"), *agg_exprs)
        .withColumn("fault", rejection_reason(time))
    )
    # n_readings is never 0. Referencing it blocks predicate pushdown, which would validate the date of every reading.
    return (left_out.watch(hourly) if left_out else hourly).filter(
        "fault IS NULL OR n_readings = 0"
    )


def _unpivot_hours(
    hourly: DataFrame,
    by: Sequence[str],
    output_columns: Sequence[str],
    stack_rows: Sequence[Sequence[str]],
) -> DataFrame:
    """Unpivot each hourly row into ``stack_rows`` of SQL expressions for ``output_columns``, dropping empty buckets."""
    stack_args = ", ".join(expr for row in stack_rows for expr in row)
    return (
        hourly.select(
            *by,
            "station_code",
            "hour",
            F.expr(f"stack({len(stack_rows)}, {stack_args})").alias(*output_columns),
        )
        .filter(isnotnull(output_columns[-1]))
        .withColumn("s_time", concat("hour", "s_time"))
        .drop("hour")
    )


def totals_by_granule(
    readings: DataFrame,
    granules: Sequence[str],
    by: Sequence[str] = (),
    left_out: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Sum entries, exits and reading counts per ``by``, station, ``granule`` and bucket ``s_time`` in one shuffle."""
    stack_rows = [
        (
            repr(clock.normalize_granularity(granule)),
            repr(suffix),
            *(_pivot_column_name(measure, granule, suffix) for measure in MEASURES),
        )
        for granule in granules
        for suffix in _bucket_suffixes(granule)
    ]
    hourly = _pivot_by_hour(readings, list(product(MEASURES, granules)), by, left_out)
    return _unpivot_hours(hourly, by, ("granule", "s_time", *MEASURES), stack_rows)


def bucket_totals(
    readings: DataFrame,
    granule: str,
    by: Sequence[str] = (),
    left_out: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Sum entries, exits and reading counts per ``by``, station and bucket ``s_time``. Empty buckets have no row."""
    return totals_by_granule(readings, [granule], by, left_out).drop("granule")


def totals_by_target(
    readings: DataFrame,
    targets: Sequence[Target],
    by: Sequence[str] = (),
    latest: int | None = None,
    left_out: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Build each target's series: a ``total`` per ``by``, station, ``model_type``, ``granule`` and ``s_time``.

    Bucketed totals are partitioned by ``by`` and station, so per-series operations need no further shuffle. Setting
    ``latest`` to N prunes the hours that cannot contain any of a series' N most recent totals.
    """
    hourly = _pivot_by_hour(
        readings, [(target.flow, target.granule) for target in targets], by, left_out
    )
    if latest or _all_bucketed(target.granule for target in targets):
        hourly = repartition_by_key(hourly, *by, "station_code")
    if latest:
        hourly = get_latest_records(hourly, latest, (*by, "station_code"), time="hour")
    stack_rows = [
        (
            repr(t.model_type),
            repr(clock.normalize_granularity(t.granule)),
            repr(suffix),
            _pivot_column_name(t.flow, t.granule, suffix),
        )
        for t in targets
        for suffix in _bucket_suffixes(t.granule)
    ]
    return _unpivot_hours(
        hourly, by, ("model_type", "granule", "s_time", "total"), stack_rows
    )


def target_totals(
    readings: DataFrame,
    target: Target,
    by: Sequence[str] = (),
    latest: int | None = None,
    left_out: ExcludedReadingsCounter | None = None,
) -> DataFrame:
    """Return ``totals_by_target`` for a single target, without the ``model_type`` and ``granule`` columns."""
    return totals_by_target(readings, [target], by, latest, left_out).drop(
        "model_type", "granule"
    )


def with_actuals(
    forecasts: DataFrame, readings: DataFrame, targets: Sequence[Target]
) -> DataFrame:
    """Add ``actual``: the total for each row's target and station in the bucket that exactly matches ``s_time``.

    It is null if the bucket has no readings or the row's target is not in ``targets``.
    """
    hourly = _pivot_by_hour(
        readings, [(target.flow, target.granule) for target in targets], (), None
    )
    hour = (
        clock.truncate_to_hour("s_time")
        if _all_bucketed(target.granule for target in targets)
        else col("s_time")
    )
    joined = look_up(
        forecasts.withColumn("hour", hour), hourly, ["station_code", "hour"], "left"
    )

    pivot_columns = {
        f"{target.model_type}/{target.granule}/{suffix}": _pivot_column_name(
            target.flow, target.granule, suffix
        )
        for target in targets
        for suffix in _bucket_suffixes(target.granule)
    }
    pivot_key = F.expr(
        "concat(model_type, '/', granule, '/', substring(s_time, length(hour) + 1))"
    )
    actual = get(
        array(*pivot_columns.values()),
        array_position(lit(list(pivot_columns)), pivot_key).cast("int") - 1,
    )
    return joined.select(*forecasts.columns, actual.alias("actual"))
