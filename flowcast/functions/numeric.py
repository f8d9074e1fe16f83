"""Small numeric expressions that give the same result with and without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    lit,
    named_struct,
    percentile_approx,
    sort_array,
    stddev_samp,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if ``denominator`` is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)


def standardise(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score ``(value - mean) / stddev``, or null if ``stddev`` is 0 or null."""
    return try_divide(value - mean, stddev)


def unstandardise(value: Column, mean: Column, stddev: Column) -> Column:
    """Convert a standardised value back to a passenger count."""
    return value * stddev + mean


def has_variance(value: Column | str) -> Column:
    """Aggregate: true unless all values in the group are equal."""
    return F.min(value) != F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: the sample standard deviation; null for a single value and exactly 0 for multiple equal values."""
    # Merging partial aggregates can introduce floating-point error when the true standard deviation is 0.
    return stddev_samp(value) * has_variance(value).cast("int")


def collect_ordered_list(value: Column | str, by: Column | str) -> Column:
    """Aggregate: the group's values as a list in ascending order of ``by``."""
    return sort_array(collect_list(named_struct(lit("by"), by, lit("value"), value)))[
        "value"
    ]


def approx_percentiles(value: str, percents: Sequence[int]) -> list[Column]:
    """Aggregate: ``p50``, ``p99``, etc. from one sketch. Each is an observed value within 0.05% of the target rank."""
    percentiles = percentile_approx(
        value, [percent / 100 for percent in percents], 2000
    )
    return [
        percentiles[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]


def quantile_rank(count: Column, quantile: Fraction) -> Column:
    """Return the quantile's 1-based rank among ``count`` values: ``ceil(count * quantile)`` in integer arithmetic."""
    return call_function(
        "div",
        count * quantile.numerator + (quantile.denominator - 1),
        lit(quantile.denominator),
    )
