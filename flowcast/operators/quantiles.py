"""Exact quantiles of groups that are too large for one task.

Spark's exact ``percentile`` collects all distinct values of a group in a single task. This module first uses a
mergeable sketch to find a narrow interval guaranteed to contain each target rank. Values outside the intervals are
clamped to an interval bound, which preserves their order and allows partial aggregation before the shuffle. A group's
task then receives only the distinct values within the intervals: a few in ten thousand. The input DataFrame is read
twice; checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, percentile_approx, when

from flowcast.functions.numeric import quantile_rank
from flowcast.operators.lookup import look_up

_SKETCH_ACCURACY = 10_000
# Interval half-width as a fraction of the group size: three times the sketch's rank error bound.
_MARGIN = 3 / _SKETCH_ACCURACY


def _cumulative_counts_near_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Iterable[Fraction]
) -> DataFrame:
    """Return each group's distinct values near the quantiles, with their inclusive cumulative count in ``reached``."""
    probabilities = [
        min(1.0, max(0.0, fraction + sign * _MARGIN))
        for fraction in sorted(fractions)
        for sign in (-1, 1)
    ]
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, probabilities, _SKETCH_ACCURACY).alias("edges")
    )
    x, bounds = col(value_col), col("edges")
    clamped_values = (
        when(x >= bounds[i], least(x, bounds[i + 1]))
        for i in range(0, len(probabilities), 2)
    )
    return (
        look_up(df, bounds_df, keys)
        .groupBy(*keys, greatest(bounds[0], *clamped_values).alias("value"))
        .count()
        .withColumn(
            "reached", F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
        )
        .withColumn("n", F.sum("count").over(Window.partitionBy(*keys)))
    )


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("reached") >= rank, col("value")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's size ``n`` and, for each quantile q, the ceil(q * n)-th smallest value of ``value_col``."""
    quantile_exprs = (
        _value_at_rank(quantile_rank(col("n"), fraction)).alias(name)
        for name, fraction in quantiles.items()
    )
    return (
        _cumulative_counts_near_quantiles(df, keys, value_col, quantiles.values())
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), *quantile_exprs)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of ``value_col`` as ``output_col``, averaging the middle two for an even count."""
    half = Fraction(1, 2)
    lower, upper = (
        _value_at_rank(quantile_rank(col("n") + offset, half)) for offset in (0, 1)
    )
    return (
        _cumulative_counts_near_quantiles(df, keys, value_col, [half])
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias(output_col))
    )
