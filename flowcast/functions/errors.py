"""Forecast metrics as aliased aggregates over ``error`` (forecast minus ``actual``). Null errors are not scored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from flowcast.functions.numeric import safe_ratio


def n_scored() -> Column:
    """Return the number of non-null errors."""
    return count("error").alias("n_scored")


def mae() -> Column:
    """Return the mean absolute error."""
    return avg(F.abs("error")).alias("mae")


def rmse() -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(col("error") * col("error"))).alias("rmse")


def bias() -> Column:
    """Return the mean error. A positive value indicates over-forecasting."""
    return avg("error").alias("bias")


def wape() -> Column:
    """Return the sum of absolute errors divided by the sum of absolute actuals, or null if the denominator is 0."""
    return safe_ratio(
        F.sum(F.abs("error")), F.sum(F.abs(col("actual").cast("double")))
    ).alias("wape")
