"""A lower quantile of the beta distribution, in built-in functions and without iterating."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, lit, log, sqrt, when

# The cube root of a gamma variable with a smaller shape is too far from normal.
_MIN_SHAPE = 0.125


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with about that ``confidence``.

    It follows the skew of small shapes, for which a bound of so many deviations below the mean is far off.
    """
    return greatest(
        _paulson_lower_bound(alpha, beta, confidence),
        _tail_lower_bound(alpha, beta, confidence),
        lit(0.0),
    )


def _paulson_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The odds are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, 1942)."""
    z = NormalDist().inv_cdf(confidence)
    alpha, beta = (greatest(shape, lit(_MIN_SHAPE)) for shape in (alpha, beta))
    upper_variance = 1 / (9 * alpha)
    lower_variance = 1 / (9 * beta)
    upper_mean = 1 - upper_variance
    lower_mean = 1 - lower_variance
    margin = upper_mean**2 - z**2 * upper_variance
    root = margin / (
        upper_mean * lower_mean
        + z * sqrt(margin * lower_variance + lower_mean**2 * upper_variance)
    )
    return when(margin > 0, 1 - beta / (beta + alpha * root**3))


def _tail_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """At most ``x^alpha / (alpha * B(alpha, beta))`` lies below ``x``. That is tight where ``alpha`` is small."""
    beta = greatest(beta, lit(1.0))
    log_scale = _log_gamma(alpha + 1) + _log_gamma(beta) - _log_gamma(alpha + beta)
    return when(alpha > 0, exp((math.log(1 - confidence) + log_scale) / alpha))


def _log_gamma(value: Column) -> Column:
    """Stirling's series, which is off by less than 0.003 from 1 on."""
    return (
        (value - 0.5) * log(value) - value + math.log(math.tau) / 2 + 1 / (12 * value)
    )
