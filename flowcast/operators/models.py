"""Validation and cost estimation for stored networks before they are used."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    when,
)

from flowcast.functions import lstm
from flowcast.functions.targets import Target

NETWORK_COLUMNS = ("units1", "units2", "weights")
USABLE = "usable"

# Compute cost of one unit's gate activations, expressed as an equivalent number of weights.
_WEIGHTS_PER_UNIT = 400


def _layer_sizes() -> tuple[Column, Column]:
    """Return the layer sizes as doubles, since extreme sizes would overflow a 64-bit weight count."""
    return col("units1").cast("double"), col("units2").cast("double")


def cost_per_window() -> Column:
    """Estimate the cost of one window's forward pass through the row's network, measured in weights."""
    units1, units2 = _layer_sizes()
    return lstm.weight_count((units1, units2)) + _WEIGHTS_PER_UNIT * (units1 + units2)


def verdict() -> Column:
    """Return a model's first validation failure (``bad_shape``, ``bad_length``, ``not_finite``), or ``usable``."""
    (units1, units2), weights = _layer_sizes(), col("weights")
    has_valid_shape = (units1 >= 1) & (units2 >= 1)
    has_valid_length = array_size(weights) == lstm.weight_count((units1, units2))
    # Without a match, array_contains returns null if the array has a null, so this rejects both NaN and null.
    no_missing_values = ~array_contains(weights, lit(math.nan).cast("float"))
    all_finite = (
        no_missing_values
        & (array_min(weights) > -math.inf)
        & (array_max(weights) < math.inf)
    )
    weights_status = when(
        has_valid_length, when(all_finite, USABLE).otherwise("not_finite")
    ).otherwise("bad_length")
    return when(has_valid_shape, weights_status).otherwise("bad_shape")


def is_usable() -> Column:
    """Check that a model has positive layer sizes and exactly the expected number of weights, all finite."""
    return verdict() == USABLE


def get_usable_models(models: DataFrame, target: Target) -> DataFrame:
    """Return the station code and network columns of each usable model for ``target``."""
    return models.filter(target.matches() & is_usable()).select(
        "station_code", *NETWORK_COLUMNS
    )
