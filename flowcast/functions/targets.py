"""Forecast targets: entries or exits at a given time granularity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from flowcast.functions.clock import GRANULE_MINUTES, is_bucketed

ENTRIES = "inNum"
EXITS = "outNum"

# The column of bucket totals that each model type is trained on.
FLOW_COLUMNS = {ENTRIES: "in_num", EXITS: "out_num"}
# Target name prefix for each model type; the granularity is appended to it.
_TARGET_PREFIXES = {ENTRIES: "predict_station_in_", EXITS: "predict_station_out_"}


class Target(NamedTuple):
    """A model type and a granularity. Each target has its own models and its own published forecasts."""

    model_type: str
    granule: str

    @property
    def name(self) -> str:
        """The name under which forecasts are published, such as ``predict_station_in_ten``."""
        return _TARGET_PREFIXES[self.model_type] + self.granule

    @property
    def flow(self) -> str:
        """The column to forecast, ``in_num`` or ``out_num``."""
        return FLOW_COLUMNS[self.model_type]

    def matches(self) -> Column:
        """Return true for rows whose ``model_type`` and ``granule`` match this target."""
        return (col("model_type") == self.model_type) & (col("granule") == self.granule)

    def columns(self) -> dict[str, Column]:
        """Return ``model_type`` and ``granule`` as literal columns."""
        return {"model_type": lit(self.model_type), "granule": lit(self.granule)}


def entry_exit_targets(granule: str) -> tuple[Target, Target]:
    """Return the entry and exit targets for one granularity."""
    return Target(ENTRIES, granule), Target(EXITS, granule)


STANDARD_TARGETS = tuple(
    target for granule in GRANULE_MINUTES for target in entry_exit_targets(granule)
)
TEN_MINUTE_ENTRIES = Target(ENTRIES, "ten")
HOURLY_ENTRIES = Target(ENTRIES, "sixty")


def target_name() -> Column:
    """Return each row's target name. Model types other than entries and exits appear in the name verbatim."""
    prefixes = (
        when(col("model_type") == model_type, prefix)
        for model_type, prefix in _TARGET_PREFIXES.items()
    )
    fallback_prefix = concat(lit("predict_station_"), "model_type", lit("_"))
    return concat(coalesce(*prefixes, fallback_prefix), "granule")


def flow_for_model_type() -> Column:
    """Return ``in_num`` or ``out_num`` according to the row's ``model_type``, or null for other model types."""
    return coalesce(
        *(
            when(col("model_type") == name, col(column))
            for name, column in FLOW_COLUMNS.items()
        )
    )


def is_standard_target() -> Column:
    """Return true for rows of the eight standard targets: entries or exits at one of the four granularities."""
    return col("model_type").isin(*FLOW_COLUMNS) & is_bucketed(col("granule"))
