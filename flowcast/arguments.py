"""Command-line argument parsing for the training and forecast jobs."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from flowcast.functions.targets import ENTRIES, EXITS, Target

log = logging.getLogger(__name__)

# Maps each model name accepted on the command line to its model type.
MODEL_TYPES = {"stationIn": ENTRIES, "stationOut": EXITS}

# The default first service day for training, and an end date later than any data.
DEFAULT_START_DATE = "20180215"
DEFAULT_END_DATE = "20501231"

# Fallback values used when too many arguments are given.
TRAIN_DEFAULTS = ("stationIn", DEFAULT_START_DATE, "ten")
FORECAST_DEFAULTS = ("stationIn", "1", DEFAULT_END_DATE, "ten")

# Reason codes for InvalidArgumentsError.
USAGE = "usage"
BAD_COUNT = "bad_count"
UNKNOWN_MODEL = "unknown_model"

INTEGER_PATTERN = r"[+-]?[0-9]+"


class InvalidArgumentsError(ValueError):
    """Raised when command-line arguments fail validation."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


def _resolve_args(args: Sequence[str | None], defaults: Sequence[str]) -> Sequence[str]:
    if len(args) > len(defaults):
        log.warning(
            "too many arguments in %s; running with the defaults %s",
            list(args),
            list(defaults),
        )
        return defaults
    if len(args) < len(defaults) or None in args:
        raise InvalidArgumentsError(USAGE, f"expected {len(defaults)} arguments")
    return args


def _parse_target(model: str, granule: str) -> Target:
    if model not in MODEL_TYPES:
        raise InvalidArgumentsError(
            UNKNOWN_MODEL, f"unknown model {model!r}; choose {' or '.join(MODEL_TYPES)}"
        )
    return Target(MODEL_TYPES[model], granule)


class TrainArgs(NamedTuple):
    """Arguments for training the ``target`` models on readings from ``start_date`` onward."""

    target: Target
    start_date: str

    @classmethod
    def parse(cls, args: Sequence[str | None]) -> TrainArgs:
        """Parse ``<model> <startDate> <granule>``."""
        model, start_date, granule = _resolve_args(args, TRAIN_DEFAULTS)
        return cls(_parse_target(model, granule), start_date)


class ForecastArgs(NamedTuple):
    """Arguments for forecasting ``target`` over a horizon of ``steps``, using readings up to ``end_date``.

    The latest total may be incomplete, so it is included in the model input only if ``feed_latest`` is set.
    """

    target: Target
    steps: int
    end_date: str
    feed_latest: bool = False

    @classmethod
    def parse(cls, args: Sequence[str | None]) -> ForecastArgs:
        """Parse ``<model> <num> <endDate> <granule>``. The step count is clamped to a minimum of 1."""
        model, count, end_date, granule = _resolve_args(args, FORECAST_DEFAULTS)
        if not (
            re.fullmatch(INTEGER_PATTERN, count) and -(2**31) <= int(count) < 2**31
        ):
            raise InvalidArgumentsError(
                BAD_COUNT,
                f"the number of steps must be a 32-bit integer, not {count!r}",
            )
        return cls(_parse_target(model, granule), max(1, int(count)), end_date)
