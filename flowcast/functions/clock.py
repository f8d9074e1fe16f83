"""Column expressions for local time strings in ``yyyyMMdd HHmm`` format and their time buckets.

These strings sort chronologically, so grouping, sorting and joining never parse them. Arithmetic uses dates,
epoch minutes and ``timestamp_ntz``, none of which is affected by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    substring,
    substring_index,
    translate,
    unix_date,
    weekday,
    when,
)

# Bucket width in minutes for each granularity. Any other name leaves times unbucketed and uses a one-minute step.
GRANULE_MINUTES = {"ten": 10, "fifteen": 15, "thirty": 30, "sixty": 60}
RAW = "raw"

MINUTES_PER_DAY = 24 * 60

# Validating dates with a regex is several times cheaper than parsing, and never raises on malformed input.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_DATE_PATTERN = (
    rf"(?!0000)(?:\d\d\d\d(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)"
)


def is_valid_date(text: Column) -> Column:
    """Return whether ``text`` is exactly a valid ``yyyyMMdd`` date. Null input returns false."""
    return text.isNotNull() & text.rlike(rf"\A{_DATE_PATTERN}\z")


def is_valid_time(text: Column) -> Column:
    """Return whether ``text`` starts with a valid ``yyyyMMdd HHmm``, ignoring any suffix. Null input returns false."""
    return text.isNotNull() & text.rlike(rf"\A{_DATE_PATTERN} (?:[01]\d|2[0-3])[0-5]\d")


def _extract_int(text: Column | str, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def truncate_to_minute(time: Column | str) -> Column:
    """Return the ``yyyyMMdd HHmm`` prefix of a valid time string."""
    return substring(time, 1, 13)


def truncate_to_hour(time: Column | str) -> Column:
    """Return the ``yyyyMMdd HH`` prefix of a valid time string."""
    return substring(time, 1, 11)


def minute_of_hour(text: Column | str) -> Column:
    """Extract the minute from a time string, or return null unless the minute field is two digits from 00 to 59."""
    minute = _extract_int(text, 12, 2)
    # The cast also accepts a sign or whitespace, but a two-character value containing either is always below 10.
    return when(
        minute.between(10, 59) | substring(text, 12, 2).between("00", "09"), minute
    )


def hour_of_day(time: Column | str) -> Column:
    """Extract the hour (0 to 23) from a valid time string."""
    return _extract_int(time, 10, 2)


def calendar_date(time: Column | str) -> Column:
    """Extract the date from a valid time or date string."""
    parts = (substring(time, 1, 4), substring(time, 5, 2), substring(time, 7, 2))
    return concat_ws("-", *parts).try_cast("date")


def day_of_week(time: Column | str) -> Column:
    """Return the ISO weekday of a valid time string, from 1 (Monday) to 7 (Sunday)."""
    return weekday(calendar_date(time)) + 1


def is_weekend(time: Column | str) -> Column:
    """Return whether a valid time string falls on a Saturday or Sunday."""
    return day_of_week(time) >= 6


def to_epoch_minutes(time: Column | str) -> Column:
    """Convert a valid time string to minutes since 1970-01-01 00:00."""
    epoch_days = unix_date(calendar_date(time)).cast("bigint")
    return (
        epoch_days * MINUTES_PER_DAY
        + hour_of_day(time) * 60
        + _extract_int(time, 12, 2)
    )


def _epoch_minutes_to_timestamp(minutes: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + minutes * expr(
        "INTERVAL 1 MINUTE"
    )


def to_timestamp(time: Column | str) -> Column:
    """Convert a valid time string to ``timestamp_ntz``."""
    return _epoch_minutes_to_timestamp(to_epoch_minutes(time))


def from_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as a time string."""
    # date_format would convert through the session time zone and shift times that fall in its daylight-saving gap.
    return translate(substring_index(timestamp.cast("string"), ":", 2), "+-:", "")


def from_epoch_minutes(minutes: Column) -> Column:
    """Convert epoch minutes to a time string. Inverse of ``to_epoch_minutes``."""
    return from_timestamp(_epoch_minutes_to_timestamp(minutes))


def add_minutes(time: Column | str, minutes: Column | int) -> Column:
    """Add ``minutes`` to a valid time string, returning a time string."""
    return from_epoch_minutes(to_epoch_minutes(time) + minutes)


def floor_time(time: Column | str, bucket_minutes: Column | int) -> Column:
    """Round a valid time string down to a multiple of ``bucket_minutes``, which must be a divisor of 60."""
    minute = _extract_int(time, 12, 2)
    return concat(
        substring(time, 1, 11),
        lpad((minute - minute % bucket_minutes).cast("string"), 2, "0"),
    )


def step_minutes(granule: Column | str) -> Column:
    """Return the forecast step size in minutes. ``granule`` is a granularity name or a column of names."""
    if isinstance(granule, str):
        return lit(GRANULE_MINUTES.get(granule, 1))
    return coalesce(
        *(when(granule == name, minutes) for name, minutes in GRANULE_MINUTES.items()),
        lit(1),
    )


def is_bucketed(granule: Column | str) -> Column:
    """Return whether ``granule`` is one of the granularities in ``GRANULE_MINUTES``."""
    return lit(granule).isin(*GRANULE_MINUTES)


def normalize_granularity(granule: str) -> str:
    """Return ``granule`` if it is a known granularity, otherwise ``raw``, since all other names disable bucketing."""
    return granule if granule in GRANULE_MINUTES else RAW


def bucket_time(time: Column, granule: Column | str) -> Column:
    """Round a valid time string down to the start of its bucket, or leave it unchanged for an unknown granularity."""
    return when(
        is_bucketed(granule), floor_time(time, step_minutes(granule))
    ).otherwise(time)
