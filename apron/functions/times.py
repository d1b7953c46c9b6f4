"""Arithmetic on wall-clock timestamps.

All timestamps are timezone-naive (``timestamp_ntz``), and no function here depends on the session
time zone, so results are consistent across clusters.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    trim,
    unix_timestamp,
    when,
)

from apron.settings import DEFAULT_RULES, Rules

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_FIXED_OFFSET = re.compile(r"([+-])(\d\d):(\d\d)")
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounded down, without time zone conversion."""
    # Spark truncates toward the epoch, which would round fractional pre-1970 timestamps up.
    adjusted = _to_column(timestamp) - expr("INTERVAL '0.999999' SECOND")
    is_pre_epoch = _to_column(timestamp) < expr("TIMESTAMP_NTZ '1970-01-01'")
    return unix_timestamp(when(is_pre_epoch, adjusted).otherwise(_to_column(timestamp)))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of ``to_epoch_seconds``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 SECOND") * _to_column(
        seconds
    )


def to_epoch_period(seconds: Column | str, period_seconds: int) -> Column:
    """Convert epoch seconds to a period index, such as hours or days since the epoch."""
    return floor(_to_column(seconds) / period_seconds)


def from_epoch_day(epoch_day: Column | str) -> Column:
    """Convert an epoch day, as returned by ``to_epoch_period(seconds, DAY)``, to a date."""
    return date_from_unix_date(_to_column(epoch_day).cast("int"))


def to_epoch_day(day: date) -> int:
    """Convert a date to days since the epoch. Inverse of ``from_epoch_day``."""
    return (day - date(1970, 1, 1)).days


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds: negative if ``end`` is earlier, null if either is null.

    Fractional seconds are dropped before subtracting: 10:00:00.9 to 10:05:00.1 is 300 seconds.
    """
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def seconds_to_minutes(seconds: Column | str) -> Column:
    """Convert a duration from seconds to minutes without rounding."""
    return _to_column(seconds) / MINUTE


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``seconds_between`` converted to minutes."""
    return seconds_to_minutes(seconds_between(start, end))


def sum_minutes(seconds: Column | str) -> Column:
    """Sum whole-second durations and return the total in minutes, or 0 if there are none.

    Summing integers and dividing once keeps the total independent of row order.
    """
    return coalesce(F.sum(seconds), lit(0)) / MINUTE


def to_local_time(timestamp: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a source timestamp to the local time zone, preserving fractional seconds."""
    source_time = _to_column(timestamp).cast("timestamp_ntz")
    shift = _get_fixed_shift_seconds(rules)
    if shift is None:
        return convert_timezone(
            lit(rules.source_zone), lit(rules.local_zone), source_time
        )
    # Adding a constant is several times cheaper than resolving two time zones for every value.
    return source_time + lit(timedelta(seconds=shift))


def to_local_seconds(timestamp: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a source timestamp to whole epoch seconds in local wall-clock time."""
    shift = _get_fixed_shift_seconds(rules)
    if shift is None:
        return to_epoch_seconds(to_local_time(timestamp, rules))
    return to_epoch_seconds(_to_column(timestamp).cast("timestamp_ntz")) + shift


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.ffffff]]``, returning null for invalid input.

    Surrounding spaces and a ``T`` separator are allowed. The regex is checked first because a
    cast alone would accept partial dates and time zone suffixes.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _get_fixed_shift_seconds(rules: Rules) -> int | None:
    """Return the source-to-local offset in seconds, or None if either zone is region-based."""
    source_offset = _parse_offset_seconds(rules.source_zone)
    local_offset = _parse_offset_seconds(rules.local_zone)
    return (
        None
        if source_offset is None or local_offset is None
        else local_offset - source_offset
    )


def _parse_offset_seconds(zone: str) -> int | None:
    match = _FIXED_OFFSET.fullmatch(zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return int(sign + hours) * HOUR + int(sign + minutes) * MINUTE
