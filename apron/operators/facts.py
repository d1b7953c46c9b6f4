"""Flight, stay and session facts used by the reports and models.

Inputs are source or bronze rows. Timestamps are converted to integer local epoch seconds, which
makes interval arithmetic exact and cheap. Rows are then deduplicated, so redelivered records do
not affect metrics. ``apron.functions.times.from_epoch_seconds`` converts back to timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from apron.columns import FLIGHT_IDS, SESSION_IDS
from apron.functions.measures import operation_flag
from apron.functions.times import MINUTE, to_local_seconds, from_epoch_seconds
from apron.settings import Limits, Rules

# A span is the (start, end) pair of column names that defines an interval.
SESSION_SPAN = ("start", "end")
STAY_SPAN = ("on_block", "off_block")
TURNAROUND_SPAN = ("on_block", "take_off")
ARRIVAL_DELAY_SPAN = ("planned_arrival", "touch_down")
DEPARTURE_DELAY_SPAN = ("planned_departure", "take_off")

# Maps each epoch-seconds column to its source timestamp column.
_SOURCE_TIME_COLUMNS = {
    "planned_arrival": "estimated_time_of_arrival",
    "planned_departure": "estimated_time_of_departure",
    "touch_down": "touch_down_time",
    "take_off": "take_off_time",
    "on_block": "on_block_time",
    "off_block": "off_block_time",
    "start": "event_start_time",
    "end": "event_end_time",
    "received": "received_at",
}
MILESTONES = (
    "planned_arrival",
    "planned_departure",
    "touch_down",
    "take_off",
    *STAY_SPAN,
)


def as_local_seconds(rules: Rules, *names: str) -> list[Column]:
    """Return the named times in local epoch seconds, derived from their source columns."""
    return [
        to_local_seconds(_SOURCE_TIME_COLUMNS[name], rules).alias(name)
        for name in names
    ]


def as_timestamps(*names: str) -> list[Column]:
    """Return the named times as local timestamps, aliased to their source column names."""
    return [
        from_epoch_seconds(name).alias(_SOURCE_TIME_COLUMNS[name]) for name in names
    ]


def length(span: tuple[str, str]) -> Column:
    """Return the duration of a span in seconds."""
    start, end = span
    return col(end) - col(start)


def is_duration_within(span: tuple[str, str], limits: Limits) -> Column:
    """Return whether a span's duration is within the limits, or false if it is null."""
    in_range = length(span).between(limits.low * MINUTE, limits.high * MINUTE)
    return coalesce(in_range, lit(False))


def is_normal_session(rules: Rules) -> Column:
    """Return whether a session has an airline id and a duration within the usage limits."""
    return isnotnull("airline_id") & is_duration_within(SESSION_SPAN, rules.usage)


def session_flag(rules: Rules) -> Column:
    """Return the ``operation_flag`` column for a session."""
    flag = operation_flag(col("airline_id"), length(SESSION_SPAN) / MINUTE, rules.usage)
    return flag.alias("operation_flag")


def sessions(equipment: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct sessions (ids, ``start`` and ``end``) in the combined feeds."""
    return equipment.select(
        *SESSION_IDS, *as_local_seconds(rules, *SESSION_SPAN)
    ).distinct()


def get_normal_sessions(equipment: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``sessions`` with an airline id and a duration within the usage limits."""
    return sessions(equipment, rules).filter(is_normal_session(rules))


def get_supply_intervals(feed: DataFrame, rules: Rules, *id_cols: str) -> DataFrame:
    """Return ids, ``start`` and ``end`` of feed rows within usage limits, keeping duplicates."""
    return feed.select(*id_cols, *as_local_seconds(rules, *SESSION_SPAN)).filter(
        is_duration_within(SESSION_SPAN, rules.usage)
    )


def flights(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct flight records (ids and the six ``MILESTONES``)."""
    return rows.select(*FLIGHT_IDS, *as_local_seconds(rules, *MILESTONES)).distinct()


def stays(rows: DataFrame, rules: Rules, *id_cols: str) -> DataFrame:
    """Return the distinct stays (ids, ``on_block`` and ``off_block``) with a positive duration."""
    intervals = rows.select(*id_cols, *as_local_seconds(rules, *STAY_SPAN))
    return intervals.filter("off_block > on_block").distinct()
