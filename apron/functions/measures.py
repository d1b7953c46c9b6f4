"""Delay and usage measures, and quality flags for sessions and turnarounds."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from apron.columns import EQUIPMENT_TYPES
from apron.functions.times import minutes_between, sum_minutes
from apron.settings import Limits

NORMAL = "normal"
ABNORMAL = "abnormal"
DISCARDED = "discarded"
INVESTIGATE = "investigate"


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def minutes_early(estimated: Column | str, actual: Column | str) -> Column:
    """Return how many minutes ``actual`` is before ``estimated``, or 0 if it is later."""
    return floor_at_zero(minutes_between(actual, estimated))


def minutes_late(estimated: Column | str, actual: Column | str) -> Column:
    """Return how many minutes ``actual`` is after ``estimated``, or 0 if it is earlier."""
    return floor_at_zero(minutes_between(estimated, actual))


def operation_flag(airline: Column, minutes: Column, limits: Limits) -> Column:
    """Classify a session as discarded (null airline), normal (within limits) or abnormal.

    A null duration is treated as abnormal.
    """
    return (
        when(airline.isNull(), DISCARDED)
        .when(minutes.between(*limits), NORMAL)
        .otherwise(ABNORMAL)
    )


def turnaround_flag(minutes: Column, limits: Limits) -> Column:
    """Classify a turnaround as investigate (outside limits) or normal.

    A null duration, such as for a cancelled flight, is treated as normal.
    """
    return when(~minutes.between(*limits), INVESTIGATE).otherwise(NORMAL)


def sum_minutes_by_type(seconds: Column) -> list[Column]:
    """Return ``gpu_mins`` and ``pca_mins`` aggregates that sum durations per feed, in minutes."""
    return [
        sum_minutes(when(col("type_of_event") == event_type, seconds)).alias(
            f"{event_type.lower()}_mins"
        )
        for event_type in EQUIPMENT_TYPES
    ]
