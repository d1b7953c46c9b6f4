"""Bronze-to-silver transformations: local time conversion, metrics and flags.

All transformations are projections: they drop no rows, trigger no shuffle, and pass through
columns that the rules do not reference.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import TimestampNTZType, TimestampType

from apron.columns import EQUIPMENT_JOIN_KEY, FLIGHT_TIMES, SESSION_TIMES
from apron.functions.measures import (
    minutes_early,
    minutes_late,
    operation_flag,
    turnaround_flag,
)
from apron.functions.text import normalize_key
from apron.functions.times import to_local_time, minutes_between
from apron.settings import DEFAULT_RULES, Rules


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each one's label in ``tag_col``.

    Raises ``ValueError`` if the column names differ, as filling with nulls would hide schema drift.
    """
    column_sets = {
        label: {name.lower() for name in df.columns} for label, df in dfs.items()
    }
    mismatched = set.union(*column_sets.values()) - set.intersection(
        *column_sets.values()
    )
    if mismatched:
        raise ValueError(
            f"{' and '.join(dfs)} differ in the columns {sorted(mismatched)}"
        )
    tagged_dfs = (df.withColumn(tag_col, lit(label)) for label, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def timestamp_columns(df: DataFrame) -> list[str]:
    """Return the names of all ``TimestampType`` and ``TimestampNTZType`` columns."""
    timestamp_types = (TimestampType, TimestampNTZType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, timestamp_types)
    ]


def to_local_times(
    df: DataFrame, columns: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the given columns to local time.

    The result carries no time zone, so apply this only to unconverted source timestamps.
    """
    return df.withColumns({name: to_local_time(name, rules) for name in columns})


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalize the airline and gate id columns, if present, replacing blank values with null."""
    keys = (key for key in EQUIPMENT_JOIN_KEY if key in df.columns)
    return df.withColumns({key: nullif(normalize_key(key), lit("")) for key in keys})


def with_equipment_usage(
    equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert equipment rows to local time and add ``usage_in_mins`` and ``operation_flag``."""
    flag = operation_flag(col("airline_id"), col("usage_in_mins"), rules.usage)
    return (
        _standardize(equipment, SESSION_TIMES, rules)
        .withColumn("usage_in_mins", minutes_between(*SESSION_TIMES))
        .withColumn("operation_flag", flag)
    )


def with_flight_metrics(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert flights to local time and add turnaround time, delays and ``turnaround_flag``.

    Turnaround is measured from on-block to take-off, so it includes taxi-out. Despite their names,
    the delay columns count minutes *early* and are 0 for a late flight, unless
    ``rules.late_positive`` is set.
    """
    delay_fn = minutes_late if rules.late_positive else minutes_early
    metrics = {
        "turnaround_time": minutes_between("on_block_time", "take_off_time"),
        "delay_in_arrival": delay_fn("estimated_time_of_arrival", "touch_down_time"),
        "delay_in_departure": delay_fn("estimated_time_of_departure", "take_off_time"),
    }
    return (
        _standardize(flights, FLIGHT_TIMES, rules)
        .withColumns(metrics)
        .withColumn(
            "turnaround_flag", turnaround_flag(col("turnaround_time"), rules.turnaround)
        )
    )


def localize_route_times(routes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert every timestamp column in ``routes`` to local time.

    ``take_off_time`` is converted even if it is a string; otherwise no route would match a flight.
    """
    time_cols = set(timestamp_columns(routes)) | (
        {"take_off_time"} & set(routes.columns)
    )
    return _standardize(routes, sorted(time_cols), rules)


def _standardize(df: DataFrame, time_cols: Iterable[str], rules: Rules) -> DataFrame:
    return to_local_times(
        normalize_keys(df) if rules.clean_keys else df, time_cols, rules
    )
