"""Row filters and load metadata for incremental loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from apron.columns import LOAD_DATE

FLIGHT_CURSOR = "estimated_time_of_departure"


def add_load_metadata(df: DataFrame, run_date: date) -> DataFrame:
    """Add the run date to every row as its load date."""
    return df.withColumn(LOAD_DATE, lit(run_date))


def high_water_mark(df: DataFrame, cursor_col: str = FLIGHT_CURSOR) -> DataFrame:
    """Return one row with the cursor column's latest date as ``max_date``, or null if none."""
    return df.agg(F.max(to_date(cursor_col)).alias("max_date"))


def is_after_mark(watermark: date | None, cursor_col: str = FLIGHT_CURSOR) -> Column:
    """Return whether a row's cursor date is strictly after the watermark.

    Without a watermark, this is true for every row, including those with a null cursor.
    """
    return lit(True) if watermark is None else to_date(cursor_col) > lit(watermark)


def filter_received_before(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows received strictly before ``cutoff_date``."""
    return df.filter(to_date("received_at") < lit(cutoff_date))


def filter_received_between(
    df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the rows received from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    return filter_received_before(df, end_date).filter(
        to_date("received_at") >= lit(start_date)
    )


def split_by_dates(
    df: DataFrame, cursor_col: str, cutoff_dates: Sequence[date]
) -> list[DataFrame]:
    """Split a DataFrame into one batch before each ascending cutoff date, plus the remainder.

    Every row is in exactly one batch; rows with a null cursor date go in the last.
    """
    cursor_date = to_date(cursor_col)
    batches, remaining = [], df
    for cutoff in cutoff_dates:
        batches.append(remaining.filter(cursor_date < lit(cutoff)))
        remaining = df.filter(cursor_date.isNull() | (cursor_date >= lit(cutoff)))
    return [*batches, remaining]
