"""Day and month partition labels for ingested data.

Each run loads the previous day's data, so the 1 June run is the last load for May.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, date_format, date_sub, lower, to_date

# English month names are hardcoded because strftime is locale-dependent.
_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def format_snapshot_label(run_date: date) -> str:
    """Format a run date as a daily snapshot label, such as ``20260531``."""
    return run_date.strftime("%Y%m%d")


def load_month(run_date: date) -> str:
    """Return the month partition label for a run's equipment rows, such as ``may2026``."""
    received_date = run_date - timedelta(days=1)
    return f"{_MONTHS[received_date.month - 1]}{received_date.year}"


def validate_month_label(label: str) -> str:
    """Validate and return a month label, so a typo is not mistaken for a month with no data."""
    if not re.fullmatch(rf"({'|'.join(_MONTHS)})\d{{4}}", label):
        raise ValueError(f"Expected a month such as 'may2026', got {label!r}")
    return label


def to_month_label(timestamp: Column | str) -> Column:
    """Format a date or timestamp column as a month label, such as ``may2026``."""
    return lower(date_format(to_date(timestamp), "MMMMyyyy"))


def to_snapshot_label(run_date: Column | str) -> Column:
    """Format a run date column as a snapshot label, matching ``format_snapshot_label``."""
    return date_format(run_date, "yyyyMMdd")


def to_load_month(run_date: Column | str) -> Column:
    """Derive the month partition label from a run date column, matching ``load_month``."""
    return to_month_label(date_sub(run_date, 1))


def to_run_date(received_at: Column | str) -> Column:
    """Return the date of the run that loads a row: the day after it was received."""
    return date_add(to_date(received_at), 1)
