"""Sort keys for selecting the top row per group with ``min`` instead of a window function."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, struct


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = ((isnull(name).alias(f"{name}_is_null"), name) for name in column_names)
    return struct(*(field for pair in fields for field in pair))
