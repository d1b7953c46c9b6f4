"""Profile columns and detect malformed join keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit, posexplode, when
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from apron.columns import EQUIPMENT_JOIN_KEY, quoted
from apron.functions.text import normalize_key
from apron.operators.audit import stack


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Profile each column: null and distinct counts, string blanks and max length, and time range.

    The table is scanned once. The result has one row per column, even if the table is empty.
    """
    cell_exprs = ", ".join(map(_cell, df.schema))
    stats = (
        df.selectExpr(f"posexplode(array({cell_exprs})) AS (pos, cell)")
        .groupBy("pos", "cell.text", "cell.time")
        .agg(count("*").alias("copies"))
        .groupBy("pos")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(text IS NULL AND time IS NULL, copies, 0)) AS null_count"),
            expr("count(text) + count(time) AS distinct_count"),
            expr("sum(if(trim(text) = '', copies, 0)) AS blank_count"),
            expr("max(length(text)) AS max_length"),
            expr("min(time) AS earliest"),
            expr("max(time) AS latest"),
        )
    )
    column_metadata = df.sparkSession.range(1).select(
        lit(table_name).alias("table_name"),
        posexplode(lit(df.columns)).alias("pos", "column_name"),
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        column_metadata.join(stats, "pos", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumns(
            {name: when(is_string, col(name)) for name in ("blank_count", "max_length")}
        )
        .drop("pos")
    )


def find_key_variants(
    tables: Mapping[str, DataFrame], reference_table: str
) -> DataFrame:
    """Find airline and gate ids that fail to join because they are blank, padded or lowercase.

    A variant is ``repairable`` if its normalized value exists in ``reference_table``.
    """
    key_counts = (
        stack(
            df.unpivot(
                [lit(name).alias("table_name")],
                [key for key in EQUIPMENT_JOIN_KEY if key in df.columns],
                "column_name",
                "raw_value",
            )
            for name, df in tables.items()
        )
        .dropna()
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            normalize_key("raw_value").alias("clean_value"),
            count("*").alias("row_count"),
        )
    )
    is_clean = expr("raw_value = clean_value AND clean_value != ''")
    reference_keys = key_counts.filter(
        is_clean & (col("table_name") == reference_table)
    ).select("column_name", "clean_value", lit(True).alias("repairable"))
    return (
        key_counts.filter(~is_clean)
        .join(reference_keys, ["column_name", "clean_value"], "left")
        .select(*key_counts.columns, isnotnull("repairable").alias("repairable"))
    )


def _cell(column: StructField) -> str:
    """Build SQL that casts a column to a common struct: ``time`` for timestamps, else ``text``."""
    is_timestamp = isinstance(column.dataType, (TimestampType, TimestampNTZType))
    text_expr, time_expr = (
        ("NULL", quoted(column.name)) if is_timestamp else (quoted(column.name), "NULL")
    )
    return f"struct(CAST({text_expr} AS STRING) AS text, CAST({time_expr} AS TIMESTAMP_NTZ) AS time)"
