"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from apron.sources.extracts import SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the source tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        column.name for column in actual.schema if not pa.types.is_floating(column.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    left, right = (
        table.sort_by(sort_keys).to_pandas(types_mapper=_nullable_integer_dtype)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(left[exact_cols], right[exact_cols], check_exact=True)
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=1e-9, atol=1e-9
    )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _nullable_integer_dtype(kind: pa.DataType) -> pd.Int64Dtype | None:
    return pd.Int64Dtype() if pa.types.is_integer(kind) else None
