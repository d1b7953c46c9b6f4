"""Helpers for building source rows and DataFrames in tests. All ids and times are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from apron.sources.extracts import (
    FLIGHTS,
    GPU,
    PCA,
    ROUTES,
    SCHEMAS,
    Delivery,
    union_feeds,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, defaulting the date to 2026-05-10 if only a time is given."""
    if text is None:
        return None
    return datetime.fromisoformat(text if "-" in text else f"2026-05-10 {text}")


def flight(
    flight_id=1,
    airline="A",
    gate="G1",
    *,
    eta=None,
    etd=None,
    landed=None,
    on=None,
    off=None,
    take_off=None,
    received=None,
):
    return {
        "flight_id": flight_id,
        "airline_id": airline,
        "gate_id": gate,
        "estimated_time_of_arrival": at(eta),
        "estimated_time_of_departure": at(etd),
        "touch_down_time": at(landed),
        "take_off_time": at(take_off),
        "on_block_time": at(on),
        "off_block_time": at(off),
        "received_at": at(received),
    }


def session(
    start="10:00", end="10:30", airline="A", gate="G1", device="D1", received="23:00"
):
    return {
        "device_id": device,
        "airline_id": airline,
        "gate_id": gate,
        "event_start_time": at(start),
        "event_end_time": at(end),
        "received_at": at(received),
    }


def route(take_off="11:00", source="X", destination="Y", airline="A"):
    return {
        "airline_id": airline,
        "take_off_time": at(take_off),
        "source": source,
        "destination": destination,
        "type_of_flight": "domestic",
    }


def make_source_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from the rows using the named source table's schema."""
    return spark.createDataFrame(
        _arrow_table(table, rows) if rows else [], SCHEMAS[table]
    )


def equipment(spark: SparkSession, *gpu: dict, pca=()) -> DataFrame:
    return union_feeds(
        {GPU: make_source_df(spark, GPU, *gpu), PCA: make_source_df(spark, PCA, *pca)}
    )


def delivery(spark: SparkSession, flights=(), gpu=(), pca=(), routes=()) -> Delivery:
    feeds = {
        GPU: make_source_df(spark, GPU, *gpu),
        PCA: make_source_df(spark, PCA, *pca),
    }
    return Delivery(
        make_source_df(spark, FLIGHTS, *flights),
        feeds,
        make_source_df(spark, ROUTES, *routes),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_sources(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet, empty if not provided, and return the folder."""
    for name in SCHEMAS:
        data = _arrow_table(name, tables.get(name, ()))
        if name == PCA:
            # The feeds have different column orders, so a positional union would misalign them.
            data = data.select([2, 1, 0, 3, 4, 5, 6])
        pq.write_table(data, folder / f"{name}.parquet")
    return str(folder)


def _arrow_table(table: str, rows) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)
