"""Streaming jobs for the flight status board and turnaround alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from apron.columns import FLIGHT_IDS, ROUTE_JOIN_KEY
from apron.functions.times import minutes_between
from apron.operators.cleaning import localize_route_times, to_local_times
from apron.operators.joins import lookup_join
from apron.scratch import materialized
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table
from apron.sources.warehouse import Layer, Warehouse
from apron.streaming.batches import fold_batch, checkpointed_writer

# Maps each status to the timestamp column that indicates it, latest flight phase first.
_STATUS_TIME_COLUMNS = {
    "departed": "take_off_time",
    "taxiing_out": "off_block_time",
    "at_gate": "on_block_time",
    "landed": "touch_down_time",
}
_BOARD_TIME_COLUMNS = (
    "estimated_time_of_departure",
    *reversed(_STATUS_TIME_COLUMNS.values()),
)
_BOARD_FIELDS = ("airline_id", "gate_id", *_BOARD_TIME_COLUMNS)

_TURNAROUND_COLUMNS = ("on_block_time", "take_off_time")


def board_table(warehouse: Warehouse) -> Table:
    """Return the status board table: one row per flight, with the time each field was received."""
    return warehouse.flight_table(Layer.GOLD, "flight_status_board")


def read_board(warehouse: Warehouse) -> DataFrame:
    """Read ``board_table`` without its internal columns."""
    return (
        board_table(warehouse)
        .read()
        .select("flight_id", *_BOARD_FIELDS, "status", "messages")
    )


def upsert_status_board(
    updates_df: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert each flight's latest known gate, local times and status from partial updates.

    Each field keeps its most recently received value, with ties broken by the greatest value. Nulls
    never overwrite existing values, and an out-of-order message never overwrites a newer one.
    """
    table = board_table(warehouse)
    versioned_fields = {
        f"{name}_report": when(isnotnull(name), struct("received_at", name))
        for name in _BOARD_FIELDS
    }
    messages_df = (
        to_local_times(
            updates_df.dropna(subset=["flight_id"]), _BOARD_TIME_COLUMNS, rules
        )
        .withColumns({**versioned_fields, "messages": lit(1)})
        .select("flight_id", *versioned_fields, "messages")
    )
    latest_versions = (F.max(name).alias(name) for name in versioned_fields)
    aggregates = [*latest_versions, F.sum("messages").alias("messages")]
    field_values = {name: col(f"{name}_report.{name}") for name in _BOARD_FIELDS}
    status_cases = (
        when(isnotnull(time_col), status)
        for status, time_col in _STATUS_TIME_COLUMNS.items()
    )
    status = coalesce(*status_cases, lit("scheduled"))

    def with_status(flights_df: DataFrame) -> DataFrame:
        return flights_df.withColumns(field_values).withColumn("status", status)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fold_batch(table, batch_df, batch_id, ["flight_id"], aggregates, with_status)

    return checkpointed_writer(messages_df, warehouse, table.name).foreachBatch(
        process_batch
    )


def alert_table(warehouse: Warehouse) -> Table:
    """Return the alert table, with one row per distinct out-of-range turnaround."""
    month = trunc(to_date("take_off_time"), "month")
    return warehouse.table(Layer.GOLD, "turnaround_alerts", month=month)


def emit_turnaround_alerts(
    flights_df: DataFrame,
    read_routes: Callable[[], DataFrame],
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append one alert for each out-of-range turnaround, ignoring duplicate records.

    Each batch reloads the routes, filtered to the batch's take-off time range. If several
    destinations match, the minimum is used. Existing alerts are not updated when routes change.
    """
    table = alert_table(warehouse)
    turnaround = col("turnaround_time")
    reason = when(turnaround < rules.turnaround.low, "too_short").otherwise("too_long")
    raw_take_off_time = col("take_off_time").alias("as_sent")
    anomalies_df = (
        to_local_times(
            flights_df.select(*FLIGHT_IDS, *_TURNAROUND_COLUMNS, raw_take_off_time),
            _TURNAROUND_COLUMNS,
            rules,
        )
        .withColumn("turnaround_time", minutes_between(*_TURNAROUND_COLUMNS))
        .filter(~turnaround.between(*rules.turnaround))
        .withColumn("reason", reason)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df.distinct()) as incoming_df:
            bounds_df = incoming_df.agg(
                F.min("as_sent").cast("string"), F.max("as_sent").cast("string")
            )
            time_range = (
                lit(bound).cast("timestamp_ntz") for bound in bounds_df.first()
            )
            routes_df = read_routes().filter(col("take_off_time").between(*time_range))
            legs_df = localize_route_times(
                routes_df.select(*ROUTE_JOIN_KEY, "destination").dropna(), rules
            )
            destinations_df = (
                lookup_join(
                    legs_df,
                    incoming_df.select(*ROUTE_JOIN_KEY).distinct(),
                    ROUTE_JOIN_KEY,
                    "semi",
                )
                .groupBy(*ROUTE_JOIN_KEY)
                .agg(F.min("destination").alias("destination"))
            )
            alerts_df = lookup_join(
                incoming_df.drop("as_sent"), destinations_df, ROUTE_JOIN_KEY
            )
            table.insert_missing(alerts_df, [*FLIGHT_IDS, *_TURNAROUND_COLUMNS])

    return checkpointed_writer(anomalies_df, warehouse, table.name).foreachBatch(
        process_batch
    )
