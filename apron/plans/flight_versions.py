"""Current state and SCD Type 2 history of flights by id, including corrections and late rows.

A row without ``received_at``, as in the flight extract, is treated as older than any row with one.
Ties on ``received_at`` are broken by comparing values in column order, so the result is
deterministic regardless of read order. Timestamps stay in the source time zone.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, isnull, lit, struct, when

from apron.columns import FLIGHT_COLUMNS
from apron.concurrency import run_concurrently
from apron.operators.joins import lookup_join
from apron.operators.sequences import collapse_runs, number_runs
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse

_KEY = ["flight_id"]
_VALUE_COLUMNS = FLIGHT_COLUMNS[1:]


def current_table(warehouse: Warehouse) -> Table:
    """Return the table holding the most recently received row for each flight."""
    return warehouse.flight_table(Layer.BRONZE, "flights_current")


def reject_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct rows rejected for a null ``flight_id``."""
    return warehouse.table(Layer.BRONZE, "flights_rejected")


def history_table(warehouse: Warehouse) -> Table:
    """Return the table of all flight versions and their validity periods."""
    return warehouse.flight_table(Layer.BRONZE, "flights_history")


def observation_table(warehouse: Warehouse) -> Table:
    """Return the table of all rows the history is derived from, including unchanged ones."""
    return warehouse.flight_table(Layer.BRONZE, "flights_observed")


def latest_rows(flights: DataFrame) -> DataFrame:
    """Return the most recently received row for each flight, without mixing values across rows."""
    flights = _with_received_at(flights)
    extra_columns = [
        name for name in flights.columns if name not in (*FLIGHT_COLUMNS, "received_at")
    ]
    latest = flights.groupBy("flight_id").agg(
        _max_struct("received_at", *_VALUE_COLUMNS, *extra_columns)
    )
    return latest.select("flight_id", "row.*").select(*flights.columns)


def upsert_flights(warehouse: Warehouse, delivery: DataFrame) -> list[WriteReport]:
    """Upsert a delivery into the current table and write rows with a null id to the reject table.

    The result is the same if deliveries are split, reordered or replayed.
    """
    has_id = isnotnull("flight_id")
    writes = [
        partial(
            current_table(warehouse).merge, delivery.filter(has_id), _KEY, latest_rows
        ),
        partial(reject_table(warehouse).insert_missing, delivery.filter(~has_id)),
    ]
    return run_concurrently(warehouse.spark, writes)


def build_flight_versions(flights: DataFrame) -> DataFrame:
    """Build each flight's versions in ``received_at`` order, collapsing consecutive duplicates."""
    observations = (
        _with_received_at(flights)
        .dropna(subset=["flight_id"])
        .groupBy("flight_id", "received_at")
        .agg(_max_struct(*_VALUE_COLUMNS))
        .select("flight_id", "received_at", "row.*")
    )
    numbered = number_runs(observations, ["flight_id"], ["received_at"], _VALUE_COLUMNS)
    # A version that includes the row with a null received_at gets a null (unbounded) valid_from.
    valid_from = when(every(isnotnull("received_at")), F.min("received_at"))
    return collapse_runs(
        numbered, FLIGHT_COLUMNS, valid_from.alias("valid_from")
    ).select(
        *FLIGHT_COLUMNS,
        col("run").cast("int").alias("version"),
        "valid_from",
        col("next_run_time").alias("valid_to"),
        isnull("next_run_time").alias("is_current"),
    )


def update_history(warehouse: Warehouse, delivery: DataFrame) -> WriteReport:
    """Add a delivery's new versions to the history and close the ones that they supersede.

    Only the flights in the delivery are recomputed, from all of their observations, so the result
    is the same if deliveries are split, reordered or replayed.
    """
    table = observation_table(warehouse)
    incoming = _with_received_at(delivery).dropna(subset=_KEY)
    is_initial_load = not table.exists()
    table.append_partitions(incoming.select(*FLIGHT_COLUMNS, "received_at"))
    if is_initial_load:
        observations = table.read()
    else:
        flight_ids = incoming.select(*_KEY).distinct()
        observations = lookup_join(
            table.read_partitions_of(flight_ids), flight_ids, _KEY, "semi"
        )
    return history_table(warehouse).merge(build_flight_versions(observations), _KEY)


def _max_struct(*columns: str) -> Column:
    """Return the max struct of the columns as ``row``, compared in order with nulls lowest."""
    return F.max(struct(*columns)).alias("row")


def _with_received_at(flights: DataFrame) -> DataFrame:
    received_at = col("received_at") if "received_at" in flights.columns else lit(None)
    return flights.withColumn("received_at", received_at.cast("timestamp_ntz"))
