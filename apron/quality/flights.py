"""Validate flight rows and audit the incremental load for data loss."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    find_in_set,
    isnull,
    lit,
    when,
)

from apron.columns import FLIGHT_COLUMNS, FLIGHT_IDS, FLIGHT_TIMES
from apron.concurrency import run_concurrently
from apron.operators.joins import lookup_join
from apron.operators.loading import FLIGHT_CURSOR, high_water_mark, is_after_mark
from apron.scratch import materialize
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse

# Maps each rule to its violation condition. A comparison with a null time is not a violation.
RULES = {
    "missing_key": " OR ".join(f"{name} IS NULL" for name in FLIGHT_IDS),
    "missing_time": " OR ".join(f"{name} IS NULL" for name in FLIGHT_TIMES),
    "estimates_reversed": "estimated_time_of_departure < estimated_time_of_arrival",
    "parked_before_landing": "on_block_time < touch_down_time",
    "left_before_parking": "off_block_time < on_block_time",
    "airborne_before_leaving": "take_off_time < off_block_time",
    "conflicting_id": "rows_with_id > 1",
}


def valid_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct flight rows that pass every rule, with their ``copies``."""
    return warehouse.table(Layer.SILVER, "flights_valid")


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of distinct invalid flight rows, with ``broken_rules`` and ``copies``."""
    return warehouse.table(Layer.SILVER, "flights_quarantine")


def check_milestones(flights: DataFrame) -> DataFrame:
    """Deduplicate flight rows and add ``broken_rules`` (empty if valid) and a ``copies`` count."""
    deduplicated = flights.groupBy(*flights.columns).agg(count("*").alias("copies"))
    conflicting_ids = (
        deduplicated.groupBy("flight_id")
        .agg(count("flight_id").alias("rows_with_id"))
        .filter(RULES["conflicting_id"])
    )
    violations = concat_ws(
        ",", *(when(expr(condition), rule) for rule, condition in RULES.items())
    )
    return lookup_join(deduplicated, conflicting_ids, ["flight_id"]).select(
        *flights.columns, violations.alias("broken_rules"), "copies"
    )


def validate_flights(warehouse: Warehouse, flights: DataFrame) -> list[WriteReport]:
    """Write valid flights to the valid table and quarantine the rest.

    The second report, for the quarantine table, includes the violation count for each rule.
    """
    flagged = materialize(check_milestones(flights))
    is_valid = col("broken_rules") == ""
    violation_flags = {
        rule: find_in_set(lit(rule), "broken_rules") > 0 for rule in RULES
    }
    writes = [
        partial(
            valid_table(warehouse).overwrite,
            flagged.filter(is_valid).drop("broken_rules"),
        ),
        partial(
            quarantine_table(warehouse).overwrite,
            flagged.filter(~is_valid),
            counts=violation_flags,
        ),
    ]
    return run_concurrently(warehouse.spark, writes)


def audit_incremental_load(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarize per airline how the incremental load would handle the incoming rows.

    A row is either ``loaded`` or skipped. Skipping is harmless if it is ``already_stored``; other
    skipped rows are ``no_departure``, ``lost_correction`` (of a stored flight) or ``lost_flight``.
    """
    max_date = high_water_mark(existing).first()["max_date"]
    existing_rows = (
        existing.select(*FLIGHT_COLUMNS).distinct().withColumn("has_row", lit(True))
    )
    existing_ids = (
        existing.select("flight_id").dropna().distinct().withColumn("has_id", lit(True))
    )
    outcome = (
        when(is_after_mark(max_date), "loaded")
        .when(col("has_row"), "already_stored")
        .when(isnull(FLIGHT_CURSOR), "no_departure")
        .when(col("has_id"), "lost_correction")
        .otherwise("lost_flight")
    )
    deduplicated = incoming.groupBy(*FLIGHT_COLUMNS).agg(count("*").alias("copies"))
    joined = lookup_join(deduplicated, existing_rows, FLIGHT_COLUMNS)
    return (
        lookup_join(joined, existing_ids, ["flight_id"])
        .groupBy("airline_id", outcome.alias("outcome"))
        .agg(
            F.sum("copies").alias("row_count"),
            count_distinct("flight_id").alias("flights"),
        )
    )
