"""Incrementally refresh the gold table with new equipment sessions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from apron.columns import EQUIPMENT_JOIN_KEY, LOAD_DATE
from apron.concurrency import run_concurrently
from apron.functions.periods import load_month
from apron.operators.analysis import comprehensive_analysis, deduplicate_sessions
from apron.operators.cleaning import with_equipment_usage
from apron.operators.joins import likely_matches, lookup_join
from apron.plans import session_ledger
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.warehouse import (
    WITH_EQUIPMENT_PARTITION,
    WITHOUT_EQUIPMENT_PARTITION,
    Warehouse,
)


def apply_bronze_run(
    warehouse: Warehouse, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply one bronze run's equipment rows to silver and gold; see ``apply_sessions_to_gold``.

    Rows missing from silver are appended to it, so a later rebuild of gold includes them. The run
    must belong to the month stored in silver.
    """
    silver = warehouse.silver_equipment
    month = load_month(run_date)
    sample_row = silver.read().select(LOAD_DATE).first()
    if sample_row and load_month(sample_row[0]) != month:
        raise ValueError(
            f"Silver holds {load_month(sample_row[0])}, but {run_date} loads {month}"
        )
    bronze_rows = warehouse.read_equipment({"load_month": month, LOAD_DATE: run_date})
    equipment = with_equipment_usage(bronze_rows, rules)

    silver_rows = silver.read().filter(col(LOAD_DATE) == lit(run_date))
    combined = equipment.unionByName(
        silver_rows.withColumn("_old", lit(True)), allowMissingColumns=True
    )
    incoming, existing = (
        combined.filter(condition).drop("_old")
        for condition in ("_old IS NULL", "_old")
    )
    silver.append(incoming.exceptAll(existing))
    return apply_sessions_to_gold(warehouse, equipment)


def apply_sessions_to_gold(warehouse: Warehouse, equipment: DataFrame) -> DataFrame:
    """Apply equipment rows with the silver schema to gold and return the changed gold rows.

    New sessions are joined to the silver flights and inserted (``change`` is ``insert``). These
    must be the same flights that gold was built from. When a flight gets its first session, its
    no-equipment placeholder row is removed (``delete``). Only placeholders are read or rewritten.

    The operation is idempotent: gold matches a full rebuild after resent sessions, a repeated call
    or a retry of an interrupted call.
    """
    gold = warehouse.gold_analysis
    sessions = materialize(deduplicate_sessions(equipment))
    with likely_matches(
        session_ledger.read(warehouse), sessions, sessions.columns
    ) as processed_sessions:
        new_sessions = materialize(sessions.subtract(processed_sessions))
    unmatched_flights = gold.read(WITHOUT_EQUIPMENT_PARTITION)
    jobs = [
        partial(_build_gold_rows, warehouse, new_sessions),
        partial(_filter_by_session_keys, unmatched_flights, sessions),
    ]
    inserts, deletes = run_concurrently(warehouse.spark, jobs)

    gold.append(inserts, WITH_EQUIPMENT_PARTITION)
    session_ledger.extend(warehouse, new_sessions)
    if not deletes.isEmpty():
        delete_keys = materialize(_distinct_session_keys(deletes))
        gold.overwrite(
            lookup_join(unmatched_flights, delete_keys, EQUIPMENT_JOIN_KEY, "anti"),
            WITHOUT_EQUIPMENT_PARTITION,
        )

    return deletes.select(lit("delete").alias("change"), "*").unionByName(
        inserts.withColumn("change", lit("insert")), allowMissingColumns=True
    )


def _build_gold_rows(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    flights = _filter_by_session_keys(warehouse.silver_flights.read(), sessions)
    return materialize(
        comprehensive_analysis(flights, sessions, warehouse.silver_routes.read())
    )


def _filter_by_session_keys(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rows whose airline and gate match at least one session."""
    with likely_matches(rows, sessions, EQUIPMENT_JOIN_KEY) as candidates:
        return materialize(
            lookup_join(
                candidates, _distinct_session_keys(sessions), EQUIPMENT_JOIN_KEY, "semi"
            )
        )


def _distinct_session_keys(sessions: DataFrame) -> DataFrame:
    return sessions.select(*EQUIPMENT_JOIN_KEY).distinct()
