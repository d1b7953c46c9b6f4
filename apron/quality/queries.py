"""Data quality checks exposed as queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from apron.operators.loading import filter_received_between
from apron.plans.replays import FIRST_EXTRACT, MONTH, MONTH_START, build_gold_warehouse
from apron.quality import feeds, flights, profile, reconciliation, route_matching
from apron.sources.extracts import FLIGHTS, Sources
from apron.sources.warehouse import Warehouse


def join_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find airline and gate IDs that fail to match in the gold joins due to case or padding."""
    return profile.find_key_variants(
        Sources.in_folder(spark, source_dir).delivery.tables, FLIGHTS
    )


def flight_milestone_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate flights and return the quarantined rows with the rules they violate."""
    warehouse = Warehouse.temporary(spark)
    flights.validate_flights(warehouse, Sources.in_folder(spark, source_dir).flights)
    return flights.quarantine_table(warehouse).read()


def flights_skipped_by_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per airline, the updates an incremental load on top of the extract would miss."""
    sources = Sources.in_folder(spark, source_dir)
    return flights.audit_incremental_load(sources.flights, sources.flight_updates)


def route_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find departures with conflicting routes."""
    sources = Sources.in_folder(spark, source_dir)
    return route_matching.key_conflicts(sources.routes, sources.flights)


def routes_refresh_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the routes that the next extract would add, remove or reroute."""
    sources = Sources.in_folder(spark, source_dir)
    return route_matching.diff_route_extracts(sources.routes, sources.next_routes)


def nearest_route_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest route within one minute for departures with no exact route match."""
    sources = Sources.in_folder(spark, source_dir)
    return route_matching.nearest_routes(sources.flights, sources.routes)


def equipment_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the volume, new sessions and lag of each daily equipment delivery."""
    return feeds.delivery_lag(Sources.in_folder(spark, source_dir).equipment)


def device_clock_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find devices whose clock ran ahead or was reset."""
    return feeds.clock_faults(Sources.in_folder(spark, source_dir).equipment)


def equipment_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure row and usage fan-out from joining May's sessions, per airline and gate."""
    sources = Sources.in_folder(spark, source_dir)
    month_equipment = filter_received_between(
        sources.equipment, MONTH_START, FIRST_EXTRACT
    )
    return feeds.join_fanout(sources.flights, month_equipment)


def orphan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find normal sessions with no matching flight for the booked airline."""
    sources = Sources.in_folder(spark, source_dir)
    return feeds.orphan_sessions(sources.equipment, sources.all_flights)


def discarded_session_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the likely airline of each discarded session from the flight parked at its gate."""
    sources = Sources.in_folder(spark, source_dir)
    return feeds.recover_airlines(sources.equipment, sources.all_flights)


def source_to_gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per table and airline, how many source rows reached gold and why the rest did not."""
    delivery = Sources.in_folder(spark, source_dir).delivery
    return reconciliation.reconcile(
        build_gold_warehouse(spark, source_dir), delivery, MONTH
    )
