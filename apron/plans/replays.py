"""Run dates and initial warehouse states used by the named queries to replay runs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from apron.concurrency import run_concurrently
from apron.functions.periods import load_month
from apron.operators import cleaning
from apron.operators.loading import filter_received_between, add_load_metadata
from apron.plans import backfill, gold
from apron.sources.extracts import Sources
from apron.sources.warehouse import Warehouse

# The dates of the two full extracts, and the load month that the first one completes.
FIRST_EXTRACT = date(2026, 6, 1)
NEXT_EXTRACT = date(2026, 6, 4)
MONTH = load_month(FIRST_EXTRACT)
MONTH_START = date(2026, 5, 1)
MONTH_END = date(2026, 5, 31)
UPDATE_RUN_DATES = (date(2026, 6, 2), date(2026, 6, 3))


def build_silver_frames(
    sources: Sources, end_date: date = FIRST_EXTRACT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build May's silver flights, equipment and routes from the sources, bypassing bronze."""
    equipment = filter_received_between(sources.equipment, MONTH_START, end_date)
    return (
        cleaning.with_flight_metrics(add_load_metadata(sources.flights, FIRST_EXTRACT)),
        cleaning.with_equipment_usage(backfill.add_load_metadata_by_arrival(equipment)),
        cleaning.localize_route_times(add_load_metadata(sources.routes, FIRST_EXTRACT)),
    )


def store_silver(
    sources: Sources, warehouse: Warehouse, end_date: date = FIRST_EXTRACT
) -> Warehouse:
    """Write the output of ``build_silver_frames`` to the silver tables and return the warehouse."""
    table_frames = zip(warehouse.silver_tables, build_silver_frames(sources, end_date))
    run_concurrently(
        warehouse.spark, [partial(table.overwrite, df) for table, df in table_frames]
    )
    return warehouse


def build_gold_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Build a temporary warehouse with the silver and gold tables for May."""
    warehouse = store_silver(
        Sources.in_folder(spark, source_dir), Warehouse.temporary(spark)
    )
    gold.build_analysis(warehouse)
    return warehouse
