"""The warehouse jobs as self-contained queries over a folder of source tables.

Each query starts from an empty temporary warehouse, replays a sequence of runs around the end of
May 2026, and returns the stored result. The queries demonstrate how each job behaves across daily
runs; scheduled pipelines call the jobs directly with their own warehouse and dates.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.columns import LOAD_DATE
from apron.concurrency import run_concurrently
from apron.functions.periods import to_load_month, to_snapshot_label
from apron.operators import analysis, cleaning
from apron.operators.loading import (
    high_water_mark,
    filter_received_before,
    filter_received_between,
    split_by_dates,
)
from apron.plans import (
    archive,
    backfill,
    flight_versions,
    gold_refresh,
)
from apron.plans.replays import (
    FIRST_EXTRACT,
    MONTH,
    MONTH_END,
    MONTH_START,
    NEXT_EXTRACT,
    UPDATE_RUN_DATES,
    build_silver_frames,
    store_silver,
    build_gold_warehouse,
)
from apron.scratch import create_scratch_dir
from apron.settings import Rules
from apron.sources.extracts import FEEDS, GPU, Delivery, Sources
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Warehouse

# Unlike the temporary warehouses, catalog names are shared by all queries in a Spark application.
_CATALOG_LOCK = Lock()


def bronze_flights_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the extract's high-water mark; only flights due to depart after it are loaded next."""
    return high_water_mark(Sources.in_folder(spark, source_dir).flights)


def flights_with_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gold's equipment join: flights joined to May's sessions on airline and gate."""
    flights, equipment, _ = build_silver_frames(Sources.in_folder(spark, source_dir))
    return analysis.join_equipment(flights, equipment)


def flights_with_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gold's route join: each flight row with its metrics and route."""
    flights, _, routes = build_silver_frames(Sources.in_folder(spark, source_dir))
    return analysis.join_routes(flights, routes)


def gold_comprehensive_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gold table: each flight with its metrics, route and May's sessions at its gate."""
    return build_gold_warehouse(spark, source_dir).gold_analysis.read()


def gold_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 100 most recent gold rows in a deterministic order."""
    frames = build_silver_frames(Sources.in_folder(spark, source_dir))
    return analysis.preview_analysis(*frames, count=100)


def archive_text_times_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archive and return every flight with its status and any malformed columns."""
    sources, warehouse = _open_sources_and_warehouse(spark, source_dir)
    archive.load_archive(warehouse, sources.flight_archive)
    return archive.read_archive(warehouse)


def archive_summer_time_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return archived flights and their turnarounds, accounting for Central European DST."""
    flights = Sources.in_folder(spark, source_dir).flight_archive
    return archive.archive_turnarounds(flights, Rules(source_zone="Europe/Berlin"))


def flights_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert three deliveries on top of the extract and return each flight's current row."""
    sources, warehouse = _open_sources_and_warehouse(spark, source_dir)
    updates = split_by_dates(sources.flight_updates, "received_at", UPDATE_RUN_DATES)
    for delivery in (sources.flights, *updates):
        flight_versions.upsert_flights(warehouse, delivery)
    return flight_versions.current_table(warehouse).read()


def flights_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full flight version history after loading the extract and its updates."""
    sources, warehouse = _open_sources_and_warehouse(spark, source_dir)
    for delivery in (sources.flights, sources.flight_updates):
        flight_versions.update_history(warehouse, delivery)
    return flight_versions.history_table(warehouse).read()


def equipment_event_month_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated sessions, repartitioned by start month in local time."""
    sources, warehouse = _open_sources_and_warehouse(spark, source_dir)
    backfill.rebuild_event_month_partitions(warehouse, sources.equipment)
    return backfill.event_month_table(warehouse).read()


def _open_sources_and_warehouse(
    spark: SparkSession, source_dir: str
) -> tuple[Sources, Warehouse]:
    return Sources.in_folder(spark, source_dir), Warehouse.temporary(spark)


def _split_feeds_by_run(
    sources: Sources, *run_dates: date
) -> dict[date, dict[str, DataFrame]]:
    """Assign each run the rows received since the previous run; the last run gets the remainder."""
    feed_splits = [
        split_by_dates(df, "received_at", run_dates[:-1])
        for df in sources.feeds.values()
    ]
    return {
        run_date: dict(zip(sources.feeds, batches))
        for run_date, *batches in zip(run_dates, *feed_splits)
    }


def _build_extract_deliveries(sources: Sources) -> dict[date, Delivery]:
    feeds = _split_feeds_by_run(sources, FIRST_EXTRACT, NEXT_EXTRACT)
    return {
        FIRST_EXTRACT: Delivery(sources.flights, feeds[FIRST_EXTRACT], sources.routes),
        NEXT_EXTRACT: Delivery(
            sources.flight_updates, feeds[NEXT_EXTRACT], sources.next_routes
        ),
    }


def _load_feeds(
    load_feed: Callable[..., WriteReport],
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    *args: date,
) -> None:
    loads = [
        partial(load_feed, warehouse, feed, df, *args) for feed, df in feeds.items()
    ]
    run_concurrently(warehouse.spark, loads)


def _read_feeds(get_table: Callable[[str], Table]) -> DataFrame:
    return cleaning.union_tagged(
        {feed: get_table(feed).read() for feed in FEEDS}, "feed"
    )
