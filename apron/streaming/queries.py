"""Query wrappers that run the streaming jobs over a directory of source tables.

Each query replays the source tables as three successive batches, runs its job to completion after
each one, and returns the job's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apron.operators.loading import split_by_dates
from apron.plans.replays import UPDATE_RUN_DATES
from apron.sources.extracts import FLIGHT_UPDATES, FLIGHTS, Sources
from apron.sources.warehouse import Warehouse
from apron.streaming import equipment, flights, matching, silence
from apron.streaming.landing import replay

# Split flights and feeds on different dates so that either stream can run ahead of the other.
_FEED_SPLIT_DATES = (date(2026, 5, 10), date(2026, 5, 23))
_FLIGHT_SPLIT_DATES = (date(2026, 5, 12), date(2026, 5, 21))


def stream_bronze_equipment_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bronze equipment rows after exactly-once streaming ingestion."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_feeds(sources),
        lambda streams: equipment.ingest_feeds(streams.feeds, warehouse),
    )
    return equipment.bronze_table(warehouse).read()


def stream_silver_sessions_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the silver sessions after streaming deduplication."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_feeds(sources),
        lambda streams: equipment.deduplicate_sessions(streams.equipment, warehouse),
    )
    return equipment.session_table(warehouse).read()


def stream_hourly_equipment_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly usage and abnormal counts per airline, from rows at most one day late."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_feeds(sources),
        lambda streams: equipment.track_hourly_usage(streams.equipment, warehouse),
    )
    return equipment.read_hourly_usage(warehouse)


def stream_device_silence_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return open and closed alerts for devices that were inactive for more than two days."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_feeds(sources),
        lambda streams: silence.monitor_inactivity(streams.equipment, warehouse),
    )
    return silence.read_alerts(warehouse)


def stream_flight_status_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight's latest known gate, times and status."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        {
            FLIGHT_UPDATES: split_by_dates(
                sources.flight_updates, "received_at", UPDATE_RUN_DATES
            )
        },
        lambda streams: flights.upsert_status_board(streams.flight_updates, warehouse),
    )
    return flights.read_board(warehouse)


def stream_turnaround_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one alert per out-of-range turnaround, enriched with the flight's destination."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_flights(sources),
        lambda streams: flights.emit_turnaround_alerts(
            streams.flights, lambda: sources.routes, warehouse
        ),
    )
    return flights.alert_table(warehouse).read()


def stream_flight_session_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions matched to the flight at the gate, regardless of arrival order."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        spark,
        _split_flights(sources) | _split_feeds(sources),
        lambda streams: matching.match_sessions(
            streams.flights, streams.equipment, warehouse
        ),
    )
    return matching.match_table(warehouse).read()


def _split_feeds(sources: Sources) -> dict[str, list[DataFrame]]:
    return {
        feed: split_by_dates(df, "received_at", _FEED_SPLIT_DATES)
        for feed, df in sources.feeds.items()
    }


def _split_flights(sources: Sources) -> dict[str, list[DataFrame]]:
    return {
        FLIGHTS: split_by_dates(sources.flights, "take_off_time", _FLIGHT_SPLIT_DATES)
    }
