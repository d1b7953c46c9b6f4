"""Tests for the persisted tables and return values of merges, backfills, repairs and quarantines."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from apron import Sources, Warehouse, catalog
from apron.columns import LOAD_DATE
from apron.operators.loading import split_by_dates
from apron.plans import archive, backfill, flight_versions
from apron.quality import flights as flight_quality
from apron.sources.extracts import FLIGHT_ARCHIVE, FLIGHT_UPDATES, FLIGHTS, GPU
from apron.sources.table import SchemaConflictError
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, equipment, flight, make_source_df, session, values

SQL_DEFINITIONS = catalog.sql_definitions()


def may(day):
    return date(2026, 5, day)


def list_run_files(warehouse, run_date):
    partition = {"load_month": "may2026", LOAD_DATE: run_date}
    return warehouse.bronze_feed(GPU).read(partition).inputFiles()


def test_upserts_are_order_independent_and_idempotent(spark, warehouse, awkward_dir):
    sources = Sources.in_folder(spark, awkward_dir)
    in_first_batch = F.hash("on_block_time", "received_at") % 2 == 0
    first = sources.flight_updates.filter(in_first_batch)
    second = sources.flight_updates.filter(~in_first_batch)
    for batch in (second, sources.flights, first, second):
        flight_versions.upsert_flights(warehouse, batch)
    expected = run_sql(SQL_DEFINITIONS["flights_upsert_latest"], awkward_dir)
    assert_same_rows(flight_versions.current_table(warehouse).read(), expected)
    without_id = sources.all_flights.filter("flight_id IS NULL").distinct()
    assert_same_rows(flight_versions.reject_table(warehouse).read(), without_id)


def test_incremental_history_with_replayed_batch_matches_full_rebuild(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    first, rest = split_by_dates(
        sources.flight_updates, "received_at", [date(2026, 6, 2)]
    )
    for batch in (sources.flights, first, rest, rest):
        flight_versions.update_history(warehouse, batch)
    expected = run_sql(SQL_DEFINITIONS["flights_revision_history"], awkward_dir)
    assert_same_rows(flight_versions.history_table(warehouse).read(), expected)


def test_history_handles_out_of_order_batches(spark, warehouse):
    def apply_updates(*gates_by_day):
        rows = (
            flight(gate=gate, received=f"2026-06-0{day}") for day, gate in gates_by_day
        )
        flight_versions.update_history(
            warehouse, make_source_df(spark, FLIGHT_UPDATES, *rows)
        )
        history = flight_versions.history_table(warehouse).read()
        return values(history, "version", "gate_id", "is_current")

    assert apply_updates((1, "A"), (3, "A")) == [(1, "A", True)]
    assert apply_updates((2, "B")) == [(1, "A", False), (2, "B", False), (3, "A", True)]


def test_small_batch_rewrites_one_id_range_and_merges_one_flight(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), ids_per_range=100)
    table = flight_versions.current_table(warehouse)
    input_counts = []
    flight_versions.upsert_flights(
        warehouse, make_source_df(spark, FLIGHTS, *map(flight, range(1000)))
    )

    def latest_rows_spy(df):
        input_counts.append(df.count())
        return flight_versions.latest_rows(df)

    correction = make_source_df(
        spark, FLIGHT_UPDATES, flight(555, gate="G2", received="12:00")
    )
    assert table.merge(correction, ["flight_id"], latest_rows_spy).rows == 100
    assert input_counts == [2]
    assert values(table.read().groupBy("gate_id").count(), "count") == [1, 999]


def test_backfill_rerun_overwrites_only_affected_date_partitions(spark, warehouse):
    sessions = [
        session(received=f"2026-{day} 12:00")
        for day in ("05-01", "05-31", "05-31", "06-01")
    ]
    backfill.backfill_feed(warehouse, GPU, make_source_df(spark, GPU, *sessions))
    original_files = list_run_files(warehouse, may(2))
    backfill.backfill_feed(warehouse, GPU, make_source_df(spark, GPU, sessions[1]))
    loads = backfill.daily_loads(warehouse, GPU)
    assert values(loads, *loads.columns) == [
        (may(2), "may2026", 1, 1),
        (date(2026, 6, 1), "may2026", 1, 1),
        (date(2026, 6, 2), "june2026", 1, 1),
    ]
    assert list_run_files(warehouse, may(2)) == original_files


def test_rebuilds_single_event_month_partition(spark, warehouse):
    table = backfill.event_month_table(warehouse)
    in_april = session("2026-04-30 19:29")
    in_may = session("2026-04-30 19:30")
    backfill.rebuild_event_month_partitions(
        warehouse, equipment(spark, in_april, in_may, session(None))
    )
    backfill.rebuild_event_month_partitions(
        warehouse, equipment(spark, *[in_april, in_may] * 2), "may2026"
    )
    assert values(table.read(), "event_month", "copies") == [
        ("april2026", 1),
        ("may2026", 2),
        ("unknown", 1),
    ]


def test_archive_quarantine_preserves_raw_values(spark, warehouse):
    # The second take-off timestamp is deliberately invalid.
    rows = [
        {"flight_id": 1, "take_off_time": " 2026-05-10T10:00 ", "on_block_time": " "},
        {
            "flight_id": 2,
            "take_off_time": "2026-02-30 10:00",
            "on_block_time": "2026-05-10 09:00",
        },
    ]
    reports = archive.load_archive(
        warehouse, make_source_df(spark, FLIGHT_ARCHIVE, *rows)
    )
    assert [report.rows for report in reports] == [1, 1]
    time_columns = ("take_off_time", "on_block_time")
    assert values(archive.typed_table(warehouse).read(), *time_columns) == [
        (at("14:30"), None)
    ]
    assert values(
        archive.quarantine_table(warehouse).read(), *time_columns, "bad_columns"
    ) == [("2026-02-30 10:00", "2026-05-10 09:00", "take_off_time")]


def test_archive_with_missing_columns_raises_schema_conflict(spark, warehouse):
    with pytest.raises(SchemaConflictError, match="gate_id"):
        archive.load_archive(
            warehouse, make_source_df(spark, FLIGHT_ARCHIVE).drop("gate_id")
        )


def test_validation_row_counts_and_rule_violations_reconcile(
    spark, warehouse, awkward_dir
):
    flights = Sources.in_folder(spark, awkward_dir).flights
    _, report = flight_quality.validate_flights(warehouse, flights)
    valid = flight_quality.valid_table(warehouse).read().collect()
    quarantined = flight_quality.quarantine_table(warehouse).read().collect()
    assert valid and sum(row.copies for row in valid + quarantined) == flights.count()
    assert report.details == {
        rule: sum(rule in row.broken_rules.split(",") for row in quarantined)
        for rule in flight_quality.RULES
    }
