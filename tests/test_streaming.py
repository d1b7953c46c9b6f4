"""Test that streaming results are correct regardless of arrival order or batch replays."""

from pathlib import Path

import pytest

from apron import DEFAULT_RULES
from apron.commands import STREAMS
from apron.sources.extracts import FLIGHT_UPDATES, FLIGHTS, GPU, PCA, ROUTES
from apron.streaming import equipment, flights, matching, silence
from apron.streaming.landing import run_available_now, open_landing
from tests.rows import at, flight, make_source_df, route, session, values

# Job name -> (reference query for the expected result, function that reads the job's output).
RESULTS = {
    "bronze-equipment": (
        "stream_bronze_equipment_ingest",
        lambda warehouse: equipment.bronze_table(warehouse).read(),
    ),
    "sessions": (
        "stream_silver_sessions_dedup",
        lambda warehouse: equipment.session_table(warehouse).read(),
    ),
    "turnaround-alerts": (
        "stream_turnaround_alerts",
        lambda warehouse: flights.alert_table(warehouse).read(),
    ),
    "session-matches": (
        "stream_flight_session_match",
        lambda warehouse: matching.match_table(warehouse).read(),
    ),
    "hourly-usage": ("stream_hourly_equipment_usage", equipment.read_hourly_usage),
    "silence-alerts": ("stream_device_silence_alerts", silence.read_alerts),
    "status-board": ("stream_flight_status_board", flights.read_board),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows to the landing zone and runs a job to process them."""

    def land_and_run(job, tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "landing" / name), mode="append")
        stream_sources = open_landing(spark, str(tmp_path / "landing"))
        run_available_now(STREAMS[job](stream_sources, warehouse, DEFAULT_RULES))

    return land_and_run


def delete_batch_commit(warehouse, batch_id):
    """Simulate a crash after a batch wrote its tables but before its checkpoint commit."""
    (commits_dir,) = Path(warehouse.folder("streams", "")).glob("*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


def test_silence_alert_opens_for_inactive_device_and_closes_on_resume(
    spark, warehouse, deliver
):
    def send_heartbeat(device, received_at):
        gpu = make_source_df(spark, GPU, session(device=device, received=received_at))
        deliver("silence-alerts", {GPU: gpu, PCA: make_source_df(spark, PCA)})
        return values(
            silence.read_alerts(warehouse), "device_id", "resumed_at", "silent_hours"
        )

    assert send_heartbeat("quiet", "2026-05-01 00:00") == []
    assert send_heartbeat("busy", "2026-05-03 00:00") == []
    assert send_heartbeat(None, "2026-05-03 01:00") == [("quiet", None, 49)]
    closed_alerts = [("quiet", at("2026-05-03 06:30"), 50)]
    assert send_heartbeat("quiet", "2026-05-03 02:00") == closed_alerts

    # Late-arriving heartbeats can reveal an earlier gap or retract an existing alert.
    earlier_alerts = [("busy", at("2026-05-03 04:30"), 72)]
    assert send_heartbeat("busy", "2026-04-30 00:00") == earlier_alerts + closed_alerts
    assert send_heartbeat("quiet", "2026-05-02 00:00") == earlier_alerts


def test_session_with_max_timestamp_does_not_block_stream(spark, warehouse, deliver):
    gpu = make_source_df(spark, GPU, session("9999-12-31 23:59:59"), session())
    for _ in range(2):
        deliver("sessions", {GPU: gpu, PCA: make_source_df(spark, PCA)})
    assert equipment.session_table(warehouse).read().count() == 2


def test_late_future_and_undated_rows_are_quarantined(spark, warehouse, deliver):
    rows = [
        session(device="just in time", received="2026-05-11 10:00:00.9"),
        session(device="late", received="2026-05-11 10:00:01"),
        session(device="ahead", received="09:59:59"),
        session(None, device="undated"),
    ]
    deliver(
        "hourly-usage",
        {GPU: make_source_df(spark, GPU, *rows), PCA: make_source_df(spark, PCA)},
    )
    quarantined_df = equipment.untimely_table(warehouse).read()
    assert values(quarantined_df, "device_id") == ["ahead", "late", "undated"]
    hourly_df = equipment.read_hourly_usage(warehouse)
    assert values(hourly_df, "hour_start", "normal_mins") == [(at("14:00"), 30)]
