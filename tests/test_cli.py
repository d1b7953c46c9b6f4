"""In-process tests for the CLI."""

import shlex

import pytest

from apron import Sources, catalog
from apron.cli import main
from apron.plans import archive, backfill, flight_versions
from apron.quality.flights import valid_table
from apron.reports.usage import statement_table
from apron.sources.extracts import FLIGHT_UPDATES, FLIGHTS, GPU, ROUTES
from apron.streaming.flights import read_board
from tests.rows import at, flight, route, session, values, write_sources


@pytest.fixture
def source_dir(tmp_path_factory):
    times = {"on": "10:00", "off": "10:50", "etd": "10:40", "take_off": "11:00"}
    tables = {
        FLIGHTS: [flight(**times)],
        FLIGHT_UPDATES: [flight(gate="G2", **times, received="12:00")],
        GPU: [session()],
        ROUTES: [route()],
    }
    return write_sources(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture
def apron(warehouse, source_dir, tmp_path):
    placeholders = {
        "sources": f"--sources {source_dir}",
        "warehouse": f"--warehouse {warehouse.root}",
        "export": f"--export {tmp_path / 'export'}",
        "here": tmp_path,
    }
    return lambda command: main(shlex.split(command.format(**placeholders)))


def test_maintenance_commands(apron, warehouse, capsys):
    for _ in range(2):
        apron("bronze {sources} {warehouse} --run-date 2026-05-11")
    apron("repair {warehouse} --month may2026")
    assert "replaced" in capsys.readouterr().out

    for command in ("backfill", "refile", "archive", "validate"):
        apron(command + " {sources} {warehouse}")
    for table in ("extract", "updates"):
        apron("merge-flights " + table + " {sources} {warehouse}")
    for command in ("compact", "gate-airports", "statements"):
        apron(command + " {warehouse}")

    assert warehouse.read_equipment().count() == 1
    assert values(backfill.event_month_table(warehouse).read(), "event_month") == [
        "may2026"
    ]
    assert archive.typed_table(warehouse).exists() and valid_table(warehouse).exists()
    assert values(flight_versions.history_table(warehouse).read(), "gate_id") == [
        "G1",
        "G2",
    ]
    assert values(statement_table(warehouse).read(), "gpu_mins") == [30]


def test_stream_command(spark, apron, warehouse, source_dir, tmp_path):
    updates = Sources.in_folder(spark, source_dir).flight_updates
    updates.write.parquet(f"{tmp_path}/landing/{FLIGHT_UPDATES}")
    apron("stream status-board {warehouse} --landing {here}/landing")
    assert values(read_board(warehouse), "gate_id", "status") == [("G2", "departed")]


def test_train_and_predict_commands(spark, apron, tmp_path):
    apron("train turnaround {sources} --cutoff 2026-05-01 --model-dir {here}/model")
    apron(
        "predict turnaround {sources} --model-dir {here}/model --output {here}/scores"
    )
    assert values(spark.read.parquet(f"{tmp_path}/scores"), "predicted_turnaround") == [
        45
    ]


def test_list_and_query_commands(spark, apron, tmp_path, capsys):
    apron("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
    apron("query silver_flight_lateness {sources} --output {here}/lateness")
    assert values(spark.read.parquet(f"{tmp_path}/lateness"), "departure_lateness") == [
        20
    ]
