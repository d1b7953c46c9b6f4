"""Measure the task-level data skew caused by a hot key.

    python -m tools.skew_audit SOURCE_DIR SKEW [QUERY_PATTERN]

In a third of each table's rows, the chosen scenario's columns are set to a constant (for `copies`,
those rows become duplicates of a single row). The queries then run with automatic broadcast joins
disabled and AQE size thresholds scaled down to the data, so that the plans match a large run.
For each query, the maximum shuffle records read by a single task is reported from the event log.
"""

import json
import re
import sys
import tempfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from apron import catalog
from apron.session import build_session
from apron.sources.extracts import SCHEMAS

NOON = "TIMESTAMP '2026-05-15 12:00:00'"
SKEW_SCENARIOS = {
    "none": {},
    "copies": {},
    "airline": {"airline_id": "'HOT'", "source": "'HUB'"},
    "gate": {"gate_id": "'HOT'", "destination": "'HUB'"},
    "ids": {
        "flight_id": "1",
        "device_id": "'HOT'",
        "source": "'HUB'",
        "destination": "'END'",
    },
    "stand": {"airline_id": "'HOT'", "gate_id": "'HOT'", "device_id": "'HOT'"},
    "nulls": dict.fromkeys(
        ["airline_id", "gate_id", "device_id", "take_off_time"], "NULL"
    ),
    "instant": {"device_id": "'HOT'", "event_start_time": NOON, "received_at": NOON},
}
IGNORED_PLAN_NODES = {"AQEShuffleRead", "Exchange", "WholeStageCodegen"}
SPARK_OPTIONS = {
    "spark.master": "local[8]",
    "spark.driver.memory": "12g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": "org.apache.spark.sql.execution.ui."
    "SparkListenerSQLAdaptiveExecutionUpdate,SparkListenerTaskStart",
}


def write_skewed_tables(source_dir: str, scenario: str, output_dir: Path) -> None:
    """Write a skewed copy of each table as 16 files, so that scans also run as multiple tasks."""
    for table in SCHEMAS:
        scan = f"read_parquet('{source_dir}/{table}.parquet', file_row_number = true)"
        columns = duckdb.sql(f"FROM {scan}").columns[:-1]
        overrides = SKEW_SCENARIOS[scenario]
        if scenario == "copies":
            midpoint = f"(SELECT count(*) // 2 FROM {scan})"
            overrides = {
                c: f"(SELECT {c} FROM {scan} WHERE file_row_number = {midpoint})"
                for c in columns
            }
        projection = ", ".join(
            f"if(hash(file_row_number) % 3 = 0, {overrides.get(c, c)}, {c}) AS {c}"
            for c in columns
        )
        (output_dir / f"{table}.parquet").mkdir()
        for part in range(16):
            query = (
                f"SELECT {projection} FROM {scan} WHERE file_row_number % 16 = {part}"
            )
            duckdb.sql(
                f"COPY ({query}) TO '{output_dir}/{table}.parquet/{part}.parquet'"
            )


def find_largest_tasks(event_log: Path) -> dict[str, tuple[int, int, str]]:
    """Return each query's largest shuffle read as (task rows, stage rows, stage operators)."""
    queries = {}
    operators = {}
    records_read = defaultdict(list)
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                info = event["Stage Info"]
                queries[info["Stage ID"]] = event["Properties"].get("audited.query")
                scopes = (
                    json.loads(rdd["Scope"])
                    for rdd in info["RDD Info"]
                    if "Scope" in rdd
                )
                node_names = {scope["name"].split()[0] for scope in scopes}
                operators[info["Stage ID"]] = ",".join(
                    sorted(node_names - IGNORED_PLAN_NODES)
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                records_read[event["Stage ID"]].append(
                    shuffle_metrics["Total Records Read"]
                )
    largest = defaultdict(lambda: (0, 0, ""))
    for stage, counts in records_read.items():
        largest[queries[stage]] = max(
            largest[queries[stage]], (max(counts), sum(counts), operators[stage])
        )
    return largest


def main(source_dir: str, scenario: str, pattern: str = ".") -> None:
    data_dir, log_dir = (Path(tempfile.mkdtemp(prefix="run-")) for _ in range(2))
    write_skewed_tables(source_dir, scenario, data_dir)
    spark = build_session(
        "apron-skew-audit", SPARK_OPTIONS | {"spark.eventLog.dir": str(log_dir)}
    )
    spark.sparkContext.setLogLevel("ERROR")
    queries = {
        name: query
        for name, query in catalog.queries().items()
        if re.search(pattern, name)
    }

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("audited.query", name)
        queries[name](spark, str(data_dir)).write.format("noop").mode(
            "overwrite"
        ).save()

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run_query, queries))
    spark.stop()

    largest_tasks = find_largest_tasks(next(log_dir.glob("local-*")))
    for name in sorted(queries, key=largest_tasks.__getitem__, reverse=True):
        task_rows, stage_rows, operators = largest_tasks[name]
        print(f"{name:38} {task_rows:>7} of {stage_rows:>7} {operators}")


if __name__ == "__main__":
    main(*sys.argv[1:])
