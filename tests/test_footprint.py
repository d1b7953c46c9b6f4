"""Tests for job output size, shuffle volume and partition sizing. All data is synthetic."""

import csv
import gzip
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from apron import catalog, sizing
from apron.operators import analysis, cleaning, joins
from apron.plans import flight_versions
from apron.quality import reconciliation
from apron.scratch import materialize
from apron.sources.extracts import union_feeds
from apron.streaming import matching
from tests.comparison import assert_same_rows, run_sql
from tests.rows import delivery, flight, route, session, values

RUN_DATE = date(2026, 6, 1)


@pytest.fixture
def busy_gate(spark):
    """Return a delivery whose 30 flights and 30 sessions join into 900 gold rows."""
    flights = [flight(i, on="10:00", off="10:50", take_off="11:00") for i in range(30)]
    sessions = [session(device=f"D{i}") for i in range(30)]
    return delivery(spark, flights, sessions, routes=[route(destination='Zü, "a"\nb')])


@pytest.fixture
def shuffles_of(capsys):
    """Return a function listing a plan's hash exchanges, using the final AQE plan if collected."""

    def get_hash_exchanges(df):
        capsys.readouterr()
        df.explain()
        lines = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
        return [
            line for line in lines if "Exchange hash" in line and "Reused" not in line
        ]

    return get_hash_exchanges


def read_sorted_records(paths, opener):
    records = []
    for path in paths:
        with opener(path, "rt", encoding="utf-8", newline="") as file:
            records += [tuple(record.items()) for record in csv.DictReader(file)]
    return sorted(records)


def total_file_size(paths):
    return sum(path.stat().st_size for path in paths)


def test_tables_and_intermediate_results_use_zstd_compression(warehouse, busy_gate):
    warehouse.silver_flights.overwrite(busy_gate.flights)
    for df in (warehouse.silver_flights.read(), materialize(busy_gate.flights)):
        footer = pq.read_metadata(urlparse(max(df.inputFiles())).path)
        assert footer.row_group(0).column(0).compression == "ZSTD"


def test_gold_deduplicates_without_extra_shuffle(busy_gate, shuffles_of):
    flights = cleaning.with_flight_metrics(busy_gate.flights)
    equipment = cleaning.with_equipment_usage(union_feeds(busy_gate.feeds))
    duplicated_inputs = (df.union(df) for df in (flights, equipment, busy_gate.routes))
    df = analysis.comprehensive_analysis(*duplicated_inputs)
    assert df.count() == 900
    assert not [
        line for line in shuffles_of(df) if "device_id" in line or "flight_id" in line
    ]


@pytest.mark.parametrize("key", ["1", "CAST(NULL AS int)"])
def test_skewed_left_side_is_deduplicated_before_tiled_join(spark, shuffles_of, key):
    left = materialize(
        spark.range(200_000).selectExpr(f"{key} AS key", "id % 2 AS flooded")
    )
    right = spark.range(3).selectExpr("CAST(id AS int) AS key")
    joined = joins.tiled_left_join(left, right, ["key"], distinct=True)
    assert any("flooded" in line for line in shuffles_of(joined))
    assert values(joined, "flooded") == [0, 1]


def test_fan_out_join_scales_partition_count_to_output_size(spark):
    df = spark.range(40_000).selectExpr("id % 200 AS key", "id AS a")
    joined = joins.tiled_left_join(df, df.toDF("key", "b"), ["key"])
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8_000_000 and max(partition_sizes) < 1_200_000


def test_routes_are_shuffled_only_for_join(busy_gate, shuffles_of):
    joined = analysis.join_routes(
        busy_gate.flights, busy_gate.routes.union(busy_gate.routes)
    )
    assert not [line for line in shuffles_of(joined) if "destination" in line]
    assert values(joined, "flight_id") == list(range(30))


def test_skewed_right_side_is_deduplicated_before_join(spark, shuffles_of):
    right = spark.range(600_000).selectExpr("id div 599999 AS key", "id % 2 AS flooded")
    joined = joins.left_join_distinct(spark.range(3).toDF("key"), right, ["key"])
    assert any("flooded" in line for line in shuffles_of(joined))
    assert values(joined, "key", "flooded") == [(0, 0), (0, 1), (1, 1), (2, None)]


def test_only_keys_that_may_exceed_tile_size_are_sketched(spark):
    small = spark.range(1000).selectExpr("id % 100 AS key", "id")
    observation = Observation()
    assert joins.plan_stripes(small, small, ["key"], load=observation).isEmpty()
    assert observation.get == {"stripe_rows": 0, "joined_rows": 10_000}
    skewed = small.union(spark.range(5000).selectExpr("7 AS key", "id"))
    assert values(joins.plan_stripes(small, skewed, ["key"]), "key") == [7]


def test_single_partition_table_is_written_without_sort(
    spark, warehouse, monkeypatch, capsys
):
    df = spark.range(10)
    get_writer = type(df).write.fget
    monkeypatch.setattr(
        type(df), "write", property(lambda self: self.explain() or get_writer(self))
    )
    assert warehouse.silver_routes.overwrite(df).rows == 10
    plan = capsys.readouterr().out
    assert "all AS table_part" in plan.split("CollectMetrics")[0]


@pytest.mark.parametrize(
    ("max_points", "kept"), [(0, [100, 100]), (5, [1, 100]), (99, [1, 50])]
)
def test_pruning_limits_join_state_reloaded_for_late_row(spark, max_points, kept):
    columns = ("'A' AS airline_id", "string(id % 100) AS gate_id", "id div 100 AS cell")
    state = spark.range(1200).selectExpr(*columns)
    batch = spark.range(1200).filter("id = 7 OR id >= 1150").selectExpr(*columns)
    pruned = matching.prune_join_state(state, batch, max_points)
    assert values(pruned.groupBy("cell").count(), "count") == kept
    assert batch.subtract(pruned).isEmpty()


def test_likely_matches_include_null_keys_without_shuffle(spark, shuffles_of):
    df = spark.range(1000).selectExpr("nullif(id, 3) AS key", "id")
    lookup_keys = spark.createDataFrame([(None,), (7,), (7,), (5000,)], "key int")
    with joins.likely_matches(df, lookup_keys, ["key"]) as matches:
        assert values(matches, "id") == [3, 7] and not shuffles_of(matches)


@pytest.mark.parametrize(
    "name",
    [
        "device_overlapping_sessions",
        "route_equipment_usage",
        "discarded_session_recovery",
        "flight_equipment_coverage",
        "stitched_sessions",
        "orphan_sessions",
        "ground_power_hookup_lag",
        "gate_ground_power_outages",
    ],
)
def test_large_input_increases_shuffle_partitions_without_changing_results(
    spark, awkward_dir, monkeypatch, shuffles_of, name
):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    shuffles = []
    original_conf = spark.conf.getAll

    def materialize_spy(df):
        shuffles.extend(shuffles_of(df))
        return materialize(df)

    monkeypatch.setattr(sizing, "_input_bytes", lambda _: num_tasks * sizing.TASK_BYTES)
    monkeypatch.setattr(sizing, "materialize", materialize_spy)
    df = catalog.queries()[name](spark, awkward_dir)
    assert shuffles and all(f", {4 * num_tasks})" in line for line in shuffles)
    assert spark.conf.getAll == original_conf
    assert_same_rows(df, run_sql(catalog.sql_definitions()[name], awkward_dir))


def test_input_file_size_determines_partition_count(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "100% odd+name")
    spark.range(100_000).select(xxhash64("id").alias("key")).write.parquet(folder)

    @sizing.in_small_tasks
    def count_rows_per_partition(df):
        return df.distinct().groupBy(spark_partition_id().alias("task")).count()

    assert (
        max(values(count_rows_per_partition(spark.read.parquet(folder)), "count"))
        > 20_000
    )
    cores = max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(sizing, "TASK_BYTES", 400_000 // cores)
    partition_sizes = values(
        count_rows_per_partition(spark.read.parquet(folder)), "count"
    )
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 10_000


def test_rows_excluded_from_gold_are_aggregated_without_per_row_grouping(spark):
    columns = ("'A' AS airline_id", "id", "if(id < 3, NULL, 'no_flight') AS _obstacle")
    groups = reconciliation._count_row_copies(
        spark.range(1000).selectExpr(*columns), col("id")
    )
    expected = [(1, None)] * 3 + [(997, sum(range(3, 1000)))]
    assert values(groups, "_copies", "_lost_seconds") == expected


def test_flight_versions_shuffle_by_slice_once(busy_gate, shuffles_of):
    flights = materialize(
        busy_gate.flights.withColumn("received_at", col("take_off_time"))
    )
    versions = flight_versions.build_flight_versions(flights)
    assert len(versions.collect()) == 30
    assert len([line for line in shuffles_of(versions) if "_slice" in line]) == 1
