"""Tests for the physical plan properties that determine performance at scale."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from apron import Sources
from apron.operators import analysis, cleaning, intervals, joins
from apron.operators.loading import is_after_mark
from apron.reports import gates, ground_power
from apron.sources.extracts import FLIGHTS, ROUTES
from tests.rows import equipment, flight, make_source_df, route, session


@pytest.fixture
def large(spark):
    """Return a SparkSession that plans queries on small tables as if they were large."""
    new_session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in settings.items():
        new_session.conf.set(f"spark.sql.{name}", value)
    return new_session


@pytest.fixture
def sources(large, sample_dir):
    return Sources.in_folder(large, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def build_silver_frames(sources):
    return (
        cleaning.with_flight_metrics(sources.flights),
        cleaning.with_equipment_usage(sources.equipment),
        cleaning.localize_route_times(sources.routes),
    )


def largest_task_share(df):
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, size, column):
    return spark.range(size, numPartitions=16).selectExpr(
        "id % 2 * id AS key", f"id AS {column}"
    )


def test_silver_plans_have_no_shuffle_or_python_udfs(sources, plan_of):
    for df in build_silver_frames(sources):
        plan = plan_of(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_high_water_mark_filter_is_pushed_down_to_parquet_scan(sources, plan_of):
    plan = plan_of(
        sources.flights.filter(is_after_mark(date(2026, 5, 10))), "formatted"
    )
    assert "GreaterThanOrEqual(estimated_time_of_departure,2026-05-11" in plan


def test_gold_plan_has_no_shuffle_or_aggregate_after_fan_out_join(sources, plan_of):
    plan = plan_of(analysis.comprehensive_analysis(*build_silver_frames(sources)))
    post_join_plan, join_plan = plan.split("SortMergeJoin", 1)
    assert "gate_id" in join_plan.splitlines()[0]
    assert "Exchange" not in post_join_plan and "Aggregate" not in post_join_plan


def test_interval_joins_use_equi_joins_and_column_pruning(sources, plan_of):
    coverage = ground_power.stay_coverage(sources.flights, sources.equipment)
    for df in (gates.conflicts(sources.flights), coverage):
        plan = plan_of(df, "formatted")
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "remarks" not in plan and "touch_down_time" not in plan
        (join_line,) = (line for line in plan_of(df).splitlines() if "Join" in line)
        assert "_cell" in join_line.split("]")[0] and plan_of(df).count("FileScan") == 2


def test_longest_overlap_scales_near_linearly_on_hot_key(spark):
    def count_candidates_and_pairs(size):
        start = "pmod(hash(id), 36000)"
        df = spark.range(size).selectExpr(
            "id % 3 * id", start, f"{start} + 3000 + id % 900"
        )
        args = (df.toDF("key", "a", "b"), df.toDF("key", "c", "d"), ["key"], "ab", "cd")
        candidates = intervals.longest_overlap_candidates(*args, col("d"))
        return candidates.count(), intervals.overlap_join(*args).count()

    (small_count, small_pairs), (large_count, large_pairs) = count_candidates_and_pairs(
        1500
    ), count_candidates_and_pairs(15_000)
    assert large_pairs > 90 * small_pairs and large_count < 14 * small_count


def test_null_keys_are_distributed_but_not_treated_as_hot_keys(large):
    df = make_skewed_df(large, 6000, "a").withColumn("key", nullif("key", lit(0)))
    assert joins.plan_stripes(df, df, ["key"]).isEmpty()
    assert (
        largest_task_share(joins.tiled_left_join(df, df.toDF("key", "b"), ["key"]))
        < 0.15
    )


def test_tiled_left_join_distributes_hot_key_output(large):
    left = make_skewed_df(large, 600, "a")
    right = make_skewed_df(large, 600, "b")
    assert largest_task_share(left.join(right, "key", "left")) > 0.9
    assert (
        largest_task_share(joins.tiled_left_join(left, right, ["key"], tile_rows=20))
        < 0.15
    )


def test_gold_distributes_hot_gate_even_with_small_inputs(spark):
    flights = make_source_df(
        spark, FLIGHTS, *map(flight, range(1600)), flight(gate="quiet")
    )
    sessions = equipment(spark, *(session(device=str(i)) for i in range(1600)))
    gold = analysis.comprehensive_analysis(
        cleaning.with_flight_metrics(flights),
        cleaning.with_equipment_usage(sessions),
        make_source_df(spark, ROUTES, route()),
    )
    assert gold.count() == 1600 * 1600 + 1
    assert largest_task_share(gold) < 0.6


def test_lookup_join_splits_hot_key_when_joining_group_totals(large):
    df = make_skewed_df(large, 100_000, "amount")
    totals = df.groupBy("key").agg(F.sum("amount").alias("total"))
    predicate = "amount <= total"
    assert largest_task_share(df.join(totals, "key").filter(predicate)) > 0.5
    assert (
        largest_task_share(joins.lookup_join(df, totals, ["key"]).filter(predicate))
        < 0.15
    )
