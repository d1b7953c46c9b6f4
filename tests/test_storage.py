"""Tests for table writes, schema evolution and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from apron import Sources
from apron.scratch import materialize, materialized, repeat_while, create_scratch_dir
from apron.sources.extracts import ROUTES
from apron.sources.table import SchemaConflictError
from apron.sources.warehouse import Layer
from tests.rows import make_source_df, route, values


@pytest.fixture
def plain(warehouse):
    return warehouse.table(Layer.BRONZE, "plain")


@pytest.fixture
def by_day(warehouse):
    return warehouse.table(Layer.BRONZE, "by_day", "day")


def days(spark, *rows):
    return spark.createDataFrame(rows, "day int, amount int")


def failing(rows):
    """Return the DataFrame with an extra task that raises an error when evaluated."""
    error_df = rows.sparkSession.range(1).filter(
        raise_error("made-up failure").isNull()
    )
    return rows.unionByName(error_df.drop("id"), allowMissingColumns=True)


def test_append_allows_new_and_missing_columns(spark, plain):
    plain.append(spark.sql("SELECT 1 AS id, 'x' AS old"))
    report = plain.append(spark.sql("SELECT 'y' AS `new.one`, 2 AS ID"))
    assert (report.rows, report.columns) == (1, ["id", "old", "new.one"])
    assert sorted(map(tuple, plain.read().collect())) == [
        (1, "x", None),
        (2, None, "y"),
    ]


def test_overwrite_keeps_existing_columns_and_replace_drops_them(spark, plain):
    plain.overwrite(spark.sql("SELECT 1 AS id, 'x' AS old"))
    plain.overwrite(spark.sql("SELECT 2 AS id"))
    assert [row.asDict() for row in plain.read().collect()] == [{"id": 2, "old": None}]
    plain.replace(spark.sql("SELECT 'three' AS id"))
    assert [row.asDict() for row in plain.read().collect()] == [{"id": "three"}]


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_type_conflict_raises_before_writing(spark, plain, write):
    plain.append(spark.sql("SELECT 1 AS id"))
    with pytest.raises(SchemaConflictError, match="id is stored as int"):
        getattr(plain, write)(spark.sql("SELECT 'one' AS id"))
    assert values(plain.read(), "id") == [1]


def test_missing_table_raises_but_missing_partition_is_empty(spark, by_day):
    with pytest.raises(FileNotFoundError):
        by_day.read()
    by_day.overwrite_partitions(days(spark, (1, 10)))
    assert by_day.read({"day": 2}).collect() == []
    assert by_day.read({"day": 2}).dtypes == by_day.read().dtypes


def test_overwrite_with_empty_df_clears_only_target_partition(spark, by_day):
    by_day.overwrite_partitions(days(spark, (1, 10), (2, 20)))
    by_day.overwrite(days(spark), {"day": 2})
    assert values(by_day.read(), "day", "amount") == [(1, 10)]


def test_merge_rewrites_only_affected_partitions(spark, by_day):
    def sum_by_day(rows):
        return rows.groupBy("day").agg(F.sum("amount").cast("int").alias("amount"))

    by_day.merge(days(spark, (1, 10), (2, 20), (None, 5)), ["day"], sum_by_day)
    original_files = by_day.read({"day": 1}).inputFiles()
    by_day.merge(days(spark, (2, 1), (3, 30), (None, 1)), ["day"], sum_by_day)
    assert values(by_day.read(), "day", "amount") == [
        (None, 6),
        (1, 10),
        (2, 21),
        (3, 30),
    ]
    assert by_day.read({"day": 1}).inputFiles() == original_files


def test_failed_merge_leaves_table_unchanged(spark, by_day):
    by_day.overwrite_partitions(days(spark, (1, 10)))
    with pytest.raises(Exception, match="made-up failure"):
        by_day.merge(days(spark, (1, 1)), ["day"], failing)
    assert values(by_day.read(), "day", "amount") == [(1, 10)]


def test_insert_missing_treats_nulls_as_equal(spark, by_day):
    assert (
        by_day.insert_missing(days(spark, (None, None), (None, None), (1, 10))).rows
        == 2
    )
    assert (
        by_day.insert_missing(days(spark, (None, None), (1, 10), (1, 11), (1, 11))).rows
        == 1
    )
    assert values(by_day.read(), "day", "amount") == [(None, None), (1, 10), (1, 11)]


def test_insert_missing_can_match_on_key_columns(spark, plain):
    plain.insert_missing(days(spark, (1, 10)), ["day"])
    assert (
        plain.insert_missing(days(spark, (1, 11), (2, 20), (2, 20)), ["day"]).rows == 1
    )
    assert values(plain.read(), "day", "amount") == [(1, 10), (2, 20)]


@pytest.mark.parametrize("write", ["overwrite", "replace"])
@pytest.mark.parametrize("layout", ["plain", "by_day"])
def test_failed_rebuild_leaves_table_unchanged_and_retry_succeeds(
    request, spark, layout, write
):
    table = request.getfixturevalue(layout)
    rebuild = getattr(table, write)
    wider_df = days(spark, (2, 21)).withColumn("note", lit("new"))
    with pytest.raises(Exception, match="made-up failure"):
        rebuild(failing(wider_df))
    assert not table.exists()

    rebuild(days(spark, (1, 10), (2, 20)))
    with pytest.raises(Exception, match="made-up failure"):
        rebuild(failing(wider_df))
    assert values(table.read(), *table.read().columns) == [(1, 10), (2, 20)]

    rebuild(wider_df)
    assert values(table.read(), *table.read().columns) == [(2, 21, "new")]
    rebuild(days(spark))
    assert table.read().isEmpty()


def test_compaction_preserves_rows_and_is_idempotent(spark, by_day):
    for rows in ([(1, 10), (2, 20)], [(1, 10)], [(1, None)]):
        by_day.append_partitions(days(spark, *rows))
    assert by_day.compact().rows == 3
    assert len(compacted_files := sorted(by_day.read().inputFiles())) == 2
    assert values(by_day.read(), "day", "amount") == [
        (1, None),
        (1, 10),
        (1, 10),
        (2, 20),
    ]
    assert (
        by_day.compact().rows == 0
        and sorted(by_day.read().inputFiles()) == compacted_files
    )


def test_sources_can_be_read_from_catalog(spark):
    make_source_df(spark, ROUTES, route()).createOrReplaceGlobalTempView(ROUTES)
    assert values(Sources.in_database(spark, "global_temp").routes, "source") == ["X"]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialized_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == before


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)


def test_repeat_while_keeps_only_last_two_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial = materialize(spark.range(3))
    before = set(checkpoint_dir.iterdir())
    result = repeat_while(
        initial, lambda rows: rows.selectExpr("id + 1 AS id"), col("id") < 6
    )
    after = set(checkpoint_dir.iterdir())
    assert before < after and len(after - before) == 2
    assert (values(initial, "id"), values(result, "id")) == ([0, 1, 2], [6, 7, 8])
