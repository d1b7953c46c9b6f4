"""Tests for shuffle file cleanup after successful and failed writes. All data is synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from apron.scratch import materialize
from tests.rows import delivery, flight, session


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that waits up to 10s for cleanup, then returns new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder) for folder in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        }

    def poll_remaining_files():
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    return poll_remaining_files


@pytest.fixture
def shuffled(spark):
    return (
        spark.range(1000)
        .groupBy(expr("id % 100 AS key"))
        .count()
        .repartition(3, "count")
    )


def test_successful_write_cleans_up_shuffle_files(
    spark, warehouse, shuffled, new_shuffle_files
):
    original_conf = spark.conf.getAll
    assert warehouse.silver_routes.overwrite(shuffled).rows == 100
    materialized = materialize(shuffled)
    assert not new_shuffle_files()
    assert materialized.count() == 100 and spark.conf.getAll == original_conf


def test_failed_write_cleans_up_shuffle_files(
    spark, warehouse, shuffled, new_shuffle_files
):
    original_conf = spark.conf.getAll
    failing_expr = expr("if(key = 7, raise_error('made-up'), key)")
    with pytest.raises(Exception, match="made-up"):
        warehouse.silver_routes.overwrite(shuffled.withColumn("key", failing_expr))
    assert not new_shuffle_files()
    assert spark.conf.getAll == original_conf
