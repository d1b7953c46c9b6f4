"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from apron import files
from apron.shuffles import released_shuffles

# The data is mostly timestamps and IDs, which compress poorly with Spark's default, Snappy.
PARQUET_CODEC = "zstd"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is shared by all executors and lasts until the application exits."""
    return files.create_temporary_folder(spark, _get_shared_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage, so the rows are computed once and survive executor loss. It also
    gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running streams don't accumulate files."""
    with files.temporary_folder(
        rows.sparkSession, _get_shared_dir(rows.sparkSession)
    ) as scratch_dir:
        yield _write_and_reload(rows, scratch_dir)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching ``condition`` in the same pass."""
    return _write_and_count(rows, condition, create_scratch_dir(rows.sparkSession))


def repeat_while(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``step`` at least once, iterating on its result until no row matches ``condition``.

    Each iteration is materialized, but only the latest two results are retained.
    """
    scratch_dirs = files.rotate_temporary_folders(
        rows.sparkSession, _get_shared_dir(rows.sparkSession)
    )
    while True:
        rows, remaining_count = _write_and_count(
            step(rows), condition, next(scratch_dirs)
        )
        if not remaining_count:
            return rows


def _write_and_count(
    rows: DataFrame, condition: Column, scratch_dir: str
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = _write_and_reload(
        rows.observe(observation, count_if(condition).alias("rows")), scratch_dir
    )
    return materialized_df, observation.get["rows"]


def _write_and_reload(rows: DataFrame, scratch_dir: str) -> DataFrame:
    with released_shuffles(rows.sparkSession):
        rows.write.parquet(f"{scratch_dir}/rows", compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs on a single machine, so the system temp directory is sufficient.
    return f"file://{tempfile.gettempdir()}"
