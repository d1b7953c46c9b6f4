"""The landing zone, where source systems write Parquet files to ``<landing_dir>/<table>``."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from apron.concurrency import run_concurrently
from apron.scratch import create_scratch_dir
from apron.sources.extracts import SCHEMAS, Sources


def open_landing(spark: SparkSession, landing_dir: str) -> Sources:
    """Return the source tables as file streams, read with their declared schemas."""
    return Sources(
        lambda name: spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{landing_dir}/{name}"
        )
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming job from its checkpoint, process all available files, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    batches_by_table: Mapping[str, Sequence[DataFrame]],
    build_writer: Callable[[Sources], DataStreamWriter],
) -> None:
    """Replay stored data through a streaming job, one batch of each table at a time.

    The job stops after each round of batches and resumes from its checkpoint for the next.
    """
    landing_dir = create_scratch_dir(spark)
    for batch_dfs in zip(*batches_by_table.values(), strict=True):
        write_tasks = [
            partial(df.write.parquet, f"{landing_dir}/{name}", mode="append")
            for name, df in zip(batches_by_table, batch_dfs)
        ]
        run_concurrently(spark, write_tasks)
        run_available_now(build_writer(open_landing(spark, landing_dir)))
