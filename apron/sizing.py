"""Partition sizing that keeps the data per task constant as the input grows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import wraps
from threading import RLock
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from apron import files
from apron.scratch import materialize

P = ParamSpec("P")

# Target compressed bytes per task. Narrow rows of IDs and seconds expand about 20x in a stage's
# hash tables and sorts, which Spark's 64 MB and 128 MB defaults do not account for.
TASK_BYTES = 8 << 20

_FILE_SAMPLE_SIZE = 64

# Spark config is session-wide, so overrides from concurrent jobs must be serialized.
_SETTINGS_LOCK = RLock()


def in_small_tasks(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame function to run in tasks of about ``TASK_BYTES`` each.

    If the input files exceed that size per core, the result is materialized eagerly with scan and
    shuffle partitions sized to match. Otherwise it stays lazy. Unlike manual repartitioning, this
    preserves partial aggregation and skew join optimization.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        inputs = [
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ]
        with small_tasks(inputs) as is_large:
            result_df = job(*args, **kwargs)
            return materialize(result_df) if is_large else result_df

    return wrapper


@contextmanager
def small_tasks(inputs: Sequence[DataFrame]) -> Iterator[bool]:
    """Apply ``in_small_tasks`` partition sizing to a block that writes its own result.

    Yields whether the inputs are large enough to trigger the override.
    """
    spark = inputs[0].sparkSession
    tasks = _input_bytes(inputs) // TASK_BYTES
    is_large = tasks > spark.sparkContext.defaultParallelism
    with _override_parallelism(spark, tasks) if is_large else nullcontext():
        yield is_large


def _input_bytes(inputs: Sequence[DataFrame]) -> int:
    """Return the total input file size, estimated from an evenly spaced sample for many files."""
    paths = sorted({path for df in inputs for path in df.inputFiles()})
    sampled_paths = paths[:: 1 + len(paths) // _FILE_SAMPLE_SIZE]
    sampled_bytes = sum(
        files.get_file_size(inputs[0].sparkSession, path) for path in sampled_paths
    )
    return sampled_bytes * len(paths) // max(len(sampled_paths), 1)


@contextmanager
def _override_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Size scan and shuffle partitions for the given task count, restoring the config on exit."""
    # Shuffled rows are larger than stored ones, and AQE coalesces partitions that turn out small.
    num_partitions = max(4 * tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    overrides = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TASK_BYTES // 8,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    with _SETTINGS_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
