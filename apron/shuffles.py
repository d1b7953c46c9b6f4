"""Shuffle file cleanup that frees executor disk space as soon as a write finishes."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous config values, one per active write. Concurrent writes can finish
# in any order, so the last to finish restores the value saved by the first to start.
_found: dict[SparkSession, list[str | None]] = {}
_ORIGINAL_CONF_LOCK = Lock()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, whether it succeeds or fails.

    Otherwise the files remain until their plan is garbage collected, so a job with many writes or
    retries needs disk space for all its shuffles at once. The config is session-wide: any query
    that runs concurrently must recompute its shuffles if it is executed again.
    """
    with _ORIGINAL_CONF_LOCK:
        _found.setdefault(spark, []).append(spark.conf.get(_SHUFFLE_CLEANUP_CONF, None))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ORIGINAL_CONF_LOCK:
            previous_value = _found[spark].pop()
            if not _found[spark]:
                del _found[spark]
            if previous_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
