"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "apron", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        # Optimize skewed joins even if that introduces an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Let a task write both gold partitions concurrently instead of sorting its whole output.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        # Capturing each expression's Python call site makes plan building several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(options or {})
    )
    return builder.getOrCreate()
