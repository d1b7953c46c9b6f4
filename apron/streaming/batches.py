"""Helpers for applying micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Warehouse

LAST_BATCH = "last_batch"


def checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the warehouse.

    The checkpoint and the job's tables must be kept or dropped together.
    """
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.folder("streams", name)
    )


def fold_batch(
    table: Table,
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> WriteReport:
    """Merge a micro-batch into a table of running aggregates with one row per key.

    Each row stores the ID of the last batch that updated it. Batches already applied to a row are
    skipped, which prevents double counting when a batch is replayed after a failure.

    Args:
        aggregates: Sum, min or max expressions, each aliased to the name of its input column.
        finish: Transform that adds columns derived from the aggregates.
    """
    increments_df = batch.groupBy(*keys).agg(*aggregates)
    is_existing_row = isnotnull(LAST_BATCH)
    is_new_batch = (
        coalesce(F.max(LAST_BATCH).over(Window.partitionBy(*keys)), lit(-1)) < batch_id
    )
    last_batch_id = F.max(coalesce(LAST_BATCH, lit(batch_id))).alias(LAST_BATCH)

    def merge_aggregates(df: DataFrame) -> DataFrame:
        eligible_df = df.withColumn("_counts", is_existing_row | is_new_batch).filter(
            "_counts"
        )
        return finish(eligible_df.groupBy(*keys).agg(*aggregates, last_batch_id))

    return table.merge(
        increments_df.withColumn(LAST_BATCH, lit(None).cast("long")),
        keys,
        merge_aggregates,
    )
