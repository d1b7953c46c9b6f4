"""Streaming jobs that build bronze, silver and hourly tables from the equipment feeds."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from apron.columns import LOAD_DATE, SESSION_COLUMNS
from apron.concurrency import run_concurrently
from apron.functions.periods import to_month_label, to_run_date
from apron.functions.times import (
    DAY,
    HOUR,
    seconds_to_minutes,
    to_epoch_period,
    seconds_between,
    from_epoch_seconds,
)
from apron.operators import facts
from apron.operators.cleaning import with_equipment_usage, union_tagged
from apron.operators.facts import SESSION_SPAN
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table
from apron.sources.warehouse import Layer, Warehouse
from apron.streaming.batches import fold_batch, checkpointed_writer

_HOURLY_KEY = ("hour_start", "type_of_event", "airline_id")


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the bronze table for both streamed feeds, partitioned by feed and arrival month."""
    return warehouse.table(Layer.BRONZE, "equipment_stream", "feed", "load_month")


def ingest_feeds(
    feeds: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    """Append incoming rows to ``bronze_table`` with the same load metadata as the daily run.

    Spark's file sink logs the files of each committed batch and readers see only those files, so a
    restart neither loses nor duplicates rows.
    """
    table = bronze_table(warehouse)
    tagged_df = union_tagged(feeds, "feed")
    bronze_df = tagged_df.select(
        "feed",
        to_month_label("received_at").alias("load_month"),
        *(name for name in tagged_df.columns if name != "feed"),
        to_run_date("received_at").alias(LOAD_DATE),
    )
    writer = checkpointed_writer(table.admit(bronze_df), warehouse, table.name)
    return (
        writer.format("parquet")
        .partitionBy(*table.partition_by)
        .option("path", table.path)
    )


def session_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated sessions in local time, with usage and flag."""
    return warehouse.table(
        Layer.SILVER, "live_sessions", day=to_date("event_start_time")
    )


def deduplicate_sessions(
    equipment_df: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Insert new sessions into ``session_table``, dropping duplicates however late they arrive."""
    table = session_table(warehouse)
    sessions_df = with_equipment_usage(equipment_df.select(*SESSION_COLUMNS), rules)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.insert_missing(batch_df)

    return checkpointed_writer(sessions_df, warehouse, table.name).foreachBatch(
        process_batch
    )


def hourly_table(warehouse: Warehouse) -> Table:
    """Return the table of running totals by local start hour, event type and airline."""
    return warehouse.table(
        Layer.GOLD, "hourly_equipment_usage", day=to_date("hour_start")
    )


def untimely_table(warehouse: Warehouse) -> Table:
    """Return the table of raw feed rows quarantined by ``track_hourly_usage``."""
    return warehouse.table(Layer.SILVER, "untimely_equipment_rows", "batch")


def track_hourly_usage(
    equipment_df: DataFrame,
    warehouse: Warehouse,
    max_lag_seconds: int = DAY,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Aggregate on-time rows that have an airline into ``hourly_table``, without deduplicating.

    A row is on time if it was received within ``max_lag_seconds`` after its session started. This
    depends only on the row itself, so the totals are independent of arrival order.
    """
    lag_seconds = seconds_between("event_start_time", "received_at")
    is_on_time = coalesce(lag_seconds.between(0, max_lag_seconds), lit(False))
    is_normal = facts.is_duration_within(SESSION_SPAN, rules.usage)
    metrics = {
        "normal_rows": is_normal.cast("long"),
        "normal_seconds": when(is_normal, facts.length(SESSION_SPAN)).otherwise(0),
        "abnormal_rows": (~is_normal).cast("long"),
    }
    aggregates = [F.sum(name).alias(name) for name in metrics]
    usage_table = hourly_table(warehouse)
    quarantine_table = untimely_table(warehouse)

    def with_minutes(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("normal_mins", seconds_to_minutes("normal_seconds"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usage_df = (
            batch_df.filter(is_on_time & isnotnull("airline_id"))
            .select(
                "type_of_event",
                "airline_id",
                *facts.as_local_seconds(rules, *SESSION_SPAN),
            )
            .withColumns(
                {
                    "hour_start": from_epoch_seconds(
                        to_epoch_period("start", HOUR) * HOUR
                    ),
                    **metrics,
                }
            )
        )
        write_tasks = [
            partial(
                fold_batch,
                usage_table,
                usage_df,
                batch_id,
                _HOURLY_KEY,
                aggregates,
                with_minutes,
            ),
            partial(
                quarantine_table.overwrite,
                batch_df.filter(~is_on_time),
                {"batch": batch_id},
            ),
        ]
        run_concurrently(warehouse.spark, write_tasks)

    return checkpointed_writer(equipment_df, warehouse, usage_table.name).foreachBatch(
        process_batch
    )


def read_hourly_usage(warehouse: Warehouse) -> DataFrame:
    """Read ``hourly_table`` without its internal columns."""
    totals_df = hourly_table(warehouse).read()
    return totals_df.select(*_HOURLY_KEY, "normal_rows", "normal_mins", "abnormal_rows")
