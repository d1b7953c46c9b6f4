"""Inactivity alerts for devices that have stopped reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from apron.columns import DEVICE_KEY
from apron.functions.times import HOUR, from_epoch_seconds
from apron.operators import facts
from apron.operators.intervals import merge_intervals
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table
from apron.sources.warehouse import Layer, Warehouse
from apron.streaming.batches import checkpointed_writer

_ACTIVITY_SPAN = ("first_sign", "last_sign")


def alert_table(warehouse: Warehouse) -> Table:
    """Return the alert table, with one row per inactivity gap."""
    return warehouse.table(Layer.GOLD, "device_silence_alerts")


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read open and closed alerts. ``resumed_at`` is null while a device is still inactive."""
    return alert_table(warehouse).read()


def monitor_inactivity(
    equipment_df: DataFrame,
    warehouse: Warehouse,
    timeout_hours: int = 48,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Open an alert when a device's inactivity exceeds ``timeout_hours``; close it on resumption.

    The current time is the latest received timestamp across all devices, so an alert opens without
    waiting for the inactive device. State is stored as activity intervals: one row per device plus
    one per alert. Events are merged into these intervals, so they may be duplicated or out of
    order, and a late event shortens, splits or retracts the alert it falls within.
    """
    output_table = alert_table(warehouse)
    timeout_seconds = timeout_hours * HOUR
    state_table = warehouse.table(Layer.SILVER, "device_active_spells")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        intervals_df = (
            batch_df.unionByName(state_table.read())
            if state_table.exists()
            else batch_df
        )
        state_table.overwrite(
            merge_intervals(
                intervals_df, DEVICE_KEY, _ACTIVITY_SPAN, max_gap=timeout_seconds
            ).drop("pieces")
        )
        output_table.overwrite(
            _find_inactivity_gaps(state_table.read(), timeout_seconds)
        )

    events_df = equipment_df.select(
        *DEVICE_KEY, *facts.as_local_seconds(rules, "received", "received")
    )
    return checkpointed_writer(
        events_df.toDF(*DEVICE_KEY, *_ACTIVITY_SPAN), warehouse, output_table.name
    ).foreachBatch(process_batch)


def _find_inactivity_gaps(intervals_df: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return gaps after activity intervals that exceed the timeout, excluding null device IDs."""
    (latest_received,) = intervals_df.agg(F.max("last_sign")).first()
    next_interval_start = lead("first_sign").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("first_sign")
    )
    gap_seconds = coalesce("resumed", lit(latest_received).cast("long")) - col(
        "last_sign"
    )
    return (
        intervals_df.withColumn("resumed", next_interval_start)
        .filter(isnotnull("device_id") & (gap_seconds > timeout_seconds))
        .select(
            *DEVICE_KEY,
            from_epoch_seconds("last_sign").alias("silent_from"),
            from_epoch_seconds("resumed").alias("resumed_at"),
            (gap_seconds / HOUR).alias("silent_hours"),
        )
    )
