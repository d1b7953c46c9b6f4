"""Backfill, repartition and repair multiple days of equipment data at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from apron.columns import LOAD_DATE, SESSION_COLUMNS, SESSION_TIMES
from apron.functions.periods import (
    validate_month_label,
    to_load_month,
    to_month_label,
    to_run_date,
)
from apron.operators.cleaning import to_local_times
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse

UNKNOWN_MONTH = "unknown"


def add_load_metadata_by_arrival(df: DataFrame) -> DataFrame:
    """Set each feed row's load date to that of the daily run that would have loaded it."""
    return df.withColumn(LOAD_DATE, to_run_date("received_at"))


def backfill_feed(warehouse: Warehouse, feed: str, df: DataFrame) -> WriteReport:
    """Load any number of complete daily deliveries into the monthly bronze partitions in one pass.

    Only the run dates present in the input are overwritten.
    """
    return warehouse.bronze_feed(feed).overwrite_partitions(
        add_load_metadata_by_arrival(df)
    )


def daily_loads(warehouse: Warehouse, feed: str) -> DataFrame:
    """Count a feed's stored rows and distinct devices per run date."""
    return (
        warehouse.bronze_feed(feed)
        .read()
        .groupBy(LOAD_DATE)
        .agg(
            count("*").alias("row_count"), count_distinct("device_id").alias("devices")
        )
        .select(
            LOAD_DATE,
            to_load_month(LOAD_DATE).alias("load_month"),
            "row_count",
            "devices",
        )
    )


def repair_month(warehouse: Warehouse, feed: str, month: str) -> DataFrame:
    """Restore the run dates of a month whose row counts differ from the daily backups.

    Returns each backed-up date with its row counts in the backup and before and after the repair,
    and the ``action``: ``restored`` if missing, ``replaced`` if mismatched, otherwise ``kept``.
    """
    table = warehouse.bronze_feed(feed)
    partition = {"load_month": validate_month_label(month)}
    backups = warehouse.backup(feed).read().filter(to_load_month(LOAD_DATE) == month)

    def count_by_load_date(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(LOAD_DATE).agg(count("*").alias(alias))

    action = (
        when(col("rows_before") == 0, "restored")
        .when(col("rows_before") == col("backup_rows"), "kept")
        .otherwise("replaced")
    )
    reconciliation = materialize(
        count_by_load_date(backups, "backup_rows")
        .join(
            count_by_load_date(table.read(partition), "rows_before"), LOAD_DATE, "left"
        )
        .fillna(0)
        .withColumn("action", action)
    )
    # Safe to collect: a month has at most 31 run dates.
    dates_to_repair = [
        row[LOAD_DATE] for row in reconciliation.filter("action != 'kept'").collect()
    ]
    if dates_to_repair:
        table.overwrite_partitions(backups.filter(col(LOAD_DATE).isin(dates_to_repair)))
    return (
        reconciliation.join(
            count_by_load_date(table.read(partition), "rows_after"), LOAD_DATE, "left"
        )
        .fillna(0)
        .select(LOAD_DATE, "backup_rows", "rows_before", "rows_after", "action")
    )


def event_month_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated sessions, partitioned by start month in local time."""
    return warehouse.table(Layer.SILVER, "sessions_by_event_month", "event_month")


def sessions_by_event_month(
    equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated sessions in local time with event month, first arrival and ``copies``."""
    sessions = equipment.groupBy(*SESSION_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"), count("*").alias("copies")
    )
    return to_local_times(sessions, SESSION_TIMES, rules).select(
        *SESSION_COLUMNS,
        coalesce(to_month_label("event_start_time"), lit(UNKNOWN_MONTH)).alias(
            "event_month"
        ),
        to_month_label("first_received_at").alias("load_month"),
        "first_received_at",
        "copies",
    )


def rebuild_event_month_partitions(
    warehouse: Warehouse,
    equipment: DataFrame,
    month: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> WriteReport:
    """Rebuild ``event_month_table``, or a single month partition of it, from all feed rows.

    Bronze is partitioned by arrival time, which puts late and resent rows in the wrong month.
    """
    table = event_month_table(warehouse)
    sessions = sessions_by_event_month(equipment, rules)
    if month is None:
        return table.overwrite(sessions)
    if month != UNKNOWN_MONTH:
        validate_month_label(month)
    return table.overwrite(
        sessions.filter(col("event_month") == month), {"event_month": month}
    )
