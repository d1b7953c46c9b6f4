"""Load archived flights, whose six timestamp columns arrive as strings and may be malformed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnull, lit, nullif, trim, when

from apron.columns import FLIGHT_COLUMNS, FLIGHT_TIMES
from apron.concurrency import run_concurrently
from apron.functions.times import to_local_time, parse_timestamp
from apron.operators.cleaning import with_flight_metrics
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import SchemaConflictError, Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse


def typed_table(warehouse: Warehouse) -> Table:
    """Return the table of archived flights with no malformed timestamps, in local time."""
    return warehouse.table(Layer.SILVER, "flight_schedule_archive")


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of malformed archived flights, with raw strings and ``bad_columns``."""
    return warehouse.table(Layer.SILVER, "flight_schedule_archive_quarantine")


def with_bad_columns(archive: DataFrame) -> DataFrame:
    """Add ``bad_columns``: the non-blank timestamp columns that fail to parse, or null if none."""
    missing_columns = [name for name in FLIGHT_COLUMNS if name not in archive.columns]
    if missing_columns:
        raise SchemaConflictError(f"The archive lacks the columns {missing_columns}")
    parse_failures = (
        when((trim(name) != "") & parse_timestamp(name).isNull(), name)
        for name in FLIGHT_TIMES
    )
    flagged = archive.withColumn("bad_columns", concat_ws(",", *parse_failures))
    return flagged.withColumn("bad_columns", nullif("bad_columns", lit("")))


def load_archive(
    warehouse: Warehouse, archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> list[WriteReport]:
    """Load valid rows into the typed table and quarantine malformed rows instead of failing."""
    flagged = with_bad_columns(archive)
    is_valid = isnull("bad_columns")
    typed = _with_local_times(flagged.filter(is_valid).drop("bad_columns"), rules)
    writes = [
        partial(typed_table(warehouse).overwrite, typed),
        partial(quarantine_table(warehouse).overwrite, flagged.filter(~is_valid)),
    ]
    return run_concurrently(warehouse.spark, writes)


def read_archive(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Union the typed and quarantine tables and add ``status``; malformed times become null."""
    loaded = typed_table(warehouse).read().withColumn("status", lit("loaded"))
    quarantined = _with_local_times(quarantine_table(warehouse).read(), rules)
    return loaded.unionByName(
        quarantined.withColumn("status", lit("quarantined")), allowMissingColumns=True
    )


def archive_turnarounds(archive: DataFrame, rules: Rules) -> DataFrame:
    """Return archived flights in local time with turnaround and flag; malformed times become null.

    A region-based source time zone keeps turnarounds correct across DST transitions. Ambiguous
    timestamps are treated as summer time, and nonexistent ones as standard time.
    """
    parsed = archive.withColumns({name: parse_timestamp(name) for name in FLIGHT_TIMES})
    return with_flight_metrics(parsed, rules).drop(
        "delay_in_arrival", "delay_in_departure"
    )


def _with_local_times(archive: DataFrame, rules: Rules) -> DataFrame:
    return archive.withColumns(
        {name: to_local_time(parse_timestamp(name), rules) for name in FLIGHT_TIMES}
    )
