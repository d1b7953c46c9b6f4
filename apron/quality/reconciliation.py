"""Source-to-gold reconciliation: whether each source row reached gold, and if not, why."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from apron.columns import (
    EQUIPMENT_JOIN_KEY,
    FLIGHT_COLUMNS,
    ROUTE_JOIN_KEY,
    SESSION_TIMES,
    quoted,
)
from apron.functions.periods import validate_month_label, to_month_label
from apron.functions.times import seconds_to_minutes, seconds_between
from apron.operators.analysis import deduplicate_sessions
from apron.operators.audit import stack
from apron.operators.cleaning import union_tagged
from apron.operators.joins import lookup_join
from apron.scratch import materialize
from apron.sources.extracts import FEEDS, FLIGHTS, ROUTES, Delivery
from apron.sources.table import Table
from apron.sources.warehouse import Layer, Warehouse

logger = logging.getLogger(__name__)

IN_GOLD = "in_gold"

# Columns that may differ when a row is redelivered.
_DELIVERY_METADATA_COLUMNS = ("received_at", "remarks")


def difference_table(warehouse: Warehouse) -> Table:
    """Return the table of count mismatches from the last reconciliation; empty if none."""
    return warehouse.table(Layer.GOLD, "reconciliation_differences")


def reconcile(warehouse: Warehouse, delivery: Delivery, month: str) -> DataFrame:
    """Write and log count mismatches against stored gold, then return the ``account`` result."""
    outcomes = materialize(account(delivery, month))
    table = difference_table(warehouse)
    if mismatch_count := table.overwrite(
        find_count_mismatches(outcomes, warehouse.gold_analysis.read())
    ).rows:
        logger.warning(
            "gold differs from its sources in %d counts; see %s",
            mismatch_count,
            table.path,
        )
    return outcomes


def account(delivery: Delivery, month: str) -> DataFrame:
    """Compute ``row_count`` and, for feeds, ``usage_mins`` per table, airline and ``outcome``.

    Each row gets the first matching outcome: ``other_month``, ``null_key``, ``no_flight`` (no
    flight matches its join key), ``repeat`` (duplicates after the first) or ``in_gold``.
    """

    def with_drop_reason(
        df: DataFrame, keys: Sequence[str], is_other_month: Column
    ) -> DataFrame:
        flight_keys = delivery.flights.select(
            *keys, lit(True).alias("_flown")
        ).distinct()
        has_null_key = isnull(keys[0]) | isnull(keys[1])
        reason = when(is_other_month, "other_month").when(has_null_key, "null_key")
        excluded = df.withColumn("_obstacle", reason).filter(isnotnull("_obstacle"))
        return (
            lookup_join(df.filter(reason.isNull()), flight_keys, keys)
            .withColumn("_obstacle", when(isnull("_flown"), "no_flight"))
            .drop("_flown")
            .unionByName(excluded)
        )

    null_seconds = lit(None).cast("long")
    flights = delivery.flights.withColumn("_obstacle", lit(None).cast("string"))
    tables = {
        FLIGHTS: _aggregate_by_outcome(flights, null_seconds),
        ROUTES: _aggregate_by_outcome(
            with_drop_reason(delivery.routes, ROUTE_JOIN_KEY, lit(False)), null_seconds
        ),
    }
    is_other_month = to_month_label("received_at") != validate_month_label(month)
    seconds = coalesce(seconds_between(*SESSION_TIMES), lit(0))
    for feed, df in delivery.feeds.items():
        tables[feed] = _aggregate_by_outcome(
            with_drop_reason(df, EQUIPMENT_JOIN_KEY, is_other_month), seconds
        )
    return union_tagged(tables, "table_name").select(
        "table_name", *tables[FLIGHTS].columns
    )


def find_count_mismatches(outcomes: DataFrame, gold: DataFrame) -> DataFrame:
    """Return ``expected`` and ``found`` row counts for each table and airline where they differ."""
    sessions = deduplicate_sessions(gold)
    gold_by_table = {
        feed: sessions.filter(col("type_of_event") == event_type)
        for feed, event_type in FEEDS.items()
    }
    gold_by_table[FLIGHTS] = gold.select(*FLIGHT_COLUMNS).distinct()
    airlines = {name: df.select("airline_id") for name, df in gold_by_table.items()}
    actual = union_tagged(airlines, "table_name")
    expected = outcomes.filter(
        (col("outcome") == IN_GOLD) & col("table_name").isin(*gold_by_table)
    )
    group_keys = ("table_name", "airline_id")
    count_dfs = [
        expected.selectExpr(*group_keys, "row_count AS expected", "0 AS found"),
        actual.selectExpr(*group_keys, "0 AS expected", "1 AS found"),
    ]
    sums = (F.sum(name).alias(name) for name in ("expected", "found"))
    return stack(count_dfs).groupBy(*group_keys).agg(*sums).filter("expected != found")


def _count_row_copies(df: DataFrame, seconds: Column) -> DataFrame:
    """Count ``_copies`` per distinct row, or per airline and ``_obstacle`` for dropped rows.

    Dropped rows need no deduplication, so they are summed into ``_lost_seconds`` before the shuffle.
    """
    group_keys = ("airline_id", "_obstacle")
    is_retained = isnull("_obstacle")
    data_columns = df.drop(*_DELIVERY_METADATA_COLUMNS, *group_keys).columns
    dedup_keys = (
        when(is_retained, col(quoted(name))).alias(name) for name in data_columns
    )
    return df.groupBy(*group_keys, *dedup_keys).agg(
        count("*").alias("_copies"),
        F.sum(when(~is_retained, seconds)).alias("_lost_seconds"),
    )


def _aggregate_by_outcome(df: DataFrame, seconds: Column) -> DataFrame:
    """Aggregate row counts and usage per airline and outcome, counting duplicates separately."""

    def outcome_struct(
        outcome: Column, row_count: Column, total_seconds: Column
    ) -> Column:
        return struct(
            outcome.alias("outcome"),
            row_count.alias("_rows"),
            total_seconds.alias("_seconds"),
        )

    duplicate_count = col("_copies") - 1
    in_gold = outcome_struct(lit(IN_GOLD), lit(1), seconds)
    duplicates = outcome_struct(
        lit("repeat"), duplicate_count, duplicate_count * seconds
    )
    dropped = outcome_struct(col("_obstacle"), col("_copies"), col("_lost_seconds"))
    outcomes = when(isnull("_obstacle"), array(in_gold, duplicates)).otherwise(
        array(dropped)
    )
    return (
        _count_row_copies(df, seconds)
        .select("airline_id", inline(outcomes))
        .filter("_rows > 0")
        .groupBy("airline_id", "outcome")
        .agg(
            F.sum("_rows").alias("row_count"),
            seconds_to_minutes(F.sum("_seconds")).alias("usage_mins"),
        )
    )
