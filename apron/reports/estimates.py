"""Approximate metrics computed in bounded memory using sketches and samples."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from apron.columns import AIRPORT_COLUMNS, SESSION_IDS, SESSION_TIMES, DEVICE_KEY
from apron.functions.periods import to_month_label
from apron.functions.times import minutes_between
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.operators.ranking import top_n_per_group
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sources.table import Table, WriteReport
from apron.sources.warehouse import Layer, Warehouse

# Percentile rank error is at most 1/500 of the rows; distinct count error is typically under 1%.
_PERCENTILE_ACCURACY = 500
_SKETCH_LOG_SIZE = 14

# Per-task sketches are merged into at most this many buckets, so no single task reads them all.
_SKETCH_MERGE_BUCKETS = 256


def usage_percentiles(equipment: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of usage minutes per event type and airline.

    Duplicates and negative or overlong durations are included, as the aim is to test usage limits.
    """
    quantiles = {"p05_mins": 0.05, "p50_mins": 0.5, "p95_mins": 0.95}
    estimates = percentile_approx(
        "minutes", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        equipment.withColumn("minutes", minutes_between(*SESSION_TIMES))
        .dropna(subset=["airline_id", "minutes"])
        .groupBy("type_of_event", "airline_id")
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def summary_table(warehouse: Warehouse) -> Table:
    """Return the table of row counts and device and gate sketches per airline and received date."""
    return warehouse.table(Layer.GOLD, "daily_equipment_sketches", "received_date")


def store_daily_summaries(warehouse: Warehouse, equipment: DataFrame) -> WriteReport:
    """Summarize full daily deliveries into ``summary_table``, overwriting only their partitions."""

    def build_hll_sketch(required_column: str, *key_columns: str) -> Column:
        # Hash the key because HLL sketches ignore empty strings, which are valid IDs here.
        key_hash = when(isnotnull(required_column), xxhash64(*key_columns))
        return hll_sketch_agg(key_hash, _SKETCH_LOG_SIZE)

    summaries = (
        equipment.dropna(subset=["airline_id"])
        .groupBy("airline_id", to_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch("device_id", *DEVICE_KEY).alias("devices"),
            build_hll_sketch("gate_id", "gate_id").alias("gates"),
        )
    )
    return summary_table(warehouse).overwrite_partitions(summaries)


def monthly_distinct_devices(summaries: DataFrame) -> DataFrame:
    """Estimate distinct devices and gates per airline and month by merging the daily sketches."""
    return summaries.groupBy(
        "airline_id", to_month_label("received_date").alias("load_month")
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
        hll_sketch_estimate(hll_union_agg("gates")).alias("approx_gates"),
    )


def busiest_routes(routes: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the most frequent airport pairs (heavy hitters), with approximate row counts.

    Includes every pair with at least ``share`` of the rows and none with less than half of that.
    One pass builds a frequent-items sketch per task, so the long tail of pairs is never shuffled.
    """
    # An n-item sketch undercounts a pair by at most 8 / n of its rows, which is share / 4 here.
    max_items = math.ceil(32 / share)
    min_share = 0.75 * share
    top_pairs = expr(
        f"approx_top_k(to_json(array(source, destination)), {max_items}, {max_items})"
    )
    sketches = materialize(
        routes.dropna(subset=list(AIRPORT_COLUMNS))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(top_pairs.alias("leaders"), count("*").alias("row_count"))
    )
    (total_rows,) = sketches.agg(zeroifnull(F.sum("row_count"))).first()
    airports = from_json("item", "array<string>")
    return (
        sketches.select(inline("leaders"))
        .groupBy(
            *(airports[index].alias(name) for index, name in enumerate(AIRPORT_COLUMNS))
        )
        .agg(F.sum("count").alias("approx_rows"))
        .filter(col("approx_rows") >= min_share * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def audit_sample(
    equipment: DataFrame, size: int = 200, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Draw a stratified sample of ``size`` sessions per type and quality flag for manual review.

    Sessions are ordered by a seeded hash of their values, so the sample is deterministic across
    row orders and task retries, and duplicates do not raise a session's selection probability.
    """
    stratum_key = ["type_of_event", "operation_flag"]
    session_key = (*SESSION_IDS, *SESSION_SPAN)
    sessions = facts.sessions(equipment, rules).select(
        "*", facts.session_flag(rules), xxhash64(lit(seed), *session_key).alias("lot")
    )
    stratum_sizes = sessions.groupBy(*stratum_key).agg(
        count("*").alias("stratum_sessions")
    )
    sampled = top_n_per_group(
        sessions, stratum_key, ["lot", *session_key], size, "sample_number"
    )
    return sampled.join(stratum_sizes, stratum_key).select(
        *stratum_key,
        "sample_number",
        "stratum_sessions",
        "device_id",
        "airline_id",
        "gate_id",
        *facts.as_timestamps(*SESSION_SPAN),
    )
