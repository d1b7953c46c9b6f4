"""Gate utilization reports: occupancy, double bookings and knock-on delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from apron.columns import FLIGHT_IDS
from apron.functions.times import (
    DAY,
    MINUTE,
    from_epoch_day,
    seconds_to_minutes,
    from_epoch_seconds,
    sum_minutes,
)
from apron.operators import facts
from apron.operators.facts import STAY_SPAN
from apron.operators.intervals import self_overlaps, split_by_period
from apron.operators.sequences import number_runs
from apron.settings import DEFAULT_RULES, Rules


def daily_occupancy(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the stay count, occupied minutes and longest idle gap per gate and local date.

    Overlapping minutes are counted once. Stays longer than a day are excluded as data errors.
    """
    stays = facts.stays(flights, rules, *FLIGHT_IDS).filter(
        isnotnull("gate_id") & (facts.length(STAY_SPAN) <= DAY)
    )
    # Pre-aggregate to one row per arrival second to bound the size of each window partition.
    arrivals = (
        split_by_period(stays, STAY_SPAN, DAY, "day")
        .groupBy("gate_id", "day", "on_block")
        .agg(F.max("off_block").alias("off_block"), count("*").alias("stays"))
    )
    window = Window.partitionBy("gate_id", "day").orderBy("on_block")
    last_off_block = F.max("off_block").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start = col("day") * DAY
    gap_before = greatest(col("on_block") - coalesce(last_off_block, day_start), lit(0))
    trailing_gap = day_start + DAY - F.max("off_block")
    return (
        arrivals.withColumn("free", gap_before)
        .groupBy("gate_id", "day")
        .agg(
            from_epoch_day("day").alias("gate_date"),
            F.sum("stays").alias("stays"),
            seconds_to_minutes(DAY - F.sum("free") - trailing_gap).alias(
                "occupied_mins"
            ),
            seconds_to_minutes(greatest(F.max("free"), trailing_gap)).alias(
                "longest_free_mins"
            ),
        )
        .drop("day")
    )


def conflicts(flights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find pairs of flights with overlapping stays at the same gate, and their overlap interval."""
    stays = facts.stays(flights, rules, "gate_id", "flight_id").dropna()
    pair_key = ("gate_id", "first_flight_id", "second_flight_id")
    return (
        self_overlaps(stays, ["gate_id"], STAY_SPAN)
        .withColumnsRenamed(
            {"flight_id": "first_flight_id", "other_flight_id": "second_flight_id"}
        )
        .filter("first_flight_id < second_flight_id")
        .select(
            *pair_key,
            greatest("on_block", "other_on_block").alias("start"),
            least("off_block", "other_off_block").alias("end"),
        )
        .distinct()
        .select(
            *pair_key,
            from_epoch_seconds("start").alias("overlap_start"),
            from_epoch_seconds("end").alias("overlap_end"),
            seconds_to_minutes(facts.length(("start", "end"))).alias("overlap_mins"),
        )
    )


def knock_on_chains(
    flights: DataFrame, handover_mins: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find chains of aircraft that each waited for the previous one to leave the gate.

    An aircraft was held if it landed before its predecessor left and then parked within
    ``handover_mins``. A chain is attributed to the airline of its first aircraft, which was not held.
    """

    def is_held(previous: Column, current: Column) -> Column:
        vacated_at = previous["off_block"]
        gap_seconds = current["on_block"] - vacated_at
        return (current["touch_down"] < vacated_at) & gap_seconds.between(
            0, handover_mins * MINUTE
        )

    time_columns = (*STAY_SPAN, "touch_down")
    stays = (
        flights.select(
            "gate_id", "airline_id", *facts.as_local_seconds(rules, *time_columns)
        )
        .filter(
            "gate_id IS NOT NULL AND touch_down IS NOT NULL AND off_block > on_block"
        )
        .distinct()
    )
    with_runs = number_runs(
        stays,
        ["gate_id"],
        order=[*time_columns, "airline_id"],
        state=time_columns,
        starts_run=lambda previous, current: ~is_held(previous, current),
    )
    wait_seconds = expr("previous.off_block - touch_down")
    return (
        with_runs.withColumn(
            "waited",
            when(is_held(col("previous"), struct(*time_columns)), wait_seconds),
        )
        .groupBy("gate_id", "run")
        .agg(
            from_epoch_seconds(F.min("on_block")).alias("chain_start"),
            from_epoch_seconds(F.max("off_block")).alias("chain_end"),
            min_by("airline_id", "on_block").alias("first_airline_id"),
            count("waited").alias("held_flights"),
            sum_minutes("waited").alias("waiting_mins"),
        )
        .filter("held_flights > 0")
        .drop("run")
    )
