"""Reports on power and air supply to parked aircraft: coverage, connection lag and outages.

A feed row counts as a supply interval if its duration is within the usage limits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from apron.columns import EQUIPMENT_JOIN_KEY, FLIGHT_IDS
from apron.functions.measures import floor_at_zero, sum_minutes_by_type
from apron.functions.times import MINUTE, seconds_to_minutes, from_epoch_seconds
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN, STAY_SPAN
from apron.operators.intervals import (
    aggregate_overlaps,
    merge_intervals,
    overlap_seconds,
    with_earliest_overlap,
)
from apron.operators.ranking import exact_percentiles
from apron.operators.sequences import collapse_runs, number_runs
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sizing import in_small_tasks


@in_small_tasks
def stay_coverage(
    flights: DataFrame, equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each stay's minutes with ground power, with air, and without ground power.

    Overlapping sessions are merged before the join to stays, which prevents double counting and
    limits fan-out at busy gates.
    """
    supply_key = ("type_of_event", *EQUIPMENT_JOIN_KEY)
    supply = facts.get_supply_intervals(equipment, rules, *supply_key).dropna()
    merged_supply = merge_intervals(
        supply, supply_key, SESSION_SPAN, min_length=rules.usage.low * MINUTE
    )
    stays = facts.stays(flights, rules, *FLIGHT_IDS)
    coverage_aggs = sum_minutes_by_type(overlap_seconds(STAY_SPAN, SESSION_SPAN))
    stand_mins = seconds_to_minutes(facts.length(STAY_SPAN))
    return aggregate_overlaps(
        stays,
        merged_supply,
        EQUIPMENT_JOIN_KEY,
        STAY_SPAN,
        SESSION_SPAN,
        *coverage_aggs,
    ).select(
        *FLIGHT_IDS,
        *facts.as_timestamps(*STAY_SPAN),
        stand_mins.alias("stand_mins"),
        "gpu_mins",
        "pca_mins",
        (stand_mins - col("gpu_mins")).alias("unpowered_mins"),
    )


@in_small_tasks
def hookup_lag(
    flights: DataFrame, gpu: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report, per airline, how many stays got ground power and the lag from on-block to hookup."""
    stays = facts.stays(flights, rules, *FLIGHT_IDS).dropna(
        subset=list(EQUIPMENT_JOIN_KEY)
    )
    supply = facts.get_supply_intervals(gpu, rules, *EQUIPMENT_JOIN_KEY)
    with_hookups = with_earliest_overlap(
        stays, supply, EQUIPMENT_JOIN_KEY, STAY_SPAN, SESSION_SPAN, "connected"
    )
    lag = floor_at_zero(expr("connected - on_block")).alias("lag")
    lags = materialize(with_hookups.select("airline_id", lag))
    percentiles = exact_percentiles(lags, ["airline_id"], "lag", {"p50": 50, "p90": 90})
    return (
        lags.groupBy("airline_id")
        .agg(count("*").alias("stays"), count("lag").alias("connected_stays"))
        .join(percentiles, "airline_id", "left")
        .withColumns(
            {
                "median_lag_mins": seconds_to_minutes("p50"),
                "p90_lag_mins": seconds_to_minutes("p90"),
            }
        )
        .drop("p50", "p90")
    )


@in_small_tasks
def outages(
    flights: DataFrame, gpu: DataFrame, min_stays: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find likely outages: at least ``min_stays`` consecutive stays at a gate with no ground power.

    ``restored_at`` is the on-block time of the next powered stay, or null if there is none.
    """
    gate_key = ["gate_id"]
    stays = facts.stays(flights, rules, *gate_key).dropna()
    supply = facts.get_supply_intervals(gpu, rules, *gate_key)
    power_status = with_earliest_overlap(
        stays, supply, gate_key, STAY_SPAN, SESSION_SPAN, "connected"
    ).select(*gate_key, *STAY_SPAN, isnotnull("connected").alias("is_powered"))
    unpowered_runs = collapse_runs(
        number_runs(
            power_status, gate_key, order=STAY_SPAN, state=["is_powered"]
        ).filter("NOT is_powered"),
        gate_key,
        F.min("on_block").alias("start"),
        F.max("off_block").alias("end"),
        count("*").alias("stays"),
    ).withColumnRenamed("run", "spell")
    outage_runs = materialize(unpowered_runs.filter(col("stays") >= min_stays))
    return number_runs(
        outage_runs, gate_key, order=["start", "spell"], state=["spell"]
    ).select(
        *gate_key,
        col("run").cast("int").alias("outage"),
        from_epoch_seconds("start").alias("outage_start"),
        from_epoch_seconds("end").alias("outage_end"),
        "stays",
        from_epoch_seconds("next_run_time").alias("restored_at"),
    )
