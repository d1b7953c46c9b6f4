"""Reports on ground power and air devices: faults, overlapping sessions and gate changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull

from apron.columns import SESSION_IDS, DEVICE_KEY
from apron.functions.times import DAY, seconds_to_minutes, from_epoch_seconds
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.operators.graphs import connected_components
from apron.operators.intervals import explode_endpoints
from apron.operators.joins import lookup_join
from apron.operators.ranking import top_n_per_group
from apron.operators.sequences import collapse_runs, number_runs, running_aggregates
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sizing import in_small_tasks


def abnormal_streaks(
    equipment: DataFrame, min_sessions: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of at least ``min_sessions`` consecutive abnormal sessions per device.

    A streak is ``ongoing`` until a normal session follows. Discarded sessions are ignored.
    """
    session_starts = (
        facts.sessions(equipment, rules)
        .dropna(subset=["device_id", "airline_id", "start"])
        .groupBy(
            *DEVICE_KEY,
            "start",
            (~facts.is_duration_within(SESSION_SPAN, rules.usage)).alias("is_abnormal"),
        )
        .agg(count("*").alias("sessions"))
    )
    # A device has at most two rows per second, so even day-long window partitions stay small.
    with_runs = number_runs(
        session_starts,
        DEVICE_KEY,
        order=["start", "is_abnormal"],
        state=["is_abnormal"],
        slice_seconds=DAY,
    )
    streaks = collapse_runs(
        with_runs.filter("is_abnormal"),
        DEVICE_KEY,
        from_epoch_seconds(F.min("start")).alias("streak_start"),
        from_epoch_seconds(F.max("start")).alias("last_start"),
        F.sum("sessions").alias("sessions"),
    )
    return (
        streaks.filter(col("sessions") >= min_sessions)
        .withColumn("ongoing", isnull("next_run_time"))
        .drop("run", "next_run_time")
    )


def gate_history(equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build each device's gate history (SCD Type 2), with one row per run of sessions at a gate."""
    session_starts = (
        facts.sessions(equipment, rules)
        .dropna(subset=["device_id", "gate_id", "start"])
        .groupBy(*DEVICE_KEY, "start", "gate_id")
        .agg(count("*").alias("sessions"))
    )
    placements = collapse_runs(
        number_runs(
            session_starts, DEVICE_KEY, order=["start", "gate_id"], state=["gate_id"]
        ),
        [*DEVICE_KEY, "gate_id"],
        F.min("start").alias("start"),
        F.sum("sessions").alias("sessions"),
    )
    return placements.select(
        *DEVICE_KEY,
        col("run").cast("int").alias("placement"),
        "gate_id",
        from_epoch_seconds("start").alias("valid_from"),
        from_epoch_seconds("next_run_time").alias("valid_to"),
        "sessions",
    )


@in_small_tasks
def overlapping_sessions(
    equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find sessions that started while other sessions on the same device were still open.

    Each row has the number of ``open_sessions``, the minutes until it or the last of them ended,
    and whether any was at another gate. A stuck meter overlaps every later session, so overlaps
    are derived from running counts to avoid a self-join.
    """
    sessions = materialize(
        facts.sessions(equipment, rules).filter("device_id IS NOT NULL AND end > start")
    )
    deltas = explode_endpoints(sessions, SESSION_SPAN).withColumnRenamed(
        "change", "at_own_gate"
    )
    gate_counts = running_aggregates(
        deltas, [*DEVICE_KEY, "gate_id"], "time", {"at_own_gate": F.sum}
    )
    gate_overlaps = gate_counts.filter("at_own_gate > 1").withColumnRenamed(
        "time", "start"
    )

    start_key = [*DEVICE_KEY, "start"]
    overlapping = lookup_join(
        sessions, _find_concurrent_session_times(sessions), start_key, "inner"
    )
    overlapping = materialize(
        lookup_join(overlapping, gate_overlaps, [*start_key, "gate_id"])
    )
    # Sessions with the same start can overlap each other only until the second-latest end.
    second_latest_ends = (
        top_n_per_group(
            overlapping.select(*start_key, "end"), start_key, [desc("end")], 2, "rank"
        )
        .filter("rank = 2")
        .select(*start_key, col("end").alias("tied_end"))
    )
    overlap = expr("least(end, greatest(earlier_end, tied_end)) - start")
    return lookup_join(overlapping, second_latest_ends, start_key).select(
        *SESSION_IDS,
        *facts.as_timestamps(*SESSION_SPAN),
        expr("running - 1 AS open_sessions"),
        seconds_to_minutes(overlap).alias("overlap_mins"),
        expr(
            "gate_id IS NOT NULL AND at_any_gate > coalesce(at_own_gate, 1) AS other_gate"
        ),
    )


def sharing_pools(equipment: DataFrame) -> DataFrame:
    """Group gates into pools that share devices, directly or transitively.

    Each pool is identified by its smallest gate ID and includes its gate and device counts.
    """
    placements = materialize(
        equipment.filter("device_id != '' AND gate_id != ''")
        .select(*DEVICE_KEY, "gate_id")
        .distinct()
    )
    # Linking a device's gates to one root gate connects them all without generating every pair.
    root_gates = placements.groupBy(*DEVICE_KEY).agg(F.min("gate_id").alias("dst"))
    edges = lookup_join(placements, root_gates, DEVICE_KEY).select(
        col("gate_id").alias("src"), "dst"
    )
    device_counts = root_gates.groupBy(col("dst").alias("node")).agg(
        count("*").alias("units")
    )
    gates = materialize(connected_components(edges).join(device_counts, "node", "left"))
    pools = gates.groupBy("component").agg(
        count("*").alias("pool_gates"), F.sum("units").alias("pool_devices")
    )
    return lookup_join(gates, pools, ["component"]).selectExpr(
        "node AS gate_id", "component AS pool_id", "pool_gates", "pool_devices"
    )


def _find_concurrent_session_times(sessions: DataFrame) -> DataFrame:
    """Return the times, as ``start``, at which a device has multiple sessions ``running``.

    ``at_any_gate`` counts those with a non-null gate, and ``earlier_end`` is the latest end of the
    sessions that started strictly earlier.
    """
    deltas = explode_endpoints(sessions, SESSION_SPAN).selectExpr(
        *DEVICE_KEY,
        "time",
        "change AS running",
        "if(gate_id IS NULL, 0, change) AS at_any_gate",
    )
    earlier_ends = sessions.selectExpr(
        *DEVICE_KEY, "start + 1 AS time", "end AS earlier_end"
    )
    aggregations = {"running": F.sum, "at_any_gate": F.sum, "earlier_end": F.max}
    events = deltas.unionByName(earlier_ends, allowMissingColumns=True)
    concurrency = running_aggregates(events, DEVICE_KEY, "time", aggregations)
    return concurrency.filter("running > 1").withColumnRenamed("time", "start")
