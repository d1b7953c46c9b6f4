"""Data quality checks for equipment feed delivery and for matching sessions to flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    to_date,
    when,
    zeroifnull,
)

from apron.columns import (
    EQUIPMENT_JOIN_KEY,
    FLIGHT_COLUMNS,
    SESSION_COLUMNS,
    SESSION_IDS,
    SESSION_TIMES,
    DEVICE_KEY,
)
from apron.functions.times import (
    DAY,
    MINUTE,
    seconds_to_minutes,
    seconds_between,
    sum_minutes,
)
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN, STAY_SPAN
from apron.operators.intervals import (
    aggregate_overlaps,
    merge_intervals,
    overlap_seconds,
    with_earliest_overlap,
    with_longest_overlap,
)
from apron.operators.ranking import exact_percentiles
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sizing import in_small_tasks


def delivery_lag(equipment: DataFrame, late_after_seconds: int = DAY) -> DataFrame:
    """Report row counts, new sessions and lag statistics per feed and received date.

    Lag is the time from session end to ``received_at``. Timestamps stay in the source time zone.
    """
    group_keys = ["type_of_event", "received_date"]
    with_lag = equipment.withColumns(
        {
            "received_date": to_date("received_at"),
            "lag": seconds_between("event_end_time", "received_at"),
        }
    )
    row_counts = with_lag.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_if(col("lag") > late_after_seconds).alias("late_rows"),
    )
    new_session_counts = (
        with_lag.groupBy(*SESSION_COLUMNS)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy(*group_keys)
        .agg(count("*").alias("new_sessions"))
    )
    return (
        row_counts.join(new_session_counts, group_keys, "left")
        .join(
            exact_percentiles(with_lag, group_keys, "lag", {"median": 50, "p99": 99}),
            group_keys,
            "left",
        )
        .select(
            *group_keys,
            "row_count",
            zeroifnull("new_sessions").alias("new_sessions"),
            "late_rows",
            seconds_to_minutes("median").alias("median_lag_mins"),
            seconds_to_minutes("p99").alias("p99_lag_mins"),
        )
    )


def clock_faults(
    equipment: DataFrame, tolerance_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find devices with clock skew or resets, with fault counts and first and last detection times.

    ``received_at`` is set by the receiver and is trusted. A clock is ahead if a session ends more
    than the tolerance after it was first received, and was reset if a session starts over a year
    before that. A clock that is ahead does not affect usage duration but shifts sessions away from
    their flight. Timestamps stay in the source time zone.
    """
    skew_seconds = seconds_between("received_at", "event_end_time")
    is_ahead = skew_seconds > tolerance_seconds
    is_reset = seconds_between("event_start_time", "received_at") > 365 * DAY
    detected_at = when(is_ahead | is_reset, col("received_at"))
    return (
        equipment.dropna(subset=["device_id"])
        .groupBy(*SESSION_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("sessions"),
            count_if(is_ahead).alias("ahead_sessions"),
            seconds_to_minutes(F.max(when(is_ahead, skew_seconds))).alias(
                "max_ahead_mins"
            ),
            count_if(is_reset).alias("reset_sessions"),
            F.min(detected_at).alias("first_noticed"),
            F.max(detected_at).alias("last_noticed"),
        )
        .filter(isnotnull("first_noticed"))
    )


def join_fanout(flights: DataFrame, equipment: DataFrame) -> DataFrame:
    """Measure the row fan-out and inflated usage of gold's equipment join per airline and gate.

    That join has no time condition. The metrics come from counts on each side without running it.
    """
    join_keys = list(EQUIPMENT_JOIN_KEY)
    flight_counts = (
        flights.dropna(subset=join_keys)
        .select(*FLIGHT_COLUMNS)
        .distinct()
        .groupBy(*join_keys)
        .agg(count("*").alias("flights"))
    )
    usage = sum_minutes(seconds_between(*SESSION_TIMES))
    session_counts = (
        equipment.select(*SESSION_COLUMNS)
        .distinct()
        .groupBy(*join_keys)
        .agg(count("*").alias("sessions"), usage.alias("usage_mins"))
    )
    return (
        flight_counts.join(session_counts, join_keys, "left")
        .fillna(0)
        .selectExpr(
            *join_keys,
            "flights",
            "sessions",
            "flights * greatest(sessions, 1) AS joined_rows",
            "usage_mins",
            "usage_mins * flights AS joined_usage_mins",
        )
    )


@in_small_tasks
def orphan_sessions(
    equipment: DataFrame, flights: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find normal sessions that overlap no aircraft stay with the same airline and gate.

    The ``reason`` is ``no_gate`` if the session's gate is null, ``other_airline`` if another
    aircraft was at the gate, and ``gate_empty`` otherwise.
    """
    sessions = facts.get_normal_sessions(equipment, rules)
    stays = facts.stays(flights, rules, *EQUIPMENT_JOIN_KEY)
    joined = with_earliest_overlap(
        sessions, stays, EQUIPMENT_JOIN_KEY, SESSION_SPAN, STAY_SPAN, "own_stay"
    )
    orphans = materialize(joined.filter(isnull("own_stay")))
    reason = (
        when(isnull("gate_id"), "no_gate")
        .when(isnotnull("any_stay"), "other_airline")
        .otherwise("gate_empty")
    )
    return with_earliest_overlap(
        orphans, stays, ["gate_id"], SESSION_SPAN, STAY_SPAN, "any_stay"
    ).select(
        *SESSION_IDS,
        *facts.as_timestamps(*SESSION_SPAN),
        seconds_to_minutes(facts.length(SESSION_SPAN)).alias("usage_in_mins"),
        reason.alias("reason"),
    )


@in_small_tasks
def recover_airlines(
    equipment: DataFrame, flights: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer the airline of sessions that lack one from the longest overlapping stay at the gate.

    Ties resolve to the smallest id. ``candidate_airlines`` counts all airlines that overlap the
    session, which indicates how ambiguous the match is.
    """
    unattributed = (
        facts.sessions(equipment, rules).filter(isnull("airline_id")).drop("airline_id")
    )
    stays = facts.stays(flights, rules, *EQUIPMENT_JOIN_KEY).dropna()
    join_keys = ["gate_id"]
    airline = col("airline_id")
    recovered = with_longest_overlap(
        unattributed, stays, join_keys, SESSION_SPAN, STAY_SPAN, airline
    )
    # Merge the stays to limit fan-out: a session then matches about one interval per airline.
    merged_stays = merge_intervals(stays, EQUIPMENT_JOIN_KEY, STAY_SPAN)
    candidate_count = count_distinct(
        when(overlap_seconds(SESSION_SPAN, STAY_SPAN) > 0, airline)
    )
    return aggregate_overlaps(
        recovered,
        merged_stays,
        join_keys,
        SESSION_SPAN,
        STAY_SPAN,
        candidate_count.alias("candidate_airlines"),
    ).select(
        *DEVICE_KEY,
        "gate_id",
        *facts.as_timestamps(*SESSION_SPAN),
        col("chosen").alias("recovered_airline_id"),
        seconds_to_minutes("overlap").alias("overlap_mins"),
        "candidate_airlines",
    )
