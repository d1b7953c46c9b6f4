"""Anomaly detection for sessions that fall within the fixed usage limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnull,
    log,
    sqrt,
    struct,
    when,
)

from apron.columns import SESSION_IDS
from apron.functions.times import seconds_to_minutes
from apron.models.session_usage import with_expected_usage, with_time_left
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.operators.joins import lookup_join
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules

_PEER_GROUP_COLUMNS = {"unit": "device_id", "gate": "gate_id", "airline": "airline_id"}

# Features averaged into each profile. The log ratio of actual to expected duration is clipped to
# [-1, 1] so that the anomalies themselves do not inflate the baseline variance.
_PROFILE_FEATURES = {
    "bias": "least(greatest(excess, -1), 1)",
    "square": "least(excess * excess, 1)",
    "unattended": "int(time_left IS NULL)",
}

# Pseudo-count that shrinks each profile toward its equipment type's mean, stabilizing small groups.
_PRIOR_SESSIONS = 30
_MIN_SPREAD = 0.1


def score_sessions(
    equipment: DataFrame,
    flights: DataFrame,
    threshold: float = 5.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each normal session by its deviation from its device, gate and airline peer groups.

    Duration is first divided by ``expected_usage_mins``, estimated from the aircraft's stay, so
    long sessions during overnight stays are not flagged. ``unit_score``, ``gate_score`` and
    ``airline_score`` are z-scores of the log of that ratio within each peer group.
    ``anomaly_score`` is their root mean square, with a penalty for sessions without an aircraft
    that grows the rarer these are for the device. At or above ``threshold``, ``reason`` is
    ``no_aircraft``, ``too_long`` or ``too_short``; below it, null.
    """
    normal_sessions = materialize(
        with_time_left(facts.get_normal_sessions(equipment, rules), flights, rules)
    )
    sessions = (
        with_expected_usage(normal_sessions, normal_sessions, rules)
        .withColumn("usage_in_mins", seconds_to_minutes(facts.length(SESSION_SPAN)))
        .withColumn("excess", F.expr("ln(usage_in_mins / predicted_usage_mins)"))
    )
    profiles = materialize(_build_profiles(sessions))
    scored = sessions
    for peer, column in _PEER_GROUP_COLUMNS.items():
        peer_profiles = profiles.filter(col("peer") == column).select(
            "type_of_event",
            col("id").alias(column),
            struct(*_PROFILE_FEATURES).alias(peer),
        )
        stddev = f"greatest(sqrt(abs({peer}.square - {peer}.bias * {peer}.bias)), {_MIN_SPREAD})"
        scored = lookup_join(
            scored, peer_profiles, ["type_of_event", column]
        ).withColumn(f"{peer}_score", F.expr(f"(excess - {peer}.bias) / {stddev}"))

    score_columns = [f"{peer}_score" for peer in _PEER_GROUP_COLUMNS]
    mean_square = sum(col(name) ** 2 for name in score_columns) / len(score_columns)
    has_no_aircraft = isnull("time_left")
    rarity_penalty = when(has_no_aircraft, -2 * log("unit.unattended")).otherwise(0)
    reason = (
        when(col("anomaly_score") < threshold, None)
        .when(has_no_aircraft, "no_aircraft")
        .when(col("excess") > 0, "too_long")
        .otherwise("too_short")
    )
    return scored.withColumn(
        "anomaly_score", sqrt(mean_square + rarity_penalty)
    ).select(
        *SESSION_IDS,
        *facts.as_timestamps(*SESSION_SPAN),
        "usage_in_mins",
        col("predicted_usage_mins").alias("expected_usage_mins"),
        *score_columns,
        "anomaly_score",
        reason.alias("reason"),
    )


def _build_profiles(sessions: DataFrame) -> DataFrame:
    """Compute feature means per ``peer`` and ``id``, shrunk toward the equipment type's means."""
    features = sessions.withColumns(
        {name: F.expr(expr) for name, expr in _PROFILE_FEATURES.items()}
    )
    type_means = features.groupBy("type_of_event").agg(
        *(avg(name).alias(f"usual_{name}") for name in _PROFILE_FEATURES)
    )
    smoothed_means = (
        f"({name} + {_PRIOR_SESSIONS} * usual_{name}) / (sessions + {_PRIOR_SESSIONS}) AS {name}"
        for name in _PROFILE_FEATURES
    )
    return (
        features.unpivot(
            ["type_of_event", *_PROFILE_FEATURES],
            list(_PEER_GROUP_COLUMNS.values()),
            "peer",
            "id",
        )
        .groupBy("type_of_event", "peer", "id")
        .agg(
            count("*").alias("sessions"),
            *(F.sum(name).alias(name) for name in _PROFILE_FEATURES),
        )
        # Safe to broadcast: one row per equipment type.
        .join(broadcast(type_means), "type_of_event")
        .selectExpr("type_of_event", "peer", "id", *smoothed_means)
    )
