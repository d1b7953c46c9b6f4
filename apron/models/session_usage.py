"""Duration imputation for sessions with a missing end time.

Equipment is unplugged shortly before its aircraft leaves, so the estimate is the time from session
start to off-block, plus the median residual of complete sessions with the same type and similar
time remaining. Sessions with no matching aircraft get the median duration of such sessions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from apron.columns import EQUIPMENT_JOIN_KEY, SESSION_IDS
from apron.functions.times import MINUTE, seconds_to_minutes
from apron.models import training
from apron.models.training import Backtest, clamp, is_before
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN, STAY_SPAN
from apron.operators.ranking import exact_percentiles
from apron.operators.sequences import aggregate_as_of
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules
from apron.sizing import in_small_tasks

# A device can be switched on shortly before on-block is recorded.
_EARLY_START = 10 * MINUTE

_SEGMENT_KEY = ["type_of_event", "band"]


@in_small_tasks
def with_time_left(sessions: DataFrame, flights: DataFrame, rules: Rules) -> DataFrame:
    """Add ``time_left``: seconds until off-block for the airline's latest arrival at the gate.

    The value is null if that aircraft had already left; implausibly long stays are ignored.
    ``band`` is the log2 bucket of ``time_left``.
    """
    stays = (
        flights.select(*EQUIPMENT_JOIN_KEY, *facts.as_local_seconds(rules, *STAY_SPAN))
        .filter(facts.length(STAY_SPAN).between(1, rules.turnaround.high * MINUTE))
        .withColumn("stay", struct(*STAY_SPAN))
    )
    sessions_with_stay = aggregate_as_of(
        sessions,
        stays,
        EQUIPMENT_JOIN_KEY,
        probe_time=col("start") + _EARLY_START,
        event_time=col("on_block"),
        folds={"stay": F.max},
    )
    time_left = col("stay.off_block") - col("start")
    return (
        sessions_with_stay.withColumn("time_left", when(time_left > 0, time_left))
        .withColumn("band", coalesce(floor(log2("time_left")), lit(-1)))
        .drop("stay")
    )


def with_expected_usage(
    sessions: DataFrame, train_df: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``predicted_usage_mins``, fitted on ``train_df``. Both inputs need ``with_time_left``."""
    time_left = zeroifnull("time_left")
    residuals = train_df.withColumn(
        "difference", facts.length(SESSION_SPAN) - time_left
    )
    corrections = exact_percentiles(
        residuals, _SEGMENT_KEY, "difference", {"correction": 50}
    )
    minutes = clamp(
        seconds_to_minutes(time_left + zeroifnull("correction")), rules.usage
    )
    # Safe to broadcast: one row per equipment type and log2 bucket, a few dozen at most.
    joined = sessions.join(broadcast(materialize(corrections)), _SEGMENT_KEY, "left")
    return joined.withColumn("predicted_usage_mins", minutes).drop("correction")


def impute_usage(
    equipment: DataFrame, flights: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> Backtest:
    """Impute usage for sessions with no end time, training on normal sessions before the cutoff.

    These rows have ``role`` set to ``imputed``. Normal sessions from the cutoff onward are also
    scored, as ``holdout``, to measure the error. The baseline is the median.
    """
    is_open = isnull("end")
    eligible_sessions = (
        facts.sessions(equipment, rules)
        .dropna(subset=["airline_id", "start"])
        .filter(is_open | facts.is_duration_within(SESSION_SPAN, rules.usage))
        .withColumn("usage_in_mins", seconds_to_minutes(facts.length(SESSION_SPAN)))
    )
    sessions = materialize(with_time_left(eligible_sessions, flights, rules))
    is_train = ~is_open & is_before("start", cutoff)
    train_df = sessions.filter(is_train)
    scored = with_expected_usage(sessions.filter(~is_train), train_df, rules).select(
        *SESSION_IDS,
        *facts.as_timestamps(*SESSION_SPAN),
        when(is_open, "imputed").otherwise("holdout").alias("role"),
        "usage_in_mins",
        "predicted_usage_mins",
    )
    metrics = training.compute_mae_metrics(
        scored, train_df, "usage_in_mins", "predicted_usage_mins"
    )
    return training.report("missing usage", scored, metrics)
