"""Week-ahead forecast of daily ground power and air usage minutes per gate.

A forecast is the gate's weekly level times a day-of-week share. The level is a recency-weighted
average of past weeks. The gate's share is shrunk toward the pooled share of all gates, more so
when its history is sparse. All series are fitted together with a few aggregations.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from apron.functions.times import (
    DAY,
    from_epoch_day,
    to_epoch_day,
    to_epoch_period,
    sum_minutes,
)
from apron.models import training
from apron.models.training import Backtest
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Rules

_SERIES_KEY = ["type_of_event", "gate_id"]
_DAYS_PER_WEEK = 7

WEEK_WEIGHTS = (0.31, 0.27, 0.23, 0.19)

# Weekly minutes at which a gate's day-of-week pattern and the pooled pattern get equal weight.
_SEASONAL_PRIOR_MINS = 6000


def aggregate_daily_minutes(
    equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the ``minutes`` of normal sessions by equipment type, gate and local epoch ``day``."""
    return (
        facts.get_normal_sessions(equipment, rules)
        .dropna(subset=["gate_id"])
        .groupBy(*_SERIES_KEY, to_epoch_period("start", DAY).alias("day"))
        .agg(sum_minutes(facts.length(SESSION_SPAN)).alias("minutes"))
    )


def forecast_week(
    daily_usage: DataFrame,
    start_date: date,
    week_weights: Sequence[float] = WEEK_WEIGHTS,
) -> DataFrame:
    """Compute seven days of ``forecast_mins`` for each series with history before ``start_date``.

    Args:
        daily_usage: Output of ``aggregate_daily_minutes``.
        week_weights: Weight of each past week in the level, most recent first, summing to 1.
            The number of weights sets the lookback window.
    """
    start_day = to_epoch_day(start_date)
    weeks_ago = to_epoch_period(start_day - 1 - col("day"), _DAYS_PER_WEEK).cast("int")
    weighted_mins = col("minutes") * zeroifnull(get(lit(list(week_weights)), weeks_ago))
    weekday = pmod(col("day") - start_day, lit(_DAYS_PER_WEEK))
    weekday_totals = (
        F.sum(when(weekday == n, weighted_mins).otherwise(0))
        for n in range(_DAYS_PER_WEEK)
    )
    gate_profiles = (
        daily_usage.filter(col("day") < start_day)
        .groupBy(*_SERIES_KEY)
        .agg(F.sum(weighted_mins).alias("level"), array(*weekday_totals).alias("own"))
    )
    pooled_shares = (
        expr(f"try_divide(sum(own[{n}]), sum(level))") for n in range(_DAYS_PER_WEEK)
    )
    # Safe to broadcast: one row per equipment type.
    type_profiles = gate_profiles.groupBy("type_of_event").agg(
        array(*pooled_shares).alias("common")
    )
    share = f"(own[n] + {_SEASONAL_PRIOR_MINS} * zeroifnull(common[n])) / (level + {_SEASONAL_PRIOR_MINS})"
    return (
        gate_profiles.join(broadcast(type_profiles), "type_of_event")
        .withColumn("n", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .select(
            *_SERIES_KEY,
            from_epoch_day(col("n") + start_day).alias("forecast_date"),
            expr(f"level * {share} AS forecast_mins"),
        )
    )


def backtest_demand(
    equipment: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
    week_weights: Sequence[float] = WEEK_WEIGHTS,
) -> Backtest:
    """Forecast the week starting at the cutoff and evaluate it against ``actual_mins``.

    The baseline is a single constant: mean minutes per series and day over the lookback window.
    """
    daily_usage = materialize(aggregate_daily_minutes(equipment, rules))
    join_key = [*_SERIES_KEY, "forecast_date"]
    scored = materialize(
        forecast_week(daily_usage, cutoff, week_weights)
        .join(
            daily_usage.withColumn("forecast_date", from_epoch_day("day")),
            join_key,
            "left",
        )
        .selectExpr(*join_key, "zeroifnull(minutes) AS actual_mins", "forecast_mins")
    )
    days_ago = to_epoch_day(cutoff) - col("day")
    lookback_days = _DAYS_PER_WEEK * len(week_weights)
    (total_mins,) = (
        daily_usage.filter(days_ago.between(1, lookback_days))
        .agg(F.sum("minutes"))
        .first()
    )
    num_series = count("*") / _DAYS_PER_WEEK
    baseline = try_divide(lit((total_mins or 0) / lookback_days), num_series)
    baseline_mse = var_pop("actual_mins") + (avg("actual_mins") - baseline) ** 2
    metrics = scored.agg(
        expr("sqrt(avg(pow(actual_mins - forecast_mins, 2))) AS model_rmse"),
        sqrt(baseline_mse).alias("baseline_rmse"),
    )
    return training.report("gate demand", scored, metrics.first().asDict())
