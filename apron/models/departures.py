"""Late departure classification and turnaround regression for parked aircraft.

Both models use only features available at on-block, chiefly the time remaining until planned
departure. IDs are not used as features, so unseen airlines and gates need no special handling.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from apron.columns import FLIGHT_IDS
from apron.functions.times import MINUTE, seconds_to_minutes
from apron.models import training
from apron.models.training import (
    Backtest,
    clamp,
    assemble_features,
    is_before,
    build_ramp_features,
)
from apron.operators import facts
from apron.operators.facts import DEPARTURE_DELAY_SPAN, TURNAROUND_SPAN
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Limits, Rules

_TIME_LEFT = "(planned_departure - on_block) / 60"
_FEATURES = [
    *build_ramp_features(_TIME_LEFT, [0, 20, 30, 40, 50, 60, 75, 100, 600]),
    *build_ramp_features(
        "(planned_departure - planned_arrival) / 60", [30, 60, 90, 120, 600]
    ),
    *build_ramp_features("(on_block - planned_arrival) / 60", [-15, 0, 15, 30, 60]),
    *build_ramp_features("(on_block - touch_down) / 60", [0, 10, 30]),
]

# The regression target is the residual from the time remaining, floored at a quick turnaround.
# Residuals are clipped during training so that misrecorded take-offs do not skew the fit.
_QUICK_TURN_MINS = 45
_DEVIATION_LIMITS = Limits(-30, 45)


def backtest_lateness(
    flights: DataFrame, cutoff: date, model_dir: str, rules: Rules = DEFAULT_RULES
) -> Backtest:
    """Train a late departure classifier on flights parked before the cutoff and score the rest.

    The model is saved to ``model_dir``, which must not exist yet.
    """
    is_late = facts.length(DEPARTURE_DELAY_SPAN) > rules.on_time_mins * MINUTE
    completed_flights = _get_completed_flights(
        flights.dropna(subset=["estimated_time_of_departure"]), rules
    )
    train_df = completed_flights.filter(is_before("on_block", cutoff)).withColumn(
        "label", is_late
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=25)
    model = training.train(estimator, train_df, _FEATURES, [0, 1], model_dir)

    scored = _with_late_probability(
        completed_flights.filter(~is_before("on_block", cutoff)), model
    ).select(
        *FLIGHT_IDS,
        *facts.as_timestamps("on_block", "planned_departure"),
        is_late.alias("is_late"),
        "late_probability",
    )
    metrics = training.area_under_roc(scored, "is_late", "late_probability")
    return training.report("late departures", scored, metrics)


def predict_lateness(
    flights: DataFrame, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict ``late_probability`` for each flight with an on-block time, using a saved model."""
    model = LogisticRegressionModel.load(model_dir)
    scored = _with_late_probability(_get_on_block_flights(flights, rules), model)
    return scored.select(
        *FLIGHT_IDS, *facts.as_timestamps("on_block"), "late_probability"
    )


def backtest_turnaround(
    flights: DataFrame, cutoff: date, model_dir: str, rules: Rules = DEFAULT_RULES
) -> Backtest:
    """Train a turnaround regression on flights parked before the cutoff and score the rest.

    The model is saved to ``model_dir``, which must not exist yet. The baseline is the median.
    """
    completed_flights = _get_completed_flights(flights, rules)
    residual = clamp(col("turnaround_time") - _baseline_turnaround(), _DEVIATION_LIMITS)
    train_df = completed_flights.filter(is_before("on_block", cutoff)).withColumn(
        "label", residual
    )
    estimator = LinearRegression(regParam=1e-2, solver="normal")
    model = training.train(estimator, train_df, _FEATURES, [0], model_dir)

    scored = _with_predicted_turnaround(
        completed_flights.filter(~is_before("on_block", cutoff)), model, rules
    ).select(
        *FLIGHT_IDS,
        *facts.as_timestamps("on_block"),
        "turnaround_time",
        "predicted_turnaround",
    )
    metrics = training.compute_mae_metrics(
        scored, train_df, "turnaround_time", "predicted_turnaround"
    )
    return training.report("turnaround", scored, metrics)


def predict_turnaround(
    flights: DataFrame, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict turnaround minutes for each flight with an on-block time, using a saved model."""
    scored = _with_predicted_turnaround(
        _get_on_block_flights(flights, rules),
        LinearRegressionModel.load(model_dir),
        rules,
    )
    return scored.select(
        *FLIGHT_IDS, *facts.as_timestamps("on_block"), "predicted_turnaround"
    )


def _get_on_block_flights(flights: DataFrame, rules: Rules) -> DataFrame:
    return facts.flights(flights, rules).dropna(subset=["on_block"])


def _get_completed_flights(flights: DataFrame, rules: Rules) -> DataFrame:
    """Return flights with a normal turnaround, materialized for reuse in training and scoring."""
    normal_flights = facts.flights(flights, rules).filter(
        facts.is_duration_within(TURNAROUND_SPAN, rules.turnaround)
    )
    return materialize(
        normal_flights.withColumn(
            "turnaround_time", seconds_to_minutes(facts.length(TURNAROUND_SPAN))
        )
    )


def _baseline_turnaround() -> Column:
    return expr(f"greatest({_TIME_LEFT}, {_QUICK_TURN_MINS})")


def _with_late_probability(
    flights: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    scored = model.transform(
        flights.withColumn("features", assemble_features(_FEATURES))
    )
    return scored.withColumn("late_probability", training.probability())


def _with_predicted_turnaround(
    flights: DataFrame, model: LinearRegressionModel, rules: Rules
) -> DataFrame:
    scored = model.transform(
        flights.withColumn("features", assemble_features(_FEATURES))
    )
    minutes = clamp(_baseline_turnaround() + col("prediction"), rules.turnaround)
    return scored.withColumn("predicted_turnaround", minutes)
