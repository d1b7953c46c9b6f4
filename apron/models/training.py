"""Shared helpers for feature engineering, model training and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
)

from apron.functions.times import DAY, to_epoch_day
from apron.settings import Limits

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions with their actuals, and evaluation metrics (None when there are no actuals)."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def report(
    name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> Backtest:
    """Log a model's metrics and return them with its predictions."""
    logger.info("%s: %s", name, metrics)
    return Backtest(predictions, metrics)


def is_before(time_col: str, cutoff: date) -> Column:
    """Check whether a time in local epoch seconds is before the start of the cutoff date."""
    return col(time_col) < to_epoch_day(cutoff) * DAY


def clamp(value: Column, limits: Limits) -> Column:
    """Clamp a value to the limits, mapping null to the lower limit."""
    return least(greatest(value, lit(limits.low)), lit(limits.high))


def build_ramp_features(expr: str, knots: Sequence[int]) -> list[str]:
    """Build SQL features for a piecewise linear fit that is constant outside the knots.

    Each ramp rises from 0 to 1 between adjacent knots, which limits the influence of outliers. The
    last feature is a missing value indicator; all ramps are 0 for null input.
    """
    ramps = (f"({expr} - ({low})) / {high - low}" for low, high in pairwise(knots))
    return [
        *(f"least(greatest({ramp}, 0), 1)" for ramp in ramps),
        f"int({expr} IS NULL)",
    ]


def assemble_features(features: Sequence[str]) -> Column:
    """Assemble SQL feature expressions into a vector column."""
    return array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    )


def train(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    prior_labels: Sequence[float],
    model_dir: str,
) -> Model:
    """Fit a model on the SQL features and ``label`` column of ``train_df``, and save it.

    One synthetic row with all-zero features is added per label in ``prior_labels``. These have a
    negligible effect on real data but provide a fallback for an empty or single-class training set.

    The model is reloaded before it is returned, to match what later scoring will use. Reloading
    also drops the training summary, which Spark would otherwise try to serialize to the executors.
    """
    observed_df = train_df.select(
        assemble_features(features), col("label").cast("double")
    )
    synthetic_df = train_df.sparkSession.range(1, numPartitions=1).select(
        assemble_features(["0"] * len(features)), explode(lit(list(prior_labels)))
    )
    model = estimator.fit(observed_df.union(synthetic_df).toDF("features", "label"))
    model.save(model_dir)
    return type(model).load(model_dir)


def probability() -> Column:
    """Extract the positive class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def area_under_roc(
    scored: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Compute the ROC AUC metric, which is None unless both classes are present."""
    auc = None
    if scored.select(label_col).distinct().count() == 2:
        labelled = scored.select(
            col(label_col).cast("double").alias("label"), score_col
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labelled
        )
    return {"area_under_roc": auc}


def compute_mae_metrics(
    scored: DataFrame, train_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    (baseline,) = train_df.agg(percentile_approx(label_col, 0.5, 1000)).first()
    metrics = scored.agg(
        avg(F.abs(col(label_col) - col(prediction_col))).alias("model_mae"),
        avg(F.abs(col(label_col) - lit(baseline))).alias("baseline_mae"),
    )
    return metrics.first().asDict()
