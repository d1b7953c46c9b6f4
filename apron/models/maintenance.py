"""Device clustering and failure risk prediction for maintenance planning."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from apron.columns import DEVICE_KEY
from apron.concurrency import run_concurrently
from apron.functions.times import (
    DAY,
    from_epoch_day,
    to_epoch_day,
    seconds_to_minutes,
    to_epoch_period,
)
from apron.models import training
from apron.models.training import Backtest, assemble_features
from apron.operators import facts
from apron.operators.facts import SESSION_SPAN
from apron.scratch import materialize
from apron.settings import DEFAULT_RULES, Limits, Rules

logger = logging.getLogger(__name__)

_CLUSTER_FEATURES = ("sessions", "abnormal_share", "avg_normal_mins")

# K-means can converge to a poor local optimum, so run it with several seeds.
_K_MEANS_RESTARTS = 3

# A device is labelled as failing if it starts at least this many abnormal sessions in the horizon.
_FAILING_SESSIONS = 3
_HORIZON_DAYS = 3

# Sessions up to this duration are normal, but a loose plug makes them more frequent.
_SHORT_SESSION_MINS = 25

# Numeric suffixes give the rolling window in days, including the scored day. The constants in the
# denominators smooth the rates for devices with few sessions.
_LOOKBACK_DAYS = (3, 7, 28)
_RISK_FEATURES = [
    "log1p(abnormal)",
    "log1p(abnormal_3)",
    "log1p(abnormal_7)",
    "log1p(sessions)",
    "ln(sessions_28 / days_28)",
    "abnormal / (sessions + 1)",
    "abnormal_3 / (sessions_3 + 2)",
    "abnormal_28 / (sessions_28 + 10)",
    "brief / (sessions + 1)",
    "brief_3 / (sessions_3 + 2)",
    "brief_28 / (sessions_28 + 10)",
    "int(ended_abnormal)",
]


def cluster_devices(
    equipment: DataFrame, count: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster devices by workload, reliability and mean session duration using k-means.

    Features are standardized to give them equal weight, and clusters are numbered from least to
    most used. Discarded sessions and devices with no normal sessions are excluded.
    """
    is_normal = facts.is_duration_within(SESSION_SPAN, rules.usage)
    devices = materialize(
        facts.sessions(equipment, rules)
        .dropna(subset=["device_id", "airline_id"])
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("sessions"),
            avg((~is_normal).cast("int")).alias("abnormal_share"),
            seconds_to_minutes(avg(when(is_normal, facts.length(SESSION_SPAN)))).alias(
                "avg_normal_mins"
            ),
        )
        .dropna()
    )
    moments = devices.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _CLUSTER_FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_CLUSTER_FEATURES, moments)
        if stddev
    ]
    if scaled_features:
        clustered = _fit_best_k_means(
            devices, array_to_vector(array(*scaled_features)), count
        )
    else:
        clustered = devices.withColumn("cluster", lit(0))
    for centre in sorted(compute_cluster_centres(clustered).collect()):
        logger.info("device cluster: %s", centre.asDict())
    return clustered


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the device count (``units``) and centre of each cluster from ``cluster_devices``."""
    means = (avg(name).alias(name) for name in _CLUSTER_FEATURES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("units"), *means)


def backtest_failure_risk(
    equipment: DataFrame,
    cutoff: date,
    model_dir: str,
    days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> Backtest:
    """Train a failure classifier and score active devices for ``days`` days from the cutoff.

    To avoid leakage, training uses only days whose label window ends before the cutoff. The model
    is saved to ``model_dir``, which must not exist yet.
    """
    label_window = (
        Window.partitionBy(*DEVICE_KEY).orderBy("day").rangeBetween(1, _HORIZON_DAYS)
    )
    fails_soon = zeroifnull(F.sum("abnormal").over(label_window)) >= _FAILING_SESSIONS
    history = materialize(
        _build_daily_device_features(equipment, rules).withColumn("label", fails_soon)
    )
    days_since_cutoff = col("day") - to_epoch_day(cutoff)

    train_df = history.filter(days_since_cutoff < -_HORIZON_DAYS)
    estimator = LogisticRegression(regParam=1e-3, maxIter=25)
    model = training.train(estimator, train_df, _RISK_FEATURES, [0, 1], model_dir)

    scored = _with_risk_score(
        history.filter(days_since_cutoff.between(0, days - 1)), model
    ).select(*DEVICE_KEY, "score_date", col("label").alias("fails_soon"), "risk")
    metrics = training.area_under_roc(scored, "fails_soon", "risk")
    return training.report("device failure", scored, metrics)


def predict_failure_risk(
    equipment: DataFrame, model_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each device's ``risk`` for every date it started a session, using a saved model."""
    scored = _with_risk_score(
        _build_daily_device_features(equipment, rules),
        LogisticRegressionModel.load(model_dir),
    )
    return scored.select(*DEVICE_KEY, "score_date", "risk")


def _fit_best_k_means(devices: DataFrame, features: Column, count: int) -> DataFrame:
    """Add ``cluster`` from the lowest-cost k-means run, with IDs assigned by sorted centre."""
    features_df = devices.withColumn("features", features)
    fit_tasks = [
        partial(KMeans(k=count, seed=seed, tol=0.01).fit, features_df)
        for seed in range(_K_MEANS_RESTARTS)
    ]
    model = min(
        run_concurrently(devices.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    cluster_ids = lit([sorted(centres).index(centre) for centre in centres])
    cluster = get(cluster_ids, "prediction").alias("cluster")
    return model.transform(features_df).select(*devices.columns, cluster)


def _build_daily_device_features(equipment: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per device and active day, with daily counts and their rolling sums."""
    is_abnormal = ~facts.is_duration_within(SESSION_SPAN, rules.usage)
    counts = {
        "days": lit(1),
        "sessions": F.count("*"),
        "abnormal": count_if(is_abnormal),
        "brief": count_if(
            facts.is_duration_within(
                SESSION_SPAN, Limits(rules.usage.low, _SHORT_SESSION_MINS)
            )
        ),
    }
    last_session = F.max(struct("start", is_abnormal.alias("is_abnormal")))
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("day")
    windows = {days: device_window.rangeBetween(1 - days, 0) for days in _LOOKBACK_DAYS}
    return (
        facts.sessions(equipment, rules)
        .dropna(subset=["device_id", "airline_id", "start"])
        .groupBy(*DEVICE_KEY, to_epoch_period("start", DAY).alias("day"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            last_session["is_abnormal"].alias("ended_abnormal"),
        )
        .withColumns(
            {
                f"{name}_{days}": F.sum(name).over(window)
                for days, window in windows.items()
                for name in counts
            }
        )
    )


def _with_risk_score(
    daily_features: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    scored = model.transform(
        daily_features.withColumn("features", assemble_features(_RISK_FEATURES))
    )
    return scored.withColumns(
        {"score_date": from_epoch_day("day"), "risk": training.probability()}
    )
