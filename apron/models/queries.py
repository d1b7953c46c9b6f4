"""Model queries over a directory of source tables, backtested on the last week of May 2026."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apron.models import anomalies, demand, departures, maintenance, session_usage
from apron.scratch import create_scratch_dir
from apron.sources.extracts import Sources

_CUTOFF_DATE = date(2026, 5, 25)


def late_departure_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict, at on-block, the probability that a flight takes off more than 15 minutes late."""
    flights = Sources.in_folder(spark, source_dir).flights
    return departures.backtest_lateness(
        flights, _CUTOFF_DATE, _model_dir(spark)
    ).predictions


def turnaround_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each flight's turnaround minutes at on-block."""
    flights = Sources.in_folder(spark, source_dir).flights
    return departures.backtest_turnaround(
        flights, _CUTOFF_DATE, _model_dir(spark)
    ).predictions


def missing_usage_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate usage for sessions with no end time and for a holdout set of complete sessions."""
    sources = Sources.in_folder(spark, source_dir)
    return session_usage.impute_usage(
        sources.equipment, sources.all_flights, _CUTOFF_DATE
    ).predictions


def gate_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one week of forecast and actual ground power and air minutes per gate."""
    equipment = Sources.in_folder(spark, source_dir).equipment
    return demand.backtest_demand(equipment, _CUTOFF_DATE).predictions


def device_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group devices into four clusters by workload and reliability."""
    return maintenance.cluster_devices(Sources.in_folder(spark, source_dir).equipment)


def device_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each active device's daily risk of failure within the next three days."""
    equipment = Sources.in_folder(spark, source_dir).equipment
    return maintenance.backtest_failure_risk(
        equipment, _CUTOFF_DATE, _model_dir(spark)
    ).predictions


def session_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each normal session's anomaly score relative to its device, gate and airline."""
    sources = Sources.in_folder(spark, source_dir)
    return anomalies.score_sessions(sources.equipment, sources.flights)


def _model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/model"
