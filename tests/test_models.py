"""Model tests: holdout accuracy, no data leakage, and valid predictions on edge-case rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from apron import Sources, catalog
from apron.columns import FLIGHT_IDS, SESSION_IDS, DEVICE_KEY
from apron.models import anomalies, demand, departures, maintenance, session_usage
from apron.sources.extracts import FLIGHTS
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, equipment, flight, make_source_df, session, values

CUTOFF = date(2026, 5, 25)
AFTER_CUTOFF = ">= TIMESTAMP_NTZ '2026-05-24 19:30:00'"

# Query name -> (SQL for the expected rows without the prediction, range check on the prediction).
EXPECTATIONS = {
    "late_departure_classifier": (
        """SELECT flight_id, airline_id, gate_id, on_block_time, estimated_time_of_departure,
            departure_late_secs > 900 AS is_late
        FROM flights WHERE turnaround_secs BETWEEN 600 AND 36000 AND is_late IS NOT NULL
            AND on_block_time >= '2026-05-25'""",
        "late_probability BETWEEN 0 AND 1",
    ),
    "turnaround_regression": (
        """SELECT flight_id, airline_id, gate_id, on_block_time,
            turnaround_secs / 60 AS turnaround_time
        FROM flights WHERE turnaround_time BETWEEN 10 AND 600 AND on_block_time >= '2026-05-25'""",
        "predicted_turnaround BETWEEN 10 AND 600",
    ),
    "missing_usage_imputation": (
        """SELECT * EXCLUDE (usage_in_mins, operation_flag),
            if(event_end_time IS NULL, 'imputed', 'holdout') AS role, usage_in_mins
        FROM sessions WHERE operation_flag = 'normal' AND event_start_time >= '2026-05-25'
            OR airline_id IS NOT NULL AND event_start_time IS NOT NULL AND role = 'imputed'""",
        "predicted_usage_mins BETWEEN 5 AND 500",
    ),
    "gate_demand_forecast": (
        """SELECT type_of_event, gate_id, DATE '2026-05-25' + ahead::INT AS forecast_date,
            sum(if(event_start_time::DATE - DATE '2026-05-25' = ahead, usage_in_mins, 0))
                AS actual_mins
        FROM (SELECT *, unnest(range(7)) AS ahead FROM sessions)
        WHERE operation_flag = 'normal' AND gate_id IS NOT NULL
        GROUP BY ALL HAVING min(event_start_time) < '2026-05-25'""",
        "forecast_mins BETWEEN 0 AND 1e6",
    ),
    "device_behaviour_clusters": (
        """SELECT type_of_event, device_id, count(*) AS sessions,
            avg((operation_flag = 'abnormal')::INT) AS abnormal_share,
            avg(usage_in_mins) FILTER (operation_flag = 'normal') AS avg_normal_mins
        FROM sessions WHERE device_id IS NOT NULL AND airline_id IS NOT NULL
        GROUP BY ALL HAVING avg_normal_mins IS NOT NULL""",
        "cluster BETWEEN 0 AND 3",
    ),
    "device_failure_risk": (
        """SELECT *, 3 <= (
            SELECT count(*) FROM sessions AS later
            WHERE later.type_of_event = days.type_of_event AND later.device_id = days.device_id
                AND operation_flag = 'abnormal'
                AND event_start_time::DATE - score_date BETWEEN 1 AND 3
        ) AS fails_soon
        FROM (
            SELECT DISTINCT type_of_event, device_id, event_start_time::DATE AS score_date
            FROM sessions WHERE device_id IS NOT NULL AND airline_id IS NOT NULL
        ) AS days WHERE score_date BETWEEN '2026-05-25' AND '2026-05-31'""",
        "risk BETWEEN 0 AND 1",
    ),
    "session_anomaly_scores": (
        "SELECT * EXCLUDE (operation_flag) FROM sessions WHERE operation_flag = 'normal'",
        "anomaly_score BETWEEN 0 AND 100",
    ),
}


@pytest.fixture(scope="module")
def sources(spark, sample_dir):
    return Sources.in_folder(spark, sample_dir)


def area_under_roc(pdf, label_col, score_col):
    ranks = pdf[score_col].rank()
    is_positive = pdf[label_col]
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_same_estimates(left_df, right_df, keys, pred_col):
    """Assert that predictions match on keys unique in both results, and that most keys overlap."""
    left, right = (
        df.toPandas().drop_duplicates(keys, keep=False) for df in (left_df, right_df)
    )
    joined = left.merge(right, on=keys)
    assert len(joined) > 0.9 * min(len(left), len(right))
    np.testing.assert_allclose(
        joined[f"{pred_col}_x"], joined[f"{pred_col}_y"], atol=1e-6
    )


def delay_timestamps(df, condition, *columns):
    """Add ten minutes to the given timestamp columns in rows that match the condition."""
    return df.withColumns(
        {
            name: expr(f"if({condition}, {name} + INTERVAL 10 MINUTE, {name})")
            for name in columns
        }
    )


@pytest.mark.parametrize("name", EXPECTATIONS)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_row_has_prediction_in_range(request, spark, folder, name):
    source_dir, (sql, range_check) = request.getfixturevalue(folder), EXPECTATIONS[name]
    actual = catalog.queries()[name](spark, source_dir).withColumn(
        "ok", expr(range_check)
    )
    expected = run_sql(
        catalog.prepend_shared_views(f"SELECT *, true AS ok FROM ({sql})"), source_dir
    )
    assert_same_rows(actual.select(expected.column_names), expected)


def test_late_departure_classifier(sources, tmp_path):
    model_dir = str(tmp_path / "model")
    keys = [*FLIGHT_IDS, "on_block_time"]
    result = departures.backtest_lateness(sources.flights, CUTOFF, model_dir)
    auc = area_under_roc(result.predictions.toPandas(), "is_late", "late_probability")
    assert auc > 0.85
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)

    parked_flights = sources.flights.withColumns(
        dict.fromkeys(
            ["take_off_time", "off_block_time"], lit(None).cast("timestamp_ntz")
        )
    )
    rescored = departures.predict_lateness(parked_flights, model_dir)
    assert_same_estimates(result.predictions, rescored, keys, "late_probability")

    perturbed = delay_timestamps(
        sources.flights, f"on_block_time {AFTER_CUTOFF}", "take_off_time"
    )
    retrained = departures.backtest_lateness(perturbed, CUTOFF, str(tmp_path / "other"))
    assert_same_estimates(
        result.predictions, retrained.predictions, keys, "late_probability"
    )


def test_turnaround_regression(sources, tmp_path):
    model_dir = str(tmp_path / "model")
    keys = [*FLIGHT_IDS, "on_block_time"]
    result = departures.backtest_turnaround(sources.flights, CUTOFF, model_dir)
    pdf = result.predictions.toPandas()
    mae = (pdf.turnaround_time - pdf.predicted_turnaround).abs().mean()
    assert result.metrics["model_mae"] == pytest.approx(mae)
    assert mae < 0.6 * result.metrics["baseline_mae"]

    perturbed = delay_timestamps(
        sources.flights,
        f"on_block_time {AFTER_CUTOFF}",
        "take_off_time",
        "off_block_time",
    )
    departures.backtest_turnaround(perturbed, CUTOFF, str(tmp_path / "other"))
    rescored = departures.predict_turnaround(perturbed, str(tmp_path / "other"))
    assert_same_estimates(result.predictions, rescored, keys, "predicted_turnaround")


@pytest.mark.parametrize("history", [0, 1])
def test_departure_models_handle_little_or_no_training_data(spark, tmp_path, history):
    train = flight(1, on="10:00", etd="11:00", take_off="11:00")
    holdout = flight(
        2, on="2026-05-26 10:00", etd="2026-05-26 11:00", take_off="2026-05-26 11:30"
    )
    flights = make_source_df(spark, FLIGHTS, *[train] * history, holdout)
    lateness = departures.backtest_lateness(flights, CUTOFF, str(tmp_path / "lateness"))
    assert 0 < lateness.predictions.first().late_probability <= 0.5
    assert lateness.metrics == {"area_under_roc": None}
    turnaround = departures.backtest_turnaround(
        flights, CUTOFF, str(tmp_path / "turnaround")
    )
    assert values(turnaround.predictions, "predicted_turnaround") == [pytest.approx(60)]


def test_missing_usage_imputation(sources):
    result = session_usage.impute_usage(sources.equipment, sources.all_flights, CUTOFF)
    pdf = result.predictions.toPandas()
    mae = (pdf.usage_in_mins - pdf.predicted_usage_mins).abs().mean()
    assert result.metrics["model_mae"] == pytest.approx(mae)
    assert mae < 0.5 * result.metrics["baseline_mae"]

    perturbed = delay_timestamps(
        sources.equipment,
        f"event_start_time {AFTER_CUTOFF}",
        "event_end_time",
        "received_at",
    )
    rescored = session_usage.impute_usage(
        perturbed, sources.all_flights, CUTOFF
    ).predictions
    keys = [*SESSION_IDS, "event_start_time"]
    assert_same_estimates(result.predictions, rescored, keys, "predicted_usage_mins")


def test_gate_demand_forecast(sources):
    result = demand.backtest_demand(sources.equipment, CUTOFF)
    pdf = result.predictions.toPandas()
    rmse = ((pdf.actual_mins - pdf.forecast_mins) ** 2).mean() ** 0.5
    assert result.metrics["model_rmse"] == pytest.approx(rmse)
    assert rmse < 0.9 * pdf.actual_mins.std(ddof=0) < result.metrics["baseline_rmse"]

    train_df = sources.equipment.where(f"NOT event_start_time {AFTER_CUTOFF}")
    forecast = demand.forecast_week(demand.aggregate_daily_minutes(train_df), CUTOFF)
    keys = ["type_of_event", "gate_id", "forecast_date"]
    assert_same_estimates(result.predictions, forecast, keys, "forecast_mins")


def test_device_clusters(sources):
    clusters = maintenance.cluster_devices(sources.equipment)
    devices = clusters.toPandas()
    features = devices[["sessions", "abnormal_share", "avg_normal_mins"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(devices.cluster).transform("mean")) ** 2).sum().sum()
    )
    assert inertia < 0.6 * (scaled**2).sum().sum()
    sizes = values(maintenance.compute_cluster_centres(clusters), "cluster", "units")
    assert sizes == [
        (cluster, (devices.cluster == cluster).sum()) for cluster in range(4)
    ]


def test_device_failure_risk(sources, tmp_path):
    result = maintenance.backtest_failure_risk(
        sources.equipment, CUTOFF, str(tmp_path / "model")
    )
    auc = area_under_roc(result.predictions.toPandas(), "fails_soon", "risk")
    assert auc > 0.8
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)

    train_df = sources.equipment.where(f"NOT event_start_time {AFTER_CUTOFF}")
    maintenance.backtest_failure_risk(train_df, CUTOFF, str(tmp_path / "other"))
    scoring_df = sources.equipment.where(
        f"NOT event_start_time - INTERVAL 1 DAY {AFTER_CUTOFF}"
    )
    rescored = maintenance.predict_failure_risk(scoring_df, str(tmp_path / "other"))
    first_day = rescored.where(col("score_date") == CUTOFF)
    assert_same_estimates(
        result.predictions, first_day, [*DEVICE_KEY, "score_date"], "risk"
    )


def test_flags_injected_anomalies_but_not_long_stays(spark):
    def make_visit(index, stay_mins, usage_mins):
        start = at("2026-01-01 08:00") + timedelta(days=index)
        off_block, usage_end = (
            str(start + timedelta(minutes=m)) for m in (stay_mins, usage_mins)
        )
        return flight(index, on=str(start), off=off_block), session(
            str(start), usage_end
        )

    normal = [make_visit(index, 60, 54 + index % 5) for index in range(100)]
    flights, gpu = zip(
        *normal,
        make_visit(100, 400, 395),
        make_visit(101, 60, 300),
        make_visit(102, 60, 8),
    )
    _, unmatched = make_visit(103, 60, 57)
    scored = anomalies.score_sessions(
        equipment(spark, *gpu, unmatched),
        make_source_df(spark, FLIGHTS, *flights),
        threshold=3,
    )
    assert values(scored.dropna(), "usage_in_mins", "reason") == [
        (8, "too_short"),
        (57, "no_aircraft"),
        (300, "too_long"),
    ]
