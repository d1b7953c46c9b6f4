"""Tests for time zone conversion, metrics, flags and period labels against hand-computed values."""

from datetime import date

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import lit

from apron import Limits, Rules
from apron.functions import periods
from apron.operators import cleaning
from apron.sources.extracts import FLIGHTS, GPU, ROUTES
from tests.rows import at, equipment, flight, make_source_df, route, session, values


def test_default_localization_adds_fixed_four_and_a_half_hour_offset(spark):
    expected_times = {
        None: None,
        "2025-12-31 19:30": "2026-01-01 00:00",
        "2026-03-07 22:00": "2026-03-08 02:30",
        "2026-05-10 20:00:00.000001": "2026-05-11 00:30:00.000001",
    }
    localized = cleaning.localize_route_times(
        make_source_df(spark, ROUTES, *map(route, expected_times))
    )
    assert values(localized, "take_off_time") == [
        at(time) for time in expected_times.values()
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(source_zone="Europe/Berlin"), "23:30"),
        (Rules(local_zone="-03:30"), "15:30"),
        (Rules(source_zone="UTC", local_zone="Europe/London"), "21:00"),
    ],
)
def test_time_zones_are_configurable(spark, rules, expected):
    localized = cleaning.localize_route_times(
        make_source_df(spark, ROUTES, route("20:00")), rules
    )
    assert values(localized, "take_off_time") == [at(expected)]


def test_computes_usage_and_operation_flag(spark):
    cases = [
        ("A", "10:00:00", "10:04:59", 299 / 60, "abnormal"),
        ("A", "10:00:00", "10:05:00", 5, "normal"),
        ("A", "10:00:00.9", "10:05:00.1", 5, "normal"),
        ("A", "10:00:00", "18:20:00", 500, "normal"),
        ("A", "10:00:00", "18:20:01", 30001 / 60, "abnormal"),
        ("A", "10:00:00", "09:59:00", -1, "abnormal"),
        ("A", "10:00:00", None, None, "abnormal"),
        (None, "10:00:00", "10:30:00", 30, "discarded"),
        ("", "10:00:00", "10:30:00", 30, "normal"),
    ]
    rows = [
        session(start, end, airline, device=str(i))
        for i, (airline, start, end, *_) in enumerate(cases)
    ]
    usage = cleaning.with_equipment_usage(equipment(spark, *rows))
    actual = values(usage, "device_id", "usage_in_mins", "operation_flag")
    assert [row[1:] for row in actual] == [case[3:] for case in cases]


def test_computes_turnaround_time_and_flag(spark):
    cases = [
        ("08:09:59", 599 / 60, "investigate"),
        ("08:10:00", 10, "normal"),
        ("18:00:00", 600, "normal"),
        ("18:00:01", 36001 / 60, "investigate"),
        ("07:00:00", -60, "investigate"),
        (None, None, "normal"),
    ]
    rows = [flight(i, on="08:00", take_off=case[0]) for i, case in enumerate(cases)]
    metrics = cleaning.with_flight_metrics(make_source_df(spark, FLIGHTS, *rows))
    actual = values(metrics, "flight_id", "turnaround_time", "turnaround_flag")
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


@pytest.mark.parametrize(
    ("late_positive", "expected"), [(False, [15, 0, 0, None]), (True, [0, 0, 20, None])]
)
def test_delays_count_minutes_early_unless_late_positive(
    spark, late_positive, expected
):
    rows = [
        flight(i, eta="10:00", etd="10:00", landed=actual_time, take_off=actual_time)
        for i, actual_time in enumerate(["09:45", "10:00", "10:20", None])
    ]
    rules = Rules(late_positive=late_positive)
    metrics = cleaning.with_flight_metrics(make_source_df(spark, FLIGHTS, *rows), rules)
    actual = values(metrics, "flight_id", "delay_in_arrival", "delay_in_departure")
    assert actual == [(i, delay, delay) for i, delay in enumerate(expected)]


def test_limits_are_configurable_and_reject_reversed_bounds(spark):
    usage = cleaning.with_equipment_usage(
        equipment(spark, session()), Rules(usage=Limits(31, 60))
    )
    assert values(usage, "operation_flag") == ["abnormal"]
    with pytest.raises(ValueError, match="in order"):
        Rules(usage=Limits(60, 31))


def test_route_timestamps_are_detected_by_type_and_join_key_by_name(spark):
    routes = spark.range(1).selectExpr(
        "'2026-05-10 10:00:00' AS take_off_time",
        "TIMESTAMP '2026-05-10 11:00:00' AS zoned",
        "'2026-05-10 12:00:00' AS note",
    )
    assert values(cleaning.localize_route_times(routes), *routes.columns) == [
        (at("14:30"), at("15:30"), "2026-05-10 12:00:00")
    ]
    without_timestamps = routes.select("note")
    assert (
        cleaning.localize_route_times(without_timestamps).collect()
        == without_timestamps.collect()
    )


def test_malformed_timestamp_in_daily_source_raises(spark):
    routes = spark.createDataFrame([("soon",)], "take_off_time string")
    with pytest.raises(DateTimeException):
        cleaning.localize_route_times(routes).collect()


def test_union_rejects_feeds_with_mismatched_columns(spark):
    gpu = make_source_df(spark, GPU, session())
    with pytest.raises(ValueError, match="voltage"):
        cleaning.union_tagged(
            {"GPU": gpu.withColumn("voltage", lit(115)), "PCA": gpu}, "kind"
        )


@pytest.mark.parametrize(
    ("run_date", "label", "month"),
    [
        (date(2026, 5, 15), "20260515", "may2026"),
        (date(2026, 6, 1), "20260601", "may2026"),
        (date(2026, 1, 1), "20260101", "december2025"),
    ],
)
def test_period_labels(spark, run_date, label, month):
    assert (periods.format_snapshot_label(run_date), periods.load_month(run_date)) == (
        label,
        month,
    )
    date_col = lit(run_date)
    labels_df = spark.range(1).select(
        periods.to_snapshot_label(date_col), periods.to_load_month(date_col)
    )
    assert tuple(labels_df.first()) == (label, month)


def test_fractional_seconds_are_truncated_before_unix_epoch(spark):
    intervals = [
        ("1969-06-01 10:00:00.5", "1969-06-01 10:05"),
        ("1969-12-31 23:59:59.999999", "1970-01-01 00:04:59.999999"),
        ("1969-12-31 23:55:00.000001", "1970-01-01 00:00"),
    ]
    sessions = equipment(spark, *(session(*interval) for interval in intervals))
    usage = cleaning.with_equipment_usage(sessions, Rules(local_zone="+01:00"))
    assert values(usage, "usage_in_mins", "operation_flag") == [(5, "normal")] * 3
