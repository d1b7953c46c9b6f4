"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import weekofyear

from apron import Sources
from apron.catalog import prepend_shared_views
from apron.reports import estimates, queries
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(source_dir, sql):
    """Run the SQL and return a dict mapping each row's first two columns to the rest."""
    rows = [
        tuple(row.values())
        for row in run_sql(prepend_shared_views(sql), source_dir).to_pylist()
    ]
    return {row[:2]: row[2:] for row in rows}


def test_usage_percentiles_are_within_one_percent_rank_error(spark, source_dir):
    usages = query_exact_values(
        source_dir,
        """SELECT type_of_event, airline_id, list(usage_in_mins ORDER BY usage_in_mins)
        FROM measured_rows WHERE airline_id IS NOT NULL AND usage_in_mins IS NOT NULL
        GROUP BY ALL""",
    )
    actual = queries.approx_usage_percentiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(usages)
    for row in actual:
        (sorted_usages,) = usages[row[:2]]
        count = len(sorted_usages)
        assert row.row_count == count
        assert row.p05_mins <= row.p50_mins <= row.p95_mins
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count + 1), count)
            assert (
                sorted_usages[min_rank - 1] <= estimate <= sorted_usages[max_rank - 1]
            )


def test_distinct_counts_from_daily_sketches_are_within_tolerance(spark, source_dir):
    counts = query_exact_values(
        source_dir,
        """SELECT airline_id, lower(strftime(received_at, '%B%Y')), count(*),
            count(DISTINCT feed || device_id), count(DISTINCT gate_id)
        FROM feed_rows WHERE airline_id IS NOT NULL GROUP BY ALL""",
    )
    actual = queries.approx_monthly_distinct_devices(spark, source_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(counts)
    for row in actual:
        row_count, *distinct_counts = counts[row[:2]]
        assert row.row_count == row_count
        for estimate, exact in zip(row[3:], distinct_counts):
            assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_busiest_routes_include_frequent_pairs_and_exclude_rare_pairs(
    spark, source_dir
):
    pair_counts = query_exact_values(
        source_dir,
        """SELECT source, destination, count(*) FROM location_reference_data
        WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY ALL""",
    )
    total = sum(count for (count,) in pair_counts.values())
    actual = queries.approx_busiest_routes(spark, source_dir).collect()
    actual_pairs = {row[:2] for row in actual}
    assert len(actual_pairs) == len(actual)
    assert actual_pairs >= {
        pair for pair, (count,) in pair_counts.items() if count >= 0.002 * total
    }
    for row in actual:
        (count,) = pair_counts[row[:2]]
        assert count >= 0.001 * total >= abs(row.approx_rows - count)
        assert row.total_rows == total


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    source_expr = "if(id % 500 = 0, 'busy', if(id % 1100 = 1, 'quiet', string(id)))"
    routes = spark.range(200_000).selectExpr(
        f"{source_expr} AS source", "'hub' AS destination"
    )
    (row,) = estimates.busiest_routes(routes).collect()
    assert row.source == "busy"
    assert row.approx_rows == pytest.approx(400, abs=200)


def test_audit_sample_draws_exact_number_of_source_sessions_per_stratum(
    spark, source_dir
):
    strata = query_exact_values(
        source_dir,
        """SELECT type_of_event, operation_flag, list(
            struct_pack(device_id, airline_id, gate_id, event_start_time, event_end_time)
        ) FROM sessions GROUP BY ALL""",
    )
    sample = queries.audit_sample_by_flag(spark, source_dir).collect()
    assert {row[:2] for row in sample} == set(strata)
    for stratum, (sessions,) in strata.items():
        rows, size = [row for row in sample if row[:2] == stratum], min(
            len(sessions), 200
        )
        assert sorted(row.sample_number for row in rows) == list(range(1, size + 1))
        assert {row.stratum_sessions for row in rows} == {len(sessions)}
        population = {tuple(session.values()) for session in sessions}
        assert len({row[4:] for row in rows} & population) == size


def test_audit_sample_ignores_row_order_and_duplicates_and_is_unbiased_by_week(
    spark, sample_dir
):
    equipment = Sources.in_folder(spark, sample_dir).equipment
    with_duplicates = equipment.unionByName(
        equipment.filter("gate_id < 'M'")
    ).repartition(5, "received_at")
    sample = estimates.audit_sample(equipment)
    assert_same_rows(estimates.audit_sample(with_duplicates), sample)

    weeks_df = sample.filter("operation_flag = 'normal'").select(
        weekofyear("event_start_time")
    )
    weekly_counts = Counter(week for (week,) in weeks_df.collect())
    assert all(45 < weekly_counts[week] < 105 for week in range(18, 23))
