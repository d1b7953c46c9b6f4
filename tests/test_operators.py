"""Test the generic operators against brute-force results, using tiny slice, cell and tile sizes."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from apron.operators import graphs, intervals, joins, ranking, sequences
from apron.sources.extracts import ROUTES
from tests.rows import make_source_df, route, values

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
keys = st.sampled_from(["hot", "hot", "hot", "cold", None])
times = st.integers(-40, 40)


def tables(*columns):
    return st.lists(st.tuples(*columns), min_size=30, max_size=60)


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


@few_examples
@given(tables(keys, times), tables(keys, st.integers(0, 3)))
def test_tiled_left_join_matches_standard_left_join(spark, left_rows, right_rows):
    left = spark.createDataFrame([*left_rows, *[("alone", 1)] * 9], "key string, a int")
    right = spark.createDataFrame(
        [*right_rows, *[("unused", 1)] * 9], "key string, b int"
    )
    expected = collect_multiset(left.join(right, "key", "left"))
    assert (
        collect_multiset(joins.tiled_left_join(left, right, ["key"], tile_rows=4))
        == expected
    )
    assert (
        joins.left_join_size(left, right, ["key"]).first().row_count == expected.total()
    )


@few_examples
@given(tables(keys, st.none() | times), tables(keys, st.none() | times, times))
def test_aggregate_as_of(spark, probes, events):
    actual = sequences.aggregate_as_of(
        spark.createDataFrame(probes, "key string, at long"),
        spark.createDataFrame(
            [(*event, event[-1]) for event in events],
            "key string, time long, total long, low long",
        ),
        ["key"],
        probe_time=col("at"),
        event_time=col("time"),
        folds={"total": F.sum, "low": F.min},
        slice_seconds=7,
    )
    expected = Counter()
    for key, as_of in probes:
        amounts = [
            amount
            for event_key, time, amount in events
            if None not in (key, as_of, time) and event_key == key and time <= as_of
        ]
        expected[
            key, as_of, sum(amounts) if amounts else None, min(amounts, default=None)
        ] += 1
    assert collect_multiset(actual) == expected


@few_examples
@given(tables(st.sampled_from("ab"), times, st.sampled_from([None, 1, 1, 1])))
def test_number_and_collapse_runs(spark, rows):
    states = {(key, time): state for key, time, state in rows}
    sorted_rows = [(*key_time, states[key_time]) for key_time in sorted(states)]
    timeline = spark.createDataFrame(sorted_rows, "key string, time long, state int")
    numbered = sequences.number_runs(
        timeline, ["key"], ["time"], ["state"], slice_seconds=7
    )
    actual = sequences.collapse_runs(numbered, ["key"], F.min("time"), F.count("*"))

    expected = Counter()
    for key, key_rows in groupby(sorted_rows, lambda row: row[0]):
        runs = [
            [row[1] for row in run] for _, run in groupby(key_rows, lambda row: row[2])
        ]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [None]]), start=1
        ):
            expected[key, run_number, run[0], len(run), next_run[0]] += 1
    assert collect_multiset(actual) == expected


@few_examples
@given(*[tables(keys, times, st.none() | times | st.just(10**11))] * 2)
def test_overlaps_with_long_reversed_and_open_intervals(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "key string, a long, b long").distinct()
    right = spark.createDataFrame(right_rows, "key string, c long, d long")
    args = (left, right, ["key"], ("a", "b"), ("c", "d"))
    pairs = left.join(right, "key").filter("a < d AND c < b")
    assert collect_multiset(
        intervals.overlap_join(*args, cell_seconds=2)
    ) == collect_multiset(pairs)

    earliest = left.join(
        pairs.groupBy(*left.columns).agg(F.min("c")), left.columns, "left"
    )
    assert collect_multiset(
        intervals.with_earliest_overlap(*args, "first")
    ) == collect_multiset(earliest)
    assert collect_multiset(
        intervals.aggregate_overlaps(*args, F.min("c"))
    ) == collect_multiset(earliest)


@few_examples
@given(
    *[tables(keys, times, st.none() | times | st.just(10**8), st.integers(0, 5))] * 2
)
def test_longest_overlap_with_tie_breaking(spark, left_rows, right_rows):
    def make_scaled_df(rows, *columns):
        scaled = [
            (key, 600 * start, end and 600 * end, rank)
            for key, start, end, rank in rows
        ]
        return spark.createDataFrame(scaled, "k string, s long, e long, r int").toDF(
            *columns
        )

    left = make_scaled_df(left_rows, "key", "a", "b", "own").distinct()
    right = make_scaled_df(right_rows, "key", "c", "d", "rank")
    best_match = expr(
        "min(struct(greatest(a, c) - least(b, d) AS negated, rank)) AS best"
    )
    pairs = left.join(right, "key").dropna().groupBy(*left.columns).agg(best_match)
    expected = left.join(pairs.filter("best.negated < 0"), left.columns, "left")
    interval_cols = (("a", "b"), ("c", "d"))
    actual = intervals.with_longest_overlap(
        left, right, ["key"], *interval_cols, col("rank")
    )
    assert collect_multiset(actual) == collect_multiset(
        expected.selectExpr(*left.columns, "-best.negated", "best.rank")
    )


@few_examples
@given(tables(st.integers(-300, 300), st.integers(2, 15)))
def test_merge_intervals(spark, starts_and_lengths):
    spans = sorted((start, start + length) for start, length in starts_and_lengths)
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][2] + 3:
            _, prev_start, prev_end, count = merged.pop()
            merged.append(("k", prev_start, max(prev_end, end), count + 1))
        else:
            merged.append(("k", start, end, 1))
    df = spark.createDataFrame(spans, "a long, b long").withColumn("key", lit("k"))
    actual = intervals.merge_intervals(df, ["key"], ("a", "b"), max_gap=3, min_length=2)
    assert collect_multiset(actual) == Counter(merged)


@few_examples
@given(tables(keys, st.none() | times | st.integers(-(10**5), 10**5)))
def test_exact_percentiles(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = Counter()
    for key in {key for key, value in rows if value is not None}:
        ordered = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        quantiles = (
            ordered[-(-len(ordered) * pct // 100) - 1] for pct in percentiles.values()
        )
        expected[key, *quantiles] += 1
    df = spark.createDataFrame(rows, "key string, value long")
    assert (
        collect_multiset(ranking.exact_percentiles(df, ["key"], "value", percentiles))
        == expected
    )


def test_top_n_per_group_with_large_and_small_groups(spark):
    df = spark.range(5000).withColumn("key", col("id") > 0)
    top_df = ranking.top_n_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert values(top_df, "key", "rank", "id") == [
        (False, 1, 0),
        (True, 1, 4999),
        (True, 2, 4998),
    ]


def test_nearest_join_crosses_slice_boundaries_and_prefers_earlier_on_ties(spark):
    source_by_time = {"09:59:30": "before", "10:00:30": "after", "10:20:00": "border"}
    expected = {
        "10:00:00": "before",
        "10:00:00.000001": "after",
        "10:18:59.999999": None,
        "10:19:00": "border",
        "10:20:00": "border",
        "10:21:00": "border",
        "10:21:00.000001": None,
    }
    candidates = make_source_df(
        spark, ROUTES, *(route(*item) for item in source_by_time.items())
    )
    probes = make_source_df(spark, ROUTES, *map(route, expected)).select(
        "airline_id", "take_off_time"
    )
    joined = sequences.nearest_join(
        probes, candidates, ["airline_id"], "take_off_time", 60
    )
    matches = joined.orderBy("take_off_time").select("nearest.source").collect()
    assert [row.source for row in matches] == list(expected.values())


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 4), (4, 0, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(5, 1 / 5)
    for _ in range(7):
        expected = 0.15 / 5 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks = graphs.page_rank(
        spark.createDataFrame(edges, "src int, dst int, weight int"), 7
    )
    assert [score for _, score in values(ranks, "node", "score")] == pytest.approx(
        expected
    )


def test_shortest_paths_follow_directed_edges_to_any_depth(spark):
    edge_rows = [*pairwise(range(8)), (7, 0), (0, 20), (20, 2), (30, 0)]
    edges = spark.createDataFrame(edge_rows, "src int, dst int")
    paths = graphs.shortest_paths(edges, spark.sql("SELECT 0 AS node"))
    assert values(paths, "node", "hops", "previous") == [
        (0, 0, None),
        *((node, node, node - 1) for node in range(1, 8)),
        (20, 1, 0),
    ]


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = np.random.default_rng(0).permutation(400).tolist()
    chains = [nodes[:300], nodes[300:399], [nodes[399]] * 2]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    expected = {(node, min(chain)) for chain in chains for node in chain}
    assert values(actual, "node", "component") == sorted(expected)
