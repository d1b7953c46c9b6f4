"""Operators for joining, merging and splitting time intervals.

A span is the (start, end) pair of column names that defines an interval. Two intervals overlap
if each starts strictly before the other ends.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from apron.concurrency import run_concurrently
from apron.functions.times import HOUR, to_epoch_period
from apron.operators.sequences import aggregate_as_of, time_to_seconds
from apron.scratch import materialize

Span = tuple[str, str]

# About twice a typical stay, so most intervals cover one or two cells with few false candidates.
CELL_SECONDS = 2 * HOUR

_CELLS_PER_BLOCK = 24
_GRID_COLUMNS = ("_cell", "_first_cell")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    cell_seconds: int = CELL_SECONDS,
) -> DataFrame:
    """Join rows with equal keys and overlapping intervals of any length.

    This is a binned range join: rows are compared only within a cell of a time grid, which spreads
    hot keys across cells and avoids comparing distant rows. Each pair is emitted once, in the cell
    where the later interval starts. Span columns hold seconds or timestamps; nulls never match.
    The two sides must not share column names other than the join keys.
    """
    sides = _explode_to_cells(
        cell_seconds,
        (left, left_span),
        _drop_incomplete_intervals(right, keys, right_span),
    )
    return _join_cells(*sides, keys, left_span, right_span, "inner")


def self_overlaps(rows: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """Compute an ``overlap_join`` of a table with itself, naming right columns ``other_...``."""
    (binned,) = _explode_to_cells(
        CELL_SECONDS, _drop_incomplete_intervals(rows, keys, span)
    )
    renames = {name: f"other_{name}" for name in rows.columns if name not in keys}
    other_span = (renames[span[0]], renames[span[1]])
    return _join_cells(
        binned, binned.withColumnsRenamed(renames), keys, span, other_span, "inner"
    )


def aggregate_overlaps(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate the ``overlap_join`` matches of each distinct left row.

    Unmatched left rows are kept, so the aggregates must ignore rows whose right columns are null.
    """
    sides = _explode_to_cells(
        CELL_SECONDS,
        (left, left_span),
        _drop_incomplete_intervals(right, keys, right_span),
    )
    pairs = _join_cells(*sides, keys, left_span, right_span, "left")
    return pairs.groupBy(*left.columns).agg(*aggregates)


def with_longest_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    right_value: Column,
) -> DataFrame:
    """Add the longest positive ``overlap`` with a right interval to each distinct left row.

    ``chosen`` is the smallest ``right_value`` among the right rows tied for the longest overlap.
    Both columns are null if nothing overlaps. Span columns hold seconds. No pairwise join is
    needed: see ``longest_overlap_candidates``.
    """
    candidates = longest_overlap_candidates(
        left, right, keys, left_span, right_span, right_value
    )
    best = candidates.groupBy("_probe").agg(F.min("_finalist").alias("_best"))
    return best.select(
        "_probe.*", (-col("_best.negated")).alias("overlap"), "_best.chosen"
    )


def longest_overlap_candidates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    right_value: Column,
) -> DataFrame:
    """Return a small set of candidate matches per left row that includes its longest overlap.

    Uses divide and conquer: the n intervals in a cell are sorted by start and recursively bisected.
    Each left/right pair is separated by exactly one split, which determines which starts later.
    Two window scans ordered by end then find the best match across each split. This produces
    O(n log n) rows instead of O(n^2) pairs.
    """
    probes, candidates = _explode_to_cells(
        CELL_SECONDS,
        (left, left_span),
        _drop_incomplete_intervals(right, keys, right_span),
    )
    cell_keys = (*keys, "_cell")
    span = ("_start", "_end")
    probes = probes.select(*cell_keys, *left_span, struct(*left.columns))
    probes = probes.toDF(*cell_keys, *span, "_probe")
    candidates = candidates.select(*cell_keys, *right_span, right_value).toDF(
        *cell_keys, *span, "chosen"
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, *span)))

    cell_window = Window.partitionBy(*cell_keys)
    is_candidate = isnull("_probe")
    levels = sequence(lit(0), length(F.bin(count("*").over(cell_window) - 1)) - 1)
    half_index = expr("shiftright(_position, _level)")
    splits = (
        probes.filter(is_complete)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumns(
            {
                "_position": row_number().over(cell_window.orderBy("_start")) - 1,
                "_cuts": levels,
            }
        )
        .withColumn("_level", explode("_cuts"))
        .withColumns(
            {
                "_cut": shiftright(half_index, 1),
                "_offers_later": (half_index % 2 == 1) == is_candidate,
            }
        )
    )

    def find_best_candidate(scan_order: Column, cost: Column) -> Column:
        split_window = Window.partitionBy(
            *cell_keys, "_level", "_cut", "_offers_later"
        ).orderBy(scan_order)
        candidate = F.min(when(is_candidate, struct(cost, "chosen", *span))).over(
            split_window
        )
        negated_overlap = greatest("_start", candidate["_start"]) - least(
            "_end", candidate["_end"]
        )
        result = struct(
            negated_overlap.alias("negated"), candidate["chosen"].alias("chosen")
        )
        return when(isnotnull(candidate) & (negated_overlap < 0), result)

    # A candidate's start matters only if later than the probe's, and its end only if earlier.
    start_cost = when(col("_offers_later"), col("_start")).otherwise(0)
    best = least(
        find_best_candidate(asc("_end"), start_cost - col("_end")),
        find_best_candidate(desc("_end"), start_cost),
    )
    matches = splits.select("_probe", best.alias("_finalist")).filter(~is_candidate)
    return matches.unionByName(
        probes.filter(~is_complete).select("_probe"), allowMissingColumns=True
    )


def overlap_seconds(left_span: Span, right_span: Span) -> Column:
    """Return the overlap of two intervals in seconds, or null if either is missing."""
    (left_start, left_end), (right_start, right_end) = left_span, right_span
    overlap = least(left_end, right_end) - greatest(left_start, right_start)
    return when(isnotnull(left_start) & isnotnull(right_start), overlap)


def with_earliest_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    output_col: str,
) -> DataFrame:
    """Add the earliest start of any overlapping right interval to each left row, or null if none.

    No pairwise join is needed. Of the right intervals that end after the left one starts, only the
    earliest-starting one needs checking, and a reverse as-of scan finds it. Span columns hold
    seconds.
    """
    (left_start, left_end), (right_start, right_end) = left_span, right_span
    earliest_starts = aggregate_as_of(
        left,
        right.withColumnRenamed(right_start, output_col),
        keys,
        probe_time=-(col(left_start) + 1),
        event_time=-col(right_end),
        folds={output_col: F.min},
    )
    return earliest_starts.withColumn(
        output_col, when(col(output_col) < col(left_end), col(output_col))
    )


def merge_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    span: Span,
    max_gap: int = 0,
    min_length: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap, touch or are at most ``max_gap`` seconds apart.

    Returns the keys, the merged span and the number of input intervals as ``pieces``.
    ``min_length`` must be a lower bound on interval length in seconds. Intervals that start within
    ``max_gap + min_length`` of each other always merge, so they are pre-aggregated and the window
    processes at most one row per such period, regardless of how many intervals a key has.
    """
    start, end = span
    bounds = (F.min(start).alias(start), F.max(end).alias(end))
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.groupBy(*keys, to_epoch_period(start, max_gap + min_length + 1))
        .agg(*bounds, count("*").alias("pieces"))
        .withColumn("_is_apart", col(start) > prev_max_end + max_gap)
        .withColumn("_fused", count_if("_is_apart").over(window))
        .groupBy(*keys, "_fused")
        .agg(*bounds, F.sum("pieces").alias("pieces"))
        .drop("_fused")
    )


def split_by_period(
    rows: DataFrame, span: Span, period_seconds: int, period_col: str
) -> DataFrame:
    """Split intervals at period boundaries, such as hours or days, indexed in ``period_col``.

    Spans are in seconds and end-exclusive. Intervals must have a positive, bounded length.
    """
    start, end = span
    periods = sequence(
        to_epoch_period(start, period_seconds),
        to_epoch_period(col(end) - 1, period_seconds),
    )
    period_start = col(period_col) * period_seconds
    return rows.withColumn(period_col, explode(periods)).withColumns(
        {
            start: greatest(start, period_start),
            end: least(end, period_start + period_seconds),
        }
    )


def explode_endpoints(rows: DataFrame, span: Span) -> DataFrame:
    """Explode each interval into two (``time``, ``change``) events: +1 at start and -1 at end.

    The running sum of ``change`` gives the number of active intervals at a given time.
    """
    events = (
        struct(col(time_col).alias("time"), lit(delta).alias("change"))
        for time_col, delta in zip(span, (1, -1))
    )
    return rows.select("*", inline(array(*events)))


def _drop_incomplete_intervals(
    rows: DataFrame, keys: Sequence[str], span: Span
) -> tuple[DataFrame, Span]:
    return rows.dropna(subset=[*keys, *span]), span


def _join_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    how: str,
) -> DataFrame:
    (left_start, left_end), (right_start, right_end) = left_span, right_span
    renames = {name: f"_right_{name}" for name in (*keys, *_GRID_COLUMNS)}
    conditions = [
        *(f"{name} = {renames[name]}" for name in (*keys, "_cell")),
        f"_cell = greatest(_first_cell, {renames['_first_cell']})",
        f"{left_start} < {right_end} AND {right_start} < {left_end}",
    ]
    pairs = left.join(
        right.withColumnsRenamed(renames), expr(" AND ".join(conditions)), how
    )
    return pairs.drop(*_GRID_COLUMNS, *renames.values())


def _explode_to_cells(
    cell_seconds: int, *sides: tuple[DataFrame, Span]
) -> list[DataFrame]:
    """Materialize each side and replicate its rows to the grid cells where they may match.

    A clock reset can produce an interval spanning decades, with too many cells to enumerate. A pair
    is emitted where one of its intervals starts, so long intervals skip blocks of cells that
    contain no interval start.
    """
    jobs = [
        partial(_materialize_with_cells, df, span, cell_seconds) for df, span in sides
    ]
    materialized_dfs, blocks = zip(*run_concurrently(sides[0][0].sparkSession, jobs))
    block_size = _CELLS_PER_BLOCK
    start_blocks_sql = ", ".join(map(str, sorted(set().union(*blocks))))
    spanned_blocks = F.filter(
        expr(f"array({start_blocks_sql})").cast("array<long>"),
        lambda block: block.between(
            to_epoch_period("_first_cell", block_size),
            to_epoch_period("_last_cell", block_size),
        ),
    )

    def get_block_cells(block: Column) -> Column:
        block_start = block * block_size
        block_end = block * block_size + (block_size - 1)
        return sequence(
            greatest("_first_cell", block_start), least("_last_cell", block_end)
        )

    cells = when(
        expr(f"_last_cell - _first_cell >= {block_size}"),
        flatten(transform(spanned_blocks, get_block_cells)),
    ).otherwise(sequence("_first_cell", "_last_cell"))
    return [
        df.withColumn("_cell", explode_outer(cells)).drop("_last_cell")
        for df in materialized_dfs
    ]


def _materialize_with_cells(
    rows: DataFrame, span: Span, cell_seconds: int
) -> tuple[DataFrame, list]:
    """Materialize rows with their first and last cell, and collect the blocks where they start.

    The list stays small, as there are fewer than 200 blocks per year. A reversed interval covers
    the range between its two endpoints.
    """
    cells = [
        to_epoch_period(time_to_seconds(rows, time_col), cell_seconds)
        for time_col in span
    ]
    with_bounds = rows.withColumns(
        {"_first_cell": least(*cells), "_last_cell": greatest(*cells)}
    )
    observation = Observation()
    blocks = collect_set(to_epoch_period("_first_cell", _CELLS_PER_BLOCK)).alias(
        "blocks"
    )
    return materialize(with_bounds.observe(observation, blocks)), list(
        observation.get["blocks"]
    )
