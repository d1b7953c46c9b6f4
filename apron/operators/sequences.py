"""Order-dependent calculations per key that avoid sorting a whole key in a single task.

A window partitioned by gate or device sends all rows of a key to one task, regardless of skew.
These operators split each key's timeline into short time slices and process them in parallel. Only
one summary row per slice goes through a window over the whole key, so the size of that window
depends on the time range rather than on the data volume.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from apron.functions.times import DAY, MINUTE, to_epoch_seconds, to_epoch_period
from apron.operators.joins import lookup_join

# An aggregate function that can also merge its own partial results: sum, min or max.
AggregateFunction = Callable[[str], Column]

SLICE_SECONDS = 10 * MINUTE

_MIN_SLICE_SENTINEL = -(2**63)


def time_to_seconds(df: DataFrame, time_col: str) -> Column:
    """Return a time column as epoch seconds, converting it if it holds timestamps."""
    is_timestamp = isinstance(df.schema[time_col].dataType, TimestampNTZType)
    return to_epoch_seconds(time_col) if is_timestamp else col(time_col)


def running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    folds: Mapping[str, AggregateFunction],
    slice_seconds: int = DAY,
) -> DataFrame:
    """Compute cumulative aggregates, returning one row per key and second that has an event.

    ``folds`` maps column names to aggregate functions. Events are pre-aggregated to one row per
    second, so the size of a slice's window is bounded by its length in seconds, regardless of skew.
    Events with a null key or time are dropped.
    """

    def cumulative_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: agg_func(name).over(frame) for name, agg_func in folds.items()}

    aggregates = [agg_func(name).alias(name) for name, agg_func in folds.items()]
    per_second = (
        events.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(*aggregates)
        .withColumn("_slice", to_epoch_period(time_col, slice_seconds))
    )
    prior_totals = (
        per_second.groupBy(*keys, "_slice")
        .agg(*aggregates)
        .withColumns(
            cumulative_columns(Window.partitionBy(*keys).orderBy("_slice"), -1)
        )
    )
    # The row with the totals of earlier slices has a null time, so it sorts first in its slice.
    return (
        per_second.unionByName(prior_totals, allowMissingColumns=True)
        .withColumns(
            cumulative_columns(
                Window.partitionBy(*keys, "_slice").orderBy(time_col), Window.currentRow
            )
        )
        .filter(isnotnull(time_col))
        .drop("_slice")
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    event_time: Column,
    folds: Mapping[str, AggregateFunction],
    slice_seconds: int = DAY,
) -> DataFrame:
    """Join each probe row to the ``running_aggregates`` of its key's events at or before its time.

    This replaces an inequality join without generating probe-event pairs. Both times are in whole
    seconds. A probe with no matching event gets nulls; null keys and times never match.
    """
    probes = probes.withColumn("_time", probe_time)
    timeline = events.select(*keys, event_time.alias("_time"), *folds).unionByName(
        probes.select(*keys, "_time"), allowMissingColumns=True
    )
    aggregated = running_aggregates(timeline, keys, "_time", folds, slice_seconds)
    aggregated = aggregated.dropna(how="all", subset=list(folds))
    return lookup_join(probes, aggregated, [*keys, "_time"]).drop("_time")


def differs(previous: Column, current: Column) -> Column:
    """Return whether the state changed, which starts a new run. Null struct fields are equal."""
    return previous != current


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    starts_run: Callable[[Column, Column], Column] = differs,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Number the runs of consecutive rows within each key (gaps and islands).

    Args:
        keys: Partition key columns. Must not contain nulls.
        order: A time column, then tie-breakers that make the order unique. Nulls sort first.
        state: The columns used to detect the start of a run.
        starts_run: Predicate on the previous and current state that is true when a run starts.

    Returns:
        The input with ``run`` (starting at 1 per key), ``previous`` (the previous row's state,
        null for a key's first row) and ``next_time`` (the next row's time, null for its last row).
    """
    time_col = order[0]
    slice_number = to_epoch_period(time_to_seconds(df, time_col), slice_seconds)
    current = struct(*state)
    previous = col("previous")

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    break_count = count_if(previous.isNotNull() & starts_run(previous, current))
    sliced = (
        df.withColumn("_slice", coalesce(slice_number, lit(_MIN_SLICE_SENTINEL)))
        # Shuffle before the windows copy the state; the slices and their boundaries both reuse it.
        .repartition(*keys, "_slice")
        .withColumns(
            {
                "previous": lag(current).over(slice_window),
                "next_time": lead(time_col).over(slice_window),
                "_is_last": lead(lit(False), default=True).over(slice_window),
                "_first_state": first(current).over(running_window),
                "_first_time": first(time_col).over(running_window),
            }
        )
        .withColumn("_breaks", break_count.over(running_window))
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    state_before = col("_state_before")
    new_run_flag = when(
        state_before.isNull() | starts_run(state_before, col("_first_state")), 1
    ).otherwise(0)
    cumulative_runs = F.sum(new_run_flag + col("_breaks")).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_boundaries = (
        sliced.filter("_is_last")
        .withColumn("_state_before", lag(current).over(key_window))
        .select(
            *keys,
            "_slice",
            "_state_before",
            lead("_first_time").over(key_window).alias("_time_after"),
            (cumulative_runs - col("_breaks")).alias("_first_run"),
        )
    )
    return sliced.join(slice_boundaries, [*keys, "_slice"]).select(
        *df.columns,
        expr("_first_run + _breaks AS run"),
        expr("coalesce(previous, _state_before) AS previous"),
        expr("if(_is_last, _time_after, next_time) AS next_time"),
    )


def collapse_runs(
    numbered: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the output of ``number_runs`` to one row per run and add ``next_run_time``.

    ``next_run_time`` is the start time of the following run, or null for a key's last run.
    """
    has_next_run = count("next_time") == count("*")
    next_run_time = when(has_next_run, F.max("next_time")).alias("next_run_time")
    return numbered.groupBy(*keys, "run").agg(*aggregates, next_run_time)


def nearest_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each probe to its key's nearest candidate in time, added as the struct ``nearest``.

    ``time_col`` is a timestamp column on both sides. Candidates must be unique per key and time.
    Ties resolve to the earlier candidate; ``nearest`` is null if none is within the tolerance.
    Candidates are replicated to every slice within the tolerance, so slices are independent.
    """
    slice_seconds = max(SLICE_SECONDS, 4 * tolerance_seconds)
    seconds = to_epoch_seconds(time_col)
    margin = tolerance_seconds + 1
    slice_range = sequence(
        to_epoch_period(seconds - margin, slice_seconds),
        to_epoch_period(seconds + margin, slice_seconds),
    )
    replicated_candidates = candidates.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        struct("*").alias("_offer"),
        explode(slice_range).alias("_slice"),
    )
    timeline = probes.withColumn(
        "_slice", to_epoch_period(seconds, slice_seconds)
    ).unionByName(replicated_candidates, allowMissingColumns=True)

    def last_candidate(sort_order: Column) -> Column:
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(
            sort_order, isnull("_offer")
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last("_offer", ignorenulls=True).over(running_window)

    tolerance = lit(timedelta(seconds=tolerance_seconds))
    gap_before = col(time_col) - col("_before")[time_col]
    gap_after = col("_after")[time_col] - col(time_col)
    nearest = (
        when(gap_before <= least(gap_after, tolerance), col("_before"))
        .when(gap_after <= tolerance, col("_after"))
        .alias("nearest")
    )
    neighbours = {
        "_before": last_candidate(asc(time_col)),
        "_after": last_candidate(desc(time_col)),
    }
    probes_with_neighbours = timeline.withColumns(neighbours).filter(isnull("_offer"))
    return probes_with_neighbours.select(*probes.columns, nearest)
