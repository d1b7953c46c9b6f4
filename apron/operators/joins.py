"""Equi-joins that preserve parallelism when join keys are skewed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from apron.columns import quoted
from apron.scratch import materialize, materialized

TILE_ROWS = 500

# A partitioned write sorts each task's rows, and this many wide rows fit in memory.
TASK_ROWS = 500_000

# Tile sizing needs only a rough estimate, and at this error the sketch takes a few bytes per key.
_SIZE_ESTIMATE_ERROR = 0.2

# More stripes per key would only replicate the other side further without adding parallelism.
_MAX_STRIPES = 100_000

# A stripe that exceeds this size because of duplicates would cause a straggler task.
_MAX_STRIPE_ROWS = 50_000

# Enough hash buckets to detect a hot key, while counting them requires a negligible shuffle.
_KEY_BUCKETS = 256


def filter_non_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are all non-null.

    Unlike ``dropna``, this is the same predicate that Spark infers for a join. It is pushed down to
    the Parquet scan and lets Spark reuse the shuffle when the same rows are used twice.
    """
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table with few rows per key, such as per-key totals.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for the join
    itself, which is not the case for a lookup just grouped by the same columns. Also joining on a
    hash of the keys forces a shuffle on each side, so hot keys can be split, and is cheap to sort.
    """
    dtypes = dict(rows.dtypes)
    renames = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    cast_keys = (
        f"CAST({lookup_key} AS {dtypes[key]})" for key, lookup_key in renames.items()
    )
    conditions = [
        f"xxhash64({', '.join(map(quoted, keys))}) = xxhash64({', '.join(cast_keys)})",
        *(f"{quoted(key)} <=> {lookup_key}" for key, lookup_key in renames.items()),
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(renames), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*renames.values())


@contextmanager
def likely_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the rows whose key hash appears in ``others``, valid only within the context.

    There are no false negatives, even for null keys, but an exact comparison must follow to rule
    out hash collisions. As long as the two sides share few keys, only the hashes are shuffled.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(quoted(key)).cast(dtypes[key]) for key in keys))
    row_hashes, other_hashes = (
        df.select(key_hash.alias("_digest")).distinct() for df in (rows, others)
    )
    with materialized(
        row_hashes.join(other_hashes, "_digest", "semi")
    ) as shared_hashes:
        yield rows.join(shared_hashes, key_hash == col("_digest"), "semi")


def left_join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to the distinct rows of ``right``, reusing the join's shuffle to deduplicate.

    This sends all rows for a key to one task. If there is a hot key, deduplication uses a separate
    shuffle instead, which drops duplicates early and lets Spark split the skewed partition.
    """
    right = filter_non_null_keys(right, keys)
    if not _has_hot_key(left, right, keys):
        right = right.repartition(*keys)
    return left.join(right.distinct(), list(keys), "left")


def left_join_size(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with a left join's ``row_count``, computed from key counts without joining."""
    rows_per_key = count("_left") * greatest(count("_right"), lit(1))
    sizes = (
        _union_join_sides(left, right, keys, lit(1))
        .groupBy(*keys)
        .agg(rows_per_key.alias("joined"))
    )
    return sizes.agg(coalesce(F.sum("joined"), lit(0)).alias("row_count"))


def plan_stripes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    load: Observation | None = None,
) -> DataFrame:
    """Compute the number of stripes (salt buckets) per side for each key that exceeds one tile.

    Sizes are approximate distinct counts, so the inputs need not be deduplicated. Only keys with
    more than ``tile_rows`` rows on either side are estimated. The result is materialized, so it is
    computed once and Spark broadcasts it only if its actual size allows.

    Args:
        load: Observation that records ``stripe_rows``, the highest rows per stripe of any key
            including duplicates, and ``joined_rows``, the estimated output row count.
    """

    def estimate_stripes(side: str) -> Column:
        num_stripes = ceil(
            approx_count_distinct(side, _SIZE_ESTIMATE_ERROR) / tile_rows
        )
        return least(num_stripes, lit(_MAX_STRIPES)).alias(f"{side}_stripes")

    oversized_keys, small_key_rows = _find_oversized_keys(left, right, keys, tile_rows)
    sizes = (
        _union_join_sides(left, right, keys, xxhash64(struct("*")))
        .join(oversized_keys, F.hash(*keys) == col("_digest"), "semi")
        .groupBy(*keys)
        .agg(
            estimate_stripes("_left"),
            estimate_stripes("_right"),
            *_side_count_aggregates(),
        )
    )
    if load is not None:
        rows_per_stripe = (
            try_divide(f"{side}_rows", f"{side}_stripes")
            for side in ("_left", "_right")
        )
        left_rows, right_rows = (
            least(f"{side}_rows", col(f"{side}_stripes") * tile_rows)
            for side in ("_left", "_right")
        )
        oversized_key_rows = zeroifnull(F.sum(left_rows * greatest(right_rows, lit(1))))
        sizes = sizes.observe(
            load,
            zeroifnull(F.max(greatest(*rows_per_stripe))).alias("stripe_rows"),
            (oversized_key_rows + small_key_rows).alias("joined_rows"),
        )
    striped_keys = filter_non_null_keys(sizes, keys).filter(
        "_left_stripes * _right_stripes > 1"
    )
    return materialize(striped_keys.drop("_left_rows", "_right_rows"))


def tiled_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    planning_inputs: tuple[DataFrame, DataFrame] | None = None,
    tile_rows: int = TILE_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Perform a salted many-to-many left join that spreads each hot key's output across tasks.

    AQE detects skew by input size, so it misses keys with a small input but a huge output. Here
    each side of a hot key is hashed into stripes (salt buckets) of about ``tile_rows`` rows, and
    each pair of stripes (a tile) is joined separately. Other keys are not replicated. To keep AQE
    from coalescing the tiles, the partition count is fixed at the session's shuffle partitions or
    one per ``TASK_ROWS`` output rows, whichever is greater.

    Args:
        planning_inputs: Optional cheaper substitutes for the two sides, used to plan the stripes.
        distinct: Deduplicate both sides before joining. Duplicates hash to the same tile, so this
            needs no extra shuffle unless a key has enough of them to overload a task.
    """
    load = Observation()
    stripe_plan = plan_stripes(
        *(planning_inputs or (left, right)), keys, tile_rows, load
    )
    if distinct and load.get["stripe_rows"] > _MAX_STRIPE_ROWS:
        left, right = left.distinct(), right.distinct()
    tile_keys = [*keys, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, load.get["joined_rows"] // TASK_ROWS)
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_stripes, other_stripes = (
            expr(f"greatest({side}_stripes, 1)") for side in (this_side, other_side)
        )
        # Rows with a null key never match, so they can be salted without replication.
        num_salts = when(has_null_key, _MAX_STRIPES).otherwise(this_stripes)
        salted = (
            lookup_join(rows, stripe_plan, keys)
            .withColumn(this_side, pmod(xxhash64(struct("*")), num_salts))
            .withColumn(other_side, explode(sequence(lit(0), other_stripes - 1)))
            .withColumn("_is_cut", expr("greatest(_right_stripes, 1) > 1"))
            .drop("_left_stripes", "_right_stripes")
            .repartition(num_partitions, *tile_keys)
        )
        return salted.distinct() if distinct else salted

    tiled_right = assign_tiles(filter_non_null_keys(right, keys), "_right", "_left")
    tiled_right = tiled_right.drop("_is_cut").withColumn("_found", lit(True))
    joined = assign_tiles(left, "_left", "_right").join(tiled_right, tile_keys, "left")
    # A key with multiple right stripes always matches, so drop unmatched rows from empty stripes.
    return joined.filter("_found OR NOT _is_cut").drop(
        "_left", "_right", "_is_cut", "_found"
    )


def _has_hot_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key bucket, across both sides, exceeds the mean by over ``TASK_ROWS``."""
    bucket = pmod(F.hash(*keys), lit(_KEY_BUCKETS))
    sizes = _union_join_sides(left, right, keys, lit(1)).groupBy(bucket).count()
    excess = zeroifnull(F.max("count") - F.sum("count") / _KEY_BUCKETS)
    return sizes.agg(excess).first()[0] > TASK_ROWS


def _find_oversized_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> tuple[DataFrame, int]:
    """Return the ``_digest`` of keys that may exceed a tile and the rest's estimated join size.

    Keys with colliding hashes are counted together, so false positives are possible but false
    negatives are not. Nearly all keys are small and shuffle only their hash and two counts.
    """
    key_hash = F.hash(*keys).alias("_digest")
    sizes = (
        _union_join_sides(left, right, keys, lit(1))
        .groupBy(key_hash)
        .agg(*_side_count_aggregates())
    )
    is_oversized = greatest("_left_rows", "_right_rows") > tile_rows
    observation = Observation()
    small_key_rows = F.sum(
        when(~is_oversized, expr("_left_rows * greatest(_right_rows, 1)"))
    )
    sizes = sizes.observe(observation, zeroifnull(small_key_rows).alias("rows"))
    return (
        materialize(sizes.filter(is_oversized).select("_digest")),
        observation.get["rows"],
    )


def _side_count_aggregates() -> list[Column]:
    return [count(side).alias(f"{side}_rows") for side in ("_left", "_right")]


def _union_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Union the keys of the rows a left join uses, with ``value`` as ``_left`` or ``_right``."""
    return left.select(*keys, value.alias("_left")).unionByName(
        filter_non_null_keys(right, keys).select(*keys, value.alias("_right")),
        allowMissingColumns=True,
    )
