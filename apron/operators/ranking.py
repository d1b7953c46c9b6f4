"""Exact percentiles and top-N rows per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from apron.operators.joins import lookup_join
from apron.scratch import materialize

_BAND_WIDTH = 8192
_TOP_N_SALT_BUCKETS = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of an integer column, one row per group with a non-null value.

    Uses the nearest-rank method: percentile p of n values has ascending rank ceil(p * n / 100).
    To avoid sorting whole groups, counts per fixed-width band of values locate the band that
    contains each rank, and only that band's distinct values are sorted.
    """
    histogram = materialize(
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_band", floor(col(value_col) / _BAND_WIDTH))
    )
    ranks = {
        name: expr(f"(_total * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }
    group_window = Window.partitionBy(*keys)
    count_below_band = F.sum("_count").over(group_window.orderBy("_band")) - col(
        "_count"
    )
    rank_offset = col("_below")
    max_rank = col("_below") + col("_count")
    target_bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {"_total": F.sum("_count").over(group_window), "_below": count_below_band}
        )
        .filter(
            exists(
                array(*ranks.values()),
                lambda rank: (rank_offset < rank) & (rank <= max_rank),
            )
        )
        .drop("_count")
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        lookup_join(histogram, target_bands, [*keys, "_band"], "inner")
        .withColumn("_position", rank_offset + F.sum("_count").over(band_window))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_position") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Each group is first salted into buckets that keep their own top ``n`` rows, so the final
    ranking processes a bounded number of rows per group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    salted = df.withColumn("_part", pmod(F.hash(struct("*")), lit(_TOP_N_SALT_BUCKETS)))
    return take_top_n(take_top_n(salted, *keys, "_part").drop("_part"), *keys)
