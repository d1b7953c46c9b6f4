"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into weighted points. Each point is assigned to a *cell* of its
nearest pivot, and each cell is hash-partitioned into trees of bounded size. Cell pairs are pruned
by their covering radii, like node pairs within the trees. A cell's trees are shuffled in small
*groups*, and each remaining pair of groups (a *tile*) is one task. Tasks emit per-point counts and
links, never the matching pairs themselves.

Pruning depends on how clustered the data is. For uniformly distributed high-dimensional vectors
it is ineffective, and the exact search takes quadratic time.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from apron.llm import cover_tree
from apron.llm.batches import slice_batches
from apron.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    DualTreeTraversal,
    cosine_to_angle,
)
from apron.operators.graphs import connected_components
from apron.operators.joins import lookup_join
from apron.scratch import materialize, materialize_and_count

# Pivots affect partitioning, not results. This cap bounds everything collected or broadcast:
# two cells per pivot, plus the pairs of those cells.
_MAX_PIVOTS = 512

# Cell id for vectors with no pivot of the same dimension.
_NO_PIVOT = -1

# A tree is shuffled once per group it is compared with, and each task holds two groups.
_TREES_PER_GROUP = 4

_LINKS_SCHEMA = pa.schema(dict.fromkeys(["point", "linked", "root"], pa.int64()))


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, tree_points: int = 8192
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and a ``kept`` flag.

    Two ``embedding`` vectors are linked if their double-precision cosine similarity is at least
    ``min_cosine``. Every such pair is found. ``component_id`` is the smallest id in the connected
    component, and that vector is kept.

    Vectors that are null, empty or all zero, or contain null or non-finite values, have no links.
    Vectors of different dimensions never link. Duplicate ids are reduced to their maximum valid
    vector. A null id has no links and a null component.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("The cosine threshold must lie between 0 and 1")
    vectors = materialize(_deduplicate_by_id(embeddings))
    by_vector = vectors.dropna().groupBy("vector")
    points, num_points = materialize_and_count(
        by_vector.agg(F.min("vec_id").alias("point"), count("*").alias("weight")),
        lit(True),
    )
    pivots = _choose_pivots(points, math.ceil(num_points / tree_points), min_cosine)
    assigned_points = _assign_cells(points, pivots, min_cosine)
    links = materialize(
        _find_similarity_links(assigned_points, pivots, min_cosine, tree_points)
    )

    edges = links.filter("point != root").select("point", "root").toDF("src", "dst")
    # Use a 128-bit vector hash as the join key to keep rows narrow when joining back to duplicates.
    digest = array(xxhash64("vector"), xxhash64(lit(1), "vector")).alias("digest")
    point_results = (
        points.select("point", digest)
        .join(links.groupBy("point").agg(F.sum("linked").alias("linked")), "point")
        .join(connected_components(edges).toDF("point", "component"), "point", "left")
        .select("digest", "linked", coalesce("component", "point").alias("component"))
    )
    component = coalesce("component", "vec_id")
    return lookup_join(
        vectors.select("vec_id", digest), point_results, ["digest"]
    ).select(
        "vec_id",
        # Exclude each point's self-match.
        coalesce(col("linked") - 1, lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep the maximum valid vector per id, preserving float32 input to halve shuffle size."""
    [(_, dtype)] = embeddings.select("embedding").dtypes
    vector = col("embedding").cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_vector = when(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0), vector
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return embeddings.groupBy(vec_id).agg(F.max(valid_vector).alias("vector"))


def _iter_unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _l2_normalise(_to_matrix(vectors.take(rows)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, rescaling first to avoid overflow and underflow."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    points: DataFrame, sample_size: int, min_cosine: float
) -> dict[int, np.ndarray]:
    """Sample pivots by hash, drop near-duplicates and return them keyed by vector length."""
    sample = (
        points.orderBy(xxhash64("point")).limit(min(sample_size, _MAX_PIVOTS)).toArrow()
    )
    return {
        matrix.shape[1]: matrix[
            np.unique(cover_tree.assign_centres(matrix, cosine_to_angle(min_cosine)))
        ]
        for _, matrix in _iter_unit_vectors(sample["vector"].combine_chunks())
    }


def _assign_cells(
    points: DataFrame, pivots: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """Add each point's ``cell`` and its ``distance`` from that cell's pivot.

    Pivot p has two cells. Cell 2p is its core, whose radius is small enough that all its points
    are linked. Cell 2p + 1 holds the rest.
    """
    core_radius = cosine_to_angle(min_cosine) / 2 - TOLERANCE
    pivot_offsets = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())])))

    @arrow_udf("cell long, distance double")
    def assign_cell_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in slice_batches(batches):
            cells = np.full(len(vectors), _NO_PIVOT)
            distances = np.zeros(len(vectors))
            for rows, matrix in _iter_unit_vectors(vectors):
                if (length := matrix.shape[1]) in pivots:
                    cosines = matrix @ pivots[length].T
                    distances[rows] = cosine_to_angle(cosines.max(axis=1))
                    nearest_pivot = pivot_offsets[length] + cosines.argmax(axis=1)
                    cells[rows] = 2 * nearest_pivot + (distances[rows] > core_radius)
            yield pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    assigned_points = points.withColumn("place", assign_cell_udf("vector"))
    return materialize(assigned_points.select(*points.columns, "place.*"))


def _find_similarity_links(
    points: DataFrame,
    pivots: dict[int, np.ndarray],
    min_cosine: float,
    tree_points: int,
) -> DataFrame:
    """Return partial results per ``point``: its ``linked`` weight and local component ``root``."""
    cell_stats = materialize(
        points.groupBy("cell").agg(
            ceil(count("*") / tree_points).alias("stripes"),
            F.min("distance").alias("nearest"),
            F.max("distance").alias("radius"),
            F.sum("weight").alias("linked"),
            F.min("point").alias("root"),
        )
    )
    points_with_stats = points.join(broadcast(cell_stats), "cell")
    core_links = points_with_stats.filter("cell % 2 = 0").select(
        "point", "linked", "root"
    )

    stripe = pmod(xxhash64("point"), col("stripes"))
    trees = (
        points_with_stats.select(
            "cell", "point", "weight", "vector", stripe.alias("stripe")
        )
        .withColumn("length", size("vector"))
        .groupBy("length", "cell", "stripe")
        .applyInArrow(_build_tree, "length int, cell long, stripe long, tree binary")
    )
    candidate_pairs = points.sparkSession.createDataFrame(
        _find_candidate_cell_pairs(cell_stats.collect(), pivots, min_cosine)
    )
    group_id = floor(col("stripe") / _TREES_PER_GROUP)
    other_group_ids = sequence(
        lit(0), floor((col("other_stripes") - 1) / _TREES_PER_GROUP)
    )
    key = array("cell", group_id)
    other_key = array("other_cell", "other_grove")
    tile_key = concat(least(key, other_key), greatest(key, other_key))
    tiles = (
        materialize(trees)
        .join(broadcast(candidate_pairs), "cell")
        .withColumn("other_grove", explode(other_group_ids))
        .withColumns(
            {
                "tile": tile_key,
                "is_left": key <= other_key,
                "is_right": key >= other_key,
            }
        )
        .select("length", "tile", "tree", "is_left", "is_right")
    )
    tile_links = tiles.groupBy("length", "tile").applyInArrow(
        lambda tile: _traverse_tile(tile, min_cosine),
        "point long, linked long, root long",
    )
    return tile_links.unionByName(core_links)


def _find_candidate_cell_pairs(
    cells: list[Row], pivots: dict[int, np.ndarray], min_cosine: float
) -> pa.Table:
    """Return the ordered cell pairs left after pruning, with the second cell's stripe count."""
    cell_ids = np.array([cell["cell"] for cell in cells], np.int64)
    stripe_counts = np.array([cell["stripes"] for cell in cells], np.int64)
    min_dist, radius = (
        np.array([cell[name] for cell in cells]) for name in ("nearest", "radius")
    )

    # The last row and column are reserved for the cell without a pivot.
    num_pivots = sum(map(len, pivots.values()))
    pivot_distances = np.full((num_pivots + 1, num_pivots + 1), np.inf)
    pivot_distances[-1, -1], offset = 0, 0
    for matrix in pivots.values():
        block = slice(offset, offset := offset + len(matrix))
        pivot_distances[block, block] = cosine_to_angle(matrix @ matrix.T)

    radius_bound = (
        pivot_distances[np.ix_(cell_ids // 2, cell_ids // 2)] - radius[:, None] - radius
    )
    # This bound holds because no point is closer to another pivot than to its own.
    pivot_bound = min_dist - radius[:, None]
    is_candidate = (
        np.maximum(radius_bound, pivot_bound) <= cosine_to_angle(min_cosine) + TOLERANCE
    )
    is_candidate &= is_candidate.T
    np.fill_diagonal(is_candidate, cell_ids % 2 == 1)
    left, right = np.nonzero(is_candidate)
    return pa.table(
        {
            "cell": cell_ids[left],
            "other_cell": cell_ids[right],
            "other_stripes": stripe_counts[right],
        }
    )


def _build_tree(points: pa.Table) -> pa.Table:
    """Build a cover tree and serialize it into one row with the original, unnormalised vectors."""
    points = points.sort_by("point")
    ids = points["point"].to_numpy()
    raw_vectors = _to_matrix(points["vector"].combine_chunks())
    tree = cover_tree.build(
        _l2_normalise(raw_vectors), ids, points["weight"].to_numpy()
    )
    serialized = tree._replace(
        vectors=raw_vectors[np.searchsorted(ids, tree.ids)]
    ).to_bytes()
    key = points.select(["length", "cell", "stripe"]).slice(0, 1)
    return key.append_column("tree", pa.array([serialized]))


def _load_tree(serialized: pa.Scalar) -> CoverTree:
    tree = CoverTree.from_bytes(serialized.as_py())
    return tree._replace(vectors=_l2_normalise(tree.vectors))


def _traverse_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Traverse every left-right tree pair. A group paired with itself appears on both sides."""
    tile = tile.sort_by("is_right")
    is_left = tile["is_left"].to_pylist()
    is_right = tile["is_right"].to_pylist()
    link_tables = [_LINKS_SCHEMA.empty_table()]
    for left, right in combinations_with_replacement(range(len(tile)), 2):
        if is_left[left] and is_right[right]:
            trees = [_load_tree(tile["tree"][index]) for index in sorted({left, right})]
            link_tables.append(_find_tree_links(trees, min_cosine))
    return pa.concat_tables(link_tables)


def _find_tree_links(trees: list[CoverTree], min_cosine: float) -> pa.Table:
    """Find similarity links between two trees, or within a single tree."""
    ids = np.concatenate([trees[0].ids, trees[-1].ids])
    result = DualTreeTraversal(trees[0], trees[-1], min_cosine)
    matched = np.flatnonzero(
        result.linked_weight[: sum(len(tree.ids) for tree in trees)]
    )
    columns = [
        ids[matched],
        result.linked_weight[matched],
        ids[result.components.root[matched]],
    ]
    return pa.table(columns, schema=_LINKS_SCHEMA)
