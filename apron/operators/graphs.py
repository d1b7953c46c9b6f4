"""Graph algorithms implemented as iterative joins on an edge table with ``src`` and ``dst``.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits
recomputation after an executor loss to the current step. Skew from high-degree nodes is handled
by partial aggregation and ``lookup_join``.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from apron.operators.joins import lookup_join
from apron.scratch import materialize, materialize_and_count, repeat_while

_CHECKPOINT_INTERVAL = 5


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` using edge ``weight``. Scores sum to 1.

    Scores start uniform, and dangling nodes distribute their score evenly across all nodes.

    Uniformly distributed mass is tracked by a virtual node, whose value is a base score shared by
    every real node. Each iteration is then a single join and aggregation, with no global total to
    collect between iterations.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    sources = get_nodes(edges).withColumnRenamed("node", "src")
    nodes, node_count = materialize_and_count(
        sources.join(out_weights, "src", "left"), lit(True)
    )
    uniform_prob = 1 / max(node_count, 1)
    virtual_node = lit(None).cast(edges.schema["src"].dataType)

    edge_transitions = lookup_join(edges, nodes, ["src"]).select(
        "src", "dst", (damping * col("weight") / col("out_weight")).alias("share")
    )
    teleport_prob = (
        when(isnull("out_weight"), 1.0).otherwise(1 - damping) * uniform_prob
    )
    transitions = edge_transitions.unionByName(
        nodes.select("src", virtual_node.alias("dst"), teleport_prob.alias("share"))
    )
    virtual_transitions = (
        transitions.groupBy("dst")
        .agg(F.sum("share").alias("share"))
        .withColumn("src", virtual_node)
    )
    transitions = materialize(transitions.unionByName(virtual_transitions))

    scores = edges.sparkSession.range(1).select(
        virtual_node.alias("src"), lit(uniform_prob).alias("score")
    )
    new_score = F.sum(col("share") * col("score")).alias("score")
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(transitions, scores, ["src"], "inner")
        scores = (
            contributions.groupBy("dst").agg(new_score).withColumnRenamed("dst", "src")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)

    virtual_row = scores.filter(isnull("src")).first()
    score = coalesce("score", lit(0.0)) + (virtual_row["score"] if virtual_row else 0.0)
    scored_nodes = nodes.join(scores, "src", "left")
    return scored_nodes.select(col("src").alias("node"), score.alias("score"))


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the origins with its minimum number of ``hops``.

    Runs a breadth-first search until the frontier is empty. ``previous`` is the node's smallest
    predecessor on a shortest path.
    """
    null_node = lit(None).cast(edges.schema["src"].dataType)
    visited = frontier = origins.select(
        "node", null_node.alias("previous"), lit(0).alias("hops")
    )
    for hops in count(1):
        out_edges = lookup_join(
            edges, frontier.select(col("node").alias("src")), ["src"], "semi"
        )
        neighbours = out_edges.groupBy(col("dst").alias("node")).agg(
            F.min("src").alias("previous")
        )
        unvisited = neighbours.join(visited, "node", "anti").withColumn(
            "hops", lit(hops)
        )
        frontier, frontier_size = materialize_and_count(unvisited, lit(True))
        if not frontier_size:
            break
        visited = visited.unionByName(frontier)
        if hops % _CHECKPOINT_INTERVAL == 0:
            visited = materialize(visited)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths by a constant factor per iteration.
    """
    undirected_edges = edges.filter("src != dst").select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    undirected_edges, edge_count = materialize_and_count(
        undirected_edges.distinct(), lit(True)
    )
    if edge_count:
        undirected_edges = repeat_while(
            undirected_edges, lambda df: _small_star(_large_star(df)), col("moved")
        )
    labels = undirected_edges.select(col("high").alias("node"), "low")
    component = coalesce("low", "node").alias("component")
    return get_nodes(edges).join(labels, "node", "left").select("node", component)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` node to the smallest neighbour of its ``low`` node."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    is_not_min = col("low") != col("smallest")
    high = when(is_not_min, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .groupBy(high.alias("high"), col("smallest").alias("low"))
        .agg(bool_or(is_not_min | col("moved")).alias("moved"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
