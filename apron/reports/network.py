"""Route network analysis: hub ranking and shortest paths between airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from apron.columns import AIRPORT_COLUMNS, ROUTE_JOIN_KEY
from apron.operators.graphs import get_nodes, page_rank, shortest_paths
from apron.scratch import materialize


def connections(routes: DataFrame) -> DataFrame:
    """Build directed edges between airports, weighted by distinct legs and excluding self-loops."""
    return (
        routes.filter("source != '' AND destination != '' AND source != destination")
        .select(*ROUTE_JOIN_KEY, *AIRPORT_COLUMNS)
        .distinct()
        .groupBy(col("source").alias("src"), col("destination").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def hub_rank(routes: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's departures, arrivals and traffic-weighted PageRank (``hub_score``)."""
    edges = materialize(connections(routes))
    traffic = (
        edges.selectExpr("src AS node", "weight AS departures", "0 AS arrivals")
        .unionByName(
            edges.selectExpr("dst AS node", "0 AS departures", "weight AS arrivals")
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return traffic.join(page_rank(edges, iterations), "node").withColumnsRenamed(
        {"node": "airport", "score": "hub_score"}
    )


def fewest_legs(routes: DataFrame, origin: str | None = None) -> DataFrame:
    """Return each airport's leg count and predecessor on the shortest path from ``origin``.

    The origin defaults to the airport with the most departures. ``legs`` is null for unreachable
    airports.
    """
    edges = materialize(connections(routes))
    if origin is None:
        departures = edges.groupBy("src").agg(F.sum("weight").alias("legs"))
        busiest = departures.orderBy(desc("legs"), "src").first()
        origin = busiest["src"] if busiest else None
    origin_code = lit(origin).cast("string")
    paths = shortest_paths(
        edges, routes.sparkSession.range(1).select(origin_code.alias("node"))
    )
    return (
        get_nodes(edges)
        .join(paths, "node", "left")
        .select(
            col("node").alias("airport"),
            origin_code.alias("origin"),
            col("hops").alias("legs"),
            col("previous").alias("previous_airport"),
        )
    )
