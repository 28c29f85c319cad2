"""The route network: airport codes as nodes, flown routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.graph import bfs_hops, connected_components, pagerank, pagerank_rounds
from aerolens.operators.ranking import top_one_per_group
from aerolens.sources.flights import clean_flights


def route_nodes(flights: DataFrame) -> DataFrame:
    rows = clean_flights(flights)
    return rows.select(F.col("origin_airport_iata").alias("node")).unionByName(
        rows.select(F.col("destination_airport_iata").alias("node"))
    ).distinct()


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed edges origin → destination (different codes) weighted by distinct flights."""
    rows = clean_flights(flights).where(F.col("origin_airport_iata") != F.col("destination_airport_iata"))
    return rows.groupBy(
        F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst")
    ).agg(F.countDistinct("id").alias("weight"))


def route_network_components(flights: DataFrame) -> DataFrame:
    labels = connected_components(route_nodes(flights), route_edges(flights))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport_iata"), "component", "component_size")


def airport_pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    ranks = pagerank(route_nodes(flights), route_edges(flights), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("airport_iata"), "rank")


def airport_pagerank_convergence(flights: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """How much the ranks of :func:`airport_pagerank` change in each round, summed over all airports."""
    changes = pagerank_rounds(route_nodes(flights), route_edges(flights), damping, tol)[1]
    return flights.sparkSession.createDataFrame(list(enumerate(changes, 1)), "round INT, l1_change DOUBLE")


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin code with most distinct flights, ties to the smallest code."""
    per_origin = clean_flights(flights).groupBy("origin_airport_iata").agg(F.countDistinct("id").alias("n"))
    best = top_one_per_group(per_origin.withColumn("_all", F.lit(1)), ["_all"], "n", "origin_airport_iata").first()
    return None if best is None else best["origin_airport_iata"]


def hop_count_from_hub(flights: DataFrame) -> DataFrame:
    spark = flights.sparkSession
    hub = busiest_origin(flights)
    if hub is None:
        return spark.createDataFrame([], "hub STRING, airport_iata STRING, hops INT")
    hops = bfs_hops(hub, route_edges(flights))
    return hops.select(F.lit(hub).alias("hub"), F.col("node").alias("airport_iata"), "hops")


# Reference SQL (DuckDB dialect) for the connected parts, by recursive reachability.
_CLEAN = """origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
  AND origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN')"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE
n AS (SELECT origin_airport_iata AS node FROM flights WHERE {_CLEAN}
      UNION SELECT destination_airport_iata FROM flights WHERE {_CLEAN}),
e AS (SELECT DISTINCT origin_airport_iata AS a, destination_airport_iata AS b FROM flights
      WHERE {_CLEAN} AND origin_airport_iata <> destination_airport_iata
      UNION SELECT destination_airport_iata, origin_airport_iata FROM flights
      WHERE {_CLEAN} AND origin_airport_iata <> destination_airport_iata),
lab(node, label) AS (
  SELECT node, node FROM n
  UNION
  SELECT e.b, lab.label FROM lab JOIN e ON lab.node = e.a),
c AS (SELECT node, min(label) AS component FROM lab GROUP BY node)
SELECT node AS airport_iata, component, count(*) OVER (PARTITION BY component) AS component_size FROM c"""

HOP_COUNT_FROM_HUB_SQL = f"""WITH RECURSIVE
f AS (SELECT * FROM flights WHERE {_CLEAN}),
h AS (SELECT origin_airport_iata AS hub FROM f GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
e AS (SELECT DISTINCT origin_airport_iata AS a, destination_airport_iata AS b FROM f WHERE origin_airport_iata <> destination_airport_iata),
r(node, hops) AS (
  SELECT hub, 0 FROM h
  UNION
  SELECT e.b, r.hops + 1 FROM r JOIN e ON r.node = e.a WHERE r.hops < 64)
SELECT (SELECT hub FROM h) AS hub, node AS airport_iata, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node"""
