"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the edge list with the current per-node state and
a hash aggregation; only scalars (a convergence measure, a dangling mass)
return to the driver between rounds. Each round reads the previous state
twice (to propagate and to compare), so an uncut plan would double every
round; state is therefore checkpointed (reliably, to the shared checkpoint
folder) every round, which also bounds what a lost executor recomputes.
No loop has a limit of rounds: each ends when its result is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.config import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its undirected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``. Every
    round replaces the edges by links to the smallest known neighbour, first
    for larger neighbours, then for smaller ones. Paths shrink by a constant
    factor a round, so even a long chain settles in a logarithmic number of
    rounds; the loop ends only when a round changes nothing. Null nodes are
    left out. Returns (node, component).
    """
    links = _cut(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    before = None
    while (state := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != before:
        before = state
        links = _cut(_link_smaller(_link_larger(links)))
    found = nodes.select("node").where("node is not null").distinct().join(links, F.col("node") == F.col("u"), "left")
    return found.select("node", F.coalesce("v", "node").alias("component"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.withColumnRenamed("m", "v")).distinct()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
) -> DataFrame:
    """PageRank with weighted edges and uniform redistribution of dangling mass.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight``.
    Iterates ``r(b) = (1-d)/N + d·(Σ r(a)·w(a,b)/W(a) + Σ_{W(a)=0} r(a)/N)``
    until the ranks' L1 change is at most ``tol``. The change shrinks by the factor
    ``damping`` a round at least, so the loop ends for any ``damping`` below 1
    and a ``tol`` above rounding noise. Returns (node, rank).
    """
    return pagerank_rounds(nodes, edges, damping, tol)[0]


def pagerank_rounds(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> tuple[DataFrame, list[float]]:
    """The result of :func:`pagerank` and the L1 change of each of its rounds."""
    nodes = nodes.select("node").distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double")), []
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    trans = _cut(trans)
    state = nodes.join(out_w, nodes.node == out_w.src, "left").select(
        "node", F.col("out_weight").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")
    )
    state = _cut(state)
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    changes: list[float] = []
    while not changes or changes[-1] > tol:
        contrib = trans.join(state.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = state.select("node", "dangling", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "dangling", "old",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
        )
        new = _cut(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm"),
        ).first()
        state = new.drop("old")
        dangling_mass = stats["dm"] or 0.0
        changes.append(stats["delta"])
    return state.select("node", "rank"), changes


def bfs_hops(start: str, edges: DataFrame) -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable node: (node, hops)."""
    edges = _cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    visited = edges.sparkSession.createDataFrame([(start, 0)], "node STRING, hops INT")
    frontier, hops = visited.select("node"), 0
    while frontier.limit(1).count():
        hops += 1
        reached = frontier.join(edges, frontier.node == edges.src).select(F.col("dst").alias("node")).distinct()
        frontier = _cut(reached.join(visited, "node", "left_anti"))
        visited = _cut(visited.unionByName(frontier.withColumn("hops", F.lit(hops))))
    return visited
