"""Exact search for the largest inner products by the threshold algorithm.

Vectors are dealt into blocks. A block keeps one list of its vectors per
dimension, sorted by that component. A query reads the lists that suit its
signs from their best end, scores every vector it meets, and stops when even
a vector with the best components not yet read could not reach its results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import written

#: Vectors and queries that meet in one task step.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 16384
#: List places read before the first look at the bound; each further look comes after twice as many.
FIRST_STEP = 16


class SortedLists:
    """The vectors of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``; equal scores go to the smaller id."""
        n, dims = self.vectors.shape
        column = np.arange(dims)
        seen = self.ids == own
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_STEP
        while depth < n:
            read = np.arange(depth, min(depth + step, n))[:, None]
            place = np.where(query >= 0, n - 1 - read, read)
            met = np.zeros(n, bool)
            met[self.order[place, column]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(ids) > k:
                rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
                ids, scores = ids[rows], scores[rows]
            depth, step = depth + step, step * 2
            if len(ids) == k and scores.min() > self.values[place[-1], column] @ query or seen.all():
                break
        return ids, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as one matrix, short rows filled with zeros."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _searcher(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(vectors) and len(queries):
            width = max(1, *(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (vectors, queries)))
            block = SortedLists(vectors["id"].to_numpy(), _matrix(vectors["vector"], width))
            for own, query in zip(queries["id"].to_pylist(), _matrix(queries["vector"], width)):
                ids, scores = block.best(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    return search


def _dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """``rows`` in ``n_own`` blocks, each given to all ``n_other`` blocks of the other side."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
    return rows.select("id", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have ``id`` (long) and ``vector`` (array of integers whose
    products fit 64 bits). A vector with the query's own id is never a result,
    equal scores rank by id, and a query gets fewer rows if there are fewer
    vectors. Null ids, null vectors and vectors holding a null take no part. Of
    rows with the same id, the smallest vector counts. Shorter vectors count as
    filled up with zeros. Other columns are ignored.
    """
    sides = []
    for name, rows in (("vectors", vectors), ("queries", queries)):
        usable = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
        sides.append(written(usable.groupBy("id").agg(F.min("vector").alias("vector")), f"search-{name}"))
    n_blocks = max(1, -(-sides[0].count() // BLOCK_ROWS))
    n_query_blocks = max(1, -(-sides[1].count() // BLOCK_QUERIES))
    blocks = _dealt(sides[0], "block", n_blocks, "query_block", n_query_blocks).groupBy("block", "query_block")
    asked = _dealt(sides[1], "query_block", n_query_blocks, "block", n_blocks).groupBy("block", "query_block")
    found = blocks.cogroup(asked).applyInArrow(_searcher(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
