"""Reproducible shuffle of rows into shards by a keyed permutation of row numbers.

Every row gets a global number, a Feistel network permutes the numbers, and
the permuted number names shard and slot. Nothing is sorted at random: given
a row's number, its place can be computed without reading any other row.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 4096
ROUNDS = 4


def _permuted(x: Column, left: int, right: int, seed: int) -> Column:
    """Permute ``x`` in ``[0, left * right)`` by alternately shifting its two digits by a hash of the other."""

    def shift(state: Column, key: Column) -> Column:
        hi = (state["hi"] + F.pmod(F.xxhash64(state["lo"], key), F.lit(left))) % left
        lo = (state["lo"] + F.pmod(F.xxhash64(hi, key + 1), F.lit(right))) % right
        return F.struct(hi.alias("hi"), lo.alias("lo"))

    start = F.struct(F.floor(x / right).alias("hi"), (x % right).alias("lo"))
    keys = F.array(*[F.lit(seed * 1000 + 2 * k).cast("long") for k in range(ROUNDS)])
    return F.aggregate(keys, start, shift, lambda s: s["hi"] * right + s["lo"])


def permutation(spark: SparkSession, n: int, seed: int):
    """A bijection of ``[0, n)`` as a function from Column to Column.

    The network permutes a domain of fewer than ``n + sqrt(n) + 1`` numbers;
    a number that lands outside ``[0, n)`` is permuted again until it falls
    inside (cycle walking). The longest such walk is found exactly, by
    following the few numbers outside, so the expression never stops early.
    """
    left = max(isqrt(max(n, 1) - 1) + 1, 1)
    right = max(-(-n // left), 1)
    once = lambda x: _permuted(x, left, right, seed)
    walks, waiting = 0, left * right - n
    outside = spark.range(n, left * right).select(F.col("id").alias("x"))
    while waiting:
        outside = outside.select(once(F.col("x")).alias("x")).where(F.col("x") >= n)
        still = outside.count()
        if still == waiting:  # these circle outside for ever, so no walk from inside meets them
            break
        walks, waiting = walks + 1, still

    def walk(x: Column) -> Column:
        steps = F.array(*[F.lit(k) for k in range(walks)])
        return F.aggregate(steps, once(x), lambda v, _: F.when(v < n, v).otherwise(once(v))) if walks else once(x)

    return walk


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add gapless global row numbers from 0 as column ``name``, ordered by a hash of ``order``'s first column.

    Rows are ranked inside hash buckets and shifted by the rows of earlier
    buckets, so no task sorts the whole table. Rows equal in all of ``order``
    are interchangeable and numbered arbitrarily among themselves.
    """
    bucket = F.pmod(F.xxhash64(order[0]), F.lit(NUMBERING_BUCKETS)).cast("int")
    counts = df.groupBy(bucket.alias("_bucket")).count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    ranked = df.withColumn("_bucket", bucket).withColumn("_rank", rank)
    # one row a bucket, so the broadcast side has NUMBERING_BUCKETS rows at most
    return ranked.join(F.broadcast(starts), "_bucket").withColumn(name, F.col("_start") + F.col("_rank") - 1).drop("_bucket", "_rank", "_start")


def shuffle_into_shards(df: DataFrame, n_shards: int, order: list[str], seed: int = 17) -> DataFrame:
    """Add columns ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in its shard).

    Shards differ by one row at most. ``order`` names columns that tell rows
    apart, the first being the most selective; the result depends on them, the
    row count and the seed alone. Null keys are numbered like any other value,
    repeated rows get slots of their own, an empty table stays empty. Existing
    columns named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    place = permutation(df.sparkSession, df.count(), seed)
    numbered = number_rows(df, order, "_number").withColumn("_place", place(F.col("_number")))
    return numbered.withColumns(
        {"shard": (F.col("_place") % n_shards).cast("int"), "slot": F.floor(F.col("_place") / n_shards).cast("long")}
    ).drop("_number", "_place")
