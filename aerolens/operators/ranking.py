"""Top-1, top-k and maximum-with-ties per group, with deterministic tie-breaks.

Ties on the measure go to the smallest label in binary (code point) order,
NULL labels last, so repeated runs give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_one_per_group(
    counts: DataFrame, group_cols: Sequence[str], measure: str, label: str
) -> DataFrame:
    """The row with the largest ``measure`` per group, ties to the smallest ``label``.

    Planned as one hash aggregate: ``min(struct(-measure, label IS NULL, label))``
    has a map-side partial phase, so no window sort and no skew on a hot group.
    """
    best = F.min(
        F.struct(
            (-F.col(measure)).alias("neg"),
            F.col(label).isNull().alias("label_null"),
            F.col(label).alias("label"),
        )
    ).alias("best")
    return counts.groupBy(*group_cols).agg(best).select(
        *group_cols, F.col("best.label").alias(label), (-F.col("best.neg")).alias(measure)
    )


def top_k_per_group(
    counts: DataFrame, group_cols: Sequence[str], measure: str, label: str, k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group by descending ``measure``, ties by ``label``.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so only each partition's leaders move.
    """
    w = Window.partitionBy(*group_cols).orderBy(
        F.col(measure).desc(), F.col(label).asc_nulls_last()
    )
    ranked = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def rank_within_group(df: DataFrame, group_cols: Sequence[str], measure: str, rank_col: str = "rank") -> DataFrame:
    """SQL ``rank()``: 1 plus the number of rows in the group with a larger measure."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w))


def top_ranked(df: DataFrame, group_cols: Sequence[str], measure: str, max_rank: int, rank_col: str = "rank") -> DataFrame:
    """Rows with ``rank() <= max_rank`` per group, so ties at the edge all stay."""
    return rank_within_group(df, group_cols, measure, rank_col).where(F.col(rank_col) <= max_rank)


def max_with_ties(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Every row whose non-NULL ``measure`` equals its group's maximum.

    ``rank() == 1`` is planned with a partial ``WindowGroupLimit`` ahead of the
    exchange, so each map partition forwards only its own leaders.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc())
    return (
        df.where(F.col(measure).isNotNull())
        .withColumn("_rk", F.rank().over(w))
        .where(F.col("_rk") == 1)
        .drop("_rk")
    )
