"""Releases of the seven indicators: publish them anew, and tell which results changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.plans.publish import promote_if_sound, read_published, require_passed

CHANGES_SCHEMA = "indicator STRING, snapshot_ts TIMESTAMP, n_withdrawn BIGINT, n_added BIGINT"


def release(spark: SparkSession, enriched: DataFrame, computed_at: dt.datetime, root: str) -> dict[str, DataFrame]:
    """Publish all seven indicators of ``enriched`` in one step and return the tables a reader now sees.

    If a check fails, ``QualityGateFailed`` names it and readers keep the release before.
    """
    gate, staged = promote_if_sound(spark, enriched, computed_at, root)
    require_passed(gate)
    at = F.col("computed_at") == F.lit(computed_at)
    return {name: read_published(spark, root, name, rows.schema).where(at) for name, rows in staged.items()}


def changed_rows(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``snapshot_ts`` that differs, the rows only ``before`` and only ``after`` hold, repeats counted.

    Both tables are counted in one aggregation, in which NULL equals NULL.
    """
    sides = before.select(*columns, F.lit(-1).alias("_side")).union(after.select(*columns, F.lit(1).alias("_side")))
    left_over = sides.groupBy(*columns).agg(F.sum("_side").alias("_n")).where("_n <> 0")
    return left_over.groupBy("snapshot_ts").agg(
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("n_withdrawn"), F.sum(F.greatest("_n", F.lit(0))).alias("n_added")
    )


def release_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], decimals: int = 3) -> DataFrame:
    """Changed results of every indicator between two releases, means compared to ``decimals`` places."""
    out = None
    for name, rows in after.items():
        columns = [c for c in rows.columns if c not in ("computed_at", "computed_date", "computed_hour", "attempt")]
        sides = [side[name] for side in (before, after)]
        if "distance_mean" in columns:
            sides = [side.withColumn("distance_mean", F.round("distance_mean", decimals)) for side in sides]
        changed = changed_rows(*sides, columns).select(F.lit(name).alias("indicator"), "snapshot_ts", "n_withdrawn", "n_added")
        out = changed if out is None else out.unionByName(changed)
    return out
