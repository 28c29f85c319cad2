"""Items that hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float) -> DataFrame:
    """Items (``keys`` combinations) that hold at least ``support`` of the rows: their ``n_rows`` and all rows' ``n_total``.

    Each task counts its own rows before the shuffle, so a frequent item
    reaches it once per task. NULL is an item like any other.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return counts.crossJoin(counts.agg(F.sum("n_rows").alias("n_total"))).where(F.col("n_rows") >= support * F.col("n_total"))
