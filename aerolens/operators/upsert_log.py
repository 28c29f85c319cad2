"""A keyed upsert table built from idempotent per-batch deltas.

Each batch stores its rows reduced to one per key under a partition named
for the batch; a commit record makes it visible. The table's content is the
reduce (keep the row with the largest, or smallest, order value per key)
over the latest compacted base and the deltas committed after it. The
reduce is associative and idempotent, so replaying a batch after a restart,
or repeating one, never changes the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.operators.commit_log import CommitLog


class UpsertLog:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order_by: str, schema: T.StructType, keep: str = "max"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order_by = order_by
        self.schema = schema
        self.columns = schema.names
        self.keep = keep
        self.log = CommitLog(spark, self.root)

    def reduce(self, rows: DataFrame) -> DataFrame:
        pick = F.max_by if self.keep == "max" else F.min_by
        row = pick(F.struct(*[F.col(c) for c in self.columns]), F.col(self.order_by))
        return rows.groupBy(*self.keys).agg(row.alias("_r")).select("_r.*")

    def _write(self, rows: DataFrame, attempt: str) -> None:
        (
            rows.withColumn("attempt", F.lit(attempt)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("attempt").parquet(f"{self.root}/data")
        )

    def upsert(self, batch: DataFrame, run: int, cutoff: dt.datetime | None = None, compact_every: int = 16) -> None:
        """Store ``batch`` as delta number ``run`` (replacing an earlier try of it) and commit.

        After ``compact_every`` deltas the whole table is rewritten as a new
        base, so a read never has to merge more deltas than that.
        """
        attempt = f"delta-{run:09d}"
        self._write(self.reduce(batch.select(*self.columns)), attempt)
        self.log.commit(run, attempt, "delta", cutoff, 0, 0)
        base = self.log.last("base")
        if run - (base["run"] if base else 0) >= compact_every:
            attempt = f"base-{run:09d}"
            self._write(self.read(), attempt)
            self.log.commit(run, attempt, "base", cutoff, 0, 0)

    def read(self) -> DataFrame:
        base = self.log.last("base")
        newer = (F.col("kind") == "delta") & (F.col("run") > (base["run"] if base else 0))
        if base:
            newer = newer | (F.col("attempt") == base["attempt"])
        stored = T.StructType([*self.schema.fields, T.StructField("attempt", T.StringType())])
        commits = self.log.table().where(newer)
        if commits.isEmpty():
            return self.log.spark.createDataFrame([], self.schema)
        rows = self.log.visible(self.spark.read.schema(stored).parquet(f"{self.root}/data"), commits)
        return self.reduce(rows.select(*self.columns))
