"""A lookup table that keeps every version of its rows, loaded from full files one after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.operators.commit_log import CommitLog


class VersionLog:
    """Versions of rows with the span of time in which the files showed them.

    A version lasts while consecutive files show a row with the same values.
    It closes at the time of the first file that lacks the row or shows other
    values. Every load stores the versions it closed, which no later load
    touches, and all versions that are open after it. Its commit record comes
    last, so a load that stopped midway is invisible and can be started again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = schema.names
        span = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
        self.schema = T.StructType([*schema.fields, *span])
        self.log = CommitLog(spark, self.root)

    def load(self, rows: DataFrame, file_time: dt.datetime) -> bool:
        """Take ``rows`` as the whole lookup from ``file_time`` (with time zone) on; False if they were loaded before.

        Rows repeated within a file count once. Files come in order of time: one
        older than the last loaded file is refused unless it was loaded itself.
        """
        loaded = [r.cutoff.timestamp() for r in self.log.table().select("cutoff").collect()]
        if file_time.timestamp() in loaded:
            return False
        if loaded and file_time.timestamp() < max(loaded):
            raise ValueError(f"the file of {file_time} is older than one already loaded")
        run, attempt, now = len(loaded), self.log.new_attempt(), F.lit(file_time)
        before = self.read().where("valid_to is null").select(*self.columns, "valid_from", F.lit(False).alias("shown"))
        after = rows.select(*self.columns, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("shown"))
        merged = before.union(after).groupBy(*self.columns).agg(F.max("valid_from").alias("valid_from"), F.max("shown").alias("shown"))
        spans = merged.select(*self.columns, F.coalesce("valid_from", now).alias("valid_from"), F.when(~F.col("shown"), now).alias("valid_to"))
        spans.write.parquet(f"{self.root}/data/attempt={attempt}")
        self.log.commit(run, attempt, "load", file_time, 0, 0)
        return True

    def read(self) -> DataFrame:
        """All versions, with ``valid_from`` and ``valid_to`` (NULL while a version is open)."""
        last = self.log.last()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("attempt", T.StringType())])
        rows = self.log.visible(self.spark.read.schema(stored).parquet(f"{self.root}/data"))
        return rows.where(F.col("valid_to").isNotNull() | (F.col("attempt") == last["attempt"])).select(*self.schema.names)


def valid_at(version: Column, time: Column) -> Column:
    """Whether a version, given as a struct, holds at ``time``."""
    return (version["valid_from"] <= time) & (version["valid_to"].isNull() | (version["valid_to"] > time))
