"""A raw zone whose many small snapshot files are merged into few large ones per day.

Deliveries arrive as raw-zone folders of their own. A merge rewrites the days
they touch as Parquet and compares the new rows with the old ones. One commit
record then switches readers from the small files to the merged ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.operators.commit_log import CommitLog
from aerolens.schemas import FLIGHTS_SCHEMA
from aerolens.sources.raw_zone import PARTITION_COLUMNS, read_raw_zone, write_raw_zone

ROWS_PER_FILE = 500_000


class CompactedZone:
    """Snapshots under ``root``, by UTC day: the latest merge of each day and the deliveries since the last merge.

    Readers open only files that committed records name, so they see every
    row once, also during a merge or after a stopped one. One writer at a time
    may archive or merge.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = FLIGHTS_SCHEMA, rows_per_file: int = ROWS_PER_FILE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.rows_per_file = rows_per_file
        self.log = CommitLog(spark, self.root)
        self._made: set[str] = set()

    def archive(self, rows: DataFrame) -> None:
        """Add a delivery to the zone, also to snapshots it already has; every row needs a ``snapshot_ts``."""
        attempt = self.log.new_attempt()
        path = self._delivery(attempt)
        write_raw_zone(rows, path, compression="gzip")
        self._made.add(path)
        days = self._fingerprints(read_raw_zone(self.spark, path, schema=self.schema))
        if None in days:
            raise ValueError("rows without snapshot_ts have no place in the raw zone")
        if days:
            self._commit(attempt, "delivery", {"days": sorted(days)})

    def merge(self) -> list[str]:
        """Merge the days that got deliveries since the last merge, and return them; other days stay untouched."""
        merged, deliveries, seen = self._state()
        days = sorted({d for _, own in deliveries for d in own})
        if not days:
            return []
        rows = self._rows({d: merged[d] for d in days if d in merged}, [a for a, _ in deliveries])
        before = self._fingerprints(rows)
        attempt = self.log.new_attempt()
        files = self.spark.createDataFrame([(d, -(-n // self.rows_per_file)) for d, (n, _) in before.items()], "tech_day string, files long")
        dealt = rows.withColumn("file", F.monotonically_increasing_id()).join(F.broadcast(files), "tech_day").withColumn("file", F.col("file") % F.col("files"))
        placed = dealt.repartition("tech_day", "file").sortWithinPartitions("tech_day", "snapshot_ts").drop("file", "files")
        placed.write.partitionBy("tech_day").parquet(f"{self.root}/merged/{attempt}")
        self._made |= {self._merged_day(attempt, d) for d in days}
        columns = [c for c in rows.columns if c != "tech_day"]
        after = self._fingerprints(self._rows({d: (attempt, columns) for d in days}, []).select(rows.columns))
        if after != before:
            raise RuntimeError(f"merged rows differ from the archived ones on {[d for d in days if after.get(d) != before[d]]}")
        self._commit(attempt, "merge", {"days": days, "columns": columns, "seen": seen})
        return days

    def read(self) -> DataFrame:
        """All rows as delivered, with their ``tech_day``; columns beyond the schema follow it as text."""
        merged, deliveries, _ = self._state()
        return self._rows(merged, [a for a, _ in deliveries])

    def remove_replaced(self) -> None:
        """Delete files that a merge has replaced, as far as this object wrote them itself.

        Call it when readers that began before the merge are done.
        """
        merged, deliveries, _ = self._state()
        used = {self._merged_day(a, d) for d, (a, _) in merged.items()} | {self._delivery(a) for a, _ in deliveries}
        context = self.spark.sparkContext
        for path in sorted(self._made - used):
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(path)

    def day_report(self) -> DataFrame:
        """Per day: its distinct snapshots, its rows with repeats, and the files that hold them."""
        return self.read().withColumn("file", F.input_file_name()).groupBy("tech_day").agg(
            F.countDistinct("snapshot_ts").alias("n_snapshots"), F.count("*").alias("n_rows"), F.countDistinct("file").alias("n_files")
        )

    def _delivery(self, attempt: str) -> str:
        return f"{self.root}/deliveries/{attempt}"

    def _merged_day(self, attempt: str, day: str) -> str:
        return f"{self.root}/merged/{attempt}/tech_day={day}"

    def _commit(self, attempt: str, kind: str, detail: dict) -> None:
        last = self.log.last()
        self.log.commit(last["run"] + 1 if last else 0, attempt, kind, None, 0, 0, detail)

    def _state(self) -> tuple[dict[str, tuple[str, list[str]]], list[tuple[str, list[str]]], int]:
        """Each merged day's attempt and columns, the unmerged deliveries with their days, and the last run."""
        merged, deliveries, seen, run = {}, [], -1, -1
        for r in self.log.table().orderBy("run").collect():
            detail, run = json.loads(r.detail), r.run
            if r.kind == "merge":
                merged |= {d: (r.attempt, detail["columns"]) for d in detail["days"]}
                seen = detail["seen"]
            else:
                deliveries.append((run, r.attempt, detail["days"]))
        return merged, [(a, days) for n, a, days in deliveries if n > seen], run

    def _rows(self, merged: dict[str, tuple[str, list[str]]], deliveries: Iterable[str]) -> DataFrame:
        day = T.StructField("tech_day", T.StringType())
        out = self.spark.createDataFrame([], T.StructType([*self.schema.fields, day]))
        for attempt, columns in {a: c for a, c in merged.values()}.items():
            further = [T.StructField(c, T.StringType()) for c in columns if c not in self.schema.names]
            stored = T.StructType([*self.schema.fields, *further, day])
            paths = [self._merged_day(attempt, d) for d, (a, _) in merged.items() if a == attempt]
            rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/merged/{attempt}").parquet(*paths)
            out = out.unionByName(rows, allowMissingColumns=True)
        for attempt in deliveries:
            rows = read_raw_zone(self.spark, self._delivery(attempt), schema=self.schema)
            out = out.unionByName(rows.drop(*[c for c in PARTITION_COLUMNS if c != "tech_day"]), allowMissingColumns=True)
        return out

    @staticmethod
    def _fingerprints(rows: DataFrame) -> dict[str, tuple]:
        """Per day, the number of rows and the sum of their hashes, which tell NULL from a value's absence elsewhere."""
        columns = [F.col(c) for c in sorted(rows.columns)]
        row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
        return {r.tech_day: (r.n, r.total) for r in rows.groupBy("tech_day").agg(F.count("*").alias("n"), F.sum(row).alias("total")).collect()}


# Reference SQL (DuckDB dialect): a day within ROWS_PER_FILE rows is one file.
RAW_ZONE_COMPACTION_SQL = f"""SELECT strftime(timezone('UTC', snapshot_ts), '%Y-%m-%d') AS tech_day,
  count(DISTINCT snapshot_ts) AS n_snapshots, count(*) AS n_rows, CAST(ceil(count(*) / {ROWS_PER_FILE}.0) AS BIGINT) AS n_files
FROM flights GROUP BY ALL"""
