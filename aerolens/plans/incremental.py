"""Run-by-run loads keyed on landing time, safe to repeat and to restart.

A run takes the rows landed (``ingested_at``) after the last committed
cutoff, up to its own cutoff. Its output goes to a fresh attempt partition
and becomes visible only when its commit record is written, so a stopped
run is invisible and a repeated committed run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions.timeparts import utc_day
from aerolens.operators.commit_log import CommitLog
from aerolens.operators.snapshot_log import SnapshotLog
from aerolens.operators.upsert_log import UpsertLog
from aerolens.plans.enrich import AIRLINE_FIELDS, enrich_packed
from aerolens.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA

KEY = ["id", "snapshot_ts"]
ENRICHED = "flights"
BRONZE_SCHEMA = T.StructType([
    *FLIGHTS_SCHEMA.fields, T.StructField("snapshot_date", T.DateType()), T.StructField("attempt", T.StringType()),
])


def landing_cutoffs(flights: DataFrame, step: dt.timedelta) -> list[dt.datetime]:
    """Cutoffs every ``step`` from the first landing time until all rows are covered."""
    lo, hi = flights.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if lo is None:
        return []
    out, t = [], lo
    while t < hi:
        t = t + step
        out.append(min(t, hi))
    return out or [hi]


def _not_after(cutoff: dt.datetime, last: dt.datetime) -> bool:
    """``cutoff <= last``; naive values are local time, as PySpark returns them."""
    return cutoff.timestamp() <= last.timestamp()


def _landed(flights: DataFrame, after: dt.datetime | None, cutoff: dt.datetime) -> DataFrame:
    cond = F.col("ingested_at") <= F.lit(cutoff)
    if after is not None:
        cond = cond & (F.col("ingested_at") > F.lit(after))
    return flights.where(cond)


def read_bronze_data(spark: SparkSession, root: str) -> DataFrame:
    """Rows of committed runs, with their partition columns."""
    return CommitLog(spark, root).visible(spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/data"))


def load_bronze_run(spark: SparkSession, flights: DataFrame, root: str, cutoff: dt.datetime) -> dict:
    """Merge rows landed up to ``cutoff`` into the bronze table at ``root``.

    The target holds one row per (id, snapshot_ts), partitioned by UTC
    snapshot date; new keys are found with an anti-join against only the
    snapshot dates the batch touches. Returns the run's counters.
    """
    log = CommitLog(spark, root)
    last = log.last()
    if last is not None and _not_after(cutoff, last["cutoff"]):
        return {"run": last["run"], "rows_read": 0, "rows_added": 0, "skipped": True}
    run = 1 if last is None else last["run"] + 1
    batch = _landed(flights, None if last is None else last["cutoff"], cutoff)
    rows_read = batch.count()
    batch = batch.dropDuplicates(KEY).withColumn("snapshot_date", utc_day("snapshot_ts"))
    attempt = log.new_attempt()
    if last is not None:
        existing = read_bronze_data(spark, root)
        dates = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        existing = existing.where(F.col("snapshot_date").isin(dates)).select(*KEY)
        batch = batch.join(existing, KEY, "left_anti")
    batch.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("snapshot_date", "attempt").parquet(f"{root}/data")
    rows_added = spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/data").where(F.col("attempt") == attempt).count()
    log.commit(run, attempt, "delta", cutoff, rows_read, rows_added)
    return {"run": run, "rows_read": rows_read, "rows_added": rows_added, "skipped": False}


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    if CommitLog(spark, root).last() is None:
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    return read_bronze_data(spark, root).select(*FLIGHT_COLUMNS)


def incremental_flight_load(spark: SparkSession, flights: DataFrame, root: str, cutoffs: Iterable[dt.datetime]) -> DataFrame:
    for c in cutoffs:
        load_bronze_run(spark, flights, root, c)
    return read_bronze(spark, root)


def state_store(spark: SparkSession, root: str) -> UpsertLog:
    """Per-id current state: the row with the largest snapshot_ts wins."""
    return UpsertLog(spark, root, ["id"], "snapshot_ts", FLIGHTS_SCHEMA, keep="max")


def merge_state_run(spark: SparkSession, flights: DataFrame, root: str, cutoff: dt.datetime, compact_every: int = 8) -> dict:
    """Upsert rows landed up to ``cutoff`` into the per-id current-state table.

    Each run stores only its batch reduced to one row per id; every
    ``compact_every`` runs the state is rewritten as a base, so reads never
    scan an unbounded delta history. Late rows with an older snapshot_ts
    never replace a newer stored row.
    """
    store = state_store(spark, root)
    last = store.log.last()
    if last is not None and _not_after(cutoff, last["cutoff"]):
        return {"run": last["run"], "skipped": True}
    run = 1 if last is None else last["run"] + 1
    store.upsert(_landed(flights, None if last is None else last["cutoff"], cutoff), run, cutoff, compact_every)
    return {"run": run, "skipped": False}


def read_state(spark: SparkSession, root: str) -> DataFrame:
    return state_store(spark, root).read()


def flight_state_merge(spark: SparkSession, flights: DataFrame, root: str, cutoffs: Iterable[dt.datetime]) -> DataFrame:
    for c in cutoffs:
        merge_state_run(spark, flights, root, c)
    return read_state(spark, root)


def refresh_enriched_run(
    spark: SparkSession, flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame,
    root: str, cutoff: dt.datetime,
) -> dict:
    """Recompute, in the enriched table, every snapshot that received rows up to ``cutoff``.

    Each is recomputed from all rows landed for it so far. The run's rows
    become visible with its commit record, in place of the earlier ones of
    those snapshots, so readers never see half a run.
    """
    store = SnapshotLog(spark, root)
    last = store.log.last()
    if last is not None and _not_after(cutoff, last["cutoff"]):
        return {"run": last["run"], "skipped": True}
    run, attempt = 1 if last is None else last["run"] + 1, store.log.new_attempt()
    touched = store.stage_renewed(attempt, _landed(flights, None if last is None else last["cutoff"], cutoff))
    n_touched, first, final = touched.agg(F.count("*"), F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    near = flights.where(F.col("snapshot_ts").between(F.lit(first), F.lit(final)))  # lets the scan skip files
    so_far = _landed(near, None, cutoff).join(F.broadcast(touched), "snapshot_ts", "left_semi")
    store.stage(attempt, ENRICHED, enrich_packed(so_far, airports, aircraft, airlines))
    store.commit(run, attempt, cutoff)
    return {"run": run, "snapshots": n_touched, "skipped": False}


def read_enriched_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The refreshed table, a row per matching airline; ``schema`` is that of the enriched rows."""
    airline = T.StructType([f for f in schema.fields if f.name in AIRLINE_FIELDS])
    stored = T.StructType([*[f for f in schema.fields if f.name not in AIRLINE_FIELDS], T.StructField("airlines", T.ArrayType(airline))])
    rows = SnapshotLog(spark, root).read(ENRICHED, stored)
    return rows.withColumn("_airline", F.explode_outer("airlines")).select(
        *[F.col(f"_airline.{f.name}" if f.name in AIRLINE_FIELDS else f.name) for f in schema.fields]
    )


# Reference SQL (DuckDB dialect): the targets after all runs.
BRONZE_SQL = "SELECT DISTINCT * FROM flights"

FLIGHT_STATE_SQL = """SELECT * FROM (SELECT DISTINCT * FROM flights) f
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC) = 1"""
