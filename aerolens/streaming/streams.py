"""Streaming versions of the landing-time jobs.

Sources read landed flight files in landing order with a declared schema.
Event time is ``snapshot_ts`` with a 48-hour watermark, except for the
landing monitor, which windows on ``ingested_at``. Every query checkpoints
its progress and state, so a stopped query restarted on the same
checkpoint resumes without loss or duplicates: file sinks commit through
their metadata log, and upsert sinks write per-batch partitions named by
the batch id, so a replayed batch overwrites its own earlier try.

A row whose ``id`` is NULL is a heartbeat: it advances event time (and so
closes windows and sessions) and is dropped before any output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolens.functions.codes import EMERGENCY_SQUAWKS, is_usable_code
from aerolens.functions.timeparts import delay_seconds, more_than_an_hour_after, utc_day
from aerolens.operators.upsert_log import UpsertLog
from aerolens.schemas import FLIGHTS_SCHEMA
from aerolens.sources.flights import usable_endpoint

WATERMARK = "48 hours"
KEY = ["id", "snapshot_ts"]


def flight_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet", **options) -> DataFrame:
    """Landed flight files as a stream, oldest first, with the declared schema.

    ``options`` go to the file source, such as ``maxFilesPerTrigger``.
    """
    return spark.readStream.schema(FLIGHTS_SCHEMA).options(**options).format(fmt).load(landing_dir)


# Heartbeats are dropped by a predicate that names the event-time column:
# Catalyst keeps such predicates above the watermark node, so heartbeats still
# advance the watermark (a plain ``id IS NOT NULL`` would be pushed below it).
_BEFORE_ANY_EVENT = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _events(stream: DataFrame, watermark: str, column: str = "snapshot_ts", condition=None) -> DataFrame:
    """Rows after the watermark node, heartbeats and rows failing ``condition`` dropped."""
    keep = F.col("id").isNotNull() if condition is None else F.col("id").isNotNull() & condition
    return stream.withWatermark(column, watermark).where(keep | (F.col(column) < F.lit(_BEFORE_ANY_EVENT)))


def _deduped(stream: DataFrame, watermark: str) -> DataFrame:
    return _events(stream, watermark).dropDuplicates(KEY)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def _file_sink(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", sink).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def bronze_ingest(stream: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK) -> StreamingQuery:
    """Append one row per (id, snapshot_ts) to a bronze table partitioned by snapshot date."""
    rows = _deduped(stream, watermark).withColumn("snapshot_date", utc_day("snapshot_ts"))
    return _file_sink(rows, sink, checkpoint, ["snapshot_date"])


def airline_airborne_hourly(stream: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK) -> StreamingQuery:
    """Hourly airborne rows and distinct flights per operator code, each window emitted once."""
    rows = _deduped(stream, watermark).where((F.col("on_ground") == 0) & is_usable_code("airline_icao"))
    per_flight = rows.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), "airline_icao", "id").agg(
        F.count("*").alias("n")
    )
    hourly = per_flight.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"), "airline_icao").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_flights")
    )
    out = hourly.select(F.col("w.start").alias("window_start"), "airline_icao", "n_rows", "n_flights")
    return _file_sink(out, sink, checkpoint)


def airport_movements_hourly(stream: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK) -> StreamingQuery:
    """Hourly distinct departing and arriving flights per airport code."""
    rows = _events(stream, watermark, condition=usable_endpoint("origin_airport_iata") & usable_endpoint("destination_airport_iata"))
    ends = rows.select(
        "snapshot_ts", "id",
        F.explode(F.array(
            F.struct(F.lit("o").alias("role"), F.col("origin_airport_iata").alias("code")),
            F.struct(F.lit("d").alias("role"), F.col("destination_airport_iata").alias("code")),
        )).alias("e"),
    )
    per_flight = ends.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), F.col("e.code").alias("code"), F.col("e.role").alias("role"), "id").count()
    hourly = per_flight.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"), "code").agg(
        F.count(F.when(F.col("role") == "o", 1)).alias("departures"),
        F.count(F.when(F.col("role") == "d", 1)).alias("arrivals"),
    )
    out = hourly.select(F.col("w.start").alias("window_start"), F.col("code").alias("airport_iata"), "departures", "arrivals")
    return _file_sink(out, sink, checkpoint)


def flight_sessions(stream: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK, silence: str = "30 minutes") -> StreamingQuery:
    """Tracking sessions per flight: a gap of more than ``silence`` starts a new one.

    A session window's gap is exclusive, so one microsecond is added: reports
    exactly ``silence`` apart stay in one session.
    """
    rows = _deduped(stream, watermark)
    sessions = rows.groupBy(F.session_window("snapshot_ts", f"{silence} 1 microsecond").alias("s"), "id").agg(
        F.min("snapshot_ts").alias("session_start"),
        F.max("snapshot_ts").alias("session_end"),
        F.count("*").alias("n_snapshots"),
        F.count(F.when(F.col("on_ground") == 0, 1)).alias("airborne_snapshots"),
    )
    out = sessions.select("id", "session_start", "session_end", "n_snapshots", "airborne_snapshots")
    return _file_sink(out, sink, checkpoint)


def late_row_monitor(stream: DataFrame, sink: str, checkpoint: str, watermark: str = "1 hour", late_after_seconds: int = 3600) -> StreamingQuery:
    """Per landing hour: rows landed, rows landed over an hour late, the worst delay."""
    rows = _events(stream, watermark, "ingested_at")
    hourly = rows.groupBy(F.window("ingested_at", "1 hour").alias("w")).agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(more_than_an_hour_after("ingested_at", "snapshot_ts"), 1)).alias("n_late"),
        F.max(delay_seconds("ingested_at", "snapshot_ts")).alias("max_delay_seconds"),
    )
    out = hourly.select(F.col("w.start").alias("window_start"), "n_rows", "n_late", "max_delay_seconds")
    return _file_sink(out, sink, checkpoint)


def upsert_sink(store: UpsertLog, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function upserting each micro-batch into ``store``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if prepare is None else prepare(batch)
        store.upsert(rows, batch_id + 1)

    return write


def _upsert_query(rows: DataFrame, store: UpsertLog, checkpoint: str) -> StreamingQuery:
    return (
        rows.writeStream.foreachBatch(upsert_sink(store)).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def flight_state_store(spark: SparkSession, root: str) -> UpsertLog:
    return UpsertLog(spark, root, ["id"], "snapshot_ts", FLIGHTS_SCHEMA, keep="max")


def flight_state(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep each flight's latest row: per micro-batch upsert, newer snapshot_ts wins."""
    rows = stream.where(F.col("id").isNotNull())
    return _upsert_query(rows, flight_state_store(stream.sparkSession, root), checkpoint)


ALERT_SCHEMA = T.StructType([
    FLIGHTS_SCHEMA["id"], FLIGHTS_SCHEMA["squawk"], T.StructField("first_ts", T.TimestampType()),
    *[FLIGHTS_SCHEMA[c] for c in ("callsign", "latitude", "longitude", "altitude")],
])


def emergency_alert_store(spark: SparkSession, root: str) -> UpsertLog:
    return UpsertLog(spark, root, ["id", "squawk"], "first_ts", ALERT_SCHEMA, keep="min")


def emergency_alerts(stream: DataFrame, root: str, checkpoint: str, codes=EMERGENCY_SQUAWKS) -> StreamingQuery:
    """One alert per (id, squawk); a later batch with an earlier report corrects it by upsert."""
    rows = stream.where(F.col("id").isNotNull() & F.col("squawk").isin(*codes)).select(
        "id", "squawk", F.col("snapshot_ts").alias("first_ts"), "callsign", "latitude", "longitude", "altitude"
    )
    return _upsert_query(rows, emergency_alert_store(stream.sparkSession, root), checkpoint)
