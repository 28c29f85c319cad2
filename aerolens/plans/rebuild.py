"""Rows for snapshots that the feed missed, from each flight's reports before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.geo import haversine_km
from aerolens.plans.enrich import _haversine_sql
from aerolens.plans.reports import SNAPSHOT_CADENCE_SECONDS, SNAPSHOT_GAPS_SQL, by_flight, snapshot_gaps, valid_position

KEPT = ["on_ground", "origin_airport_iata", "destination_airport_iata", "aircraft_code", "airline_icao", "airline_iata"]
REBUILT_COLUMNS = ["id", "snapshot_ts", "latitude", "longitude", "altitude", *KEPT]


def missed_snapshot_rebuild(flights: DataFrame, cadence_seconds: int = SNAPSHOT_CADENCE_SECONDS) -> DataFrame:
    """Per missing snapshot and flight seen on both sides of it, the flight's place on the arc between.

    Position and altitude follow the share of the time that has passed;
    all other columns are those of the report before. Only reports with a
    missing snapshot between them are multiplied, found by equality of time.
    """
    step = cadence_seconds * 1_000_000
    gaps = snapshot_gaps(flights, cadence_seconds).select(F.unix_micros("gap_start").alias("lo"), F.unix_micros("gap_end").alias("hi"))
    missing = gaps.select(F.explode(F.sequence("lo", "hi", F.lit(step))).alias("t"))
    offset = gaps.select(F.pmod("lo", F.lit(step)).alias("_offset")).limit(1)  # the same for all gaps
    rows = by_flight(flights.select("id", "snapshot_ts", "latitude", "longitude", "altitude", *KEPT)).where(valid_position())
    seen = rows.withColumn("at", F.unix_micros("snapshot_ts"))
    after = F.lead(F.struct("at", "latitude", "longitude", "altitude")).over(Window.partitionBy("id").orderBy("at"))
    pairs = seen.withColumn("b", after).where(F.col("b.at") - F.col("at") > 1).join(F.broadcast(offset))
    first = F.floor((F.col("at") - F.col("_offset")) / step) + 1
    last = F.ceil((F.col("b.at") - F.col("_offset")) / step) - 1
    pairs = pairs.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    steps = pairs.withColumn("_step", F.explode(F.sequence("_first", "_last")))
    found = steps.withColumn("t", F.col("_step") * step + F.col("_offset")).join(missing, "t")

    share = (F.col("t") - F.col("at")) / (F.col("b.at") - F.col("at"))
    arc = haversine_km("latitude", "longitude", "b.latitude", "b.longitude", 1.0)
    found = found.withColumns({"share": share, "arc": arc})
    near, far = (F.sin(part * F.col("arc")) / F.sin("arc") for part in (1 - F.col("share"), F.col("share")))

    def axis(of_point):
        return near * of_point(F.radians("latitude"), F.radians("longitude")) + far * of_point(F.radians("b.latitude"), F.radians("b.longitude"))

    x, y, z = axis(lambda p, l: F.cos(p) * F.cos(l)), axis(lambda p, l: F.cos(p) * F.sin(l)), axis(lambda p, l: F.sin(p))
    moved = F.col("arc") > 0
    return found.select(
        "id", F.timestamp_micros("t").alias("snapshot_ts"),
        F.when(moved, F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).otherwise(F.col("latitude")).alias("latitude"),
        F.when(moved, F.degrees(F.atan2(y, x))).otherwise(F.col("longitude")).alias("longitude"),
        (F.col("altitude") + F.col("share") * (F.col("b.altitude") - F.col("altitude"))).alias("altitude"), *KEPT,
    )


_ARC = _haversine_sql("a.latitude", "a.longitude", "a.lat2", "a.lon2", 1.0)
_AXIS = "sin((1 - f) * arc) / sin(arc) * {0} + sin(f * arc) / sin(arc) * {1}"
_X = _AXIS.format("cos(radians(latitude)) * cos(radians(longitude))", "cos(radians(lat2)) * cos(radians(lon2))")
_Y = _AXIS.format("cos(radians(latitude)) * sin(radians(longitude))", "cos(radians(lat2)) * sin(radians(lon2))")
_Z = _AXIS.format("sin(radians(latitude))", "sin(radians(lat2))")

MISSED_SNAPSHOT_REBUILD_SQL = f"""WITH g AS ({SNAPSHOT_GAPS_SQL}),
m AS (SELECT unnest(generate_series(gap_start, gap_end, INTERVAL 10 MINUTE)) AS t FROM g),
a AS (SELECT *, lead(snapshot_ts) OVER w AS ts2, lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2, lead(altitude) OVER w AS alt2
  FROM (SELECT DISTINCT * FROM flights) d
  WHERE NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts)),
s AS (SELECT a.*, m.t, (epoch_us(m.t) - epoch_us(a.snapshot_ts)) / (epoch_us(a.ts2) - epoch_us(a.snapshot_ts)) AS f, {_ARC} AS arc
  FROM a JOIN m ON m.t > a.snapshot_ts AND m.t < a.ts2)
SELECT id, t AS snapshot_ts, CASE WHEN arc > 0 THEN degrees(atan2({_Z}, sqrt(pow({_X}, 2) + pow({_Y}, 2)))) ELSE latitude END AS latitude,
  CASE WHEN arc > 0 THEN degrees(atan2({_Y}, {_X})) ELSE longitude END AS longitude, altitude + f * (alt2 - altitude) AS altitude, {", ".join(KEPT)}
FROM s"""
