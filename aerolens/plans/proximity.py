"""Where flights are: close encounters in the air, and the airports they land at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.spatial import close_pairs, with_nearest
from aerolens.plans.enrich import LOOKUPS_SQL, _haversine_sql
from aerolens.plans.reports import by_flight, valid_position
from aerolens.sources.flights import distinct_flight_rows

# Usual separation minimum: 5 nautical miles to the side or 1000 feet in height.
SEPARATION_KM, SEPARATION_FEET = 9.26, 1000


def near_encounters(flights: DataFrame, within_km: float = SEPARATION_KM, within_feet: int = SEPARATION_FEET) -> DataFrame:
    """Per snapshot, the pairs of airborne flights closer than both separation minima."""
    rows = distinct_flight_rows(flights.where("on_ground = 0").where(valid_position()), ["id", "snapshot_ts", "latitude", "longitude", "altitude"])
    pairs = close_pairs(rows, "snapshot_ts", "id", "latitude", "longitude", within_km, ["altitude"])
    return pairs.withColumn("altitude_gap", F.abs(F.col("altitude_a") - F.col("altitude_b"))).where(
        F.col("altitude_gap") < within_feet
    ).select("snapshot_ts", "id_a", "id_b", "distance_km", "altitude_gap")


def landings(flights: DataFrame) -> DataFrame:
    """Rows on the ground whose flight was in the air in its row before, with a valid position."""
    rows = by_flight(flights.select("id", "snapshot_ts", "on_ground", "latitude", "longitude", "destination_airport_iata"))
    before = F.lag("on_ground").over(Window.partitionBy("id").orderBy("snapshot_ts"))
    return rows.withColumn("_before", before).where("on_ground = 1 and _before = 0").where(valid_position()).drop("_before")


def landing_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per landing, the nearest airport and whether it differs from the reported destination.

    ``diverted`` is NULL where the destination is not the code of a listed airport.
    """
    found = with_nearest(landings(flights), "latitude", "longitude", airports, "iata_code", "latitude_deg", "longitude_deg")
    listed = airports.select(F.col("iata_code").alias("destination_airport_iata")).distinct().withColumn("_listed", F.lit(True))
    there = F.col("destination_airport_iata") == F.col("nearest.code")
    return found.join(listed, "destination_airport_iata", "left").select(
        "id", "snapshot_ts", "destination_airport_iata", F.col("nearest.code").alias("landed_iata"), F.col("nearest.km").alias("landed_km"),
        F.when(there, F.lit(False)).when(F.col("_listed"), F.lit(True)).alias("diverted"),
    )


# Reference SQL (DuckDB dialect): every pair and every airport compared.
_VALID = "NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

NEAR_ENCOUNTERS_SQL = f"""WITH p AS (SELECT DISTINCT * FROM flights WHERE on_ground = 0 AND {_VALID}),
m AS (
  SELECT a.snapshot_ts, a.id AS id_a, b.id AS id_b, {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
    abs(a.altitude - b.altitude) AS altitude_gap
  FROM p a JOIN p b ON a.snapshot_ts = b.snapshot_ts AND a.id < b.id AND abs(a.altitude - b.altitude) < {SEPARATION_FEET})
SELECT * FROM m WHERE distance_km < {SEPARATION_KM}"""

LANDING_AIRPORTS_SQL = f"""WITH {LOOKUPS_SQL},
f AS (SELECT *, lag(on_ground) OVER (PARTITION BY id ORDER BY snapshot_ts) AS before FROM (SELECT DISTINCT * FROM flights) d),
l AS (SELECT * FROM f WHERE on_ground = 1 AND before = 0 AND {_VALID}),
n AS (
  SELECT l.id, l.snapshot_ts, l.destination_airport_iata, ap.iata_code AS landed_iata,
    {_haversine_sql('l.latitude', 'l.longitude', 'ap.latitude_deg', 'ap.longitude_deg')} AS landed_km
  FROM l LEFT JOIN ap ON ap.latitude_deg IS NOT NULL AND ap.longitude_deg IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id, snapshot_ts ORDER BY landed_km, landed_iata) AS rn FROM n)
SELECT id, snapshot_ts, destination_airport_iata, landed_iata, landed_km,
  CASE WHEN destination_airport_iata = landed_iata THEN false
       WHEN destination_airport_iata IN (SELECT iata_code FROM ap) THEN true END AS diverted
FROM r WHERE rn = 1"""
