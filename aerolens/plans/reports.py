"""Daily, per-flight and per-snapshot reports over the flight rows.

Distinct-flight counts do not need repeated deliveries removed first, since
copies share their id; reports that count rows drop repeats on
(id, snapshot_ts) before aggregating. Each report is one or two hash
aggregations with map-side partial aggregation, and rankings run on the
aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.codes import EMERGENCY_SQUAWKS, is_usable_code
from aerolens.functions.geo import EARTH_RADIUS_KM, haversine_km
from aerolens.functions.timeparts import delay_seconds, more_than_an_hour_after, utc_day
from aerolens.operators.ranking import top_k_per_group, top_one_per_group, top_ranked
from aerolens.plans.enrich import ENRICHED_CTE_SQL, LOOKUPS_SQL, _haversine_sql
from aerolens.sources.flights import clean_flights, distinct_flight_rows, usable_endpoint

SNAP = "snapshot_ts"
SNAPSHOT_CADENCE_SECONDS = 600


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day(SNAP))


def airline_rows(flights: DataFrame) -> DataFrame:
    """Rows with a usable operator ICAO code (not NULL, empty or ``N/A``)."""
    return flights.where(is_usable_code("airline_icao"))


def route_popularity(flights: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` routes by distinct flights, ties at the edge kept."""
    counts = with_day(clean_flights(flights)).groupBy("day", "origin_airport_iata", "destination_airport_iata").agg(
        F.countDistinct("id").alias("n_flights")
    )
    return top_ranked(counts, ["day"], "n_flights", top).select(
        "day", "origin_airport_iata", "destination_airport_iata", "n_flights", "rank"
    )


def endpoint_roles(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per endpoint: (``keep``..., role 'origin'/'destination', code)."""
    return df.select(
        *keep,
        F.explode(F.array(
            F.struct(F.lit("origin").alias("role"), F.col("origin_airport_iata").alias("code")),
            F.struct(F.lit("destination").alias("role"), F.col("destination_airport_iata").alias("code")),
        )).alias("e"),
    ).select(*keep, "e.role", "e.code")


def airport_daily_movements(flights: DataFrame) -> DataFrame:
    """Per UTC day and code, distinct departing and arriving flights.

    The (day, code, role, id) combinations are made distinct first, so the
    final aggregation only sums; both steps aggregate partially map-side.
    """
    ends = endpoint_roles(with_day(clean_flights(flights)), ["day", "id"]).distinct()
    return ends.groupBy("day", F.col("code").alias("airport_iata")).agg(
        F.count(F.when(F.col("role") == "origin", 1)).alias("departures"),
        F.count(F.when(F.col("role") == "destination", 1)).alias("arrivals"),
    )


def busiest_airports_daily_rank(flights: DataFrame, top: int = 10) -> DataFrame:
    moves = airport_daily_movements(flights).where(F.col("departures") > 0)
    return top_ranked(moves, ["day"], "departures", top).select("day", "airport_iata", "departures", "rank")


def daily_airline_flights(flights: DataFrame) -> DataFrame:
    """Per UTC day and operator ICAO code: distinct flights and airborne rows."""
    rows = with_day(airline_rows(distinct_flight_rows(flights, ["id", SNAP, "airline_icao", "on_ground"])))
    return rows.groupBy("day", "airline_icao").agg(
        F.countDistinct("id").alias("n_flights"),
        F.count(F.when(F.col("on_ground") == 0, 1)).alias("n_airborne_rows"),
    )


def airline_country_activity(best_matched: DataFrame) -> DataFrame:
    """Per UTC day and airline country: distinct flights and distinct airlines.

    ``best_matched`` holds one airline per flight row (best-match join).
    """
    rows = with_day(best_matched).where(F.col("airline_id").isNotNull() & F.col("airline_country").isNotNull())
    return rows.groupBy("day", F.col("airline_country").alias("country")).agg(
        F.countDistinct("id").alias("n_flights"), F.countDistinct("airline_id").alias("n_airlines")
    )


def continent_flow_matrix(enriched: DataFrame) -> DataFrame:
    rows = with_day(enriched).where(
        F.col("origin_airport_continent").isNotNull() & F.col("destination_airport_continent").isNotNull()
    )
    return rows.groupBy(
        "day", F.col("origin_airport_continent").alias("origin_continent"),
        F.col("destination_airport_continent").alias("destination_continent"),
    ).agg(F.countDistinct("id").alias("n_flights"))


def aircraft_model_by_continent(enriched: DataFrame, top: int = 5) -> DataFrame:
    rows = enriched.where(
        (F.col("on_ground") == 0) & F.col("origin_airport_continent").isNotNull() & F.col("aircraft_name").isNotNull()
    )
    counts = rows.groupBy(F.col("origin_airport_continent").alias("continent_code"), "aircraft_name").agg(
        F.countDistinct("id").alias("n_flights")
    )
    return top_k_per_group(counts, ["continent_code"], "n_flights", "aircraft_name", top, rank_col="rank").select(
        "continent_code", "aircraft_name", "n_flights", "rank"
    )


def route_distance_catalog(routes: DataFrame) -> DataFrame:
    """Every flown route per matched airport pair, its distance and distinct flights."""
    return routes.groupBy(
        "origin_airport_iata", "destination_airport_iata", "origin_airport_id", "destination_airport_id"
    ).agg(F.max("distance").alias("distance"), F.countDistinct("id").alias("n_flights"))


def by_flight(flights: DataFrame) -> DataFrame:
    """Rows hash-partitioned by id with repeats dropped.

    The de-duplication on (id, snapshot_ts) and any later per-id aggregation
    or window both reuse this one partitioning, so a per-flight report costs
    a single shuffle.
    """
    return flights.repartition("id").dropDuplicates(["id", SNAP])


def flight_leg_summary(flights: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("origin_airport_iata", "destination_airport_iata", "airline_icao", "registration", "aircraft_code"),
        F.col(SNAP),
    )
    return by_flight(flights).groupBy("id").agg(
        F.min(SNAP).alias("first_seen"),
        F.max(SNAP).alias("last_seen"),
        F.count("*").alias("n_snapshots"),
        F.count(F.when(F.col("on_ground") == 0, 1)).alias("n_airborne"),
        F.max("altitude").alias("max_altitude"),
        latest.alias("l"),
    ).select(
        "id", "first_seen", "last_seen", "n_snapshots", "n_airborne", "max_altitude",
        "l.origin_airport_iata", "l.destination_airport_iata", "l.airline_icao", "l.registration", "l.aircraft_code",
    )


def valid_position(lat: str = "latitude", lon: str = "longitude"):
    return (
        ~((F.col(lat) == 0) & (F.col(lon) == 0))
        & F.col(lat).between(-90, 90)
        & F.col(lon).between(-180, 180)
    )


def track_length_per_flight(flights: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per id, the summed haversine length of its path through ordered positions."""
    rows = by_flight(flights).where(valid_position())
    w = Window.partitionBy("id").orderBy(SNAP)
    legs = rows.select(
        "id",
        haversine_km(
            F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude"), radius_km
        ).alias("leg"),
    )
    return legs.groupBy("id").agg(
        F.count("*").alias("n_points"), F.coalesce(F.sum("leg"), F.lit(0.0)).alias("track_km")
    )


def snapshot_activity(flights: DataFrame) -> DataFrame:
    """Per snapshot: rows, repeats, distinct flights, airborne and late flights."""
    per_flight = flights.groupBy(SNAP, "id").agg(
        F.count("*").alias("copies"),
        F.max((F.col("on_ground") == 0).cast("int")).alias("airborne"),
        F.max(more_than_an_hour_after("ingested_at", SNAP).cast("int")).alias("late"),
    )
    return per_flight.groupBy(SNAP).agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count("*")).alias("n_repeats"),
        F.count("*").alias("n_flights"),
        F.coalesce(F.sum("airborne"), F.lit(0)).cast("long").alias("n_airborne"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("n_late"),
    )


def snapshot_gaps(flights: DataFrame, cadence_seconds: int = SNAPSHOT_CADENCE_SECONDS) -> DataFrame:
    """Maximal runs of missing snapshot times on the cadence from first to last snapshot.

    Times off the cadence, even by a microsecond, fill no gap, but the last
    one still bounds the search. The heavy step is a distributed distinct over
    all rows; what remains is one row per snapshot time (a week is about a
    thousand), which one ordered window scans.
    """
    step = cadence_seconds * 1_000_000
    times = flights.select(F.unix_micros(SNAP).alias("t")).where("t is not null").distinct()
    ends = times.agg(F.min("t").alias("first"), F.max("t").alias("last"))
    on_cadence = times.join(F.broadcast(ends), F.pmod(F.col("t") - F.col("first"), F.lit(step)) == 0).select("t")
    beyond = ends.where("last is not null").select((F.col("last") - F.pmod(F.col("last") - F.col("first"), F.lit(step)) + step).alias("t"))
    steps = on_cadence.union(beyond).withColumn("prev", F.lag("t").over(Window.orderBy("t")))
    return steps.where(F.col("t") - F.col("prev") > step).select(
        F.timestamp_micros(F.col("prev") + step).alias("gap_start"),
        F.timestamp_micros(F.col("t") - step).alias("gap_end"),
        ((F.col("t") - F.col("prev")) / step - 1).cast("long").alias("n_missing"),
    )


def airframe_utilization(flights: DataFrame, cadence_minutes: int = 10) -> DataFrame:
    rows = with_day(flights.where(F.col("registration").isNotNull() & (F.col("registration") != "")))
    return rows.groupBy("registration", "day").agg(
        F.countDistinct("id").alias("n_flights"),
        (F.countDistinct(F.when(F.col("on_ground") == 0, F.col(SNAP))) * cadence_minutes).cast("long").alias("airborne_minutes"),
    )


def airframe_rotation(flights: DataFrame) -> DataFrame:
    """Per flight, the one before it on the same airframe: the time between and whether the airports connect.

    ``gap_minutes`` is negative when the two overlap; ``connected`` is NULL
    when an airport is missing. Only one row per flight is ordered.
    """
    legs = flight_leg_summary(flights).where("registration <> ''")
    before = Window.partitionBy("registration").orderBy("first_seen", "id")
    linked = legs.select(
        "registration", "id", F.lag("id").over(before).alias("previous_id"),
        F.lag("destination_airport_iata").over(before).alias("previous_destination"), F.col("origin_airport_iata").alias("origin"),
        ((F.unix_micros("first_seen") - F.lag(F.unix_micros("last_seen")).over(before)) / 60_000_000).alias("gap_minutes"),
    ).where("previous_id is not null")
    known = usable_endpoint("previous_destination") & usable_endpoint("origin")
    return linked.withColumn("connected", F.when(known, F.col("previous_destination") == F.col("origin")))


def airline_hub_share(flights: DataFrame) -> DataFrame:
    """Per operator code, its busiest origin by distinct flights and that origin's share."""
    rows = airline_rows(clean_flights(flights))
    per_origin = rows.groupBy("airline_icao", "origin_airport_iata").agg(F.countDistinct("id").alias("hub_flights"))
    hub = top_one_per_group(per_origin, ["airline_icao"], "hub_flights", "origin_airport_iata")
    totals = rows.groupBy("airline_icao").agg(F.countDistinct("id").alias("total_flights"))
    return hub.join(totals, "airline_icao").select(
        "airline_icao", F.col("origin_airport_iata").alias("hub_iata"), "hub_flights", "total_flights",
        (F.col("hub_flights") / F.col("total_flights")).alias("share"),
    )


def emergency_squawk_events(flights: DataFrame, codes=EMERGENCY_SQUAWKS) -> DataFrame:
    rows = flights.where(F.col("squawk").isin(*codes))
    first = F.min_by(F.struct("callsign", "latitude", "longitude", "altitude"), F.col(SNAP))
    return rows.groupBy("id", "squawk").agg(
        F.min(SNAP).alias("first_ts"), F.max(SNAP).alias("last_ts"),
        F.countDistinct(SNAP).alias("n_snapshots"), first.alias("f"),
    ).select("id", "squawk", "first_ts", "last_ts", "n_snapshots", "f.callsign", "f.latitude", "f.longitude", "f.altitude")


def late_row_report(flights: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    delay = delay_seconds("ingested_at", SNAP)
    return with_day(flights).withColumn("delay", delay).groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def stale_position_report(flights: DataFrame, max_lag_seconds: int = 300) -> DataFrame:
    rows = distinct_flight_rows(flights, ["id", SNAP, "time"]).withColumn("lag_seconds", F.unix_seconds(F.col(SNAP)) - F.col("time"))
    return rows.where(F.col("lag_seconds") > max_lag_seconds).select("id", SNAP, "time", "lag_seconds")


# Reference SQL (DuckDB dialect) for the reports above.
_DAY = "CAST(timezone('UTC', snapshot_ts) AS DATE)"
_CLEAN = """origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
  AND origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN')"""
_AIRLINE = "airline_icao IS NOT NULL AND airline_icao <> '' AND airline_icao <> 'N/A'"

ROUTE_POPULARITY_SQL = f"""WITH c AS (
  SELECT {_DAY} AS day, origin_airport_iata, destination_airport_iata, count(DISTINCT id) AS n_flights
  FROM flights WHERE {_CLEAN} GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY n_flights DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

_MOVEMENTS_SQL = f"""mv AS (
  SELECT day, code AS airport_iata,
    count(DISTINCT id) FILTER (WHERE role = 'o') AS departures,
    count(DISTINCT id) FILTER (WHERE role = 'd') AS arrivals
  FROM (SELECT {_DAY} AS day, id, origin_airport_iata AS code, 'o' AS role FROM flights WHERE {_CLEAN}
        UNION ALL SELECT {_DAY}, id, destination_airport_iata, 'd' FROM flights WHERE {_CLEAN}) u
  GROUP BY ALL)"""

AIRPORT_DAILY_MOVEMENTS_SQL = f"WITH {_MOVEMENTS_SQL} SELECT day, airport_iata, departures, arrivals FROM mv"

BUSIEST_AIRPORTS_DAILY_RANK_SQL = f"""WITH {_MOVEMENTS_SQL},
r AS (SELECT day, airport_iata, departures,
  CAST(rank() OVER (PARTITION BY day ORDER BY departures DESC) AS INTEGER) AS rank FROM mv WHERE departures > 0)
SELECT * FROM r WHERE rank <= 10"""

DAILY_AIRLINE_FLIGHTS_SQL = f"""SELECT {_DAY} AS day, airline_icao, count(DISTINCT id) AS n_flights,
  count(*) FILTER (WHERE on_ground = 0) AS n_airborne_rows
FROM (SELECT DISTINCT * FROM flights) f WHERE {_AIRLINE} GROUP BY ALL"""

CONTINENT_FLOW_MATRIX_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT {_DAY} AS day, origin_airport_continent AS origin_continent,
  destination_airport_continent AS destination_continent, count(DISTINCT id) AS n_flights
FROM enriched WHERE origin_airport_continent IS NOT NULL AND destination_airport_continent IS NOT NULL GROUP BY ALL"""

AIRCRAFT_MODEL_BY_CONTINENT_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT origin_airport_continent AS continent_code, aircraft_name, count(DISTINCT id) AS n_flights
      FROM enriched WHERE on_ground = 0 AND origin_airport_continent IS NOT NULL AND aircraft_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY continent_code ORDER BY n_flights DESC, aircraft_name) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""

AIRLINE_COUNTRY_ACTIVITY_SQL = f"""WITH {LOOKUPS_SQL},
m AS (
  SELECT f.id, f.snapshot_ts, al.airline_id, al.airline_name, al.airline_country,
    row_number() OVER (PARTITION BY f.id, f.snapshot_ts ORDER BY CASE WHEN f.airline_icao = al.airline_icao THEN 0 ELSE 1 END,
      al.airline_name ASC NULLS LAST, al.airline_id) AS rn
  FROM fl f JOIN al ON (f.airline_icao = al.airline_icao OR f.airline_iata = al.airline_iata))
SELECT {_DAY} AS day, airline_country AS country, count(DISTINCT id) AS n_flights, count(DISTINCT airline_id) AS n_airlines
FROM m WHERE rn = 1 AND airline_country IS NOT NULL GROUP BY ALL"""

ROUTE_DISTANCE_CATALOG_SQL = f"""WITH {LOOKUPS_SQL}
SELECT f.origin_airport_iata, f.destination_airport_iata, o.id AS origin_airport_id, d.id AS destination_airport_id,
  max({_haversine_sql('o.latitude_deg', 'o.longitude_deg', 'd.latitude_deg', 'd.longitude_deg')}) AS distance,
  count(DISTINCT f.id) AS n_flights
FROM fl f LEFT JOIN ap d ON f.destination_airport_iata = d.iata_code LEFT JOIN ap o ON f.origin_airport_iata = o.iata_code
GROUP BY ALL"""

FLIGHT_LEG_SUMMARY_SQL = """SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
  count(*) AS n_snapshots, count(*) FILTER (WHERE on_ground = 0) AS n_airborne, max(altitude) AS max_altitude,
  arg_max(origin_airport_iata, snapshot_ts) AS origin_airport_iata,
  arg_max(destination_airport_iata, snapshot_ts) AS destination_airport_iata,
  arg_max(airline_icao, snapshot_ts) AS airline_icao, arg_max(registration, snapshot_ts) AS registration,
  arg_max(aircraft_code, snapshot_ts) AS aircraft_code
FROM (SELECT DISTINCT * FROM flights) f GROUP BY id"""

TRACK_LENGTH_PER_FLIGHT_SQL = f"""WITH p AS (
  SELECT id, snapshot_ts, latitude, longitude,
    lag(latitude) OVER (PARTITION BY id ORDER BY snapshot_ts) AS plat,
    lag(longitude) OVER (PARTITION BY id ORDER BY snapshot_ts) AS plon
  FROM (SELECT DISTINCT * FROM flights) f
  WHERE NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT id, count(*) AS n_points, coalesce(sum({_haversine_sql('plat', 'plon', 'latitude', 'longitude')}), 0.0) AS track_km
FROM p GROUP BY id"""

SNAPSHOT_ACTIVITY_SQL = """SELECT snapshot_ts, count(*) AS n_rows, count(*) - count(DISTINCT id) AS n_repeats,
  count(DISTINCT id) AS n_flights, count(DISTINCT id) FILTER (WHERE on_ground = 0) AS n_airborne,
  count(DISTINCT id) FILTER (WHERE epoch_us(ingested_at) - epoch_us(snapshot_ts) > 3600000000) AS n_late
FROM flights GROUP BY snapshot_ts"""

SNAPSHOT_GAPS_SQL = """WITH t AS (SELECT DISTINCT epoch(snapshot_ts)::BIGINT AS t FROM flights),
c AS (SELECT t FROM t WHERE (t - (SELECT min(t) FROM t)) % 600 = 0),
l AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM c)
SELECT to_timestamp(prev + 600) AS gap_start, to_timestamp(t - 600) AS gap_end, CAST((t - prev) / 600 - 1 AS BIGINT) AS n_missing
FROM l WHERE t - prev > 600"""

AIRFRAME_UTILIZATION_SQL = f"""SELECT registration, {_DAY} AS day, count(DISTINCT id) AS n_flights,
  CAST(10 * count(DISTINCT snapshot_ts) FILTER (WHERE on_ground = 0) AS BIGINT) AS airborne_minutes
FROM flights WHERE registration IS NOT NULL AND registration <> '' GROUP BY ALL"""

AIRFRAME_ROTATION_SQL = f"""WITH s AS ({FLIGHT_LEG_SUMMARY_SQL}),
p AS (SELECT registration, id, lag(id) OVER w AS previous_id, lag(destination_airport_iata) OVER w AS previous_destination,
    origin_airport_iata AS origin, (epoch_us(first_seen) - lag(epoch_us(last_seen)) OVER w) / 60000000 AS gap_minutes
  FROM s WHERE registration <> '' WINDOW w AS (PARTITION BY registration ORDER BY first_seen, id))
SELECT *, CASE WHEN previous_destination NOT IN ('N/A', 'NaN') AND origin NOT IN ('N/A', 'NaN')
  THEN previous_destination = origin END AS connected
FROM p WHERE previous_id IS NOT NULL"""

AIRLINE_HUB_SHARE_SQL = f"""WITH f AS (SELECT * FROM flights WHERE {_CLEAN} AND {_AIRLINE}),
o AS (SELECT airline_icao, origin_airport_iata, count(DISTINCT id) AS hub_flights FROM f GROUP BY ALL),
h AS (SELECT *, row_number() OVER (PARTITION BY airline_icao ORDER BY hub_flights DESC, origin_airport_iata) AS rn FROM o),
t AS (SELECT airline_icao, count(DISTINCT id) AS total_flights FROM f GROUP BY ALL)
SELECT h.airline_icao, h.origin_airport_iata AS hub_iata, h.hub_flights, t.total_flights,
  h.hub_flights / t.total_flights AS share
FROM h JOIN t USING (airline_icao) WHERE rn = 1"""

EMERGENCY_SQUAWK_EVENTS_SQL = """SELECT id, squawk, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
  count(DISTINCT snapshot_ts) AS n_snapshots, arg_min(callsign, snapshot_ts) AS callsign,
  arg_min(latitude, snapshot_ts) AS latitude, arg_min(longitude, snapshot_ts) AS longitude,
  arg_min(altitude, snapshot_ts) AS altitude
FROM flights WHERE squawk IN ('7500', '7600', '7700') GROUP BY ALL"""

LATE_ROW_REPORT_SQL = f"""SELECT {_DAY} AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE trunc((epoch_us(ingested_at) - epoch_us(snapshot_ts)) / 1000000) > 3600) AS n_late,
  CAST(max(trunc((epoch_us(ingested_at) - epoch_us(snapshot_ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM flights GROUP BY ALL"""

STALE_POSITION_REPORT_SQL = """SELECT id, snapshot_ts, time, CAST(epoch(snapshot_ts) AS BIGINT) - time AS lag_seconds
FROM (SELECT DISTINCT * FROM flights) f WHERE CAST(epoch(snapshot_ts) AS BIGINT) - time > 300"""
