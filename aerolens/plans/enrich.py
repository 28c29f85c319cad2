"""Enrichment: clean flight rows joined to airports, distance, aircraft and airlines.

Spark broadcasts the lookups while they are small in bytes; the fact table is
then shuffled only once, to drop repeated deliveries. Repeated lookup keys multiply a flight's
row on purpose: indicators count joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.geo import EARTH_RADIUS_KM, haversine_km
from aerolens.functions.timeparts import utc_day
from aerolens.operators.joins import best_key_join, either_key_join, either_key_matches, lookup_join, union_of_matches
from aerolens.operators.version_log import valid_at
from aerolens.schemas import ENRICHED_COLUMNS, ENRICHED_EXTRA_COLUMNS
from aerolens.sources.flights import clean_flights, distinct_flight_rows

ROUTE_COLUMNS = [
    "id", "snapshot_ts", "origin_airport_iata", "destination_airport_iata",
    "origin_airport_continent", "origin_latitude_deg", "origin_longitude_deg",
    "destination_airport_continent", "destination_latitude_deg", "destination_longitude_deg",
    "distance",
]

PREPARED_COLUMNS = [
    "id", "snapshot_ts", "on_ground", "origin_airport_iata", "destination_airport_iata",
    "aircraft_code", "airline_icao", "airline_iata",
]

AIRLINE_KEYS = [("airline_icao", "airline_icao"), ("airline_iata", "airline_iata")]
AIRLINE_FIELDS = ["airline_id", "airline_name", "airline_country"]


def prepared_flights(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns that enrichment reads of the cleaned rows, one row per (id, snapshot_ts).

    ``keep`` names further columns to carry along; repeated deliveries must agree in them.
    """
    return distinct_flight_rows(clean_flights(flights), [*PREPARED_COLUMNS, *keep])


def airport_role(airports: DataFrame, role: str) -> DataFrame:
    """The airport lookup with columns named for one role (origin or destination)."""
    return airports.select(
        F.col("iata_code").alias(f"{role}_airport_iata"),
        F.col("id").alias(f"{role}_airport_id"),
        F.col("continent").alias(f"{role}_airport_continent"),
        F.col("latitude_deg").alias(f"{role}_latitude_deg"),
        F.col("longitude_deg").alias(f"{role}_longitude_deg"),
    )


def with_airports(flights: DataFrame, airports: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Join both airport roles (destination, then origin) and add ``distance`` in km."""
    df = lookup_join(flights, airport_role(airports, "destination"), "destination_airport_iata")
    df = lookup_join(df, airport_role(airports, "origin"), "origin_airport_iata")
    return df.withColumn(
        "distance",
        haversine_km(
            "origin_latitude_deg", "origin_longitude_deg",
            "destination_latitude_deg", "destination_longitude_deg", radius_km,
        ),
    )


def with_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Attach model name and maker by exact type designator; misses give NULLs."""
    return lookup_join(flights, aircraft.select("aircraft_code", "aircraft_name", "manufacturer"), "aircraft_code")


def with_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per airline matching the ICAO or the IATA code (either-key join)."""
    return either_key_join(
        flights, airlines, AIRLINE_KEYS, ["airline_name", "airline_country"], "airline_id"
    )


def with_best_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """At most one airline per row: ICAO matches first, then IATA; by name, then id."""
    return best_key_join(
        flights, airlines, AIRLINE_KEYS, ["icao", "iata"],
        ["airline_name", "airline_country"], "airline_id", "airline_name",
    )


def route_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Clean, de-repeated rows with both airports' coordinates, continents and distance."""
    return with_airports(prepared_flights(flights), airports).select(*ROUTE_COLUMNS)


def route_rows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``route_distance`` rows that also carry the matched airport ids."""
    return with_airports(prepared_flights(flights), airports).select(
        *ROUTE_COLUMNS, "origin_airport_id", "destination_airport_id"
    )


def enrich_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    return with_aircraft(prepared_flights(flights), aircraft).select(
        "id", "snapshot_ts", "aircraft_code", "aircraft_name", "manufacturer"
    )


def enrich_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    return with_airlines(prepared_flights(flights), airlines).select(
        "id", "snapshot_ts", "airline_icao", "airline_iata", "airline_id", "airline_name"
    )


def enrich_airlines_as_known(flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Like ``enrich_airlines``, but each row meets only the airline versions that were valid at its snapshot.

    ``versions`` holds the airline lookup with ``valid_from`` and ``valid_to``.
    """
    payload = ["airline_name", "valid_from", "valid_to"]
    df = either_key_matches(prepared_flights(flights), versions, AIRLINE_KEYS, payload, "airline_id")
    known = F.filter(union_of_matches(AIRLINE_KEYS), lambda v: valid_at(v, F.col("snapshot_ts")))
    columns = ["id", "snapshot_ts", "airline_icao", "airline_iata"]
    return df.select(*columns, F.explode_outer(known).alias("_v")).select(*columns, "_v.airline_id", *[f"_v.{c}" for c in payload])


def enrich_airlines_best_match(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    return with_best_airline(prepared_flights(flights), airlines).select(
        "id", "snapshot_ts", "airline_icao", "airline_iata", "airline_id", "airline_name", "match_kind"
    )


def enrich_prepared(prepared: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Join all lookups to rows that are already cleaned and free of repeats."""
    df = with_airlines(with_aircraft(with_airports(prepared, airports), aircraft), airlines)
    return df.select(*ENRICHED_COLUMNS, *ENRICHED_EXTRA_COLUMNS, *keep)


def enrich_wide(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The enriched table plus the extra lookup attributes some reports need, and the flight columns ``keep``."""
    return enrich_prepared(prepared_flights(flights, keep), airports, aircraft, airlines, keep)


def enrich_weighted(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """The enriched rows before airlines multiply them, for results that read no airline column.

    ``n_rows`` tells how many rows of the enriched table each one stands for:
    the airlines matching its ICAO or its IATA code, or 1 without a match.
    """
    df = with_aircraft(with_airports(prepared_flights(flights), airports), aircraft)
    counts = []
    for codes in (["airline_icao"], ["airline_iata"], ["airline_icao", "airline_iata"]):
        name = f"_n{len(counts)}"
        df = df.join(airlines.groupBy(*codes).agg(F.count("*").alias(name)), codes, "left")
        counts.append(F.coalesce(F.col(name), F.lit(0)))
    by_icao, by_iata, by_both = counts
    return df.withColumn("n_rows", F.greatest(by_icao + by_iata - by_both, F.lit(1))).drop("_n0", "_n1", "_n2")


def packed_airlines(rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add each row's matching airlines as one array, ``airlines``, and ``n_rows``, the enriched rows it stands for."""
    df = either_key_matches(rows, airlines, AIRLINE_KEYS, AIRLINE_FIELDS[1:], AIRLINE_FIELDS[0])
    matches = F.transform(union_of_matches(AIRLINE_KEYS), lambda a: F.struct(*[a[c].alias(c) for c in AIRLINE_FIELDS]))
    return df.select(*rows.columns, matches.alias("airlines")).withColumn("n_rows", F.greatest(F.size("airlines"), F.lit(1)).cast("long"))


def enrich_packed(
    flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame, keep: Sequence[str] = (), gather: str = "snapshot_date",
) -> DataFrame:
    """The enriched table in the form to store: one row for all airlines of a flight row, gathered by ``snapshot_date``.

    Rows are gathered and sorted while they hold nothing but the flight's own
    columns, so neither the shuffle nor a sort carries what the lookups add.
    With ``gather="snapshot_ts"`` the rows of one or two dates are dealt over more tasks.
    """
    rows = prepared_flights(flights, keep).withColumn("snapshot_date", utc_day("snapshot_ts"))
    rows = rows.hint("rebalance", gather).sortWithinPartitions("snapshot_date", "snapshot_ts")
    df = packed_airlines(with_aircraft(with_airports(rows, airports), aircraft), airlines)
    columns = [c for c in [*ENRICHED_COLUMNS, *ENRICHED_EXTRA_COLUMNS] if c not in AIRLINE_FIELDS]
    return df.select(*columns, "airlines", "n_rows", *keep, "snapshot_date")


def row_per_airline(enriched: DataFrame) -> DataFrame:
    """Packed rows with one row per matching airline, or one without any; other tables stay as they are."""
    if "airlines" not in enriched.columns:
        return enriched
    rest = [c for c in enriched.columns if c not in ("airlines", "n_rows")]
    return enriched.select(*rest, F.explode_outer("airlines").alias("_airline")).select(*rest, *[f"_airline.{c}" for c in AIRLINE_FIELDS])


def enrich_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """The wide table the indicators read, in its public column order."""
    return enrich_wide(flights, airports, aircraft, airlines).select(*ENRICHED_COLUMNS)


def active_flights(enriched: DataFrame) -> DataFrame:
    """Airborne rows: ``on_ground = 0`` exactly; NULL or other flags are not airborne."""
    return enriched.where(F.col("on_ground") == 0)


def regional_rows(enriched: DataFrame) -> DataFrame:
    """Airborne rows whose two airports lie on one known continent."""
    return active_flights(enriched).where(
        F.col("origin_airport_continent").isNotNull()
        & (F.col("origin_airport_continent") == F.col("destination_airport_continent"))
    ).withColumn("continent_code", F.col("origin_airport_continent"))


def regional_flights(enriched: DataFrame) -> DataFrame:
    return regional_rows(enriched).select(
        "id", "snapshot_ts", "continent_code", "airline_name", "aircraft_name", "distance"
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 WHEN {h} < 0 THEN 0.0 ELSE {h} END)"
    return f"({2 * radius_km} * atan2(sqrt({hc}), sqrt(1 - {hc})))"


_DECIMAL_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Reference SQL (DuckDB dialect) for the lookups, the cleaned flights and the
# enriched table, written with the plain OR join so it checks the array-based
# either-key join independently. Query SQL elsewhere starts ``WITH`` + this.
LOOKUPS_SQL = rf"""
ap AS (
  SELECT id, iata_code, continent,
    CASE WHEN regexp_full_match(trim(latitude_deg), '{_DECIMAL_SQL}') THEN CAST(trim(latitude_deg) AS DOUBLE) END AS latitude_deg,
    CASE WHEN regexp_full_match(trim(longitude_deg), '{_DECIMAL_SQL}') THEN CAST(trim(longitude_deg) AS DOUBLE) END AS longitude_deg
  FROM airports WHERE iata_code IS NOT NULL AND iata_code <> '' AND continent IS NOT NULL
),
ac AS (
  SELECT aircraft_name, icao_code AS aircraft_code, manufacturer FROM aircraft
  WHERE icao_code IS NOT NULL AND icao_code NOT IN ('', '\N')
),
al AS (
  SELECT * FROM (
    SELECT airline_id,
      CASE WHEN name IN ('\N', '') THEN NULL ELSE name END AS airline_name,
      CASE WHEN iata IN ('\N', '') THEN NULL ELSE iata END AS airline_iata,
      CASE WHEN icao IN ('\N', '') THEN NULL ELSE icao END AS airline_icao,
      CASE WHEN country IN ('\N', '') THEN NULL ELSE country END AS airline_country,
      coalesce(active = 'Y', false) AS active
    FROM airlines) x
  WHERE airline_iata IS NOT NULL OR airline_icao IS NOT NULL
),
fl AS (
  SELECT DISTINCT * FROM flights
  WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
    AND origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN')
)"""

ENRICHED_CTE_SQL = LOOKUPS_SQL + f""",
enriched AS (
  SELECT f.id, f.snapshot_ts, f.on_ground, f.origin_airport_iata, f.destination_airport_iata,
    f.aircraft_code, f.airline_icao, f.airline_iata,
    o.continent AS origin_airport_continent, o.latitude_deg AS origin_latitude_deg,
    o.longitude_deg AS origin_longitude_deg,
    d.continent AS destination_airport_continent, d.latitude_deg AS destination_latitude_deg,
    d.longitude_deg AS destination_longitude_deg,
    {_haversine_sql('o.latitude_deg', 'o.longitude_deg', 'd.latitude_deg', 'd.longitude_deg')} AS distance,
    ac.aircraft_name, al.airline_id, al.airline_name,
    o.id AS origin_airport_id, d.id AS destination_airport_id, ac.manufacturer, al.airline_country
  FROM fl f
  LEFT JOIN ap d ON f.destination_airport_iata = d.iata_code
  LEFT JOIN ap o ON f.origin_airport_iata = o.iata_code
  LEFT JOIN ac ON f.aircraft_code = ac.aircraft_code
  LEFT JOIN al ON (f.airline_icao = al.airline_icao OR f.airline_iata = al.airline_iata)
)"""

_ENRICHED_SELECT = ", ".join(ENRICHED_COLUMNS)

ENRICH_FLIGHTS_SQL = f"WITH {ENRICHED_CTE_SQL} SELECT {_ENRICHED_SELECT} FROM enriched"

ACTIVE_FLIGHTS_SQL = f"WITH {ENRICHED_CTE_SQL} SELECT {_ENRICHED_SELECT} FROM enriched WHERE on_ground = 0"

REGIONAL_FLIGHTS_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT id, snapshot_ts, origin_airport_continent AS continent_code, airline_name, aircraft_name, distance
FROM enriched WHERE on_ground = 0 AND origin_airport_continent IS NOT NULL
  AND origin_airport_continent = destination_airport_continent"""

CLEAN_FLIGHTS_SQL = """SELECT * FROM flights
WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
  AND origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN')"""

DISTINCT_FLIGHT_ROWS_SQL = "SELECT DISTINCT * FROM flights"

READ_AIRPORTS_SQL = f"WITH {LOOKUPS_SQL} SELECT id, iata_code, continent, latitude_deg, longitude_deg FROM ap"

READ_AIRCRAFT_SQL = f"WITH {LOOKUPS_SQL} SELECT aircraft_name, aircraft_code, manufacturer FROM ac"

READ_AIRLINES_SQL = f"""WITH {LOOKUPS_SQL}
SELECT airline_id, airline_name, airline_iata, airline_icao, airline_country, active FROM al"""

ROUTE_DISTANCE_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT f.id, f.snapshot_ts, f.origin_airport_iata, f.destination_airport_iata,
  o.continent AS origin_airport_continent, o.latitude_deg AS origin_latitude_deg,
  o.longitude_deg AS origin_longitude_deg, d.continent AS destination_airport_continent,
  d.latitude_deg AS destination_latitude_deg, d.longitude_deg AS destination_longitude_deg,
  {_haversine_sql('o.latitude_deg', 'o.longitude_deg', 'd.latitude_deg', 'd.longitude_deg')} AS distance
FROM fl f
LEFT JOIN ap d ON f.destination_airport_iata = d.iata_code
LEFT JOIN ap o ON f.origin_airport_iata = o.iata_code"""

ENRICH_AIRCRAFT_SQL = f"""WITH {LOOKUPS_SQL}
SELECT f.id, f.snapshot_ts, f.aircraft_code, ac.aircraft_name, ac.manufacturer
FROM fl f LEFT JOIN ac ON f.aircraft_code = ac.aircraft_code"""

ENRICH_AIRLINES_SQL = f"""WITH {LOOKUPS_SQL}
SELECT f.id, f.snapshot_ts, f.airline_icao, f.airline_iata, al.airline_id, al.airline_name
FROM fl f LEFT JOIN al ON (f.airline_icao = al.airline_icao OR f.airline_iata = al.airline_iata)"""

ENRICH_AIRLINES_BEST_MATCH_SQL = f"""WITH {LOOKUPS_SQL},
m AS (
  SELECT f.id, f.snapshot_ts, f.airline_icao, f.airline_iata, al.airline_id, al.airline_name,
    CASE WHEN f.airline_icao = al.airline_icao THEN 'icao' ELSE 'iata' END AS kind
  FROM fl f JOIN al ON (f.airline_icao = al.airline_icao OR f.airline_iata = al.airline_iata)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id, snapshot_ts
    ORDER BY CASE WHEN kind = 'icao' THEN 0 ELSE 1 END, airline_name ASC NULLS LAST, airline_id) AS rn
  FROM m
)
SELECT f.id, f.snapshot_ts, f.airline_icao, f.airline_iata, r.airline_id, r.airline_name, r.kind AS match_kind
FROM fl f LEFT JOIN r ON f.id = r.id AND f.snapshot_ts = r.snapshot_ts AND r.rn = 1"""
