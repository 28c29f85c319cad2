"""Data-quality audits: unmatched codes, duplicate lookup keys, fan-out, endpoint classes, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.operators.joins import either_key_matches, match_count, union_of_matches
from aerolens.plans.enrich import AIRLINE_KEYS, LOOKUPS_SQL, prepared_flights
from aerolens.plans.reports import endpoint_roles, with_day
from aerolens.sources.flights import distinct_flight_rows

SNAP = "snapshot_ts"

# Plausibility rules in the order they are tested; a row reports the first it breaks.
IMPLAUSIBLE_RULES = [
    ("position_range", lambda: ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180)),
    ("null_island", lambda: (F.col("latitude") == 0) & (F.col("longitude") == 0)),
    ("speed", lambda: F.col("ground_speed") > 800),
    ("altitude", lambda: (F.col("altitude") < -2000) | (F.col("altitude") > 60000)),
    ("heading", lambda: ~F.col("heading").between(0, 359)),
]


def first_broken_rule(rules=None):
    """Name of the first rule a row breaks, or NULL. Rules are (name, condition factory)."""
    rules = IMPLAUSIBLE_RULES if rules is None else rules
    expr = None
    for name, make in rules:
        cond = F.coalesce(make(), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def implausible_rows(flights: DataFrame, rules=None) -> DataFrame:
    """De-repeated rows breaking a plausibility rule, with all columns and ``reason``."""
    return distinct_flight_rows(flights).withColumn("reason", first_broken_rule(rules)).where(F.col("reason").isNotNull())


def implausible_position_quarantine(flights: DataFrame, rules=None) -> DataFrame:
    return implausible_rows(flights, rules).select("id", SNAP, "reason")


def _codes(df: DataFrame, kind: str, code: str) -> DataFrame:
    return df.where(F.col(code).isNotNull()).select(F.lit(kind).alias("kind"), F.col(code).alias("code")).distinct()


def unmatched_codes_report(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rows per (kind, code) whose airport, aircraft or airline code matches no lookup row.

    Every row names its codes once. They are counted first, and only the
    counts meet the lookups. An airline has a second code to match by.
    """
    def named(kind: str, code: str, second: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code"), second.alias("second"))

    none = F.lit(None).cast("string")
    names = F.array(
        named("airport", "origin_airport_iata", none), named("airport", "destination_airport_iata", none),
        named("aircraft", "aircraft_code", none), named("airline", "airline_icao", F.col("airline_iata")),
    )
    counts = prepared_flights(flights).select(F.inline(names)).groupBy("kind", "code", "second").agg(F.count("*").alias("n_rows"))
    known = _codes(airports, "airport", "iata_code").union(_codes(aircraft, "aircraft", "aircraft_code")).union(_codes(airlines, "airline", "airline_icao"))
    second = _codes(airlines, "airline", "airline_iata").withColumnRenamed("code", "second")
    missed = counts.join(known, ["kind", "code"], "left_anti").join(second, ["kind", "second"], "left_anti")
    # an empty airport code is reported; other kinds need a code to report
    shown = F.when(F.col("kind") == "airport", F.col("code")).otherwise(F.coalesce(F.nullif("code", F.lit("")), F.nullif("second", F.lit(""))))
    missed = missed.withColumn("code", shown).where("code is not null")
    return missed.groupBy("kind", "code").agg(F.sum("n_rows").alias("n_rows"))


def lookup_key_duplicates(airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Lookup join keys held by at least two lookup rows (the cause of fan-out)."""
    parts = [
        ("airport_iata", airports, "iata_code"),
        ("aircraft_code", aircraft, "aircraft_code"),
        ("airline_iata", airlines, "airline_iata"),
        ("airline_icao", airlines, "airline_icao"),
    ]
    out = None
    for kind, df, col in parts:
        d = (
            df.where(F.col(col).isNotNull()).groupBy(F.lit(kind).alias("kind"), F.col(col).alias("code"))
            .agg(F.count("*").alias("n_rows")).where(F.col("n_rows") >= 2)
        )
        out = d if out is None else out.unionByName(d)
    return out


def fanout_audit(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per multiplied row, how many rows each lookup contributes and their product."""
    rows = prepared_flights(flights).select(
        "id", SNAP, "origin_airport_iata", "destination_airport_iata", "aircraft_code", "airline_icao", "airline_iata"
    )
    rows = match_count(rows, airports, "origin_airport_iata", "iata_code", "n_origin")
    rows = match_count(rows, airports, "destination_airport_iata", "iata_code", "n_destination")
    rows = match_count(rows, aircraft, "aircraft_code", "aircraft_code", "n_aircraft")
    rows = either_key_matches(rows, airlines, AIRLINE_KEYS, [], "airline_id")
    rows = rows.withColumn("n_airline", F.size(union_of_matches(AIRLINE_KEYS)).cast("long"))

    def at_least_one(c: str):
        return F.greatest(F.col(c), F.lit(1)).cast("long").alias(c)

    out = rows.select("id", SNAP, *[at_least_one(c) for c in ["n_origin", "n_destination", "n_aircraft", "n_airline"]])
    out = out.withColumn("n_enriched", F.col("n_origin") * F.col("n_destination") * F.col("n_aircraft") * F.col("n_airline"))
    return out.where(F.col("n_enriched") > 1)


def endpoint_value_profile(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per UTC day, role and class, the number of endpoint values; only counts per code meet the lookup."""
    rows = with_day(distinct_flight_rows(flights, ["id", SNAP, "origin_airport_iata", "destination_airport_iata"]))
    ends = endpoint_roles(rows, ["day"]).groupBy("day", "role", "code").agg(F.count("*").alias("n"))
    listed = airports.select(F.col("iata_code").alias("code")).distinct().withColumn("_listed", F.lit(True))
    ends = ends.join(listed, "code", "left")
    c = F.col("code")
    cls = (
        F.when(c.isNull(), "null").when(c == "", "empty").when(c == "N/A", "N/A").when(c == "NaN", "NaN")
        .when(F.col("_listed"), "listed")
        .when(F.lower(F.trim(c)).isin("n/a", "nan"), "other_placeholder")
        .otherwise("unlisted")
    )
    return ends.groupBy("day", "role", cls.alias("class")).agg(F.sum("n").alias("n_rows"))


# Reference SQL (DuckDB dialect).
_DAY = "CAST(timezone('UTC', snapshot_ts) AS DATE)"

IMPLAUSIBLE_POSITION_QUARANTINE_SQL = """SELECT id, snapshot_ts,
  CASE WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'position_range'
       WHEN latitude = 0 AND longitude = 0 THEN 'null_island'
       WHEN ground_speed > 800 THEN 'speed'
       WHEN altitude < -2000 OR altitude > 60000 THEN 'altitude'
       WHEN NOT (heading BETWEEN 0 AND 359) THEN 'heading' END AS reason
FROM (SELECT DISTINCT * FROM flights) f WHERE reason IS NOT NULL"""

UNMATCHED_CODES_REPORT_SQL = f"""WITH {LOOKUPS_SQL},
e AS (SELECT origin_airport_iata AS code FROM fl UNION ALL SELECT destination_airport_iata FROM fl)
SELECT 'airport' AS kind, code, count(*) AS n_rows FROM e WHERE code NOT IN (SELECT iata_code FROM ap) GROUP BY ALL
UNION ALL
SELECT 'aircraft', aircraft_code, count(*) FROM fl
WHERE aircraft_code IS NOT NULL AND aircraft_code <> '' AND aircraft_code NOT IN (SELECT aircraft_code FROM ac) GROUP BY ALL
UNION ALL
SELECT 'airline', CASE WHEN airline_icao IS NOT NULL AND airline_icao <> '' THEN airline_icao ELSE airline_iata END, count(*)
FROM fl f
WHERE NOT EXISTS (SELECT 1 FROM al WHERE al.airline_icao = f.airline_icao OR al.airline_iata = f.airline_iata)
  AND ((airline_icao IS NOT NULL AND airline_icao <> '') OR (airline_iata IS NOT NULL AND airline_iata <> ''))
GROUP BY ALL"""

LOOKUP_KEY_DUPLICATES_SQL = f"""WITH {LOOKUPS_SQL}
SELECT 'airport_iata' AS kind, iata_code AS code, count(*) AS n_rows FROM ap GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'aircraft_code', aircraft_code, count(*) FROM ac GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'airline_iata', airline_iata, count(*) FROM al WHERE airline_iata IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'airline_icao', airline_icao, count(*) FROM al WHERE airline_icao IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

FANOUT_AUDIT_SQL = f"""WITH {LOOKUPS_SQL},
x AS (
  SELECT f.id, f.snapshot_ts,
    greatest((SELECT count(*) FROM ap WHERE ap.iata_code = f.origin_airport_iata), 1) AS n_origin,
    greatest((SELECT count(*) FROM ap WHERE ap.iata_code = f.destination_airport_iata), 1) AS n_destination,
    greatest((SELECT count(*) FROM ac WHERE ac.aircraft_code = f.aircraft_code), 1) AS n_aircraft,
    greatest((SELECT count(*) FROM al WHERE al.airline_icao = f.airline_icao OR al.airline_iata = f.airline_iata), 1) AS n_airline
  FROM fl f)
SELECT id, snapshot_ts, n_origin, n_destination, n_aircraft, n_airline,
  n_origin * n_destination * n_aircraft * n_airline AS n_enriched
FROM x WHERE n_origin * n_destination * n_aircraft * n_airline > 1"""

ENDPOINT_VALUE_PROFILE_SQL = f"""WITH {LOOKUPS_SQL},
f AS (SELECT DISTINCT * FROM flights),
e AS (SELECT {_DAY} AS day, 'origin' AS role, origin_airport_iata AS code FROM f
      UNION ALL SELECT {_DAY}, 'destination', destination_airport_iata FROM f)
SELECT day, role,
  CASE WHEN code IS NULL THEN 'null' WHEN code = '' THEN 'empty' WHEN code = 'N/A' THEN 'N/A' WHEN code = 'NaN' THEN 'NaN'
       WHEN code IN (SELECT iata_code FROM ap) THEN 'listed'
       WHEN lower(trim(code)) IN ('n/a', 'nan') THEN 'other_placeholder' ELSE 'unlisted' END AS class,
  count(*) AS n_rows
FROM e GROUP BY ALL"""
