"""Daily traffic by continent, airline country and aircraft maker, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.timeparts import utc_day
from aerolens.plans.enrich import ENRICHED_CTE_SQL
from aerolens.sources.flights import clean_flights

TOTAL = "(all)"
DIMENSIONS = ["continent_code", "country", "manufacturer"]


def _values_by_code(lookup: DataFrame, code: str, value: str, name: str) -> DataFrame:
    """Per code, the distinct values of its lookup rows, an unknown one included."""
    return lookup.where(F.col(code).isNotNull()).groupBy(code).agg(F.collect_set(F.struct(F.col(value).alias("value"))).alias(name))


def _with_total(*found: str) -> Column:
    """The values found, or the unknown one if there are none, and the total over all values."""
    values = F.array_distinct(F.flatten(F.array(*[F.coalesce(c, F.array().cast("array<struct<value: string>>")) for c in found])))
    values = F.when(F.size(values) > 0, values).otherwise(F.array(F.struct(F.lit(None).cast("string").alias("value"))))
    named = F.transform(values, lambda v: F.struct(F.lit(False).alias("total"), v["value"].alias("value")))
    return F.concat(named, F.array(F.struct(F.lit(True).alias("total"), F.lit(TOTAL).alias("value"))))


def traffic_cube(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per UTC day and each way to keep or total the three dimensions: distinct flights and airborne ones.

    A flight counts once in every group that any of its lookup matches names,
    and once in each total. Its rows of a day shrink to their distinct codes
    before any lookup, and lookups bring sets of values instead of rows. All
    rows of a flight stay in one task, so exact distinct counts cost one
    shuffle of narrow rows and one of partial sums. A flight that keeps its
    codes all day is in each of its groups once, so only flights that change
    them are remembered group by group.
    """
    codes = ["origin_airport_iata", "aircraft_code", "airline_icao", "airline_iata"]
    rows = clean_flights(flights).select("id", utc_day("snapshot_ts").alias("day"), (F.coalesce("on_ground", F.lit(1)) == 0).alias("airborne"), *codes)
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "id").groupBy("id", "day", *codes).agg(F.max("airborne").alias("airborne"))
    rows = rows.withColumn("alone", F.count("*").over(Window.partitionBy("id", "day")) == 1)
    continents = airports.withColumnRenamed("iata_code", "origin_airport_iata")
    rows = rows.join(_values_by_code(continents, "origin_airport_iata", "continent", "_continents"), "origin_airport_iata", "left")
    rows = rows.join(_values_by_code(aircraft, "aircraft_code", "manufacturer", "_makers"), "aircraft_code", "left")
    for code in ("airline_icao", "airline_iata"):
        rows = rows.join(_values_by_code(airlines, code, "airline_country", f"_by_{code}"), code, "left")
    cells = rows.select("id", "day", "airborne", "alone", F.explode(_with_total("_continents")).alias("continent_code"), "_makers", "_by_airline_icao", "_by_airline_iata")
    cells = cells.select("id", "day", "airborne", "alone", "continent_code", F.explode(_with_total("_by_airline_icao", "_by_airline_iata")).alias("country"), "_makers")
    cells = cells.select("id", "day", "airborne", "alone", "continent_code", "country", F.explode(_with_total("_makers")).alias("manufacturer"))
    changed = cells.where("not alone").groupBy("id", "day", *DIMENSIONS).agg(F.max("airborne").alias("airborne"))
    once = cells.where("alone").select(changed.columns).unionByName(changed)
    counts = once.groupBy("day", *DIMENSIONS).agg(F.count("*").alias("n_flights"), F.count_if("airborne").alias("n_airborne"))
    return counts.select("day", *[F.col(f"{d}.value").alias(d) for d in DIMENSIONS], "n_flights", "n_airborne")


# Reference SQL (DuckDB dialect): grouping sets over the enriched rows.
TRAFFIC_CUBE_SQL = f"""WITH {ENRICHED_CTE_SQL},
e AS (SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, id, on_ground, origin_airport_continent AS c, airline_country AS a, manufacturer AS m FROM enriched)
SELECT day, CASE WHEN grouping(c) = 1 THEN '{TOTAL}' ELSE c END AS continent_code, CASE WHEN grouping(a) = 1 THEN '{TOTAL}' ELSE a END AS country,
  CASE WHEN grouping(m) = 1 THEN '{TOTAL}' ELSE m END AS manufacturer,
  count(DISTINCT id) AS n_flights, count(DISTINCT id) FILTER (WHERE on_ground = 0) AS n_airborne
FROM e GROUP BY day, CUBE (c, a, m)"""
