"""Cheap estimates with stated error bounds: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.sketches import heavy_hitters
from aerolens.plans.enrich import ENRICHED_CTE_SQL, prepared_flights
from aerolens.plans.reports import airline_rows, with_day


def approx_distinct_flights_per_airline_day(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per UTC day and operator code.

    With ``rsd = 0.01`` the standard error is 1%, well inside the 5% bound;
    small groups fall in the linear-counting range and come out exact.
    Copies share their id, so repeats need no removal first.
    """
    return with_day(airline_rows(flights)).groupBy("day", "airline_icao").agg(
        F.approx_count_distinct("id", rsd).alias("n_flights_est")
    )


def approx_distance_quantiles_by_continent(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile distance per origin continent (rank error 1/accuracy)."""
    rows = enriched.where(F.col("distance") > 0)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("origin_airport_continent").alias("continent_code")).agg(
        F.count("*").alias("n_rows"), q.alias("q")
    ).select("continent_code", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_routes(flights: DataFrame, support: float = 0.005) -> DataFrame:
    """Routes holding at least ``support`` of the cleaned, de-repeated rows; the counts are exact."""
    routes = heavy_hitters(prepared_flights(flights), ["origin_airport_iata", "destination_airport_iata"], support)
    return routes.select("origin_airport_iata", "destination_airport_iata", F.col("n_rows").alias("n_rows_est"))


# Reference SQL (DuckDB dialect): the exact quantities the estimates approximate.
_DAY = "CAST(timezone('UTC', snapshot_ts) AS DATE)"

EXACT_DISTINCT_FLIGHTS_PER_AIRLINE_DAY_SQL = f"""SELECT {_DAY} AS day, airline_icao, count(DISTINCT id) AS n_flights
FROM flights WHERE airline_icao IS NOT NULL AND airline_icao <> '' AND airline_icao <> 'N/A' GROUP BY ALL"""

EXACT_DISTANCES_BY_CONTINENT_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT origin_airport_continent AS continent_code, distance FROM enriched WHERE distance > 0"""

EXACT_ROUTE_COUNTS_SQL = """SELECT origin_airport_iata, destination_airport_iata, count(*) AS n_rows,
  sum(count(*)) OVER () AS n_total
FROM (SELECT DISTINCT * FROM flights
      WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
        AND origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN')) f
GROUP BY ALL"""
