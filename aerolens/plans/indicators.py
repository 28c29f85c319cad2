"""The seven snapshot indicators and the per-snapshot rankings around them.

Every indicator reads the enriched table and works per ``snapshot_ts``, so a
history of snapshots is answered in one pass. Counts are of joined rows:
lookup fan-out counts. Results that read no airline column also take the
weighted table, which carries the airlines' part of the fan-out as a number. Aggregations are hash aggregates with map-side
partial aggregation, so a hot airline or airport never lands whole in one
task; the rankings then run on the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.operators.joins import match_count
from aerolens.operators.ranking import (
    max_with_ties,
    rank_within_group,
    top_k_per_group,
    top_one_per_group,
)
from aerolens.plans.enrich import (
    ENRICHED_COLUMNS,
    ENRICHED_CTE_SQL,
    active_flights,
    packed_airlines,
    prepared_flights,
    regional_rows,
    row_per_airline,
    with_aircraft,
    with_airlines,
    with_airports,
)
from aerolens.sources.lookups import continent_name

SNAP = "snapshot_ts"
CODES = ["airline_icao", "airline_iata"]
#: Flight rows whose airlines and models one task counts: with about ten airlines a row, their groups fit in its memory.
ROWS_TOGETHER = 50_000


def _weight(enriched: DataFrame) -> Column:
    """How many enriched rows a row stands for: 1, or ``n_rows`` in a weighted table."""
    return F.col("n_rows") if "n_rows" in enriched.columns else F.lit(1).cast("long")


def _counts(df: DataFrame, keys: list[str], counted: str, out: str) -> DataFrame:
    """Rows per group, counting only non-NULL ``counted`` (the NULL group scores 0)."""
    return df.groupBy(*keys).agg(F.sum(F.when(F.col(counted).isNotNull(), _weight(df)).otherwise(0)).alias(out))


def top_airline(enriched: DataFrame) -> DataFrame:
    """Per snapshot, the airline name with most airborne rows; ties to the smallest name."""
    counts = _counts(row_per_airline(active_flights(enriched)), [SNAP, "airline_name"], "airline_name", "nb_flights")
    return top_one_per_group(counts, [SNAP], "nb_flights", "airline_name").select(SNAP, "airline_name", "nb_flights")


def flights_per_airline(enriched: DataFrame) -> DataFrame:
    """Per snapshot, every named airline's airborne row count and its rank (ties share)."""
    rows = active_flights(enriched).where(F.col("airline_name").isNotNull())
    counts = _counts(rows, [SNAP, "airline_name"], "airline_name", "nb_flights")
    return rank_within_group(counts, [SNAP], "nb_flights").select(SNAP, "airline_name", "nb_flights", "rank")


def top_regional_airline(enriched: DataFrame) -> DataFrame:
    """Per snapshot and continent, the airline with most airborne intra-continent rows."""
    counts = _counts(row_per_airline(regional_rows(enriched)), [SNAP, "continent_code", "airline_name"], "airline_name", "number_of_flights")
    best = top_one_per_group(counts, [SNAP, "continent_code"], "number_of_flights", "airline_name")
    return best.select(
        SNAP, "continent_code", continent_name("continent_code").alias("continent_name"),
        "airline_name", "number_of_flights",
    )


def longest_active_flight(enriched: DataFrame) -> DataFrame:
    """Per snapshot, every airborne row on the longest known route (distance to 3 decimals).

    One length per snapshot is compared with the rows, so none is shuffled or sorted.
    """
    rows = active_flights(enriched).where(F.col("distance").isNotNull()).withColumn("distance", F.round("distance", 3))
    longest = rows.groupBy(F.col(SNAP).alias("_at")).agg(F.max("distance").alias("_longest"))
    winners = rows.join(F.broadcast(longest), F.col(SNAP).eqNullSafe(F.col("_at")) & (F.col("distance") == F.col("_longest")), "left_semi")
    return row_per_airline(winners).select(*ENRICHED_COLUMNS)


def longest_flight_rows(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """:func:`longest_active_flight` from the flight rows themselves.

    The longest routes are found before aircraft and airlines are joined, so
    only the winners are multiplied by their matches.
    """
    routes = with_airports(prepared_flights(active_flights(flights)), airports).where(F.col("distance").isNotNull())
    winners = max_with_ties(routes.withColumn("distance", F.round("distance", 3)), [SNAP], "distance")
    return with_airlines(with_aircraft(winners, aircraft), airlines).select(*ENRICHED_COLUMNS)


def mean_distance_by_continent(enriched: DataFrame) -> DataFrame:
    """Per snapshot and origin continent, the mean distance of rows with distance > 0."""
    rows = enriched.where(F.col("distance") > 0).withColumnRenamed("origin_airport_continent", "continent_code")
    mean = F.sum(F.col("distance") * _weight(rows)) / F.sum(_weight(rows))
    means = rows.groupBy(SNAP, "continent_code").agg(mean.alias("distance_mean"))
    return means.select(SNAP, "continent_code", continent_name("continent_code").alias("continent_name"), "distance_mean")


def top_aircraft_model(enriched: DataFrame) -> DataFrame:
    """Per snapshot, the aircraft model with most airborne rows."""
    counts = _counts(active_flights(enriched), [SNAP, "aircraft_name"], "aircraft_name", "number_of_flights")
    best = top_one_per_group(counts, [SNAP], "number_of_flights", "aircraft_name")
    return best.select(SNAP, F.col("aircraft_name").alias("aircraft"), "number_of_flights")


def top_models_per_airline(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot and airline name, its ``k`` most used models, grounded rows included."""
    if "airlines" in enriched.columns:
        return models_by_codes(enriched, enriched.select(*CODES, "airlines").distinct(), enriched.count(), k)
    rows = enriched.where(F.col("airline_name").isNotNull() & F.col("aircraft_name").isNotNull())
    counts = rows.groupBy(SNAP, "airline_name", "aircraft_name").agg(F.count("*").alias("number_of_flights"))
    top = top_k_per_group(counts, [SNAP, "airline_name"], "number_of_flights", "aircraft_name", k)
    return top.select(SNAP, "airline_name", "aircraft_name", "number_of_flights")


def models_by_codes(rows: DataFrame, known: DataFrame, n_flights: int, k: int = 3) -> DataFrame:
    """:func:`top_models_per_airline` of rows that airlines have not multiplied.

    ``known`` has the ``airlines`` of every pair of airline codes. Rows are
    counted by their codes, and the counts of a snapshot are gathered before
    airlines multiply them, so what moves doesn't grow with the matches. A
    snapshot has at most one count for each pair of codes and model. The more
    flight rows (``n_flights``) there are, the more tasks share the snapshots,
    so that the multiplied counts needn't go to disk.
    """
    counts = rows.where(F.col("aircraft_name").isNotNull()).groupBy(SNAP, *CODES, "aircraft_name").agg(F.count("*").alias("n"))
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(n_flights / ROWS_TOGETHER))
    pairs = known.select(*[F.col(c).alias(f"_{c}") for c in CODES], F.col("airlines.airline_name").alias("_names"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CODES]
    named = counts.repartition(parts, SNAP).join(F.broadcast(pairs), same).select(SNAP, "aircraft_name", "n", F.explode("_names").alias("airline_name"))
    totals = named.where("airline_name is not null").groupBy(SNAP, "airline_name", "aircraft_name").agg(F.sum("n").alias("number_of_flights"))
    top = top_k_per_group(totals, [SNAP, "airline_name"], "number_of_flights", "aircraft_name", k)
    return top.select(SNAP, "airline_name", "aircraft_name", "number_of_flights")


def models_per_airline(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """:func:`top_models_per_airline` from the flight rows themselves."""
    rows = with_aircraft(with_airports(prepared_flights(flights), airports), aircraft)
    return models_by_codes(rows, packed_airlines(flights.select(*CODES).distinct(), airlines), flights.count())


def top_manufacturer(enriched: DataFrame) -> DataFrame:
    """Per snapshot, the aircraft maker with most airborne rows (needs the wide table)."""
    counts = _counts(active_flights(enriched), [SNAP, "manufacturer"], "manufacturer", "number_of_flights")
    return top_one_per_group(counts, [SNAP], "number_of_flights", "manufacturer").select(SNAP, "manufacturer", "number_of_flights")


def top_models_per_country(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot and airline country, the ``k`` most used models (needs the wide table)."""
    rows = enriched.where(
        F.col("airline_id").isNotNull() & F.col("aircraft_name").isNotNull() & F.col("airline_country").isNotNull()
    ).withColumnRenamed("airline_country", "country")
    counts = rows.groupBy(SNAP, "country", "aircraft_name").agg(F.count("*").alias("number_of_flights"))
    top = top_k_per_group(counts, [SNAP, "country"], "number_of_flights", "aircraft_name", k)
    return top.select(SNAP, "country", "aircraft_name", "number_of_flights")


def airport_movements(enriched: DataFrame) -> DataFrame:
    """Per snapshot and airport code, departures and arrivals in one aggregation.

    Each row is expanded into its two endpoints, so both counts come from a
    single shuffle instead of two aggregations and a join.
    """
    rows, none = _weight(enriched), F.lit(0).cast("long")
    ends = enriched.select(
        SNAP,
        F.explode(F.array(
            F.struct(F.col("origin_airport_iata").alias("code"), rows.alias("dep"), none.alias("arr")),
            F.struct(F.col("destination_airport_iata").alias("code"), none.alias("dep"), rows.alias("arr")),
        )).alias("e"),
    ).where(F.col("e.code").isNotNull())
    return ends.groupBy(SNAP, F.col("e.code").alias("airport_iata")).agg(
        F.sum("e.dep").alias("departures"), F.sum("e.arr").alias("arrivals")
    ).withColumn("difference", F.abs(F.col("departures") - F.col("arrivals")))


def airport_traffic(enriched: DataFrame) -> DataFrame:
    """Per snapshot and code, departures, arrivals and their absolute gap."""
    return airport_movements(enriched).select(SNAP, "airport_iata", "departures", "arrivals", "difference")


def airport_imbalance(enriched: DataFrame, include_one_sided: bool = False) -> DataFrame:
    """Per snapshot, the airport codes with the largest departure/arrival gap, all ties.

    By default only codes with both departures and arrivals compete; with
    ``include_one_sided`` every code does, a missing side counting 0.
    """
    moves = airport_movements(enriched)
    if not include_one_sided:
        moves = moves.where((F.col("departures") > 0) & (F.col("arrivals") > 0))
    top = max_with_ties(moves, [SNAP], "difference")
    if include_one_sided:
        return top.select(SNAP, "airport_iata", "departures", "arrivals", "difference")
    return top.select(SNAP, "airport_iata", "difference")


def fleet_usage(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Over the whole period, enriched rows, distinct flights and airborne rows per airline and model.

    All rows of a flight lie in one partition and are counted by their codes
    before airlines multiply them, so a task holds a few counts per flight
    and no row is moved after its airlines are known.
    """
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prepared_flights(flights.repartition(parts, "id")).groupBy("id", *CODES, "aircraft_code", "origin_airport_iata", "destination_airport_iata").agg(
        F.count("*").alias("n"), F.count_if(F.col("on_ground") == 0).alias("n_airborne")
    )
    for end in ("origin_airport_iata", "destination_airport_iata"):
        rows = match_count(rows, airports, end, "iata_code", "_same").withColumns({
            c: F.col(c) * F.greatest("_same", F.lit(1)) for c in ("n", "n_airborne")
        }).drop("_same")
    models = with_aircraft(rows, aircraft).where("aircraft_name is not null").groupBy("id", *CODES, "aircraft_name").agg(
        F.sum("n").alias("n"), F.sum("n_airborne").alias("n_airborne")
    )
    named = packed_airlines(models, airlines).select("id", F.explode("airlines.airline_name").alias("airline_name"), "aircraft_name", "n", "n_airborne")
    flown = named.where("airline_name is not null").groupBy("id", "airline_name", "aircraft_name").agg(F.sum("n").alias("n"), F.sum("n_airborne").alias("n_airborne"))
    return flown.groupBy("airline_name", "aircraft_name").agg(
        F.sum("n").alias("n_rows"), F.count("id").alias("n_flights"), F.sum("n_airborne").alias("n_airborne_rows")
    )


# Name of each of the seven published indicators and how it is computed.
SEVEN_INDICATORS = {
    "top_airline": top_airline,
    "top_regional_airline": top_regional_airline,
    "longest_active_flight": longest_active_flight,
    "mean_distance_by_continent": mean_distance_by_continent,
    "top_aircraft_model": top_aircraft_model,
    "top_models_per_airline": top_models_per_airline,
    "airport_imbalance": airport_imbalance,
}


# Reference SQL (DuckDB dialect) for each indicator over the enriched CTE.
_CONTINENT_CASE = (
    "CASE {c} WHEN 'NA' THEN 'North America' WHEN 'SA' THEN 'South America' WHEN 'EU' THEN 'Europe' "
    "WHEN 'AS' THEN 'Asia' WHEN 'AF' THEN 'Africa' WHEN 'OC' THEN 'Australia' END"
)

TOP_AIRLINE_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, airline_name, count(airline_name) AS nb_flights FROM enriched WHERE on_ground = 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY nb_flights DESC, airline_name ASC NULLS LAST) AS rn FROM c)
SELECT snapshot_ts, airline_name, nb_flights FROM r WHERE rn = 1"""

FLIGHTS_PER_AIRLINE_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, airline_name, count(*) AS nb_flights FROM enriched
      WHERE on_ground = 0 AND airline_name IS NOT NULL GROUP BY ALL)
SELECT snapshot_ts, airline_name, nb_flights,
  CAST(rank() OVER (PARTITION BY snapshot_ts ORDER BY nb_flights DESC) AS INTEGER) AS rank FROM c"""

TOP_REGIONAL_AIRLINE_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, origin_airport_continent AS continent_code, airline_name,
        count(airline_name) AS number_of_flights
      FROM enriched WHERE on_ground = 0 AND origin_airport_continent IS NOT NULL
        AND origin_airport_continent = destination_airport_continent GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, continent_code
        ORDER BY number_of_flights DESC, airline_name ASC NULLS LAST) AS rn FROM c)
SELECT snapshot_ts, continent_code, {_CONTINENT_CASE.format(c='continent_code')} AS continent_name,
  airline_name, number_of_flights FROM r WHERE rn = 1"""

LONGEST_ACTIVE_FLIGHT_SQL = f"""WITH {ENRICHED_CTE_SQL},
a AS (SELECT * REPLACE (round(distance, 3) AS distance) FROM enriched WHERE on_ground = 0 AND distance IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY snapshot_ts ORDER BY distance DESC) AS rk FROM a)
SELECT {", ".join(ENRICHED_COLUMNS)} FROM r WHERE rk = 1"""

MEAN_DISTANCE_BY_CONTINENT_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT snapshot_ts, origin_airport_continent AS continent_code,
  {_CONTINENT_CASE.format(c='origin_airport_continent')} AS continent_name, avg(distance) AS distance_mean
FROM enriched WHERE distance > 0 GROUP BY snapshot_ts, origin_airport_continent"""

TOP_AIRCRAFT_MODEL_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, aircraft_name, count(aircraft_name) AS number_of_flights FROM enriched WHERE on_ground = 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY number_of_flights DESC, aircraft_name ASC NULLS LAST) AS rn FROM c)
SELECT snapshot_ts, aircraft_name AS aircraft, number_of_flights FROM r WHERE rn = 1"""

TOP_MODELS_PER_AIRLINE_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, airline_name, aircraft_name, count(*) AS number_of_flights FROM enriched
      WHERE airline_name IS NOT NULL AND aircraft_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, airline_name ORDER BY number_of_flights DESC, aircraft_name) AS rn FROM c)
SELECT snapshot_ts, airline_name, aircraft_name, number_of_flights FROM r WHERE rn <= 3"""

TOP_MANUFACTURER_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, manufacturer, count(manufacturer) AS number_of_flights FROM enriched WHERE on_ground = 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY number_of_flights DESC, manufacturer ASC NULLS LAST) AS rn FROM c)
SELECT snapshot_ts, manufacturer, number_of_flights FROM r WHERE rn = 1"""

TOP_MODELS_PER_COUNTRY_SQL = f"""WITH {ENRICHED_CTE_SQL},
c AS (SELECT snapshot_ts, airline_country AS country, aircraft_name, count(*) AS number_of_flights FROM enriched
      WHERE airline_id IS NOT NULL AND aircraft_name IS NOT NULL AND airline_country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, country ORDER BY number_of_flights DESC, aircraft_name) AS rn FROM c)
SELECT snapshot_ts, country, aircraft_name, number_of_flights FROM r WHERE rn <= 3"""

_MOVES_SQL = """m AS (
  SELECT snapshot_ts, code AS airport_iata, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
  FROM (SELECT snapshot_ts, origin_airport_iata AS code, 1 AS dep, 0 AS arr FROM enriched
        UNION ALL SELECT snapshot_ts, destination_airport_iata, 0, 1 FROM enriched) u
  GROUP BY ALL
)"""

AIRPORT_TRAFFIC_SQL = f"""WITH {ENRICHED_CTE_SQL}, {_MOVES_SQL}
SELECT snapshot_ts, airport_iata, departures, arrivals, abs(departures - arrivals) AS difference FROM m"""

AIRPORT_IMBALANCE_SQL = f"""WITH {ENRICHED_CTE_SQL}, {_MOVES_SQL},
d AS (SELECT snapshot_ts, airport_iata, abs(departures - arrivals) AS difference FROM m WHERE departures > 0 AND arrivals > 0),
r AS (SELECT *, rank() OVER (PARTITION BY snapshot_ts ORDER BY difference DESC) AS rk FROM d)
SELECT snapshot_ts, airport_iata, difference FROM r WHERE rk = 1"""

AIRPORT_IMBALANCE_ONE_SIDED_SQL = f"""WITH {ENRICHED_CTE_SQL}, {_MOVES_SQL},
d AS (SELECT snapshot_ts, airport_iata, departures, arrivals, abs(departures - arrivals) AS difference FROM m),
r AS (SELECT *, rank() OVER (PARTITION BY snapshot_ts ORDER BY difference DESC) AS rk FROM d)
SELECT snapshot_ts, airport_iata, departures, arrivals, difference FROM r WHERE rk = 1"""

FLEET_USAGE_SQL = f"""WITH {ENRICHED_CTE_SQL}
SELECT airline_name, aircraft_name, count(*) AS n_rows, count(DISTINCT id) AS n_flights,
  count(*) FILTER (WHERE on_ground = 0) AS n_airborne_rows
FROM enriched WHERE airline_name IS NOT NULL AND aircraft_name IS NOT NULL GROUP BY ALL"""
