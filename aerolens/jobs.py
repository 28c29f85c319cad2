"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding ``flights``, ``airports``, ``aircraft``,
``airlines`` and ``archived_lines`` as Parquet. Jobs that must persist
tables (raw zone, published indicators, quarantines, incremental targets)
write under a fresh folder of the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import new_work_dir
from aerolens.functions.timeparts import more_than_an_hour_after, utc_day
from aerolens.plans import approx as ap
from aerolens.plans import audits as au
from aerolens.plans import backfill as bf
from aerolens.plans import connections as cn
from aerolens.plans import cube as cu
from aerolens.plans import daily as dl
from aerolens.plans import enrich as en
from aerolens.plans import indicators as ind
from aerolens.plans import incremental as inc
from aerolens.plans import models as md
from aerolens.plans import network as nw
from aerolens.plans import proximity as px
from aerolens.plans import publish as pb
from aerolens.plans import rebuild as rb
from aerolens.plans import reports as rp
from aerolens.plans import restate as rs
from aerolens.schemas import ARCHIVED_LINES_SCHEMA, ENRICHED_COLUMNS
from aerolens.sources import archive as ar
from aerolens.sources import compaction as cz
from aerolens.sources import raw_zone as rz
from aerolens.sources import flights as fl
from aerolens.sources import lookups as lk

# Fixed computation time stamped on published results by the sample jobs.
DEFAULT_COMPUTED_AT = dt.datetime(2026, 3, 9, 6, 30, 0, tzinfo=dt.timezone.utc)


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.read_flights(spark, _path(tables_dir, "flights"))


def airports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.read_airports(spark, _path(tables_dir, "airports"))


def aircraft_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.read_aircraft(spark, _path(tables_dir, "aircraft"))


def airlines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.read_airlines(spark, _path(tables_dir, "airlines"))


def all_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Flights, airports, aircraft and airlines."""
    return (
        flights_table(spark, tables_dir), airports_table(spark, tables_dir),
        aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir),
    )


def enriched_table(spark: SparkSession, tables_dir: str, wide: bool = False) -> DataFrame:
    return (en.enrich_wide if wide else en.enrich_flights)(*all_tables(spark, tables_dir))


def weighted_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows that airlines have not multiplied, for results without airline columns."""
    return en.enrich_weighted(*all_tables(spark, tables_dir))


# Lookups and cleaning.

def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airports_table(spark, tables_dir)


def read_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft_table(spark, tables_dir)


def read_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines_table(spark, tables_dir)


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.clean_flights(flights_table(spark, tables_dir))


def distinct_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.distinct_flight_rows(flights_table(spark, tables_dir))


# Enrichment.

def route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.route_distance(flights_table(spark, tables_dir), airports_table(spark, tables_dir))


def enrich_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_aircraft(flights_table(spark, tables_dir), aircraft_table(spark, tables_dir))


def enrich_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_airlines(flights_table(spark, tables_dir), airlines_table(spark, tables_dir))


def enrich_airlines_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_airlines_best_match(flights_table(spark, tables_dir), airlines_table(spark, tables_dir))


def active_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.active_flights(enriched_table(spark, tables_dir))


def regional_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.regional_flights(enriched_table(spark, tables_dir))


# Indicators.

def top_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.top_airline(enriched_table(spark, tables_dir))


def flights_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.flights_per_airline(enriched_table(spark, tables_dir))


def top_regional_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.top_regional_airline(enriched_table(spark, tables_dir))


def longest_active_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.longest_flight_rows(*all_tables(spark, tables_dir))


def mean_distance_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.mean_distance_by_continent(weighted_table(spark, tables_dir))


def top_aircraft_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.top_aircraft_model(weighted_table(spark, tables_dir))


def top_models_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.models_per_airline(*all_tables(spark, tables_dir))


def top_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.top_manufacturer(weighted_table(spark, tables_dir))


def top_models_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.top_models_per_country(enriched_table(spark, tables_dir, wide=True))


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.airport_traffic(weighted_table(spark, tables_dir))


def airport_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.airport_imbalance(weighted_table(spark, tables_dir))


def airport_imbalance_one_sided(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.airport_imbalance(weighted_table(spark, tables_dir), include_one_sided=True)


def fleet_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.fleet_usage(*all_tables(spark, tables_dir))


# Daily and per-flight reports.

def route_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.route_popularity(flights_table(spark, tables_dir))


def airport_daily_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.airport_daily_movements(flights_table(spark, tables_dir))


def busiest_airports_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.busiest_airports_daily_rank(flights_table(spark, tables_dir))


def daily_airline_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.daily_airline_flights(flights_table(spark, tables_dir))


def airline_country_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = en.with_best_airline(en.prepared_flights(flights_table(spark, tables_dir)), airlines_table(spark, tables_dir))
    return rp.airline_country_activity(best)


def continent_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.continent_flow_matrix(enriched_table(spark, tables_dir))


def aircraft_model_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.aircraft_model_by_continent(enriched_table(spark, tables_dir))


def route_distance_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.route_distance_catalog(en.route_rows(flights_table(spark, tables_dir), airports_table(spark, tables_dir)))


def flight_leg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.flight_leg_summary(flights_table(spark, tables_dir))


def track_length_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.track_length_per_flight(flights_table(spark, tables_dir))


def snapshot_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.snapshot_activity(flights_table(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.snapshot_gaps(flights_table(spark, tables_dir))


def airframe_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.airframe_utilization(flights_table(spark, tables_dir))


def airframe_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.airframe_rotation(flights_table(spark, tables_dir))


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.traffic_cube(*all_tables(spark, tables_dir))


def airline_hub_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.airline_hub_share(flights_table(spark, tables_dir))


def emergency_squawk_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.emergency_squawk_events(flights_table(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_row_report(flights_table(spark, tables_dir))


def stale_position_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.stale_position_report(flights_table(spark, tables_dir))


# Positions.

def near_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.near_encounters(flights_table(spark, tables_dir))


def landing_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.landing_airports(flights_table(spark, tables_dir), airports_table(spark, tables_dir))


def one_stop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cn.one_stop_connections(flights_table(spark, tables_dir), airports_table(spark, tables_dir))


def missed_snapshot_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rb.missed_snapshot_rebuild(flights_table(spark, tables_dir))


# Audits.

def unmatched_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.unmatched_codes_report(
        flights_table(spark, tables_dir), airports_table(spark, tables_dir),
        aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir),
    )


def lookup_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.lookup_key_duplicates(
        airports_table(spark, tables_dir), aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir)
    )


def fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.fanout_audit(
        flights_table(spark, tables_dir), airports_table(spark, tables_dir),
        aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir),
    )


def endpoint_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.endpoint_value_profile(flights_table(spark, tables_dir), airports_table(spark, tables_dir))


def implausible_position_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine implausible rows into a table of their own and return it."""
    target = new_work_dir(spark, "implausible_quarantine")
    rows = au.implausible_rows(flights_table(spark, tables_dir))
    rows.withColumn("snapshot_date", utc_day("snapshot_ts")).write.mode("overwrite").partitionBy(
        "snapshot_date"
    ).parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select("id", "snapshot_ts", "reason")


# Estimates.

def approx_distinct_flights_per_airline_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_distinct_flights_per_airline_day(flights_table(spark, tables_dir))


def approx_distance_quantiles_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_distance_quantiles_by_continent(enriched_table(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_top_routes(flights_table(spark, tables_dir))


# Route network.

def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.route_network_components(flights_table(spark, tables_dir))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.airport_pagerank(flights_table(spark, tables_dir))


def airport_pagerank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.airport_pagerank_convergence(flights_table(spark, tables_dir))


def hop_count_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.hop_count_from_hub(flights_table(spark, tables_dir))


# Archived raw zone (text lines).

def archived_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVED_LINES_SCHEMA).parquet(_path(tables_dir, "archived_lines"))


def raw_zone_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the archive, store typed rows by tech_day and quarantined lines apart; return the rows."""
    classified = ar.classified_lines(archived_lines_table(spark, tables_dir))
    work = new_work_dir(spark, "raw_zone_readback")
    rows = ar.parsed_rows(classified)
    rows.write.mode("overwrite").partitionBy("tech_day").parquet(f"{work}/rows")
    ar.quarantined_lines(classified).write.mode("overwrite").parquet(f"{work}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{work}/rows").select(*ar.PARSED_COLUMNS)


def archive_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "archive_line_quarantine")
    lines = ar.archive_line_quarantine(archived_lines_table(spark, tables_dir))
    lines.write.mode("overwrite").parquet(work)
    return spark.read.schema(lines.schema).parquet(work)


def archive_snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.archive_snapshot_inventory(archived_lines_table(spark, tables_dir))


def archive_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.archive_schema_drift(archived_lines_table(spark, tables_dir))


# Raw zone of the live feed.

def ingest_snapshots_to_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "raw_zone")
    return rz.ingest_snapshots(spark, fl.read_feed(spark, _path(tables_dir, "flights")), root)


# Day range read back by the sample range job (inclusive, UTC).
SAMPLE_FIRST_DAY, SAMPLE_LAST_DAY = "2026-03-03", "2026-03-04"


def raw_zone_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and merge the rows landed in time, then the late ones, and report each day's rows and files."""
    flights = flights_table(spark, tables_dir)
    late = F.coalesce(more_than_an_hour_after("ingested_at", "snapshot_ts"), F.lit(True))
    zone = cz.CompactedZone(spark, new_work_dir(spark, "raw_zone_compaction"))
    for landed in (flights.where(~late), flights.where(late)):
        zone.archive(landed)
        zone.merge()
        zone.remove_replaced()
    return zone.day_report()


def raw_zone_date_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "raw_zone")
    rz.write_raw_zone(flights_table(spark, tables_dir), root)
    return rz.raw_zone_date_range(spark, root, SAMPLE_FIRST_DAY, SAMPLE_LAST_DAY)


# Publishing.

def _stored_enriched(spark: SparkSession, tables_dir: str, work: str, flights: DataFrame | None = None) -> DataFrame:
    """Enrich once, store by snapshot date with the airlines of a row in one array, and return the stored table."""
    fl_df = flights_table(spark, tables_dir) if flights is None else flights
    packed = en.enrich_packed(fl_df, airports_table(spark, tables_dir), aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir))
    return pb.store_enriched(spark, packed, f"{work}/enriched")


def enrich_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich, store partitioned by snapshot date, and return the stored rows."""
    work = new_work_dir(spark, "enrich_flights")
    return en.row_per_airline(_stored_enriched(spark, tables_dir, work)).select(*ENRICHED_COLUMNS)


def staged_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ind.mean_distance_by_continent(enriched_table(spark, tables_dir))
    target = new_work_dir(spark, "staging") + "/mean_distance_by_continent"
    return pb.staged_publish(spark, result, pb.MEAN_DISTANCE_STAGING_SCHEMA, target)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seven indicators if every check passes; return the checks."""
    work = new_work_dir(spark, "quality_gate")
    enriched = _stored_enriched(spark, tables_dir, work)
    return pb.promote_if_sound(spark, enriched, DEFAULT_COMPUTED_AT, f"{work}/published")[0]


def indicator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_work_dir(spark, "indicator_history")
    at = DEFAULT_COMPUTED_AT
    result = ind.top_airline(enriched_table(spark, tables_dir))
    return pb.indicator_history(spark, result, at, target, at.date(), at.hour)


def indicator_run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "indicator_run_all")
    enriched = _stored_enriched(spark, tables_dir, work)
    return pb.publish_indicators(spark, enriched, DEFAULT_COMPUTED_AT, f"{work}/published")


def indicator_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the indicators of the rows landed in time, then of all rows; return what the second one changed."""
    work = new_work_dir(spark, "indicator_restatement")
    flights, *lookups = all_tables(spark, tables_dir)
    marked = flights.withColumn("late", F.coalesce(more_than_an_hour_after("ingested_at", "snapshot_ts"), F.lit(True)))
    enriched = pb.store_enriched(spark, en.enrich_packed(marked, *lookups, keep=["late"]), f"{work}/enriched")
    first = rs.release(spark, enriched.where("not late"), DEFAULT_COMPUTED_AT, f"{work}/published")
    second = rs.release(spark, enriched, DEFAULT_COMPUTED_AT + dt.timedelta(days=1), f"{work}/published")
    return rs.release_changes(first, second)


def archive_indicator_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the seven indicators of every archived snapshot and store them by day."""
    work = new_work_dir(spark, "archive_indicator_backfill")
    _, *lookups = all_tables(spark, tables_dir)
    enriched = bf.enrich_archive(ar.raw_zone_readback(archived_lines_table(spark, tables_dir)), *lookups)
    enriched.write.parquet(f"{work}/enriched")
    stored = spark.read.schema(enriched.schema).parquet(f"{work}/enriched")
    return bf.store_results(spark, bf.indicator_results(stored), f"{work}/indicators").select(
        "tech_day", "snapshot_dir", "indicator", "category", "subject", "value"
    )


def latest_snapshot(flights: DataFrame):
    return flights.agg(F.max("snapshot_ts")).first()[0]


def snapshot_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job for the latest snapshot: archive, enrich, indicators, gate, publish."""
    flights = flights_table(spark, tables_dir)
    snapshot = latest_snapshot(flights)
    work = new_work_dir(spark, "snapshot_etl_run")
    return pb.snapshot_etl(spark, flights, airports_table(spark, tables_dir), aircraft_table(spark, tables_dir),
                           airlines_table(spark, tables_dir), snapshot, DEFAULT_COMPUTED_AT, work)


def etl_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job once for every date on which rows landed; return what is published in the end."""
    work = new_work_dir(spark, "etl_daily_runs")
    flights, *lookups = all_tables(spark, tables_dir)
    for day in dl.landing_days(flights):
        dl.run_day(spark, flights, *lookups, day, work)
    return dl.published_results(spark, work)


# Incremental loads.

LANDING_STEP = dt.timedelta(hours=24)


def incremental_flight_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = flights_table(spark, tables_dir)
    root = new_work_dir(spark, "bronze")
    cutoffs = inc.landing_cutoffs(flights, LANDING_STEP)
    return inc.incremental_flight_load(spark, flights, root, cutoffs + cutoffs[-1:])


def flight_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = flights_table(spark, tables_dir)
    root = new_work_dir(spark, "flight_state")
    cutoffs = inc.landing_cutoffs(flights, LANDING_STEP)
    return inc.flight_state_merge(spark, flights, root, cutoffs + cutoffs[-1:])


def enriched_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = flights_table(spark, tables_dir)
    lookups = (airports_table(spark, tables_dir), aircraft_table(spark, tables_dir), airlines_table(spark, tables_dir))
    root = new_work_dir(spark, "enriched_refresh")
    for c in inc.landing_cutoffs(flights, LANDING_STEP):
        inc.refresh_enriched_run(spark, flights, *lookups, root, c)
    return inc.read_enriched_table(spark, root, en.enrich_flights(flights, *lookups).schema)


# Reference SQL (DuckDB dialect) for the jobs whose parameters are fixed above.
_COMPUTED_AT_SQL = "TIMESTAMPTZ '2026-03-09 06:30:00+00'"

RAW_ZONE_DATE_RANGE_READ_SQL = rz.date_range_sql(SAMPLE_FIRST_DAY, SAMPLE_LAST_DAY)

INDICATOR_HISTORY_SQL = f"SELECT *, {_COMPUTED_AT_SQL} AS computed_at FROM ({ind.TOP_AIRLINE_SQL}) r"

INDICATOR_SQL = {
    "top_airline": ind.TOP_AIRLINE_SQL,
    "top_regional_airline": ind.TOP_REGIONAL_AIRLINE_SQL,
    "longest_active_flight": ind.LONGEST_ACTIVE_FLIGHT_SQL,
    "mean_distance_by_continent": ind.MEAN_DISTANCE_BY_CONTINENT_SQL,
    "top_aircraft_model": ind.TOP_AIRCRAFT_MODEL_SQL,
    "top_models_per_airline": ind.TOP_MODELS_PER_AIRLINE_SQL,
    "airport_imbalance": ind.AIRPORT_IMBALANCE_SQL,
}

INDICATOR_RUN_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS indicator, snapshot_ts, count(*) AS n_rows, {_COMPUTED_AT_SQL} AS computed_at "
    f"FROM ({sql}) r GROUP BY snapshot_ts"
    for name, sql in INDICATOR_SQL.items()
)

def _counted_sql(name: str, flights: str) -> str:
    """Result rows of one indicator over ``flights`` as text, with how often each occurs."""
    sql = INDICATOR_SQL[name].replace("FROM flights", f"FROM {flights}")
    rounded = "r.* REPLACE (floor(distance_mean * 1000 + 0.5) AS distance_mean)" if name == "mean_distance_by_continent" else "r.*"
    return f"SELECT snapshot_ts, CAST(x AS VARCHAR) AS x, count(*) AS n FROM (SELECT snapshot_ts, x FROM (SELECT {rounded} FROM ({sql}) r) x) y GROUP BY ALL"


INDICATOR_RESTATEMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS indicator, snapshot_ts, CAST(sum(greatest(n1 - n2, 0)) AS BIGINT) AS n_withdrawn, CAST(sum(greatest(n2 - n1, 0)) AS BIGINT) AS n_added
FROM (SELECT snapshot_ts, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n2
  FROM ({_counted_sql(name, "(SELECT * FROM flights WHERE epoch_us(ingested_at) - epoch_us(snapshot_ts) <= 3600000000)")}) a
  FULL JOIN ({_counted_sql(name, "flights")}) b USING (snapshot_ts, x)) d
WHERE n1 <> n2 GROUP BY snapshot_ts"""
    for name in INDICATOR_SQL
)

SNAPSHOT_ETL_RUN_SQL = f"""SELECT * FROM ({INDICATOR_RUN_ALL_SQL}) a
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM flights)"""

ETL_DAILY_RUNS_SQL = f"""SELECT indicator, snapshot_ts, n_rows, run_date FROM ({INDICATOR_RUN_ALL_SQL}) a
JOIN (SELECT snapshot_ts, max(CAST(timezone('UTC', ingested_at) AS DATE)) AS run_date FROM flights GROUP BY snapshot_ts) r USING (snapshot_ts)"""


# Models.

def destination_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.destination_imputation(flights_table(spark, tables_dir), airports_table(spark, tables_dir))


def remaining_time_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.remaining_time_estimate(flights_table(spark, tables_dir), airports_table(spark, tables_dir))
