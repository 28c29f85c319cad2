"""Releases replace each other whole; archived days are replaced alone."""

import datetime as dt

import pytest

from aerolens import jobs
from aerolens.plans import backfill as bf
from aerolens.plans import cube as cu
from aerolens.plans import reports as rp
from aerolens.plans import restate as rs
from aerolens.plans.enrich import enrich_wide
from aerolens.sources.archive import raw_zone_readback

from builders import SNAP, aircraft_df, airlines_df, airports_df, flight, flights_df
from helpers import assert_same_rows, duck

AT = dt.datetime(2026, 3, 9, 6, tzinfo=dt.timezone.utc)


def test_changed_rows_counts_repeats_and_nulls(spark):
    schema = "snapshot_ts int, x string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], schema)
    after = spark.createDataFrame([(1, "a"), (1, None), (1, "c"), (2, "b"), (3, "d")], schema)
    got = {tuple(r) for r in rs.changed_rows(before, after, ["snapshot_ts", "x"]).collect()}
    assert got == {(1, 1, 1), (3, 0, 1)}


def test_restated_indicators_of_stored_flights(spark, small_dir):
    assert_same_rows(jobs.indicator_restatement(spark, small_dir), duck(small_dir).execute(jobs.INDICATOR_RESTATEMENT_SQL).df())


def test_archived_snapshots_give_the_indicators_of_live_ones(spark, small_dir):
    con = duck(small_dir)
    parsed = raw_zone_readback(jobs.archived_lines_table(spark, small_dir)).withColumnRenamed("snapshot_dir", "snapshot_ts")
    con.register("parsed", parsed.drop("file_path", "line_no", "tech_day").toPandas())
    con.execute("CREATE OR REPLACE VIEW flights AS SELECT * FROM parsed")
    want = " UNION ALL ".join(
        f"SELECT DISTINCT regexp_extract(snapshot_ts, 'tech_day=([^/]*)', 1) AS tech_day, snapshot_ts AS snapshot_dir, '{name}' AS indicator, "
        f"{category or 'NULL'} AS category, {subject or 'NULL'} AS subject, CAST({value} AS DOUBLE) AS value FROM ({jobs.INDICATOR_SQL[name]}) r"
        for name, (category, subject, value) in bf.RESULT_COLUMNS.items()
    )
    assert_same_rows(jobs.archive_indicator_backfill(spark, small_dir), con.execute(want).df())


def test_storing_a_day_again_leaves_other_days(spark, scratch):
    rows = [("2026-2-23", "s1", "top_airline", None, "A", 1.0), ("2026-2-24", "s2", "top_airline", None, "B", 2.0)]
    bf.store_results(spark, spark.createDataFrame(rows, bf.BACKFILL_SCHEMA), scratch)
    again = spark.createDataFrame([("2026-2-24", "s2", "top_airline", None, "C", 3.0)], bf.BACKFILL_SCHEMA)
    for _ in range(2):
        stored = bf.store_results(spark, again, scratch)
    assert {(r.tech_day, r.subject) for r in stored.collect()} == {("2026-2-23", "A"), ("2026-2-24", "C")}


def test_cube_counts_a_flight_once_in_every_total(spark):
    flights = flights_df(spark, [
        flight("f1", "AAA", "BBB", iata="AA", icao=None), flight("f1", "AAA", "BBB", iata="AA", icao=None, on_ground=1, snapshot=SNAP + dt.timedelta(minutes=10)),
        flight("f2", "XXX", "BBB", aircraft="?", iata=None, icao=None, on_ground=1), flight("f3", "N/A", "BBB"),
    ])
    cube = cu.traffic_cube(
        flights, airports_df(spark, [("AAA", "EU", "0", "0")]), aircraft_df(spark, [("Acme 1", "A100", "Acme"), ("Birch 1", "A100", None)]),
        airlines_df(spark, [(1, "Alpha", "AA", "ALP", "Northland"), (2, "Alpine", "AA", None, "Southland")]),
    )
    got = {(r.continent_code, r.country, r.manufacturer): (r.n_flights, r.n_airborne) for r in cube.collect()}
    assert got["(all)", "(all)", "(all)"] == (2, 1) and got["EU", "(all)", "(all)"] == (1, 1)
    assert got["(all)", "Northland", "(all)"] == got["(all)", "Southland", "Acme"] == got["EU", "Southland", None] == (1, 1)
    assert got[None, None, None] == (1, 0) and got["(all)", "(all)", None] == (2, 1)


def test_rotation_of_one_airframe(spark):
    later = [SNAP + dt.timedelta(hours=h) for h in range(4)]
    rows = [flight("b", "AAA", "BBB", registration="R-1"), flight("a", "BBB", "N/A", registration="R-1", snapshot=later[1]),
            flight("c", "CCC", "AAA", registration="R-1", snapshot=later[2]), flight("d", "BBB", "AAA", registration="R-1", snapshot=later[2]),
            flight("e", "AAA", "BBB", registration=""), flight("f", "AAA", "BBB", registration=None)]
    got = [tuple(r)[1:] for r in rp.airframe_rotation(flights_df(spark, rows)).orderBy("id").collect()]
    assert got == [("a", "b", "BBB", "BBB", 60.0, True), ("c", "a", "N/A", "CCC", 60.0, None), ("d", "c", "AAA", "BBB", 0.0, False)]
