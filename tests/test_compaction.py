"""Merging small raw-zone files keeps every row and shows each one once at any time."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolens.schemas import FLIGHT_COLUMNS
from aerolens.sources.compaction import CompactedZone

from builders import SNAP, flight, flights_df

DAY = dt.timedelta(days=1)


def counted(df):
    return Counter(tuple(r) for r in df.select(FLIGHT_COLUMNS).collect())


def test_merged_days_hold_every_row_once(spark, scratch):
    first = flights_df(spark, [
        flight("a", "AAA", "BBB", callsign=' "x;\ny" '), flight("a", "AAA", "BBB", callsign=' "x;\ny" '), flight("b", None, "", icao=""),
        *[flight(f"m{i}", "AAA", "BBB", snapshot=SNAP + dt.timedelta(minutes=10 * i)) for i in range(4)], flight("c", "AAA", "BBB", snapshot=SNAP + DAY),
    ])
    late = flights_df(spark, [flight("late", "AAA", "BBB"), flight("a", "AAA", "BBB", callsign=' "x;\ny" ')]).withColumn("note", F.lit("n"))
    zone = CompactedZone(spark, f"{scratch}/zone", rows_per_file=3)
    assert zone.read().count() == 0 and zone.merge() == []
    zone.archive(first)
    assert counted(zone.read()) == counted(first)
    days = ["2026-03-02", "2026-03-03"]
    assert zone.merge() == days and zone.merge() == []
    assert counted(zone.read()) == counted(first)
    untouched = {r.f for r in zone.read().where(F.col("tech_day") == days[1]).select(F.input_file_name().alias("f")).collect()}

    zone.archive(late)
    assert counted(zone.read()) == counted(first) + counted(late)
    # a merge that stops before its commit leaves its files unseen
    commit, zone._commit = zone._commit, lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        zone.merge()
    zone._commit = commit
    assert counted(zone.read()) == counted(first) + counted(late)

    assert zone.merge() == days[:1]
    zone.remove_replaced()
    assert os.listdir(f"{scratch}/zone/deliveries") == []
    assert counted(zone.read()) == counted(first) + counted(late)
    assert Counter(r.note for r in zone.read().collect()) == {None: 8, "n": 2}
    assert {r.f for r in zone.read().where(F.col("tech_day") == days[1]).select(F.input_file_name().alias("f")).collect()} == untouched
    report = {r.tech_day: (r.n_snapshots, r.n_rows) for r in zone.day_report().collect()}
    assert report == {days[0]: (4, 9), days[1]: (1, 1)}
    assert all(r.n_files <= 1 + r.n_rows / 3 for r in zone.day_report().collect())


def test_merge_refuses_changed_rows(spark, scratch):
    zone = CompactedZone(spark, f"{scratch}/zone")
    zone.archive(flights_df(spark, [flight("a", "AAA", "BBB")]))
    seen = iter([{"2026-03-02": (1, 5)}, {"2026-03-02": (1, 6)}])
    zone._fingerprints = lambda rows: next(seen)
    with pytest.raises(RuntimeError, match="2026-03-02"):
        zone.merge()
    assert len(zone._state()[1]) == 1


def test_deliveries_are_stored_compressed(spark, scratch):
    zone = CompactedZone(spark, f"{scratch}/zone")
    zone.archive(flights_df(spark, [flight("a", "AAA", "BBB"), flight("b", "AAA", "BBB", snapshot=SNAP + DAY)]))
    files = [f for _, _, names in os.walk(f"{scratch}/zone/deliveries") for f in names if f.startswith("part-")]
    assert len(files) == 2 and all(f.endswith(".csv.gz") for f in files)
