"""Daily runs in one workspace: late rows renew their snapshot, refused and stopped runs change nothing."""

import datetime as dt
from pathlib import Path

import pytest

from aerolens import jobs
from aerolens.plans import incremental as inc
from aerolens.plans.enrich import enrich_flights

from builders import SNAP, flight, flights_df, golden
from helpers import assert_same_rows, duck

DAY = dt.timedelta(days=1)


def two_days(spark):
    """Three made-up snapshots; the first gets one more row a day late."""
    later = SNAP + dt.timedelta(minutes=10)
    rows = flights_df(spark, [
        flight("a", "AAA", "BBB"), flight("b", "BBB", "AAA", "A200"), flight("a", "AAA", "BBB", snapshot=later),
        flight("c", "AAA", "CCC", "A200", icao="GAM", iata=None, ingested_at=SNAP + DAY), flight("d", "AAA", "BBB", snapshot=SNAP + DAY),
    ])
    return rows, golden(spark)[1:]


def test_daily_runs_of_stored_flights(spark, small_dir):
    assert_same_rows(jobs.etl_daily_runs(spark, small_dir), duck(small_dir).execute(jobs.ETL_DAILY_RUNS_SQL).df())


def test_a_stopped_refresh_shows_no_rows(spark, scratch, monkeypatch):
    flights, lookups = two_days(spark)
    schema = enrich_flights(flights, *lookups).schema
    def seen():
        return sorted((r.id, r.snapshot_ts) for r in inc.read_enriched_table(spark, scratch, schema).select("id", "snapshot_ts").distinct().collect())
    inc.refresh_enriched_run(spark, flights, *lookups, scratch, SNAP + dt.timedelta(hours=1))
    before = seen()
    assert len(before) == 3
    with monkeypatch.context() as broken:
        broken.setattr(inc.SnapshotLog, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            inc.refresh_enriched_run(spark, flights, *lookups, scratch, SNAP + 2 * DAY)
    assert seen() == before
    inc.refresh_enriched_run(spark, flights, *lookups, scratch, SNAP + 2 * DAY)
    assert len(seen()) == 5
