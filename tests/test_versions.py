"""Versions of a lookup, and flights joined to the ones known at their time."""

import datetime as dt

import pytest

from aerolens.operators.version_log import VersionLog
from aerolens.plans.enrich import enrich_airlines_as_known

from builders import SNAP, airlines_df, flight, flights_df

HOUR = dt.timedelta(hours=1)


def spans(versions):
    return sorted((r.airline_id, r.airline_name or "", r.valid_from.isoformat(), r.valid_to and r.valid_to.isoformat()) for r in versions.read().collect())


def local(spark, time):
    return spark.createDataFrame([(time,)], "t timestamp").first().t.isoformat()


def test_versions_close_when_rows_change_or_vanish(spark, scratch):
    files = [
        [(1, "Alpha", "AA", "ALP", None), (2, "Beta", "BB", None, None), (2, "Beta", "BB", None, None)],
        [(1, "Alpha Air", "AA", "ALP", None), (3, None, "CC", None, None)],
        [(1, "Alpha Air", "AA", "ALP", None), (2, "Beta", "BB", None, None), (3, None, "CC", None, None)],
    ]
    files = [airlines_df(spark, rows) for rows in files]
    versions = VersionLog(spark, f"{scratch}/versions", files[0].schema)
    assert versions.read().count() == 0
    for n, rows in enumerate(files):
        assert versions.load(rows, SNAP + n * HOUR)
    t0, t1, t2 = (local(spark, SNAP + n * HOUR) for n in range(3))
    want = [(1, "Alpha", t0, t1), (1, "Alpha Air", t1, None), (2, "Beta", t0, t1), (2, "Beta", t2, None), (3, "", t1, None)]
    assert spans(versions) == want
    # a file loaded again, or left half written by a stopped load, changes nothing
    assert not versions.load(files[0], SNAP)
    files[0].selectExpr("*", "current_timestamp() valid_from", "current_timestamp() valid_to").write.parquet(f"{scratch}/versions/data/attempt=stopped")
    assert spans(versions) == want
    with pytest.raises(ValueError):
        versions.load(files[0], SNAP - HOUR)

    flights = flights_df(spark, [
        flight("before", "AAA", "BBB", snapshot=SNAP - HOUR), flight("first", "AAA", "BBB", snapshot=SNAP),
        flight("switch", "AAA", "BBB", snapshot=SNAP + HOUR), flight("gone", "AAA", "BBB", icao=None, iata="BB", snapshot=SNAP + HOUR),
        flight("back", "AAA", "BBB", icao="", iata="BB", snapshot=SNAP + 5 * HOUR),
    ])
    got = {r.id: (r.airline_id, r.airline_name) for r in enrich_airlines_as_known(flights, versions.read()).collect()}
    assert got == {"before": (None, None), "first": (1, "Alpha"), "switch": (1, "Alpha Air"), "gone": (None, None), "back": (2, "Beta")}
