"""Connections with one change, and flights rebuilt where the feed has a hole."""

import datetime as dt

import pytest
from aerolens.plans import rebuild as rb

from builders import SNAP, flight, flights_df


def at(minutes):
    return SNAP + dt.timedelta(minutes=minutes)


def leg(name, origin, destination, departs, arrives):
    return [flight(name, origin, destination, snapshot=at(m)) for m in (departs, arrives)]


def test_rebuilt_positions_follow_the_arc(spark):
    rows = [flight("meridian", "AAA", "BBB", latitude=0.0, longitude=178.0, altitude=100, snapshot=at(0)),
            flight("meridian", "AAA", "BBB", latitude=0.0, longitude=-178.0, altitude=200, snapshot=at(40)),
            flight("pole", "AAA", "BBB", latitude=80.0, longitude=0.0, snapshot=at(10)),
            flight("pole", "AAA", "BBB", latitude=80.0, longitude=180.0, snapshot=at(30)),
            flight("still", "AAA", "BBB", on_ground=1, snapshot=at(10)), flight("still", "AAA", "BBB", snapshot=at(40)),
            flight("before", "AAA", "BBB", snapshot=at(10))]
    got = {(r.id, r.snapshot_ts.minute): r for r in rb.missed_snapshot_rebuild(flights_df(spark, rows)).collect()}
    assert set(got) == {("meridian", 20), ("pole", 20), ("still", 20)}
    r = got["meridian", 20]
    assert abs(r.longitude) == pytest.approx(180) and r.latitude == pytest.approx(0) and r.altitude == 150
    assert got["pole", 20].latitude == pytest.approx(90)
    assert (got["still", 20].latitude, got["still", 20].longitude, got["still", 20].on_ground) == (10.0, 10.0, 1)


def test_without_a_gap_nothing_is_rebuilt(spark):
    assert rb.missed_snapshot_rebuild(flights_df(spark, [flight("a", "AAA", "BBB"), flight("a", "AAA", "BBB", snapshot=at(10))])).count() == 0
    assert rb.missed_snapshot_rebuild(flights_df(spark, [])).count() == 0
