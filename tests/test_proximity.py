"""Close encounters and landing airports equal a comparison of everything with everything."""

import datetime as dt

import numpy as np
import pytest

from aerolens import jobs
from aerolens.plans import proximity as px

from builders import SNAP, airports_df, flight, flights_df
from helpers import assert_same_rows, duck

LATER = SNAP + dt.timedelta(minutes=10)


def duck_flights(flights, tables_dir):
    con = duck(tables_dir)
    con.register("rows", flights.toPandas())
    con.execute("CREATE OR REPLACE VIEW flights AS SELECT * FROM rows")
    return con


def crowd():
    """Made-up flights packed around places where grids of degrees fail, and one busy place."""
    rng = np.random.default_rng(1)
    rows = []
    for k, (lat, lon) in enumerate([(0, 180), (89.99, 0), (-89.97, 50), (51.5, 0), (64, -180)]):
        for i in range(40):
            x = lon + rng.normal() * (0.08 if abs(lat) < 80 else 90)
            rows.append(flight(f"{k}-{i}", "AAA", "BBB", latitude=float(np.clip(lat + rng.normal() * 0.05, -90, 90)),
                               longitude=float((x + 180) % 360 - 180), altitude=int(rng.integers(0, 4) * 500), snapshot=[SNAP, LATER][i % 2]))
    return rows


def test_encounters_near_the_meridian_and_the_poles(spark, small_dir):
    rows = crowd()
    rows += rows[:5]
    rows += [flight("zero", "AAA", "BBB", latitude=0.0, longitude=0.0), flight("zero2", "AAA", "BBB", latitude=0.0, longitude=0.0),
             flight("same", "AAA", "BBB", latitude=5.0, longitude=5.0), flight("Same", "AAA", "BBB", latitude=5.0, longitude=5.0),
             flight("parked", "AAA", "BBB", latitude=5.0, longitude=5.0, on_ground=1)]
    flights = flights_df(spark, rows)
    want = duck_flights(flights, small_dir).execute(px.NEAR_ENCOUNTERS_SQL).df()
    across = want[want.id_a.str.startswith("0-")]
    assert len(across) > 20 and len(want) > 100 and ("Same", "same") in set(zip(want.id_a, want.id_b))
    assert_same_rows(px.near_encounters(flights), want)


def test_landings_far_from_any_airport(spark):
    places = airports_df(spark, [("POL", "AN", "-90", "0"), ("DAT", "OC", "0", "-179.9"), ("EAS", "OC", "0", "10"), ("DUP", "EU", "0", "10"), ("BAD", "EU", "x", "10")])
    spots = {"dateline": (0.0, 179.95), "pole": (-89.9, 170.0), "tie": (0.0, 11.0), "far": (80.0, 90.0), "wide": (30.0, 10.0)}
    rows = []
    for name, (lat, lon) in spots.items():
        rows += [flight(name, "AAA", "BAD", latitude=lat, longitude=lon), flight(name, "AAA", "BAD", latitude=lat, longitude=lon, on_ground=1, snapshot=LATER)]
    rows += [flight("parked", "AAA", "BAD", on_ground=1), flight("parked", "AAA", "BAD", on_ground=1, snapshot=LATER)]
    found = {r.id: r for r in px.landing_airports(flights_df(spark, rows), places).collect()}
    assert {k: r.landed_iata for k, r in found.items()} == {"dateline": "DAT", "pole": "POL", "tie": "DUP", "far": "DUP", "wide": "DUP"}
    assert all(r.diverted for r in found.values()) and found["far"].landed_km > 8000
    nowhere = px.landing_airports(flights_df(spark, rows), places.where("false")).collect()
    assert len(nowhere) == 5 and all(r.landed_iata is None and r.diverted is None for r in nowhere)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_flights(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    con = duck(folder)
    assert_same_rows(jobs.near_encounters(spark, folder), con.execute(px.NEAR_ENCOUNTERS_SQL).df())
    assert_same_rows(jobs.landing_airports(spark, folder), con.execute(px.LANDING_AIRPORTS_SQL).df())
