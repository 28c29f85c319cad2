"""Queries over busy hubs: rows are dealt over many tasks, and the results stay those of a plain comparison."""

import math

import pytest

from aerolens.functions.geo import cubes_within
from aerolens.plans import cube as cu
from aerolens.plans import indicators as ind
from aerolens.plans import models as md

from builders import airports_df, flight, flights_df, golden
from test_proximity import duck_flights
from test_trips import at, leg
from helpers import assert_same_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_destinations_of_a_hub_are_scored_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(md, "BLOCK_ROWS", 3)
    spots = {"EAS": (0.0, 50.0), "NOR": (60.0, 10.0), "SOU": (-60.0, 10.0), "TWI": (0.0, 50.0)}
    places = airports_df(spark, [(c, "EU", str(a), str(b)) for c, (a, b) in spots.items()])
    flown = {"EAS": 2, "NOR": 1, "SOU": 4, "TWI": 2, "ZZZ": 3}
    rows = [flight(f"{c}{i}", "HUB", c) for c, n in flown.items() for i in range(n)]
    rows += [flight(f"t{h}", "HUB", None, heading=h, latitude=1.0, longitude=10.0, on_ground=h % 2) for h in range(0, 360, 15)]
    rows += [flight("lost", "HUB", None, heading=90, latitude=None)]
    found = {r.id: r for r in md.destination_imputation(flights_df(spark, rows), places).collect()}
    assert len(found) == 25 and found["lost"].predicted_destination_iata == "SOU"

    def score(code, heading):
        if heading % 2 or code not in spots:
            return math.log1p(flown[code])
        (a, b), (c, d) = (tuple(map(math.radians, p)) for p in ((1.0, 10.0), spots[code]))
        bearing = math.atan2(math.sin(d - b) * math.cos(c), math.cos(a) * math.sin(c) - math.sin(a) * math.cos(c) * math.cos(d - b))
        return math.log1p(flown[code]) + md.HEADING_WEIGHT * math.cos(math.radians(heading) - bearing)

    for h in range(0, 360, 15):
        best = max(sorted(flown), key=lambda c: score(c, h))
        assert (found[f"t{h}"].predicted_destination_iata, found[f"t{h}"].score) == (best, pytest.approx(score(best, h)))


def test_estimates_read_the_stored_features(spark):
    places = airports_df(spark, [("AAA", "EU", "0", "0"), ("BBB", "EU", "0", "50")])
    rows = [r for i in range(5) for r in leg(f"f{i}", "AAA", "BBB", i * 10, 60 + i * 20)] + leg("now", "AAA", "BBB", 480, 500)
    found = md.remaining_time_estimate(flights_df(spark, rows), places)
    assert found.count() == 12 and "Exchange" not in plan_of(found)


def test_a_flight_that_changes_its_codes_counts_once(spark, small_dir):
    flights, *lookups = golden(spark)
    changed = flights_df(spark, [flight("f01", "CCC", "BBB", "B700", "BET", "BB", snapshot=at(10), on_ground=1), flight("f05", "CCC", "DDD", "A200", "BET", "BB", snapshot=at(20))])
    flights = flights.union(changed)
    con = duck_flights(flights, small_dir)
    airports, aircraft, airlines = (t.toPandas() for t in lookups)
    airports = airports.astype({"latitude_deg": str, "longitude_deg": str})
    aircraft = aircraft.rename(columns={"aircraft_code": "icao_code"})
    airlines = airlines.rename(columns={"airline_name": "name", "airline_iata": "iata", "airline_icao": "icao", "airline_country": "country"}).assign(active="Y")
    for name, table in {"airports": airports, "aircraft": aircraft, "airlines": airlines}.items():
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_rows")
    cube, fleet = cu.traffic_cube(flights, *lookups), ind.fleet_usage(flights, *lookups)
    assert_same_rows(cube, con.execute(cu.TRAFFIC_CUBE_SQL).df())
    assert_same_rows(fleet, con.execute(ind.FLEET_USAGE_SQL).df())
    assert "REPARTITION_BY_NUM" in plan_of(cube) and "REPARTITION_BY_NUM" in plan_of(fleet)


def test_many_flights_are_counted_by_more_tasks(spark, monkeypatch):
    flights, *lookups = golden(spark)
    want = sorted(map(str, ind.models_per_airline(flights, *lookups).collect()))
    monkeypatch.setattr(ind, "ROWS_TOGETHER", 0.5)
    dealt = ind.models_per_airline(flights, *lookups)
    assert f", {2 * flights.count()}), REPARTITION_BY_NUM" in plan_of(dealt)
    assert sorted(map(str, dealt.collect())) == want


def test_positions_are_copied_only_to_cells_within_reach(spark):
    points = spark.range(2000).selectExpr("rand(1) * 180 - 90 AS lat", "rand(2) * 360 - 180 AS lon")
    copies = points.select(cubes_within("lat", "lon", 10.0, 20.0).alias("c")).selectExpr("avg(size(c))", "min(size(c))").first()
    assert copies[0] < 5.5 and copies[1] >= 1
