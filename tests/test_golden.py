"""Hand-checked answers on the 13-flight made-up fixture."""

import math

import pytest

from aerolens.plans import enrich as en
from aerolens.plans import indicators as ind

from builders import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def enriched(tables):
    return en.enrich_wide(*tables).cache()


def test_cleaning_keeps_ten_flights(tables):
    assert sorted(r.id for r in en.prepared_flights(tables[0]).collect()) == [f"f{i:02d}" for i in range(1, 11)]


def test_enriched_fan_out_and_distances(enriched):
    rows = enriched.collect()
    assert len(rows) == 12
    assert sum(1 for r in rows if r.on_ground == 0) == 10
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert len(by_id["f05"]) == 2 and len(by_id["f06"]) == 2
    assert by_id["f09"][0].distance is None and by_id["f10"][0].distance is None
    assert by_id["f08"][0].distance == 0.0


def test_top_airline(enriched):
    r = ind.top_airline(enriched).collect()
    assert [(x.airline_name, x.nb_flights) for x in r] == [("Alpha", 4)]


def test_top_regional_airline(enriched):
    got = {(r.airline_name, r.number_of_flights, r.continent_name) for r in ind.top_regional_airline(enriched).collect()}
    assert got == {("Alpha", 3, "Europe"), ("Beta", 1, "North America"), (None, 0, None)}


def test_longest_active_flight_keeps_ties(enriched):
    rows = ind.longest_active_flight(enriched).collect()
    assert sorted(r.id for r in rows) == ["f03", "f04"]
    assert all(r.distance == round(math.pi * 6373.0, 3) for r in rows)


def test_mean_distance_by_continent(enriched):
    got = {(r.continent_name, round(r.distance_mean, 3)) for r in ind.mean_distance_by_continent(enriched).collect()}
    assert got == {("Europe", 12012.822), ("North America", 10010.685), (None, 5005.342)}


def test_top_aircraft_model(enriched):
    assert [(r.aircraft, r.number_of_flights) for r in ind.top_aircraft_model(enriched).collect()] == [("Acme 100", 4)]


def test_top_models_per_airline(enriched):
    got = sorted((r.airline_name, r.aircraft_name, r.number_of_flights) for r in ind.top_models_per_airline(enriched).collect())
    assert got == sorted([
        ("Alpha", "Acme 100", 3), ("Alpha", "Acme 200", 1), ("Alpha", "Birch 7", 1),
        ("Beta", "Cedar 9", 1), ("Beta Cargo", "Cedar 9", 1), ("Gamma", "Acme 200", 2), ("Gamma", "Acme 100", 1),
    ])


def test_airport_imbalance(enriched):
    assert [(r.airport_iata, r.difference) for r in ind.airport_imbalance(enriched).collect()] == [("BBB", 4)]


def test_top_manufacturer_counts_fan_out(enriched):
    assert [(r.manufacturer, r.number_of_flights) for r in ind.top_manufacturer(enriched).collect()] == [("Acme", 7)]
