"""Small made-up tables in the published schemas, for golden and edge-case tests."""

import datetime as dt

from aerolens.schemas import AIRCRAFT_SCHEMA, AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from aerolens.sources.lookups import aircraft_lookup, airlines_lookup, airports_lookup

SNAP = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def flight(id_, origin, dest, aircraft="A100", icao="ALP", iata="AA", on_ground=0, snapshot=SNAP, **extra):
    row = {c: None for c in FLIGHT_COLUMNS}
    row.update(id=id_, origin_airport_iata=origin, destination_airport_iata=dest, aircraft_code=aircraft,
               airline_icao=icao, airline_iata=iata, on_ground=on_ground, snapshot_ts=snapshot,
               ingested_at=snapshot + dt.timedelta(seconds=30), latitude=10.0, longitude=10.0, heading=90,
               altitude=30000, ground_speed=450, vertical_speed=0, time=int(snapshot.timestamp()))
    row.update(extra)
    return tuple(row[c] for c in FLIGHT_COLUMNS)


def flights_df(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def airports_df(spark, rows):
    """rows: (iata_code, continent, latitude text, longitude text)."""
    full = [(i + 1, f"X{i}", "large_airport", f"Airport {i}", lat, lon, None, cont, None, None, None, "yes", None, code,
             None, None, None, None) for i, (code, cont, lat, lon) in enumerate(rows)]
    return airports_lookup(spark.createDataFrame(full, AIRPORTS_SCHEMA))


def aircraft_df(spark, rows):
    """rows: (aircraft_name, icao_code, manufacturer)."""
    return aircraft_lookup(spark.createDataFrame([(n, None, c, m) for n, c, m in rows], AIRCRAFT_SCHEMA))


def airlines_df(spark, rows):
    """rows: (airline_id, name, iata, icao, country)."""
    return airlines_lookup(spark.createDataFrame(
        [(i, n, None, ia, ic, None, c, "Y") for i, n, ia, ic, c in rows], AIRLINES_SCHEMA))


def golden(spark):
    """The hand-checkable fixture: 13 made-up flights and three tiny lookups."""
    fl = flights_df(spark, [
        flight("f01", "AAA", "BBB", "A100", "ALP", "AA"),
        flight("f02", "BBB", "AAA", "A200", "ALP", "AA"),
        flight("f03", "AAA", "CCC", "A100", "ALP", "N/A"),
        flight("f04", "CCC", "AAA", "A100", "GAM", "N/A"),
        flight("f05", "CCC", "DDD", "C900", "BET", "BB"),
        flight("f06", "AAA", "BBB", "B700", "ALP", "AA", on_ground=1),
        flight("f07", "EEE", "FFF", "ZZZZ", "ZZZ", "ZZ"),
        flight("f08", "AAA", "AAA", "A100", "N/A", "AA"),
        flight("f09", "GGG", "BBB", "A200", "GAM", "N/A"),
        flight("f10", "HHH", "BBB", "A200", "GAM", "N/A"),
        flight("f11", "N/A", "BBB", "A100", "ALP", "AA"),
        flight("f12", "AAA", "NaN", "A100", "ALP", "AA"),
        flight("f13", None, "BBB", "A100", "ALP", "AA"),
    ])
    ap = airports_df(spark, [
        ("AAA", "EU", "0", "0"), ("BBB", "EU", "0", "90"), ("CCC", "NA", "0", "180"), ("DDD", "NA", "45", "180"),
        ("EEE", "AN", "-90", "0"), ("FFF", "AN", "-45", "0"), ("GGG", "AS", "", "10"), ("HHH", None, "10", "10"),
        (None, "EU", "20", "20"),
    ])
    ac = aircraft_df(spark, [
        ("Acme 100", "A100", "Acme"), ("Acme 200", "A200", "Acme"), ("Birch 7", "B700", "Birch"),
        ("Birch 7 Cargo", "B700", "Birch"), ("Cedar 9", "C900", None), ("Dove 1", None, "Dove"),
    ])
    al = airlines_df(spark, [
        (1, "Alpha", "AA", "ALP", "Northland"), (2, "Beta", "BB", "BET", "Northland"),
        (3, "Beta Cargo", "BB", "BCG", "Southland"), (4, "Gamma", None, "GAM", "Southland"), (5, "Ghost", None, None, "Southland"),
    ])
    return fl, ap, ac, al
