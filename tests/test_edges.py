"""Edge cases and properties on small made-up tables."""

import csv
import datetime as dt
import io
import math
import os
from collections import Counter, deque

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolens.functions.geo import haversine_km
from aerolens.functions.timeparts import utc_day, utc_snapshot_id
from aerolens.operators.graph import bfs_hops, connected_components, pagerank
from aerolens.operators.sketches import heavy_hitters
from aerolens.plans import audits as au
from aerolens.plans import enrich as en
from aerolens.plans import incremental as inc
from aerolens.plans import indicators as ind
from aerolens.schemas import ARCHIVED_LINES_SCHEMA, FLIGHTS_SCHEMA
from aerolens.sources import archive as ar
from aerolens.sources import lookups as lk

from builders import SNAP, aircraft_df, airlines_df, airports_df, flight, flights_df, golden


def py_haversine(a, b, c, d, r=6373.0):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * r * math.atan2(math.sqrt(h), math.sqrt(1 - h))


coords = st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=1, deadline=None)
@given(st.lists(coords, min_size=20, max_size=60))
def test_distance_is_symmetric_bounded_and_matches_python(spark, pts):
    df = spark.createDataFrame(pts, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    rows = df.select("*", haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    for r in rows:
        assert r.x == r.y
        assert 0.0 <= r.x <= math.pi * 6373.0 + 1e-9
        assert abs(r.x - py_haversine(r.a, r.b, r.c, r.d)) < 1e-6


def test_antipodes_never_nan_and_nulls_propagate(spark):
    pts = [(x / 100, 0.0, -x / 100, 180.0) for x in range(0, 9000, 7)] + [(None, 0.0, 1.0, 1.0)]
    rows = spark.createDataFrame(pts, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").select(haversine_km("a", "b", "c", "d").alias("x")).collect()
    assert rows[-1].x is None
    assert all(not math.isnan(r.x) and abs(r.x - math.pi * 6373.0) < 1e-3 for r in rows[:-1])


def test_utc_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 10, 5, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = df.select(utc_day("t").alias("d"), utc_snapshot_id("t").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2026, 3, 2) and r.s == "20260302231005"


def test_malformed_coordinates_are_null(spark):
    ap = airports_df(spark, [("AAA", "NA", "abc", " 12.5 "), ("BBB", "EU", "1,5", "N/A"), ("CCC", "EU", "", "NaN")])
    got = {r.iata_code: (r.latitude_deg, r.longitude_deg) for r in ap.collect()}
    assert got == {"AAA": (None, 12.5), "BBB": (None, None), "CCC": (None, None)}
    assert got["AAA"][0] is None


def test_empty_and_lower_case_placeholders_stay(spark):
    fl = flights_df(spark, [flight("a", "", "BBB"), flight("b", "n/a", "BBB"), flight("c", "N/A", "BBB")])
    assert sorted(r.id for r in en.prepared_flights(fl).collect()) == ["a", "b"]


def test_unknown_distances_give_no_longest_flight(spark):
    fl = flights_df(spark, [flight("a", "ZZZ", "YYY")])
    _, ap, ac, al = golden(spark)
    assert ind.longest_active_flight(en.enrich_flights(fl, ap, ac, al)).count() == 0


def test_repeated_airport_code_doubles_and_best_match_keeps_one(spark):
    fl = flights_df(spark, [flight("a", "AAA", "BBB", icao="N/A", iata="N/A")])
    ap = airports_df(spark, [("AAA", "EU", "0", "0"), ("AAA", "EU", "1", "1"), ("BBB", "EU", "0", "90")])
    al = airlines_df(spark, [(1, "One", "N/A", None, "X"), (2, "One", "N/A", None, "X"), (3, "Other", "ZZ", "N/A", "Y")])
    assert en.route_distance(fl, ap).count() == 2
    joined = en.enrich_airlines(fl, al).collect()
    assert sorted(r.airline_id for r in joined) == [1, 2, 3]
    best = en.enrich_airlines_best_match(fl, al).collect()
    assert [(r.airline_id, r.match_kind) for r in best] == [(3, "icao")]


def test_csv_markers(spark, scratch):
    path = os.path.join(scratch, "airlines.csv")
    with open(path, "w") as f:
        f.write('1,NA,x,"",AAA,cs,"a ""b"", c",Y\n2,\\N,x,BB,\\N,cs,Land,N\n')
    rows = {r.airline_id: r for r in lk.read_airlines(spark, path, fmt="csv").collect()}
    assert rows[1].airline_name == "NA" and rows[1].airline_iata is None and rows[1].airline_country == 'a "b", c'
    assert rows[2].airline_name is None and rows[2].airline_icao is None and rows[2].active is False


def test_one_sided_airport_only_with_option(spark):
    rows = [flight(f"d{i}", "HUB", f"X{i}") for i in range(5)] + [flight("r", "X0", "Y")]
    fl = flights_df(spark, rows)
    ap = airports_df(spark, [])
    ac, al = aircraft_df(spark, []), airlines_df(spark, [])
    enriched = en.enrich_flights(fl, ap, ac, al)
    assert "HUB" not in {r.airport_iata for r in ind.airport_imbalance(enriched).collect()}
    top = ind.airport_imbalance(enriched, include_one_sided=True).collect()
    assert [(r.airport_iata, r.departures, r.arrivals, r.difference) for r in top] == [("HUB", 5, 0, 5)]


def test_longest_flight_writes_to_parquet(spark, scratch):
    enriched = en.enrich_flights(*golden(spark))
    ind.longest_active_flight(enriched).write.parquet(os.path.join(scratch, "k3"))


def test_empty_input_gives_empty_results_with_schemas(spark):
    fl = spark.createDataFrame([], FLIGHTS_SCHEMA)
    _, ap, ac, al = golden(spark)
    enriched = en.enrich_flights(fl, ap, ac, al)
    for name, fn in ind.SEVEN_INDICATORS.items():
        out = fn(enriched)
        assert out.count() == 0 and len(out.columns) > 0, name


def test_heavy_hitters_against_exact_counts(spark):
    rng = np.random.default_rng(7)
    keys = ["hot"] * 3000 + ["warm"] * 60 + [f"k{int(x)}" for x in rng.integers(0, 4000, 7000)]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING").repartition(8)
    n = len(keys)
    exact = Counter(keys)
    got = {r.k: r.n_rows for r in heavy_hitters(df, ["k"], 0.005).collect()}
    assert got == {k: c for k, c in exact.items() if c >= 0.005 * n}
    assert heavy_hitters(df.limit(0), ["k"], 0.005).count() == 0


def test_graph_algorithms_against_brute_force(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("d", "e", 3), ("a", "d", 1), ("f", "g", 1)]
    nodes = spark.createDataFrame([(x,) for x in "abcdefgh"], "node STRING")
    e = spark.createDataFrame(edges, "src STRING, dst STRING, weight BIGINT")
    comp = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "f", "g": "f", "h": "h"}
    names = list("abcdefgh")
    idx = {c: i for i, c in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] = x
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / w[i].sum() if w[i].sum() > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    got = {row.node: row.rank for row in pagerank(nodes, e, tol=1e-9).collect()}
    assert all(abs(got[c] - r[idx[c]]) < 1e-8 for c in names)
    hops = {row.node: row.hops for row in bfs_hops("a", e).collect()}
    adj = {}
    for s, d, _ in edges:
        adj.setdefault(s, []).append(d)
    want, q = {"a": 0}, deque(["a"])
    while q:
        u = q.popleft()
        for v in adj.get(u, []):
            if v not in want:
                want[v] = want[u] + 1
                q.append(v)
    assert hops == want


def test_archive_parser_matches_python_csv(spark):
    header = "id;icao_24bit;latitude;longitude;heading;altitude;ground_speed;squawk;aircraft_code;registration;time;origin_airport_iata;destination_airport_iata;number;airline_iata;on_ground;callsign;airline_icao"
    # Made-up archive lines, including deliberately broken ones.
    lines = [
        header + "\r",
        'a1;X;1.5;2;3;4;5;7700;B738;R;100;AAA;BBB;N1;AA;0;"C;""Q""";ALP\r',
        "a2;X;1.5;2;3;4;5;7700;B738;R;100;AAA;BBB;N1;AA;0;CALL;ALP",
        "",
        "a3;X;abc;2;3;4;5;7700;B738;R;100;AAA;BBB;N1;AA;0;CALL;ALP",
        "a4,X,1.5,2",
        "a5;X;1.5;2;3;4;5;7700;B738;R;100;AAA;;BBB;N1;AA;0;CALL;ALP",
        "a6;;;;;;;;;;;;;;;;;",
    ]
    path = "Flights/rawzone/tech_year=2026/tech_month=2026-2/tech_day=2026-2-23/flights2026223015739.csv/part-0.csv"
    df = spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(lines)], ARCHIVED_LINES_SCHEMA)
    parsed = {r.line_no: r for r in ar.raw_zone_readback(df).collect()}
    quarantined = {r.line_no: r.reason for r in ar.archive_line_quarantine(df).collect()}
    assert quarantined == {4: "empty", 5: "bad_number", 6: "field_count", 7: "field_count"}
    assert set(parsed) | set(quarantined) == set(range(2, len(lines) + 1))
    names = header.split(";")
    for no, r in parsed.items():
        text = lines[no - 1][:-1] if lines[no - 1].endswith("\r") else lines[no - 1]
        fields = next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"'))
        for name, value in zip(names, fields):
            got = getattr(r, name)
            assert (got is None and value == "") or str(got) == value or float(got) == float(value)
    assert parsed[2].callsign == 'C;"Q"' and parsed[8].id == "a6" and parsed[8].latitude is None
    assert parsed[2].snapshot_dir.endswith("flights2026223015739.csv") and parsed[2].tech_day == "2026-2-23"


def test_incremental_loads_survive_repeats_and_stops(spark, scratch):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [flight(f"f{i}", "AAA", "BBB", snapshot=base + dt.timedelta(minutes=10 * (i % 5)),
                   ingested_at=base + dt.timedelta(hours=i)) for i in range(12)]
    rows += rows[:3]  # repeated deliveries
    rows.append(flight("f0", "AAA", "CCC", snapshot=base + dt.timedelta(minutes=40), ingested_at=base + dt.timedelta(hours=20)))
    fl = flights_df(spark, rows)
    root = os.path.join(scratch, "bronze")
    cutoffs = [base + dt.timedelta(hours=h) for h in (3, 8, 30)]
    inc.load_bronze_run(spark, fl, root, cutoffs[0])
    # A run that stopped after writing data but before its commit stays invisible.
    fl.withColumn("snapshot_date", utc_day("snapshot_ts")).withColumn("attempt", F.lit("stopped")).write.mode(
        "append").partitionBy("snapshot_date", "attempt").parquet(os.path.join(root, "data"))
    for c in cutoffs[1:] + cutoffs[-1:]:
        inc.load_bronze_run(spark, fl, root, c)
    got = inc.read_bronze(spark, root)
    assert got.count() == fl.dropDuplicates(["id", "snapshot_ts"]).count()
    state = {r.id: r.destination_airport_iata for r in inc.flight_state_merge(spark, fl, os.path.join(scratch, "state"), cutoffs).collect()}
    assert state["f0"] == "CCC" and len(state) == 12


def test_destination_imputation_beats_origin_only_baseline_on_held_out_rows(spark, small_dir):
    from aerolens import jobs
    from aerolens.plans import models as md

    flights = jobs.flights_table(spark, small_dir)
    airports = jobs.airports_table(spark, small_dir)
    rows = flights.dropDuplicates(["id", "snapshot_ts"]).where(~md.missing_destination())
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    known, test = rows.where(~held), rows.where(held)
    pred = md.impute_destinations(known, test.drop("destination_airport_iata"), airports)
    joined = pred.join(test.select("id", "snapshot_ts", "destination_airport_iata"), ["id", "snapshot_ts"])
    n = test.count()
    hits = joined.where(F.col("predicted_destination_iata") == F.col("destination_airport_iata")).count()
    assert pred.count() == n
    top = md.route_counts(known, ["origin_airport_iata"]).groupBy("origin_airport_iata").agg(F.max_by("destination_airport_iata", "n").alias("guess"))
    base = test.join(top, "origin_airport_iata").where(F.col("guess") == F.col("destination_airport_iata")).count()
    assert hits > base


def test_remaining_time_model_beats_mean_on_held_out_tracks(spark, small_dir):
    from aerolens import jobs
    from aerolens.plans import models as md

    rows = md.track_rows(jobs.flights_table(spark, small_dir), jobs.airports_table(spark, small_dir))
    newest = rows.agg(F.max("last_seen")).first()[0]
    finished = rows.where(F.col("last_seen") < F.lit(newest) - F.expr("INTERVAL 60 MINUTES"))
    held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    train, test = finished.where(~held), finished.where(held)
    assembler, model = md.fit_remaining_time(train)
    pred = model.transform(assembler.transform(test))
    mean = train.agg(F.avg("minutes_left")).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("minutes_left")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("minutes_left")))).first()[0]
    assert mae < base


def test_every_row_without_destination_gets_an_answer(spark):
    from aerolens.plans import models as md

    rows = [flight("a", "AAA", "BBB"), flight("b", "AAA", None), flight("c", None, "N/A"), flight("d", "XXX", "", icao=None, on_ground=1)]
    found = {r.id: r for r in md.destination_imputation(flights_df(spark, rows), golden(spark)[1]).collect()}
    assert {i: (r.predicted_destination_iata, r.basis) for i, r in found.items()} == {
        "b": ("BBB", "airline_origin"), "c": ("BBB", "airline"), "d": (None, "none")}


def test_archive_fields_of_any_length_and_quoting(spark):
    # Made-up lines with unusual quoting.
    long = "x;" * 100_000
    lines = [f'a;"{long}";b', ";second;", '"shut"after;next', '"' + '""' * 5_000 + '";z', 'mid"dle;"open;end', '""']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.f for r in df.select("i", ar.split_fields(F.col("line")).alias("f")).collect()}
    assert got == {
        0: ["a", long, "b"], 1: ["", "second", ""], 2: ["shutafter", "next"], 3: ['"' * 5_000, "z"],
        4: ['mid"dle', "open;end"], 5: [""],
    }


def test_archive_inventory_and_layouts(spark):
    day = "Flights/rawzone/tech_year=2026/tech_month=2026-2/tech_day=2026-2-2{}/flights{}.csv/{}.csv"
    files = {day.format(3, "A", "p0"): ["id;time", "a;5", "b;7", "c"], day.format(3, "A", "p1"): ["id;time", ""],
             day.format(4, "B", "p0"): ["id;time;callsign\r", "d;;x"], day.format(5, "C", "p0"): ["id;time"]}
    df = spark.createDataFrame([(f, i + 1, s) for f, ls in files.items() for i, s in enumerate(ls)], ARCHIVED_LINES_SCHEMA)
    got = {r.snapshot_dir[-5]: tuple(r)[1:] for r in ar.archive_snapshot_inventory(df).collect()}
    assert got == {"A": (2, 4, 2, 2, 5, 7), "B": (1, 1, 1, 0, None, None), "C": (1, 0, 0, 0, None, None)}
    layouts = {r.header: (r.n_columns, r.n_files, str(r.first_day), str(r.last_day)) for r in ar.archive_schema_drift(df).collect()}
    assert layouts == {"id;time": (2, 3, "2026-02-23", "2026-02-25"), "id;time;callsign": (3, 1, "2026-02-24", "2026-02-24")}


def test_airport_csv_is_read_by_header_name(spark, scratch):
    path = os.path.join(scratch, "airports.csv")
    with open(path, "w") as f:
        f.write('iata_code,new_column,continent,id,latitude_deg\nAAA,x,EU,7,1.5\n')
    (row,) = lk.read_airports(spark, path, fmt="csv").collect()
    assert (row.id, row.iata_code, row.continent, row.latitude_deg, row.longitude_deg) == (7, "AAA", "EU", 1.5, None)


def test_gaps_reach_the_last_time_and_ignore_times_off_the_cadence(spark):
    from aerolens.plans import reports as rp

    def gaps(*minutes):
        rows = [flight("a", "AAA", "BBB", snapshot=SNAP + dt.timedelta(minutes=m)) for m in minutes]
        found = rp.snapshot_gaps(flights_df(spark, rows)).select(F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "n_missing")
        return sorted(((a - SNAP.timestamp()) / 60, (b - SNAP.timestamp()) / 60, n) for a, b, n in found.collect())

    assert gaps(0, 10, 35) == [(20, 30, 2)]
    assert gaps(0, 10 + 1 / 120, 20) == [(10, 10, 1)]
    assert gaps(0) == gaps() == []


def test_a_repeated_run_is_recognised_to_the_microsecond(spark, scratch):
    cutoff = SNAP + dt.timedelta(minutes=1, microseconds=123_457)
    fl = flights_df(spark, [flight("a", "AAA", "BBB")])
    assert inc.load_bronze_run(spark, fl, scratch, cutoff)["rows_added"] == 1
    assert inc.load_bronze_run(spark, fl, scratch, cutoff)["skipped"]


def test_upserts_survive_replays_and_compaction(spark, scratch):
    store = inc.state_store(spark, scratch)
    assert store.read().count() == 0
    for run in (1, 2, 2, 3, 4, 4, 5):
        at = SNAP + dt.timedelta(minutes=run)
        store.upsert(flights_df(spark, [flight("a", "AAA", str(run), snapshot=at), flight(f"r{run}", "AAA", "BBB")]), run, compact_every=2)
    state = {r.id: r.destination_airport_iata for r in store.read().collect()}
    assert state == {"a": "5", "r1": "BBB", "r2": "BBB", "r3": "BBB", "r4": "BBB", "r5": "BBB"}


def test_estimates_stay_near_exact_counts(spark, small_dir):
    from aerolens import jobs

    exact = jobs.flights_table(spark, small_dir).groupBy("airline_icao", utc_day("snapshot_ts").alias("day")).agg(F.countDistinct("id").alias("exact"))
    estimates = jobs.approx_distinct_flights_per_airline_day(spark, small_dir)
    count = next(c for c in estimates.columns if c not in ("airline_icao", "day"))
    off = estimates.join(exact, ["airline_icao", "day"]).select(F.abs(F.col(count) - F.col("exact")) / F.col("exact"))
    shares = [r[0] for r in off.collect()]
    assert shares and max(shares) < 0.1


def test_endpoint_values_by_class(spark):
    rows = flights_df(spark, [
        flight("a", "AAA", "N/A"), flight("a", "AAA", "N/A"), flight("b", None, " nan "),
        flight("c", "", "ZZZ"), flight("d", "AAA", "NaN"),
    ])
    airports = airports_df(spark, [("AAA", "EU", "0", "0"), ("AAA", "EU", "1", "1"), ("BBB", "EU", "0", "9")])
    got = {(r["role"], r["class"]): r["n_rows"] for r in au.endpoint_value_profile(rows, airports).collect()}
    assert got == {
        ("origin", "listed"): 2, ("origin", "null"): 1, ("origin", "empty"): 1, ("destination", "N/A"): 1,
        ("destination", "other_placeholder"): 1, ("destination", "unlisted"): 1, ("destination", "NaN"): 1,
    }
