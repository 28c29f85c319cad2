"""The ranks settle round by round as a dense matrix says."""

import numpy as np
import pytest

from aerolens import jobs
from aerolens.plans.network import airport_pagerank_convergence

from builders import flights_df
from helpers import duck


def test_changes_of_each_round(spark, small_dir):
    rows = duck(small_dir).execute("""SELECT origin_airport_iata, destination_airport_iata, count(DISTINCT id) FROM flights
        WHERE origin_airport_iata NOT IN ('N/A', 'NaN') AND destination_airport_iata NOT IN ('N/A', 'NaN') GROUP BY ALL""").fetchall()
    place = {code: i for i, code in enumerate(sorted({c for r in rows for c in r[:2]}))}
    n = len(place)
    flow = np.zeros((n, n))
    for a, b, w in rows:
        if a != b:
            flow[place[b], place[a]] = w
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    rank, want = np.full(n, 1 / n), []
    while not want or want[-1] > 1e-10:
        new = 0.15 / n + 0.85 * flow @ rank
        want.append(np.abs(new - rank).sum())
        rank = new
    got = [tuple(r) for r in jobs.airport_pagerank_convergence(spark, small_dir).orderBy("round").collect()]
    assert [r for r, _ in got] == list(range(1, len(want) + 1))
    assert [change for _, change in got] == pytest.approx(want, abs=1e-12)


def test_no_airports_no_rounds(spark):
    assert airport_pagerank_convergence(flights_df(spark, [])).count() == 0
