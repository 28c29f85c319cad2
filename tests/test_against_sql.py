"""Each job equals its reference SQL, run in DuckDB over the same tables."""

import pytest

from aerolens import jobs
from aerolens.plans import cube as cu
from aerolens.plans import enrich as en
from aerolens.plans import indicators as ind

from helpers import assert_same_rows, duck


def test_odd_tables_run_the_core_indicators(spark, data_root):
    odd = f"{data_root}/odd"
    for job, sql in [(jobs.top_airline, ind.TOP_AIRLINE_SQL), (jobs.airport_imbalance, ind.AIRPORT_IMBALANCE_SQL),
                     (jobs.traffic_cube, cu.TRAFFIC_CUBE_SQL), (jobs.mean_distance_by_continent, ind.MEAN_DISTANCE_BY_CONTINENT_SQL),
                     (jobs.top_aircraft_model, ind.TOP_AIRCRAFT_MODEL_SQL), (jobs.longest_active_flight, ind.LONGEST_ACTIVE_FLIGHT_SQL),
                     (jobs.enrich_airlines_best_match, en.ENRICH_AIRLINES_BEST_MATCH_SQL)]:
        assert_same_rows(job(spark, odd), duck(odd).execute(sql).df())
