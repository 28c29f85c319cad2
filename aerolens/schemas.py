"""Declared schemas of the inputs and of the enriched table."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One tracked flight seen in one snapshot, as the feed delivers it.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("icao_24bit", S), ("latitude", D), ("longitude", D), ("heading", I),
    ("altitude", I), ("ground_speed", I), ("squawk", S), ("aircraft_code", S),
    ("registration", S), ("time", L), ("origin_airport_iata", S),
    ("destination_airport_iata", S), ("number", S), ("airline_iata", S), ("on_ground", I),
    ("vertical_speed", I), ("callsign", S), ("airline_icao", S), ("snapshot_ts", TS),
    ("ingested_at", TS),
]
FLIGHTS_SCHEMA = _struct(FLIGHT_FIELDS)
FLIGHT_COLUMNS = [n for n, _ in FLIGHT_FIELDS]

# The feed fields archived in raw-zone text files (everything but the two timestamps).
ARCHIVED_FIELDS = [f for f in FLIGHT_FIELDS if f[0] not in ("snapshot_ts", "ingested_at")]

# Airport lookup in its published column order; coordinates are text.
AIRPORTS_SCHEMA = _struct([
    ("id", L), ("ident", S), ("type", S), ("name", S), ("latitude_deg", S),
    ("longitude_deg", S), ("elevation_ft", S), ("continent", S), ("iso_country", S),
    ("iso_region", S), ("municipality", S), ("scheduled_service", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("home_link", S), ("wikipedia_link", S),
    ("keywords", S),
])

# Aircraft model lookup: name, IATA code, ICAO type designator, maker.
AIRCRAFT_SCHEMA = _struct([
    ("aircraft_name", S), ("iata_code", S), ("icao_code", S), ("manufacturer", S),
])

# Airline lookup in its published positional order.
AIRLINES_SCHEMA = _struct([
    ("airline_id", L), ("name", S), ("alias", S), ("iata", S), ("icao", S),
    ("callsign", S), ("country", S), ("active", S),
])

ARCHIVED_LINES_SCHEMA = _struct([("file_path", S), ("line_no", I), ("line", S)])

# The wide table every indicator reads, in its public column order.
ENRICHED_COLUMNS = [
    "id", "snapshot_ts", "on_ground", "origin_airport_iata", "destination_airport_iata",
    "aircraft_code", "airline_icao", "airline_iata", "origin_airport_continent",
    "origin_latitude_deg", "origin_longitude_deg", "destination_airport_continent",
    "destination_latitude_deg", "destination_longitude_deg", "distance", "aircraft_name",
    "airline_id", "airline_name",
]

# Extra lookup attributes carried by the stored enriched table for the
# manufacturer and airline-country indicators and for route catalogues.
ENRICHED_EXTRA_COLUMNS = [
    "origin_airport_id", "destination_airport_id", "manufacturer", "airline_country",
]
