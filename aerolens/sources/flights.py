"""Flight snapshot rows: typed reading, repeated deliveries and route cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.codes import PLACEHOLDERS
from aerolens.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Delivered Parquet rows with the declared columns first, typed, and any further columns kept."""
    return conform_flights(spark.read.parquet(path))


def read_flights(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Flights read with the declared schema (no inference, columns pruned by Spark)."""
    return spark.read.schema(FLIGHTS_SCHEMA).options(**options).format(fmt).load(path)


def conform_flights(df: DataFrame) -> DataFrame:
    """Cast the declared flight columns to their types; extra columns pass through.

    A declared column missing from ``df`` becomes NULL of its type, so older
    feeds without a field still fit the schema.
    """
    present = set(df.columns)
    declared = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in FLIGHTS_SCHEMA.fields
    ]
    extras = [F.col(c) for c in df.columns if c not in FLIGHT_COLUMNS]
    return df.select(*declared, *extras)


def ingest_records(spark: SparkSession, records: Iterable) -> DataFrame:
    """A snapshot supplied as Python records (tuples or dicts) as a typed table."""
    return spark.createDataFrame(list(records), FLIGHTS_SCHEMA)


def distinct_flight_rows(flights: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """``columns`` of every flight row, with repeated deliveries (exact copies) dropped.

    ``columns`` should name ``id``, ``snapshot_ts`` and only what the caller
    reads: all of them are grouping keys of one hash aggregate, so the scan
    and the shuffle carry nothing else.
    """
    return flights.select(*columns).distinct()


def usable_endpoint(c: Column | str, placeholders: Iterable[str] = PLACEHOLDERS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin(*placeholders)


def clean_flights(flights: DataFrame, placeholders: Iterable[str] = PLACEHOLDERS) -> DataFrame:
    """Keep rows whose origin and destination are present and not placeholders.

    Matching is exact and case-sensitive: ``''``, ``n/a`` and unknown codes
    stay; only NULL and the listed placeholders are dropped.
    """
    placeholders = tuple(placeholders)
    return flights.where(
        usable_endpoint("origin_airport_iata", placeholders)
        & usable_endpoint("destination_airport_iata", placeholders)
    )
