"""Readers of the three reference lookups and the continent labels.

Each reader applies an explicit schema (no inference), keeps only the rows a
join can use and returns the columns the enrichment needs. Lookups may come
as Parquet or as the published CSV files: airports with a header, aircraft
and airlines positional without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.codes import decimal_or_null, text_or_null
from aerolens.schemas import AIRCRAFT_SCHEMA, AIRLINES_SCHEMA, AIRPORTS_SCHEMA
from aerolens.sources.headers import read_csv_by_header

# Continent code to display name; any other code has no label.
CONTINENT_NAMES = {
    "NA": "North America",
    "SA": "South America",
    "EU": "Europe",
    "AS": "Asia",
    "AF": "Africa",
    "OC": "Australia",
}


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` with an explicit schema in Parquet or CSV form.

    CSV defaults: comma separator, ``"`` as both quote and escape (a doubled
    quote is one quote), line breaks allowed inside quotes, no header, no null
    marker; ``options`` override them. With a header, each file's own first
    line says where its columns are: their order does not matter, unknown ones
    are ignored and missing ones are NULL.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        opts = {"sep": ",", "quote": '"', "escape": '"', "header": "false", "mode": "PERMISSIVE", "multiLine": "true"}
        opts.update({k: str(v) for k, v in options.items()})
        if opts["header"].lower() == "true":
            return read_csv_by_header(spark, path, schema, opts)
        return reader.options(**opts).csv(path)
    return reader.options(**options).format(fmt).load(path)


def read_airports(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Airports with a usable IATA code and continent, coordinates as DOUBLE.

    Repeated IATA codes stay as separate rows. A coordinate that is not a
    plain decimal number (empty, ``abc``, ``N/A``, comma decimal) is NULL.
    """
    if fmt == "csv":
        options.setdefault("header", "true")
    raw = read_table(spark, path, AIRPORTS_SCHEMA, fmt, **options)
    return airports_lookup(raw)


def import_airports(spark: SparkSession, path: str) -> DataFrame:
    """The whole airport table from CSV files with headers, all columns but ``id`` as text.

    Text comes back as written, ``NA`` included; only missing and empty fields are NULL.
    """
    raw = read_table(spark, path, AIRPORTS_SCHEMA, "csv", header="true")
    return raw.select("id", *[F.nullif(c, F.lit("")).alias(c) for c in AIRPORTS_SCHEMA.names[1:]])


def airports_lookup(raw: DataFrame) -> DataFrame:
    """Project the raw airport table onto the lookup used by the joins."""
    return raw.where(
        F.col("iata_code").isNotNull() & (F.col("iata_code") != "") & F.col("continent").isNotNull()
    ).select(
        "id",
        "iata_code",
        "continent",
        decimal_or_null("latitude_deg").alias("latitude_deg"),
        decimal_or_null("longitude_deg").alias("longitude_deg"),
    )


def read_aircraft(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Aircraft models keyed by ICAO type designator (``aircraft_code``).

    Rows without a designator (NULL, empty or the marker ``\\N``) are dropped;
    a designator shared by several models gives several rows.
    """
    raw = read_table(spark, path, AIRCRAFT_SCHEMA, fmt, **options)
    return aircraft_lookup(raw)


def aircraft_lookup(raw: DataFrame) -> DataFrame:
    code = F.col("icao_code")
    return raw.where(code.isNotNull() & ~code.isin("", "\\N")).select(
        "aircraft_name", code.alias("aircraft_code"), "manufacturer"
    )


def read_airlines(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Airlines with at least one code, missing markers turned to NULL.

    ``\\N`` and the empty string mean NULL in name, codes and country; other
    text such as ``-`` or ``N/A`` is kept, so it matches the feed literally.
    Defunct airlines stay: their reused IATA codes still match flights.
    """
    raw = read_table(spark, path, AIRLINES_SCHEMA, fmt, **options)
    return airlines_lookup(raw)


def airlines_lookup(raw: DataFrame) -> DataFrame:
    df = raw.select(
        "airline_id",
        text_or_null("name").alias("airline_name"),
        text_or_null("iata").alias("airline_iata"),
        text_or_null("icao").alias("airline_icao"),
        text_or_null("country").alias("airline_country"),
        F.coalesce(F.col("active") == "Y", F.lit(False)).alias("active"),
    )
    return df.where(F.col("airline_iata").isNotNull() | F.col("airline_icao").isNotNull())


def continent_name(code: Column | str, names: dict[str, str] | None = None) -> Column:
    """Label a continent code; codes outside ``names`` give NULL."""
    code = F.col(code) if isinstance(code, str) else code
    names = CONTINENT_NAMES if names is None else names
    expr = None
    for k, v in names.items():
        expr = (F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v)))
    return expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")


def continent_lookup(spark: SparkSession, names: dict[str, str] | None = None) -> DataFrame:
    """The continent labels as a two-column table (continent, continent_name)."""
    names = CONTINENT_NAMES if names is None else names
    return spark.createDataFrame(
        [(k, v) for k, v in names.items()], "continent STRING, continent_name STRING"
    )
