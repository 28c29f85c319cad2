"""Indicators of the archived raw zone, stored by day like those of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.plans.enrich import PREPARED_COLUMNS, enrich_prepared
from aerolens.plans.indicators import SEVEN_INDICATORS
from aerolens.schemas import ARCHIVED_FIELDS
from aerolens.sources.archive import tech_day_text
from aerolens.sources.flights import clean_flights

# Which columns of each indicator say what a result is about, and its value.
RESULT_COLUMNS = {
    "top_airline": (None, "airline_name", "nb_flights"),
    "top_regional_airline": ("continent_code", "airline_name", "number_of_flights"),
    "longest_active_flight": (None, "id", "distance"),
    "mean_distance_by_continent": ("continent_code", None, "distance_mean"),
    "top_aircraft_model": (None, "aircraft", "number_of_flights"),
    "top_models_per_airline": ("airline_name", "aircraft_name", "number_of_flights"),
    "airport_imbalance": (None, "airport_iata", "difference"),
}
BACKFILL_SCHEMA = "tech_day STRING, snapshot_dir STRING, indicator STRING, category STRING, subject STRING, value DOUBLE"


def enrich_archive(parsed: DataFrame, airports: DataFrame, aircraft: DataFrame, airlines: DataFrame) -> DataFrame:
    """Enriched rows of parsed archive lines; ``snapshot_ts`` holds the snapshot's folder.

    Rows of one folder that agree in every archived column are one delivery.
    """
    fields = [name for name, _ in ARCHIVED_FIELDS]
    rows = clean_flights(parsed).select(F.col("snapshot_dir").alias("snapshot_ts"), *fields).distinct()
    return enrich_prepared(rows.select(*PREPARED_COLUMNS), airports, aircraft, airlines)


def indicator_results(enriched: DataFrame) -> DataFrame:
    """All seven indicators of :func:`enrich_archive` rows as one long table, each result once."""
    out = None
    for name, indicator in SEVEN_INDICATORS.items():
        category, subject, value = (F.lit(None) if c is None else F.col(c) for c in RESULT_COLUMNS[name])
        rows = indicator(enriched).select(
            tech_day_text(F.col("snapshot_ts")).alias("tech_day"), F.col("snapshot_ts").alias("snapshot_dir"), F.lit(name).alias("indicator"),
            category.cast("string").alias("category"), subject.cast("string").alias("subject"), value.cast("double").alias("value"),
        ).distinct()
        out = rows if out is None else out.unionByName(rows)
    return out


def store_results(spark: SparkSession, results: DataFrame, target: str) -> DataFrame:
    """Replace the days that ``results`` holds in the table at ``target``; return the whole table."""
    (
        results.hint("rebalance", "tech_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("tech_day").parquet(target)
    )
    return spark.read.schema(BACKFILL_SCHEMA).parquet(target)
