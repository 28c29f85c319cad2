"""Destination imputation and remaining flight time, both learned from the flights themselves.

The route model is a table: for each (operator code, origin), and as fallbacks
for each origin and each operator, it holds the destinations flown and their
distinct-flight counts in one array (an entry per airport at most). A row
missing its destination takes the best entry by how often it is flown and how
well the bearing from the aircraft's position agrees with its heading.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.config import new_work_dir
from aerolens.functions.codes import PLACEHOLDERS
from aerolens.functions.geo import haversine_km
from aerolens.sources.flights import distinct_flight_rows

HEADING_WEIGHT = 2.0


def missing_destination(c: str = "destination_airport_iata"):
    col = F.col(c)
    return col.isNull() | col.isin(*PLACEHOLDERS) | (F.lower(F.trim(col)).isin("", "n/a", "nan"))


def route_counts(known: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct flights per ``keys`` and destination."""
    return known.dropna(subset=keys).groupBy(*keys, "destination_airport_iata").agg(F.countDistinct("id").alias("n"))


def airport_points(airports: DataFrame) -> DataFrame:
    """One position per IATA code (the lowest airport id among rows sharing it)."""
    return airports.where(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()).groupBy("iata_code").agg(
        F.min_by(F.struct("latitude_deg", "longitude_deg"), F.col("id")).alias("p")
    ).select(F.col("iata_code").alias("destination_airport_iata"), F.col("p.latitude_deg").alias("dlat"), F.col("p.longitude_deg").alias("dlon"))


# What a prediction may rest on, best first.
BASES = {
    "airline_origin": ["airline_icao", "origin_airport_iata"],
    "origin": ["origin_airport_iata"],
    "airline": ["airline_icao"],
}
ROUTE_KEYS = BASES["airline_origin"]
#: Rows of one basis that are scored together; a hub's rows make many such blocks.
BLOCK_ROWS = 2000


def route_key(basis: str) -> Column:
    """What a prediction with this basis looks up: the basis and its keys, NULL in place of those it doesn't use."""
    keys = [F.col(k) if k in BASES.get(basis, ()) else F.lit(None).cast("string") for k in ROUTE_KEYS]
    return F.struct(F.lit(basis).alias("basis"), *[key.alias(k) for key, k in zip(keys, ROUTE_KEYS)])


def flown_routes(known: DataFrame, airports: DataFrame) -> DataFrame:
    """Per :func:`route_key`, the destinations flown in order of their codes."""
    points, out = airport_points(airports), None
    for basis, keys in BASES.items():
        flown = F.struct(F.col("destination_airport_iata").alias("destination"), F.log1p("n").alias("weight"), "dlat", "dlon")
        routes = route_counts(known, keys).join(points, "destination_airport_iata", "left").groupBy(*keys)
        routes = routes.agg(F.array_sort(F.collect_list(flown)).alias("flown")).select(route_key(basis).alias("key"), "flown")
        out = routes if out is None else out.unionByName(routes)
    return out


def best_routes(latitude, longitude, heading, weight, dlat, dlon):
    """For every position, the index of the best route and its score; the first of equally good ones.

    A route scores its weight plus HEADING_WEIGHT times the cosine between the
    heading and the bearing to its destination; the cosine of an unknown angle counts as 0.
    """
    lat, lon, head = (np.radians(np.asarray(x, float))[:, None] for x in (latitude, longitude, heading))
    to_lat, to_lon = (np.radians(np.asarray(x, float)) for x in (dlat, dlon))
    at, score = np.empty(len(lat), np.int32), np.empty(len(lat))
    step = max(1, 500_000 // len(to_lat))
    for i in range(0, len(lat), step):
        part = slice(i, i + step)
        turn = to_lon - lon[part]
        east = np.sin(turn) * np.cos(to_lat)
        north = np.cos(lat[part]) * np.sin(to_lat) - np.sin(lat[part]) * np.cos(to_lat) * np.cos(turn)
        length = np.hypot(east, north)
        there = length == 0
        agreement = (np.cos(head[part]) * np.where(there, 1, north) + np.sin(head[part]) * east) / np.where(there, 1, length)
        scores = np.asarray(weight, float) + HEADING_WEIGHT * np.nan_to_num(agreement)
        at[part] = scores.argmax(axis=1)
        score[part] = scores.max(axis=1)
    return at, score


def impute_destinations(known: DataFrame, targets: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per target with its best destination, ties to the smallest code.

    ``basis`` says what the prediction rests on. It is ``none``, with a NULL
    destination, where neither the origin nor the operator has a known route.
    Targets with the same basis are scored in blocks, so the list of its
    routes is joined once a block and a hub's rows spread over all tasks.
    """
    rows = targets.select("id", "snapshot_ts", *ROUTE_KEYS, "latitude", "longitude", F.when(F.col("on_ground") == 0, F.col("heading")).alias("heading"))
    for basis, keys in BASES.items():
        rows = rows.join(known.select(*keys).dropna().distinct().withColumn(f"_by_{basis}", F.lit(True)), keys, "left")
    key = F.coalesce(*[F.when(F.col(f"_by_{basis}"), route_key(basis)) for basis in BASES], route_key("none"))
    row = F.struct("id", "snapshot_ts", *ROUTE_KEYS, "latitude", "longitude", "heading")
    rows = rows.select(key.alias("key"), row.alias("row"))
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("row"), "blocks").alias("block")
    blocks = rows.join(sizes, "key").groupBy("key", block).agg(F.collect_list("row").alias("rows"))
    met = blocks.join(flown_routes(known, airports), "key", "left")

    @F.pandas_udf("at array<int>, score array<double>")
    def best(latitude: pd.Series, longitude: pd.Series, heading: pd.Series, weight: pd.Series, dlat: pd.Series, dlon: pd.Series) -> pd.DataFrame:
        columns = zip(latitude, longitude, heading, weight, dlat, dlon)
        return pd.DataFrame([(None, None) if c[3] is None else best_routes(*c) for c in columns], columns=["at", "score"])

    found = met.withColumn("best", best("rows.latitude", "rows.longitude", "rows.heading", "flown.weight", "flown.dlat", "flown.dlon"))
    each = found.select("key.basis", F.col("flown.destination").alias("codes"), "best", F.posexplode("rows").alias("i", "row"))
    return each.select(
        "row.id", "row.snapshot_ts", *[f"row.{k}" for k in ROUTE_KEYS],
        F.get("codes", F.get("best.at", F.col("i"))).alias("predicted_destination_iata"), F.get("best.score", F.col("i")).alias("score"), "basis",
    )


MODEL_COLUMNS = [
    "id", "snapshot_ts", "airline_icao", "origin_airport_iata", "destination_airport_iata",
    "latitude", "longitude", "heading", "on_ground",
]


def destination_imputation(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Predict the destination of every row that reports none, trained on the rows that do."""
    rows = distinct_flight_rows(flights, MODEL_COLUMNS)
    origin = F.when(~missing_destination("origin_airport_iata"), F.col("origin_airport_iata"))
    rows = rows.withColumn("origin_airport_iata", origin)
    return impute_destinations(rows.where(~missing_destination()), rows.where(missing_destination()), airports)


REMAINING_FEATURES = ["route_known", "dist_km", "hours_at_speed", "ground_speed", "altitude", "vertical_speed"]


def track_rows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airborne rows with their features and the minutes to the last report of their track.

    A feature that is unknown, such as the distance to an unlisted
    destination, counts as 0; ``route_known`` tells the two cases apart.
    """
    rows = distinct_flight_rows(flights.where("id is not null").repartition("id"), [
        "id", "snapshot_ts", "destination_airport_iata", "on_ground", "latitude", "longitude",
        "ground_speed", "altitude", "vertical_speed",
    ])
    rows = rows.withColumn("last_seen", F.max("snapshot_ts").over(Window.partitionBy("id")))
    air = rows.where(F.col("on_ground") == 0).join(airport_points(airports), "destination_airport_iata", "left")
    dist = haversine_km("latitude", "longitude", "dlat", "dlon")
    speed_kmh = F.greatest(F.col("ground_speed") * F.lit(1.852), F.lit(100.0))
    return air.withColumns({
        "route_known": dist.isNotNull().cast("double"),
        "dist_km": dist,
        "hours_at_speed": dist / speed_kmh,
        "minutes_left": (F.unix_seconds("last_seen") - F.unix_seconds("snapshot_ts")) / 60.0,
    }).fillna(0, REMAINING_FEATURES)


def fit_remaining_time(train: DataFrame):
    """Distributed least-squares fit of minutes left on the track features."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=REMAINING_FEATURES, outputCol="features", handleInvalid="skip")
    model = LinearRegression(featuresCol="features", labelCol="minutes_left", regParam=0.01).fit(assembler.transform(train))
    return assembler, model


def remaining_time_estimate(flights: DataFrame, airports: DataFrame, finished_margin_minutes: int = 60) -> DataFrame:
    """Estimated minutes until the last report of its flight, for every airborne row.

    Tracks whose last report is more than ``finished_margin_minutes`` before
    the newest snapshot are finished and train the model. Without any, no
    estimate can be made and the result is empty. The features are written
    once to the shared folder; fitting and estimating read them from there.
    """
    spark, features = flights.sparkSession, track_rows(flights, airports).select("id", "snapshot_ts", "last_seen", "minutes_left", *REMAINING_FEATURES)
    target = new_work_dir(spark, "track_features")
    features.write.parquet(target)
    rows = spark.read.schema(features.schema).parquet(target)
    newest = flights.agg(F.max("snapshot_ts")).first()[0]
    finished = rows.where(F.col("last_seen") < F.lit(newest) - F.expr(f"INTERVAL {int(finished_margin_minutes)} MINUTES"))
    if newest is None or finished.isEmpty():
        return spark.createDataFrame([], "id STRING, snapshot_ts TIMESTAMP, remaining_minutes_est DOUBLE")
    assembler, model = fit_remaining_time(finished)
    scored = model.transform(assembler.transform(rows))
    return scored.select("id", "snapshot_ts", F.greatest(F.col("prediction"), F.lit(0.0)).alias("remaining_minutes_est"))
