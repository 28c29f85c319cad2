"""Joins of positions on the sphere: pairs close together, and the nearest place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.geo import EARTH_RADIUS_KM, adjacent_cubes, cube_cell, cubes_within, haversine_km

#: Cube sides tried in turn by :func:`with_nearest`. The last cubes are wider than the sphere, so every place is adjacent.
SEARCH_SIDES_KM = (50.0, 250.0, 1500.0, 2.1 * EARTH_RADIUS_KM)

#: Side of a cell in :func:`close_pairs`, in search distances: wider cells need fewer copies of a row and more comparisons.
CELL_WIDTHS = 2


def close_pairs(points: DataFrame, group: str, key: str, lat: str, lon: str, within_km: float, keep: Sequence[str]) -> DataFrame:
    """Pairs of rows of one ``group`` less than ``within_km`` apart, each pair once.

    Returns ``group``, ``distance_km`` and, with suffixes ``_a`` and ``_b``,
    ``key`` and the columns ``keep``; ``key_a`` is the smaller key. Rows meet by
    equality of group and grid cell, so only neighbours are compared. A row is
    copied only to cells that are near enough to hold a partner.
    """
    side = CELL_WIDTHS * within_km
    here = points.select(group, cube_cell(lat, lon, side).alias("_cell"), F.struct(key, lat, lon, *keep).alias("p"))
    around = here.select(group, F.explode(cubes_within(f"p.{lat}", f"p.{lon}", within_km, side)).alias("_step"), "_cell", F.col("p").alias("q"))
    around = around.select(group, (F.col("_cell") + F.col("_step")).alias("_cell"), "_step", "q")
    once = (F.col("_step") != 0) & (F.col(f"p.{key}") != F.col(f"q.{key}")) | (F.col(f"p.{key}") < F.col(f"q.{key}"))
    ordered = F.col(f"p.{key}") < F.col(f"q.{key}")
    met = here.join(around, [group, "_cell"]).where(once).select(
        group, F.when(ordered, F.col("p")).otherwise(F.col("q")).alias("a"), F.when(ordered, F.col("q")).otherwise(F.col("p")).alias("b")
    )
    met = met.withColumn("distance_km", haversine_km(f"a.{lat}", f"a.{lon}", f"b.{lat}", f"b.{lon}"))
    named = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in (key, *keep)]
    return met.where(F.col("distance_km") < within_km).select(group, *named, "distance_km")


def _places_by_cell(places: DataFrame, code: str, lat: str, lon: str, side_km: float, name: str) -> DataFrame:
    """Per cell of the grid, all places in it and in the cells around it."""
    steps = F.array(*[F.lit(s).cast("long") for s in adjacent_cubes()])
    spread = places.select(F.struct(code, lat, lon).alias("p"), cube_cell(lat, lon, side_km).alias("_at"), F.explode(steps).alias("_step"))
    return spread.groupBy((F.col("_at") + F.col("_step")).alias("_cell")).agg(F.collect_set("p").alias(name))


def with_nearest(points: DataFrame, lat: str, lon: str, places: DataFrame, code: str, place_lat: str, place_lon: str) -> DataFrame:
    """Add ``nearest``, a struct of ``km`` and ``code``: the nearest place, however far.

    Equally near places go to the smallest code; without any place, or without
    a position, it is NULL. Each point looks up the places around its grid
    cell. A place found within one cell's side is surely the nearest; only
    other points go on to the next, wider grid. Points are never shuffled or
    copied while the table of places is small enough to be broadcast.
    """
    places = places.where(F.col(place_lat).isNotNull() & F.col(place_lon).isNotNull())

    def closest(found: str) -> Column:
        return F.array_min(F.transform(found, lambda p: F.struct(haversine_km(lat, lon, p[place_lat], p[place_lon]).alias("km"), p[code].alias("code"))))

    out = points.withColumn("nearest", F.lit(None).cast("struct<km: double, code: string>"))
    for i, side in enumerate(SEARCH_SIDES_KM):
        name = f"_places{i}"
        known = F.coalesce(F.col("nearest.km") <= (SEARCH_SIDES_KM[i - 1] if i else 0.0), F.lit(False))
        out = out.withColumn("_cell", F.when(~known, cube_cell(lat, lon, side)))
        out = out.join(_places_by_cell(places, code, place_lat, place_lon, side, name), "_cell", "left")
        out = out.withColumn("nearest", F.when(known, F.col("nearest")).otherwise(closest(name))).drop("_cell", name)
    return out
