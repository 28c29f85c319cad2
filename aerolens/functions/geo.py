"""Great-circle geometry as native column expressions."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for every route distance, in kilometres.
EARTH_RADIUS_KM = 6373.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)`` is held inside
    [0, 1] so rounding near antipodes never yields NaN, and the result is
    ``2R·atan2(√h, √(1−h))``. NULL when any coordinate is NULL; symmetric in
    its endpoints; 0 for equal points.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def initial_bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing in degrees [0, 360) from point 1 towards point 2."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    y = F.sin(dlon) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlon)
    return F.pmod(F.degrees(F.atan2(y, x)) + 360.0, F.lit(360.0))


# Places along each axis of the cube grid; neighbours differ by 1 in each of its three digits.
_AXIS = 1 << 16


def cube_cell(lat, lon, side_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Number of the cube of ``side_km`` that holds a point of the sphere, as LONG.

    A straight line is never longer than the arc between its ends, so points
    within ``side_km`` of each other lie in the same or in adjacent cubes:
    their numbers differ by one of :func:`adjacent_cubes`. This holds at the
    poles and across the 180° meridian, where grids of degrees need special cases.
    """
    x, y, z = (F.floor(a) + _AXIS // 2 for a in _cube_axes(lat, lon, side_km, radius_km))
    return (x * _AXIS + y) * _AXIS + z


def _cube_axes(lat, lon, side_km: float, radius_km: float) -> list[Column]:
    """Place of a point along the three axes, in cube sides."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return [a * F.lit(radius_km / side_km) for a in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def cubes_within(lat, lon, within_km: float, side_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Differences from a point's cube to itself and to the adjacent cubes that may hold points ``within_km`` of it.

    Only one of each opposite two differences is used: pairs of points then meet once.
    """
    places, reach = [a - F.floor(a) for a in _cube_axes(lat, lon, side_km, radius_km)], within_km / side_km * (1 + 1e-6)
    near = {-1: lambda p: p <= reach, 0: lambda p: F.lit(True), 1: lambda p: p >= 1 - reach}
    steps = []
    for x, y, z in itertools.product((-1, 0, 1), repeat=3):
        if (step := (x * _AXIS + y) * _AXIS + z) >= 0:
            steps.append(F.when(near[x](places[0]) & near[y](places[1]) & near[z](places[2]), F.lit(step).cast("long")))
    return F.array_compact(F.array(*steps))


def adjacent_cubes() -> list[int]:
    """Differences between a cube's number and those of its 26 neighbours and itself."""
    return [(x * _AXIS + y) * _AXIS + z for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
