"""Neighbours on the globe without comparing all pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """A position in degrees as a point (x, y, z) on the sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def within_distance(places: DataFrame, km: float, id: str = "uid", keep: tuple[str, ...] = ()) -> DataFrame:
    """All ordered pairs of places at most ``km`` apart, each place with itself included.

    Takes ``id``, ``latitude`` and ``longitude``.  Returns ``id``, ``other`` and the other's ``keep`` columns.

    The places lie in a grid of cubes around the globe whose edge is the straight line for that
    distance, so a neighbour is always in the same cube or one beside it.  Poles and the 180th
    meridian need no special care.  Each place is sent to the cubes around its own and joined there.
    """
    chord = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)
    edge = max(chord, 1e-6) * (1 + 1e-9)
    axes = ["x", "y", "z"]
    at = places.select(id, *keep, *(c.alias(a) for a, c in zip(axes, unit_vector(F.col("latitude"), F.col("longitude")))))
    cube = lambda a, step=0: (F.floor(F.col(a) / edge) + step).alias(f"cube_{a}")
    right = at.select(F.col(id).alias("other"), *keep, *(F.col(a).alias(f"other_{a}") for a in axes), *(cube(a) for a in axes))
    left = at.select(id, *axes)
    for a in axes:
        left = left.select("*", F.explode(F.array(*(F.lit(s) for s in (-1, 0, 1)))).alias("step")).withColumn(f"cube_{a}", cube(a, F.col("step"))).drop("step")
    apart = sum(((F.col(a) - F.col(f"other_{a}")) ** 2 for a in axes), F.lit(0.0))
    near = left.join(right, [f"cube_{a}" for a in axes]).where(F.sqrt(apart) <= chord + 1e-12)
    return near.select(id, "other", *keep)
