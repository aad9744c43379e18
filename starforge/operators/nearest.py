"""Nearest neighbour by great-circle distance, as two equi-joins on grid cells.

Places are points on the unit sphere, and cubes of doubling side divide the space
around it. The smallest cube that a place shares with any candidate bounds the
distance to the nearest one by its diagonal, so that one lies in the cubes of
twice the side around the place. Only candidates in those are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Cube sides are 2^level Earth radii: from about 0.8 km up to one cube around the whole sphere.
FINEST_LEVEL, COARSEST_LEVEL = -13, 2


def _cell(level: Column, *shifts: Column) -> Column:
    """The cube of side 2^level that holds the point ``(x, y, z)``, moved by whole cubes."""
    shifts = shifts or (F.lit(0),) * 3
    return F.struct(level.alias("level"), *[
        (F.floor((F.col(axis) + 1) / F.pow(F.lit(2.0), level)) + shift).alias(axis)
        for axis, shift in zip("xyz", shifts)
    ])


def _on_sphere(places: DataFrame) -> DataFrame:
    lon, lat = F.radians("longitude"), F.radians("latitude")
    points = places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    return points.where(~F.isnan(F.col("x") + F.col("y") + F.col("z")))


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in km between two places given in degrees (haversine formula)."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_places(places: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """``(key, nearest, distance_km)``: each place's nearest candidate; ties go to the smallest key.

    Both inputs have ``key``, ``longitude`` and ``latitude`` in degrees. Places without a
    location take no part. Candidates at one location count as one, the smallest key.
    """
    levels = F.explode(F.sequence(F.lit(FINEST_LEVEL), F.lit(COARSEST_LEVEL)))
    places = _on_sphere(places)
    spots = _on_sphere(candidates.groupBy("longitude", "latitude").agg(F.min(key).alias("nearest")))
    spots = spots.withColumn("level", levels).withColumn("cell", _cell(F.col("level")))

    shared = places.withColumn("level", levels).withColumn("cell", _cell(F.col("level"))).join(
        spots.select("cell").distinct(), "cell", "left_semi")
    level = F.least(F.min("level") + 1, F.lit(COARSEST_LEVEL))
    search = shared.groupBy(key, "longitude", "latitude", "x", "y", "z").agg(level.alias("level"))
    for axis in "xyz":
        search = search.withColumn(f"d{axis}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    around = _cell(F.col("level"), F.col("dx"), F.col("dy"), F.col("dz"))
    search = search.select(key, "longitude", "latitude", around.alias("cell"))

    spots = spots.select("cell", "nearest", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    found = search.join(spots, "cell")
    km = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
    best = found.groupBy(key).agg(F.min(F.struct(km.alias("distance_km"), "nearest")).alias("best"))
    return best.select(key, "best.nearest", "best.distance_km")
