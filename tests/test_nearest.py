"""The nearest place equals a search through all candidates."""

import math
import random

from starforge.operators.nearest import nearest_places

COLUMNS = "code STRING, longitude DOUBLE, latitude DOUBLE"


def km(a, b):
    def point(place):
        lon, lat = map(math.radians, place[1:])
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 2 * 6371 * math.asin(min(1, math.dist(point(a), point(b)) / 2))


def test_nearest_equals_brute_force(spark):
    rng = random.Random(5)
    # Clusters a few km wide, some places far from all candidates, and both sides of the date line.
    spots = [(f"c{i:03}", rng.choice([-179.99, 179.99, 0.0, -90.0, 12.5]) + rng.gauss(0, 0.1), rng.gauss(40, 0.2))
             for i in range(150)]
    places = [(f"p{i:03}", rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(100)]
    places += [(f"q{i:03}", lon + rng.gauss(0, 0.05), lat) for i, (_, lon, lat) in enumerate(spots[:100])]
    got = nearest_places(spark.createDataFrame(places, COLUMNS), spark.createDataFrame(spots, COLUMNS), "code")
    found = {r.code: r for r in got.collect()}
    assert len(found) == len(places)
    for place in places:
        best = min(spots, key=lambda spot: km(place, spot))
        assert found[place[0]].nearest == best[0]
        assert math.isclose(found[place[0]].distance_km, km(place, best), rel_tol=1e-6, abs_tol=1e-4)


def test_ties_and_missing_locations(spark):
    spots = spark.createDataFrame([("b", 10.0, 5.0), ("a", 10.0, 5.0), ("c", None, 5.0)], COLUMNS)
    places = spark.createDataFrame([("p", 10.0, 5.0), ("q", -170.0, -5.0), ("r", 10.0, None)], COLUMNS)
    found = {r.code: (r.nearest, round(r.distance_km)) for r in nearest_places(places, spots, "code").collect()}
    assert found == {"p": ("a", 0), "q": ("a", round(math.pi * 6371))}
    assert nearest_places(places, spots.limit(0), "code").isEmpty()
