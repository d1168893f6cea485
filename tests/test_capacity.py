"""Filling cities against going through all pairs by distance."""

import math
import os
import random

import pytest
from tidemark.plans import catalog

PLACES = "type string, id long, lat double, lon double, people int"
CITIES = "city_type string, city_id long, lat double, lon double, room int"


def by_distance(places, cities):
    left = {(t, i): n for t, i, _, _, n in places if (n or 0) > 0}
    room = {(t, i): n or 0 for t, i, _, _, n in cities}
    pairs = sorted(
        (math.sqrt((a - c) ** 2 + (b - d) ** 2), t, i, ct, ci)
        for t, i, a, b, _ in places for ct, ci, c, d, _ in cities if (t, i) in left
    )
    moved = []
    for distance, t, i, ct, ci in pairs:
        n = min(left[t, i], room[ct, ci])
        if n > 0:
            moved.append((t, i, ct, ci, distance, n))
            left[t, i] -= n
            room[ct, ci] -= n
    return sorted(moved + [(t, i, None, None, None, n) for (t, i), n in left.items() if n], key=repr)


def test_relocation_of_a_whole_map(spark, data_root):
    folder = f"{data_root}/odd"
    run = catalog._corrected(spark, folder)
    at = {(r.type, r.id): (r.lat, r.lon) for r in run.flooded.collect()}
    places = [(r.type, r.id, *at[r.type, r.id], r.num_evacuees) for r in run.plan.collect() if r.share != "harbour"]
    cities = [(r.type, r.id, r.lat, r.lon, r.num_evacuees) for r in run.cities.collect()]
    found = catalog.capacity_limited_relocation(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == by_distance(places, cities) and len(found) > 50
