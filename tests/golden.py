"""A hand-worked case of 16 map objects with samples on them.

Sea level 10, box (50, 54, 3, 8).  Each sample sits exactly on its object and
the objects are far apart, so the answer does not depend on the cell grid.
The names are made up for the test.
"""


from tidemark.settings import Box, Scenario
from tidemark.sources.schemas import ELEVATION_SCHEMA, MAP_OBJECT_SCHEMA

SCENARIO = Scenario(10, Box(50.0, 54.0, 3.0, 8.0))

# id, name, place, population, harbour, lat, lon, sample elevations
OBJECTS = [
    (1, "Highburg", "city", "100000", None, 52.0, 6.0, [40, 60]),
    (2, "Eastburg", "city", "50000", None, 52.0, 7.0, [30]),
    (3, None, None, None, "yes", 52.0, 4.0, []),
    (4, "Lowtown", "town", "1001", None, 52.0, 4.5, [-2, 4]),
    (5, "Edgeville", "village", "400", None, 52.0, 5.0, [9, 11]),
    (6, "Midway", "hamlet", "80", None, 52.0, 6.5, [0]),
    (7, "Twin", "village", "200", None, 52.25, 4.0, [0]),
    (8, "Twin", "village", "600", None, 53.0, 3.5, [0]),
    (9, "Fuzzy", "town", "ca. 500", None, 51.5, 4.0, [0]),
    (10, "Dryport", "town", "300", "no", 50.5, 3.5, [0]),
    (11, "Nodata", "village", "70", None, 53.5, 7.5, []),
    (12, "Hilltown", "town", "900", None, 51.0, 5.0, [80]),
    (13, "Suburbia", "suburb", "5000", None, 52.5, 5.0, [0]),
    (14, "Nopop", "village", None, None, 52.5, 5.5, [0]),
    (15, "Quay", None, None, "yes", None, None, []),
    (16, "Borderton", "village", "40", None, 50.0, 5.0, [0]),
]


def objects_df(spark, drop_ids=()):
    rows = []
    for oid, name, place, pop, harbour, lat, lon, _ in OBJECTS:
        if oid in drop_ids:
            continue
        tags = {k: v for k, v in (("name", name), ("place", place), ("population", pop), ("harbour", harbour)) if v}
        rows.append((oid, "node", tags, lat, lon, None, None, 1, None, None, None, 1, True))
    return spark.createDataFrame(rows, MAP_OBJECT_SCHEMA)


def samples_df(spark):
    rows = [(lat, lon, e) for _, _, _, _, _, lat, lon, es in OBJECTS if lat is not None for e in es]
    return spark.createDataFrame(rows, ELEVATION_SCHEMA)


def plan_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
