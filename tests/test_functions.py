"""Column functions: population parsing, cell ids and distance."""

import math

import pytest

from tidemark.functions.geo import hex_axes, hex_cell, hex_scales, planar_distance
from tidemark.functions.parse import parse_population, parse_whole_int

POPULATION_CASES = [
    (" 42 ", 42), ("+5", 5), ("12.7", 12), (".5", 0), ("1e3", None), ("1,234", None),
    ("3000000000", None), ("-3", -3), ("12.", 12), ("", None), ("-", None), ("1 234", None),
    ("1.234.567", None), ("ca. 500", None), ("120;132", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("007", 7), (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_population_parse(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in POPULATION_CASES], "raw string")
        got = [r.v for r in df.select(parse_population("raw").alias("v")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [want for _, want in POPULATION_CASES]


def test_sea_level_parse(spark):
    cases = [("12", 12), (" -5 ", -5), ("+8", 8), ("12.5", None), ("twelve", None), ("1e2", None),
             ("", None), (None, None), ("2147483648", None), ("-2147483648", -2147483648)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    assert [r.v for r in df.select(parse_whole_int("s").alias("v")).collect()] == [w for _, w in cases]


def test_hex_scales_at_resolution_nine():
    ku, kv = hex_scales(9)
    assert ku == pytest.approx(12917.461897403817, rel=1e-15)
    assert kv == pytest.approx(14915.800207425653, rel=1e-15)


def _nearest_centre_brute(lat, lon):
    ku, kv = hex_scales(9)
    u = math.radians(lon) * ku
    v = math.sin(math.radians(lat)) * kv
    best = None
    for cu in range(math.floor(u) - 1, math.floor(u) + 3):
        for cv in range(math.floor(v) - 1, math.floor(v) + 3):
            for du, dv in ((0.0, 0.0), (0.5, 0.5)):
                d = (u - cu - du) ** 2 + 3 * (v - cv - dv) ** 2
                if best is None or d < best[0] - 1e-12:
                    best = (d, round(2 * (cu + du)), round(2 * (cv + dv)))
    return best[1], best[2]


def test_cell_is_nearest_centre(spark):
    import random

    rnd = random.Random(7)
    pts = [(50 + rnd.random() * 4, 3 + rnd.random() * 5) for _ in range(300)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    col, row = hex_axes("lat", "lon")
    got = df.select("lat", "lon", col.alias("c"), row.alias("r")).collect()
    for r in got:
        assert (r.c, r.r) == _nearest_centre_brute(r.lat, r.lon)


def test_null_coordinates_give_null_cell(spark):
    df = spark.createDataFrame([(None, 4.0), (52.0, None)], "lat double, lon double")
    assert [r.c for r in df.select(hex_cell("lat", "lon").alias("c")).collect()] == [None, None]


def test_planar_distance(spark):
    df = spark.createDataFrame([(52.0, 4.0, 51.0, 5.0)], "a double, b double, c double, d double")
    got = df.select(planar_distance("a", "b", "c", "d").alias("x")).first().x
    assert got == math.sqrt(2.0)


def test_cell_function_can_be_replaced(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.elevation import cell_mean_elevation
    from tidemark.settings import Box

    # A made-up coarse grid: whole degrees.
    def degrees(lat, lon):
        return (F.floor(lat) * 1000 + F.floor(lon)).cast("long")

    df = spark.createDataFrame([(52.2, 4.1, 1), (52.7, 4.9, 3), (53.1, 4.5, 10)], "lat double, lon double, elevation int")
    got = {r.cell: r.elevation for r in cell_mean_elevation(df, Box(50, 54, 3, 8), degrees).collect()}
    assert got == {52004: 2.0, 53004: 10.0}
