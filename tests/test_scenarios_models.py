"""Scenario batches against separate runs, gap filling against brute force, model accuracy."""

import math
import random

from pyspark.sql import functions as F
from tidemark.functions.geo import cell_axes, hex_cell
from tidemark.operators import neighbours as nb
from tidemark.settings import Scenario
from tidemark.sources.schemas import SCENARIO_SCHEMA


def _requests(spark):
    # Made-up run requests: three valid, two invalid.
    rows = [
        (1, "10", "test", 50.0, 54.0, 3.0, 8.0, "a"),
        (2, " 35 ", "test", 50.0, 54.0, 3.0, 8.0, "b"),
        (3, "10", "test", 51.8, 52.6, 3.0, 8.0, "c"),
        (4, "ten", "test", 50.0, 54.0, 3.0, 8.0, "d"),
        (5, "10", "test", 54.0, 50.0, 3.0, 8.0, "e"),
    ]
    return spark.createDataFrame(rows, SCENARIO_SCHEMA)


def _grid_distance(c1, r1, c2, r2):
    dc, dr = abs(c1 - c2), abs(r1 - r2)
    return dr if dc <= dr else (dc + dr) // 2


def test_neighbour_fill_matches_brute_force(spark, scratch):
    rnd = random.Random(5)
    # Made-up clean cell means scattered over a small area, and query cells around them.
    pts = [(52 + rnd.random() * 0.05, 4 + rnd.random() * 0.05) for _ in range(40)]
    df = spark.createDataFrame([(a, b, float(rnd.randint(-5, 30))) for a, b in pts], "lat double, lon double, m double")
    means = df.select(hex_cell("lat", "lon").alias("cell"), "m").groupBy("cell").agg(F.avg("m").alias("mean_elevation"))
    queries = spark.createDataFrame([(52 + rnd.random() * 0.08, 4 + rnd.random() * 0.08) for _ in range(30)],
                                    "lat double, lon double").select(hex_cell("lat", "lon").alias("cell")).distinct()
    got = {r.cell: (r.ring, r.filled_elevation) for r in nb.fill_from_neighbours(queries, means, f"{scratch}/fill").collect()}
    c, r = cell_axes("cell")
    mrows = means.select("cell", c.alias("c"), r.alias("r"), "mean_elevation").collect()
    qrows = queries.select("cell", c.alias("c"), r.alias("r")).collect()
    for q in qrows:
        ds = [(_grid_distance(q.c, q.r, m.c, m.r), m.mean_elevation) for m in mrows]
        k = min(d for d, _ in ds)
        if k > 50:
            assert q.cell not in got
            continue
        vals = [v for d, v in ds if d == k]
        assert got[q.cell][0] == k
        assert math.isclose(got[q.cell][1], sum(vals) / len(vals), rel_tol=1e-9)


def test_surface_fit_beats_tile_mean_on_held_out_samples(spark, data_root):
    from tidemark.operators.elevation import clean_samples
    from tidemark.sources.readers import read_elevation_samples

    samples = clean_samples(read_elevation_samples(spark, f"{data_root}/sf0.01/elevation_samples.parquet"))
    keyed = samples.withColumn("_h", F.abs(F.xxhash64("lat", "lon")) % 10)
    train, test = keyed.where("_h > 0").drop("_h"), keyed.where("_h = 0").drop("_h")
    model = nb.fit_tile_surfaces(train)
    pred = nb.predict_surface(test, model).where(F.col("predicted_elevation").isNotNull())
    tile_mean = train.groupBy(nb.tile_key(F.col("lat"), F.col("lon")).alias("tile_key")).agg(F.avg("elevation").alias("mu"))
    scored = pred.withColumn("tile_key", nb.tile_key(F.col("lat"), F.col("lon"))).join(tile_mean, "tile_key")
    err = scored.agg(
        F.sqrt(F.avg((F.col("predicted_elevation") - F.col("elevation")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("mu") - F.col("elevation")) ** 2)).alias("baseline"),
    ).first()
    assert err.model < err.baseline
