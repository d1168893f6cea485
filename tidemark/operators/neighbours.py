"""Filling elevation gaps from neighbouring cells, and a fitted terrain surface.

About one place in 25 lies in a data gap: its cell has no clean sample.
:func:`fill_from_neighbours` gives it the mean of the nearest cells (in hex
grid steps) that have clean samples; :func:`fit_tile_surfaces` fits a
quadratic surface per one-degree tile from all clean samples and predicts a
height anywhere in the tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geo import cell_axes, cell_from_axes, hex_distance

# Rings searched per round; a round explodes each pending cell into all
# cells of its rings, so later rounds are wider but see far fewer cells.
RING_ROUNDS = ((0, 0), (1, 2), (3, 6), (7, 14), (15, 30), (31, 50))


def ring_cells(cells: DataFrame, first: int, last: int, res: int = 9) -> DataFrame:
    """Every cell at grid distance ``first..last`` from each ``cell``, with
    that distance as ``ring``.  In doubled coordinates a cell at row offset
    ``dr`` and column offset ``dc`` (same parity) lies ``|dr|`` steps away when
    ``|dc| <= |dr|`` and ``(|dc| + |dr|) / 2`` steps away otherwise."""
    col, row = cell_axes("cell")
    dr = F.explode(F.sequence(F.lit(-last), F.lit(last)))
    base = cells.select("cell", col.alias("_c"), row.alias("_r")).select("*", dr.alias("_dr"))
    span = F.lit(2 * last) - F.abs(F.col("_dr"))
    dc = F.explode(F.sequence(-span, span, F.lit(2)))
    out = base.select("*", dc.alias("_dc"))
    ring = hex_distance(F.lit(0), F.lit(0), F.col("_dc"), F.col("_dr")).cast("int")
    return (
        out.select(
            "cell",
            ring.alias("ring"),
            cell_from_axes(F.col("_c") + F.col("_dc"), F.col("_r") + F.col("_dr"), res).alias("neighbour"),
        )
        .where(F.col("ring") >= first)
    )


def fill_from_neighbours(cells: DataFrame, clean_means: DataFrame, state_dir: str, max_ring: int = 50,
                         res: int = 9) -> DataFrame:
    """Per ``cell`` of ``cells``: the smallest ring holding a cell with a clean
    mean and the average of those means; cells with nothing within
    ``max_ring`` are absent.  ``clean_means``: ``cell, mean_elevation``.
    Each round's results are written under ``state_dir``."""
    spark = cells.sparkSession
    pending = cells.select("cell").where(F.col("cell").isNotNull()).distinct()
    pending.write.mode("overwrite").parquet(f"{state_dir}/cells")
    pending = spark.read.parquet(f"{state_dir}/cells")
    n_pending = pending.count()
    # The clean means are read by every round: compute them once.
    clean_means.select(F.col("cell").alias("neighbour"), "mean_elevation").write.mode("overwrite").parquet(
        f"{state_dir}/means"
    )
    means = spark.read.parquet(f"{state_dir}/means")
    found_parts = []
    for i, (first, last) in enumerate(RING_ROUNDS):
        if first > max_ring or n_pending == 0:
            break
        last = min(last, max_ring)
        hits = ring_cells(pending, first, last, res).join(means, "neighbour")
        best = (
            hits.groupBy("cell", "ring")
            .agg(F.avg("mean_elevation").alias("filled_elevation"))
            .groupBy("cell")
            .agg(F.min(F.struct("ring", "filled_elevation")).alias("_b"))
            .select("cell", "_b.ring", "_b.filled_elevation")
        )
        path = f"{state_dir}/round={i}"
        best.write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path)
        found_parts.append(found)
        n_pending -= found.count()
        pending = pending.join(found.select("cell"), "cell", "left_anti")
    if not found_parts:
        return spark.createDataFrame([], "cell bigint, ring int, filled_elevation double")
    result = found_parts[0]
    for part in found_parts[1:]:
        result = result.unionByName(part)
    return result


# ----------------------------------------------------------------------------
# quadratic terrain surface per tile

_TERMS = ("1", "x", "y", "xx", "xy", "yy")


def _features(lat, lon):
    x = lon - F.floor(lon) - 0.5
    y = lat - F.floor(lat) - 0.5
    return {"1": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}


def tile_key(lat, lon):
    return F.concat_ws(":", F.floor(lat).cast("string"), F.floor(lon).cast("string"))


def fit_tile_surfaces(samples: DataFrame, ridge: float = 1e-3) -> DataFrame:
    """Least-squares quadratic ``z ~ 1 + x + y + x^2 + xy + y^2`` per one-degree
    tile (x, y relative to the tile centre), from clean samples.

    The normal equations' sums are ordinary aggregates, so the fit is one
    grouped aggregation over the samples; only the 6 x 6 solve per tile runs
    in pandas, on one row of sums per tile.
    """
    feats = _features(F.col("lat"), F.col("lon"))
    z = F.col("elevation").cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(_TERMS):
        aggs.append(F.sum(feats[a] * z).alias(f"b_{a}"))
        for b in _TERMS[i:]:
            aggs.append(F.sum(feats[a] * feats[b]).alias(f"a_{a}_{b}"))
    # Valid coordinates only, so there are at most 181 x 361 tiles.
    valid = samples.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    sums = valid.groupBy(tile_key(F.col("lat"), F.col("lon")).alias("tile_key")).agg(*aggs)
    schema = "tile_key string, n long, " + ", ".join(f"c_{t} double" for t in _TERMS)

    def solve(pdf):
        import numpy as np
        import pandas as pd

        out = []
        for _, r in pdf.iterrows():
            m = len(_TERMS)
            a = np.zeros((m, m))
            for i, p in enumerate(_TERMS):
                for j, q in enumerate(_TERMS):
                    key = f"a_{p}_{q}" if i <= j else f"a_{q}_{p}"
                    a[i, j] = r[key]
            b = np.array([r[f"b_{t}"] for t in _TERMS])
            n = max(float(r["n"]), 1.0)
            coef = np.linalg.solve(a + ridge * n * np.eye(m), b)
            out.append([r["tile_key"], int(r["n"])] + list(coef))
        return pd.DataFrame(out, columns=["tile_key", "n"] + [f"c_{t}" for t in _TERMS])

    return sums.groupBy("tile_key").applyInPandas(solve, schema)


def predict_surface(points: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Height predicted at each point from its tile's surface (NULL without one).
    There is at most one model row per one-degree tile of valid coordinates
    (181 x 361), so the model is broadcast."""
    feats = _features(F.col("lat"), F.col("lon"))
    keyed = points.withColumn("tile_key", tile_key(F.col("lat"), F.col("lon")))
    pred = sum((F.col(f"c_{t}") * feats[t] for t in _TERMS), F.lit(0.0))
    return keyed.join(F.broadcast(surfaces), "tile_key", "left").select(
        *points.columns, pred.alias("predicted_elevation"), F.col("n").alias("model_samples")
    )
