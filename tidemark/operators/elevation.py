"""Elevation: per-cell means, the place lookup and sample quality reports.

The samples are the largest input (a raster covering the whole study area),
so every operator here aggregates before it joins: a per-cell mean is a
grouped aggregate that Spark computes partially in each scan task, which
turns tens of samples per cell into one partial row before the shuffle and
defuses hot cells and tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geo import hex_cell, with_hex_cell
from tidemark.settings import Box
from tidemark.sources.published import publish
from tidemark.sources.readers import box_filter

NODATA = -9999
# Plausible terrain heights in metres; anything outside is a spike or an error.
PLAUSIBLE_MIN = -500
PLAUSIBLE_MAX = 9000


def is_clean(elevation: str = "elevation"):
    e = F.col(elevation)
    return e.isNotNull() & (e != NODATA) & e.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX)


def hex_cell_index(samples: DataFrame, places: DataFrame, res: int = 9) -> DataFrame:
    """Every sample and every place with its cell id, tagged by source."""
    s = samples.select(F.lit("sample").alias("source"), "lat", "lon")
    p = places.select(F.lit("place").alias("source"), "lat", "lon")
    return s.unionByName(p).withColumn("cell", hex_cell("lat", "lon", res))


def cell_mean_elevation(samples: DataFrame, box: Box, res: int = 9) -> DataFrame:
    """Plain mean of the samples strictly inside the box, per cell.

    Repeated rows each count and no-data values are averaged in, as the
    legacy job does; ``samples`` is the number of rows in the cell.
    """
    return (
        with_hex_cell(box_filter(samples.select("lat", "lon", "elevation"), box), res=res)
        .select("cell", "elevation")
        .groupBy("cell")
        .agg(F.avg("elevation").alias("elevation"), F.count(F.lit(1)).alias("samples"))
    )


# Up to this many distinct place cells (8 bytes each) are broadcast to the
# sample scan, so only samples in cells that hold a place are aggregated.
BROADCAST_CELLS = 4_000_000


def cell_means_for_places(places: DataFrame, samples: DataFrame, box: Box, res: int = 9) -> DataFrame:
    """Per-cell means (as :func:`cell_mean_elevation`) for the cells that hold a place.

    The distinct place cells are counted first; when there are at most
    ``BROADCAST_CELLS`` of them they are broadcast and semi-joined to the
    samples right after the scan, so the aggregation and its shuffle see only
    the samples that can matter.  Above the limit the plain per-cell
    aggregate is used (still partial before the shuffle).
    """
    cells = places.select(hex_cell("lat", "lon", res).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    boxed = with_hex_cell(box_filter(samples.select("lat", "lon", "elevation"), box), res=res).select(
        "cell", "elevation"
    )
    if cells.count() <= BROADCAST_CELLS:
        boxed = boxed.join(F.broadcast(cells), "cell", "left_semi")
    return boxed.groupBy("cell").agg(F.avg("elevation").alias("elevation"), F.count(F.lit(1)).alias("samples"))


def place_elevation(places: DataFrame, cell_means: DataFrame, res: int = 9) -> DataFrame:
    """Each place with the mean elevation of its cell, NULL without samples.

    A left equi-join on the cell id: both sides are shuffled on the cell (or
    the cell means broadcast when Spark measures them small); a cell shared by
    many places is a skewed key that adaptive execution splits.
    """
    keyed = places.withColumn("_cell", hex_cell("lat", "lon", res))
    means = cell_means.select(F.col("cell").alias("_cell"), "elevation")
    return keyed.join(means, "_cell", "left").drop("_cell")


def cell_elevation_stats(samples: DataFrame, res: int = 9) -> DataFrame:
    """Clean statistics per cell over all samples (no box).  Exact repeated rows
    count once; valid samples exclude NULL, -9999 and implausible heights."""
    distinct = samples.select("lat", "lon", "elevation").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).distinct()
    valid = is_clean()
    e = F.when(valid, F.col("elevation"))
    return (
        with_hex_cell(distinct, res=res)
        .groupBy("cell")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count(e).alias("valid"),
            F.count(F.when(F.col("elevation") == NODATA, 1)).alias("nodata"),
            F.min(e).alias("min_elevation"),
            F.max(e).alias("max_elevation"),
            F.avg(e).alias("mean_elevation"),
            F.stddev_pop(e).alias("stddev_elevation"),
        )
    )


def sample_problem():
    e = F.col("elevation")
    return (
        F.when(e.isNull(), "null")
        .when(e == NODATA, "nodata")
        .when((e < PLAUSIBLE_MIN) | (e > PLAUSIBLE_MAX), "implausible")
    )


def nodata_sample_quarantine(samples: DataFrame) -> DataFrame:
    """Samples that cannot be trusted, with the reason; the rest are the clean set."""
    return samples.select("lat", "lon", "elevation", "tile", sample_problem().alias("problem")).where(
        F.col("problem").isNotNull()
    )


def clean_samples(samples: DataFrame) -> DataFrame:
    return samples.where(is_clean())


def write_sample_quarantine(samples: DataFrame, out_dir: str) -> None:
    """Publish the quarantined and the clean samples as two tables that change together."""
    publish({"quarantined": nodata_sample_quarantine(samples), "clean": clean_samples(samples)}, out_dir)


def conflicting_samples(samples: DataFrame) -> DataFrame:
    """Grid points sampled more than once; ``conflict`` when heights differ."""
    e = F.col("elevation")
    return (
        samples.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(e).alias("heights"),
            F.min(e).alias("min_elevation"),
            F.max(e).alias("max_elevation"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflict", F.col("heights") > 1)
    )


def tile_sample_density(samples: DataFrame, box: Box) -> DataFrame:
    """Rows, distinct points and in-box rows per source tile, and each tile's
    share of all rows (the tile skew to expect when partitioning)."""
    inside = (
        (F.col("lat") > box.lat_min)
        & (F.col("lat") < box.lat_max)
        & (F.col("lon") > box.lon_min)
        & (F.col("lon") < box.lon_max)
    )
    # Distinct points per tile: reduce to distinct (tile, lat, lon) first, a
    # partial aggregation, then count; both levels spread a hot tile over tasks.
    points = (
        samples.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("tile", "lat", "lon")
        .distinct()
        .groupBy("tile")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    rows = samples.groupBy("tile").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(inside, 1)).alias("in_box")
    )
    total = rows.agg(F.sum("rows")).first()[0] or 0
    return (
        rows.join(points, "tile", "left")
        .select(
            "tile",
            "rows",
            F.coalesce("points", F.lit(0)).cast("long").alias("points"),
            (F.col("rows") / F.lit(float(total))).alias("share"),
            "in_box",
        )
    )


def approx_distinct_cells_per_tile(
    samples: DataFrame, res: int = 9, rsd: float = 0.01, exact_below: int = 2000
) -> DataFrame:
    """Distinct cells per tile: a HyperLogLog++ estimate (relative standard
    deviation ``rsd``, one fixed-size sketch per tile), replaced by the exact
    count for tiles whose estimate is under ``exact_below``.

    Small tiles are where a sketch's absolute error shows, and they are cheap
    to count exactly.  Tiles are one-degree squares, so there are at most
    64,800 of them and the list of small tiles is safe to broadcast.
    """
    cells = samples.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "tile", hex_cell("lat", "lon", res).alias("cell")
    )
    estimate = cells.groupBy("tile").agg(F.approx_count_distinct("cell", rsd).alias("estimate"))
    small = estimate.where(F.col("estimate") < exact_below).select("tile")
    exact = (
        cells.join(F.broadcast(small), "tile", "left_semi")
        .distinct()
        .groupBy("tile")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimate.join(exact, "tile", "left").select(
        "tile", F.coalesce("exact", "estimate").cast("long").alias("cells_estimate")
    )


def approx_elevation_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of clean elevation per tile
    (Greenwald-Khanna summaries, rank error about 1/accuracy)."""
    return (
        samples.where(is_clean())
        .groupBy("tile")
        .agg(
            F.count(F.lit(1)).alias("clean_samples"),
            F.percentile_approx("elevation", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "tile",
            "clean_samples",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )
