"""Exact nearest-neighbour join in planar degrees, without pairing everything.

Pairing every flooded place with every city is quadratic; at continental
scale it is the step that does not finish.  This join buckets both sides
into square cells of side ``h`` and equi-joins each query point with the
targets of its 3 x 3 block of cells.  A target outside the block is more
than ``h`` away, so a best distance of at most ``h`` is final, ties included.
Points not settled are retried with ``2h``, until ``h`` spans the data and
the block holds every target.  The answer does not depend on the starting
``h``, the number of rounds or the partitioning; only the amount of work does.

The search runs over the *distinct positions* of the query side, since the
distance depends on the position alone; callers join the result back to
their rows on ``(lat, lon)``.  Each round's results are written to a folder
under the shared checkpoint directory, which both cuts the lineage and lets
a stopped run resume from its last finished round (a round also keeps the
positions that it leaves open).

Scale notes: the target side is broadcast only when its row count, measured
first, is under ``broadcast_rows``.  Else both sides are shuffled on the bucket,
and the side with fewer rows is the one repeated for the nine cells.  Once the
cells are few enough to broadcast, only targets near an open position are
shuffled: most positions settle early, and whole groups with them.  Positions are
dealt to as many tasks as their candidates need, and candidates are reduced
to winners where they arise: they are neither shuffled nor spilled.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.geo import planar_distance
from tidemark.settings import fresh_work_path

# Cell size factor between rounds: each round's 3 x 3 block spans about
# GROWTH^2 times the area of the previous one.
GROWTH = 2
# Below this many rows the target side of each round is broadcast to the
# scan tasks of the query side; above it both sides are shuffled on the bucket.
BROADCAST_ROWS = 500_000
# Candidates that one task sorts to find the winners: some 200 MB.
CANDIDATES_PER_TASK = 1_000_000
# Safety margin against rounding in floor(x / h) near a bucket boundary.
_SETTLE_MARGIN = 1.0 - 1e-9


def _extents(points: DataFrame, targets: DataFrame, pos: list[str], target_lat: str, target_lon: str,
             group: list[str]):
    """Row counts and bounding boxes of both sides, the box of the central 90%
    of targets in each axis and the (approximate) number of target groups,
    in one job over the union of the two sides."""
    lat, lon = pos[-2], pos[-1]
    side_t = targets.select(
        F.lit(1).alias("_side"), F.col(target_lat).alias("_a"), F.col(target_lon).alias("_o"),
        (F.struct(*group) if group else F.lit(0)).alias("_g"),
    )
    side_p = points.select(
        F.lit(0).alias("_side"), F.col(lat).alias("_a"), F.col(lon).alias("_o"),
        (F.struct(*group) if group else F.lit(0)).alias("_g"),
    )
    rows = {
        r["_side"]: r
        for r in side_t.unionByName(side_p)
        .groupBy("_side")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_a").alias("a"),
            F.max("_a").alias("b"),
            F.min("_o").alias("c"),
            F.max("_o").alias("d"),
            F.percentile_approx("_a", [0.05, 0.95], 1000).alias("qa"),
            F.percentile_approx("_o", [0.05, 0.95], 1000).alias("qo"),
            F.approx_count_distinct("_g").alias("g"),
        )
        .collect()
    }
    return rows.get(1), rows.get(0)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    *,
    lat: str = "lat",
    lon: str = "lon",
    target_lat: str = "t_lat",
    target_lon: str = "t_lon",
    order_by: list[str] | None = None,
    ties: bool = False,
    distance: str = "distance",
    state_dir: str | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    start_h: float | None = None,
    group: list[str] | None = None,
) -> DataFrame:
    """Nearest targets of each distinct query position.

    ``points`` holds at least ``lat, lon`` (NULLs are ignored); ``targets``
    holds ``target_lat, target_lon`` and any payload columns, whose names must
    not clash with ``lat``, ``lon`` or ``distance``.  With ``ties=False`` the
    result has one row per position: the target with the lowest
    ``(distance, *order_by)``.  With ``ties=True`` it has one row per target
    row at the minimal distance (repeated target rows repeat).  Positions with
    no target at all (empty target side) give no row.

    ``group`` names columns present on both sides; a point then only meets
    targets of its own group (for example one search per scenario), and the
    result carries the group columns.
    """
    spark = points.sparkSession
    group = list(group or [])
    payload = [c for c in targets.columns if c not in (target_lat, target_lon) and c not in group]
    order_by = list(order_by or [])
    tgt = targets.where(F.col(target_lat).isNotNull() & F.col(target_lon).isNotNull())
    pts = points.select(*group, lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    pos = group + [lat, lon]

    if state_dir:
        # Rounds are taken up again only for the same inputs and rules.
        search = (_content(pts), _content(tgt), order_by, ties, start_h)
        state_dir = f"{state_dir}/{hashlib.sha256(repr(search).encode()).hexdigest()[:16]}"
    else:
        state_dir = fresh_work_path(spark, "nearest")
    if not _path_exists(spark, f"{state_dir}/positions/_SUCCESS"):
        _save(pts, f"{state_dir}/positions")
    pts = spark.read.schema(pts.schema).parquet(f"{state_dir}/positions")
    out_schema_cols = pos + [distance] + payload
    t_row, p_row = _extents(pts, tgt, pos, target_lat, target_lon, group)
    if t_row is None or p_row is None:
        return spark.createDataFrame([], _result_schema(pts, tgt, pos, payload, distance))
    n_t, n_p = t_row.n, p_row.n
    ta, tb, tc, td = t_row.a, t_row.b, t_row.c, t_row.d
    span = max(max(tb, p_row.b) - min(ta, p_row.a), max(td, p_row.d) - min(tc, p_row.c))
    # Targets of one group for each square degree, judged on the box holding the
    # central 90% of targets in each axis (about 81% of them), so a few far-away
    # targets do not inflate the cell size.
    core = (t_row.qa[1] - t_row.qa[0]) * (t_row.qo[1] - t_row.qo[0]) if t_row.qa and t_row.qo else 0.0
    area = core if core > 0 else max((tb - ta) * (td - tc), 0.0)
    of_group = n_t / max(t_row.g or 1, 1)
    density = of_group * (0.81 if core > 0 else 1.0) / area if area > 0 else math.inf
    if start_h is None:
        # About four targets per cell of one group's grid.
        start_h = 2 / math.sqrt(density) if area > 0 else span / 64 or 1.0
    h = max(start_h, 1e-9)
    use_broadcast = n_t <= broadcast_rows

    settled_parts: list[DataFrame] = []
    pending, n_pending = pts, n_p
    rnd = 0
    while True:
        final = h >= span * 1.01 + 1e-9
        round_dir = f"{state_dir}/nearest/round={rnd}"
        if not _path_exists(spark, f"{round_dir}/_SUCCESS"):
            candidates = n_pending * min(of_group, 9 * h * h * density)
            found = _round(pending, tgt, h, lat, lon, target_lat, target_lon, payload, order_by, ties, distance,
                           use_broadcast, group, 1 + int(candidates / CANDIDATES_PER_TASK), n_pending < n_t,
                           (span / h + 3) ** 2 * max(t_row.g or 1, 1) <= broadcast_rows)
            ok = F.col("_best").isNotNull() if final else F.coalesce(F.col("_best") <= h * _SETTLE_MARGIN, F.lit(False))
            # The one heavy job of a round: every open position with its winner, flagged when final.
            _save(found.withColumn("_ok", ok), round_dir)
        found = spark.read.parquet(round_dir)
        settled_parts.append(found.where("_ok").select(*out_schema_cols))
        if final:
            break
        pending = found.where(~F.col("_ok")).select(*pos)
        if ties:
            pending = pending.distinct()
        n_pending = pending.count()
        if not n_pending:
            break
        h *= GROWTH
        rnd += 1

    result = settled_parts[0]
    for part in settled_parts[1:]:
        result = result.unionByName(part)
    return result


def _content(df: DataFrame) -> tuple:
    """Columns, number of rows and a checksum of a table, whatever its order."""
    rows = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return tuple(df.columns), rows[0], str(rows[1])


def _result_schema(pts: DataFrame, tgt: DataFrame, pos, payload, distance):
    from pyspark.sql.types import DoubleType, StructField, StructType

    fields = [pts.schema[c] for c in pos] + [StructField(distance, DoubleType())]
    fields += [tgt.schema[c] for c in payload]
    return StructType(fields)


def _near_positions(targets, positions, cell):
    """Targets in cells that hold an open position; the others need not be shuffled."""
    return targets.join(F.broadcast(positions.select(*cell).distinct()), cell, "left_semi")


def _round(pending, tgt, h, lat, lon, target_lat, target_lon, payload, order_by, ties, distance, use_broadcast,
           group, tasks=1, few_positions=False, few_cells=False):
    """Every position with the best candidates from its 3 x 3 block at cell size
    ``h``, and ``_best``, its minimal candidate distance (null without a candidate)."""
    pos = group + [lat, lon]
    cell = ["_bx", "_by"]

    def placed(rows, lat, lon):
        return rows.withColumn("_bx", F.floor(F.col(lon) / h)).withColumn("_by", F.floor(F.col(lat) / h))

    def in_nine_cells(rows):
        for axis in cell:
            steps = F.array(*[F.col(axis) + step for step in (-1, 0, 1)])
            rows = rows.withColumn(f"{axis}_near", F.explode(steps)).drop(axis).withColumnRenamed(f"{axis}_near", axis)
        return rows

    q, t = placed(pending, lat, lon), placed(tgt, target_lat, target_lon)
    keys = pos
    if use_broadcast:
        # All candidates of a position arise in its own task.
        q, t = in_nine_cells(q.repartition(tasks, *pos)), F.broadcast(t)
    elif few_positions:
        q = in_nine_cells(q)
        t = _near_positions(t, q, group + cell) if few_cells else t
    else:
        keys = pos + cell  # a position lies in one cell, and so in one task
        t = in_nine_cells(t)
        t = _near_positions(t, q, group + cell) if few_cells else t
        q, t = q.repartition(tasks, *group, *cell), t.repartition(tasks, *group, *cell)
    cand = q.join(t, group + cell, "left").select(
        *keys,
        planar_distance(F.col(lat), F.col(lon), F.col(target_lat), F.col(target_lon)).alias(distance),
        *payload,
    )
    if ties:
        best = cand.groupBy(*keys).agg(F.min(distance).alias("_best"))
        return cand.join(best, keys).where(F.col(distance).eqNullSafe(F.col("_best"))).drop(*set(keys) - set(pos))
    key = F.struct(F.col(distance).alias("_d"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                   *[F.col(c) for c in payload])
    win = cand.groupBy(*keys).agg(F.min(F.when(F.col(distance).isNotNull(), key)).alias("_w"))
    return win.select(*pos, F.col("_w._d").alias(distance), *[F.col(f"_w.{c}").alias(c) for c in payload],
                      F.col("_w._d").alias("_best"))
