"""How far the sea gets over land: water spreads from cell to cell of the hexagonal grid.

Water moves from a low cell to its low neighbours, however far, so whether it
reaches a place depends on the ground all the way to the coast.  Following it one
cell at a time would take a job for every cell of the longest channel.  Instead
the grid is cut into square tiles, and a task follows the water through all of a
tile and a margin around it at once.  Only the moves needed to reach the cells at
the tiles' edges are kept between jobs, and a tile is looked at again only when
water gets to its surroundings in fewer moves than known.  The number of jobs
therefore grows with the number of tiles that a channel crosses.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geo import cell_axes
from tidemark.settings import fresh_work_path

# Cells along a tile's side: about 180 km at resolution 9.  A task holds a tile
# with its margin, at most (2 * TILE_SIDE)^2 cells.
TILE_SIDE = 512

_DRY = np.iinfo(np.int32).max


def moves_from(low: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Fewest moves to every cell of a grid, ``_DRY`` where water does not get.

    ``low`` is a square of booleans whose outermost rows and columns are False;
    rows and columns are the two axes of the hexagonal grid.  Water stands at the
    flat indices ``starts`` after ``moves`` moves.
    """
    width = low.shape[1]
    reached = np.where(low.ravel(), _DRY, -1)  # -1: high ground, never entered
    order = np.argsort(moves, kind="stable")
    starts, moves = starts[order], moves[order]
    last = np.zeros(len(reached), np.int64)
    neighbours = np.array([1, -1, width, -width, width - 1, 1 - width])
    front, now, begun = starts[:0], 0, 0
    while len(front) or begun < len(starts):
        if not len(front):
            now = int(moves[begun])
        joining = int(np.searchsorted(moves, now, "right"))
        front, begun = np.concatenate([front, starts[begun:joining]]), joining
        front = front[reached[front] == _DRY]
        last[front] = np.arange(len(front))
        front = front[last[front] == np.arange(len(front))]  # each cell once
        reached[front] = now
        front = (front[:, None] + neighbours).ravel()
        front = front[reached[front] == _DRY]
        now += 1
    return np.where(reached < 0, _DRY, reached)


def _on_grid(cells: DataFrame) -> DataFrame:
    """``cells`` with ``x, y``, axes on which the six neighbours are (±1, 0), (0, ±1), (1, -1) and (-1, 1)."""
    col, row = cell_axes("cell")
    return cells.withColumn("y", row).withColumn("x", F.shiftright(col - row, 1))


def _in_tiles(cells: DataFrame, side: int) -> DataFrame:
    """Every cell once for each of the four tiles that hold it, their margins of half a side included."""
    for axis in ("x", "y"):
        upper = F.floor((F.col(axis) + side // 2) / F.lit(side))
        cells = cells.withColumn(f"t{axis}", F.explode(F.array(upper - 1, upper)))
    return cells


def water_moves(low: DataFrame, sources: DataFrame, wanted: DataFrame, side: int = TILE_SIDE,
                state_dir: str | None = None) -> DataFrame:
    """Fewest moves of the water from ``sources`` to each of the ``wanted`` cells.

    All three tables have a column ``cell`` of the hexagonal grid.  Water stands
    in the sources that are low and moves over ``low`` cells only.  Returns
    ``cell, moves`` for the wanted cells that it reaches; 0 for a source.
    """
    if side < 2 or side % 2:
        raise ValueError(f"a tile needs an even number of cells along its side, got {side}")
    spark = low.sparkSession
    state_dir = state_dir or fresh_work_path(spark, "inundation")
    low = low.select("cell").where("cell is not null").distinct()
    width = 2 * side + 2  # the tile, half a side of margin all around, and a rim that stops the water

    grouped = _in_tiles(_on_grid(low), side).groupBy("tx", "ty").agg(
        F.collect_list(_place(side, width)).alias("low")  # at most 4 * side^2 numbers
    )
    grouped.write.parquet(f"{state_dir}/tiles")
    tiles = spark.read.parquet(f"{state_dir}/tiles")

    # Cells known to be reached: the sources, then in every round the better edges found.
    known_dir = f"{state_dir}/known"
    first = _on_grid(sources.select("cell").distinct().join(low, "cell", "left_semi")).select(
        "x", "y", F.lit(0).alias("moves"), *[F.lit(None).cast("long").alias(c) for c in ("by_tx", "by_ty")]
    )
    first.write.parquet(f"{known_dir}/round=0")
    schema = spark.read.parquet(f"{known_dir}/round=0").schema

    def follow(task_rows: DataFrame, which: DataFrame, edges: bool) -> DataFrame:
        return (
            which.groupBy("tx", "ty")
            .cogroup(task_rows.groupBy("tx", "ty"))
            .applyInPandas(_follow_water(side, width, edges), "x long, y long, moves int, by_tx long, by_ty long")
        )

    done = 0
    while True:
        news = spark.read.schema(schema).parquet(f"{known_dir}/round={done}")
        if news.isEmpty():
            break
        # A tile need not hear of what it found itself.
        hearing = _in_tiles(news, side).where("not (tx <=> by_tx and ty <=> by_ty)").select("tx", "ty").distinct()
        known = spark.read.schema(schema).parquet(*[f"{known_dir}/round={r}" for r in range(done + 1)])
        best = _in_tiles(known.groupBy("x", "y").agg(F.min("moves").alias("moves")), side)
        found = follow(
            best.join(hearing, ["tx", "ty"], "left_semi").select("tx", "ty", "x", "y", "moves"),
            tiles.join(hearing, ["tx", "ty"], "left_semi"),
            edges=True,
        )
        done += 1
        found.write.parquet(f"{known_dir}/round={done}")

    # Each wanted cell asks the tile that it lies in.
    known = spark.read.schema(schema).parquet(*[f"{known_dir}/round={r}" for r in range(done + 1)])
    best = _in_tiles(known.groupBy("x", "y").agg(F.min("moves").alias("moves")), side)
    asked = _on_grid(wanted.select("cell").distinct().join(low, "cell", "left_semi"))
    asked.write.parquet(f"{state_dir}/asked")
    asked = spark.read.parquet(f"{state_dir}/asked")
    own = [F.floor(F.col(axis) / F.lit(side)).alias(f"t{axis}") for axis in ("x", "y")]
    questions = asked.select(*own, "x", "y", F.lit(None).cast("int").alias("moves"))
    rows = best.select("tx", "ty", "x", "y", "moves").join(questions.select("tx", "ty").distinct(), ["tx", "ty"], "left_semi")
    answers = follow(rows.union(questions), tiles, edges=False)
    return asked.join(answers, ["x", "y"]).select("cell", "moves")


def _place(side: int, width: int):
    """Flat index of a cell within its tile's square."""
    across, down = (F.col(a) - F.col(f"t{a}") * side + side // 2 + 1 for a in ("x", "y"))
    return (down * width + across).cast("int")


def _follow_water(side: int, width: int, edges: bool):
    """Follow the water through one tile: from the cells with ``moves`` to the
    cells without, or with ``edges`` to the tiles' edges where it is now earlier."""
    margin = side // 2 + 1

    def follow(tile: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("x", "y", "moves", "by_tx", "by_ty")})
        if tile.empty or rows.empty:
            return none
        tx, ty = int(tile["tx"].iloc[0]), int(tile["ty"].iloc[0])
        left, top = tx * side - margin, ty * side - margin
        low = np.zeros((width, width), bool)
        low.ravel()[np.asarray(tile["low"].iloc[0])] = True
        place = ((rows["y"] - top) * width + rows["x"] - left).to_numpy()
        start = rows["moves"].notna().to_numpy()
        begun = rows["moves"].to_numpy()[start].astype(np.int64)
        reached = moves_from(low, place[start], begun)
        if edges:
            known = np.full(len(reached), _DRY)
            known[place[start]] = begun
            at = np.arange(width)
            edge = np.isin((at - margin) % side, (0, side - 1))
            told = np.flatnonzero((edge[:, None] | edge[None, :]).ravel() & (reached < known))
        else:
            told = place[~start]
            told = told[reached[told] < _DRY]
        return pd.DataFrame(
            {"x": told % width + left, "y": told // width + top, "moves": reached[told], "by_tx": tx, "by_ty": ty}
        )

    return follow


def flooded_places_reached(flooded: DataFrame, cell_means: DataFrame, harbours: DataFrame, sea_level: int,
                           side: int = TILE_SIDE, state_dir: str | None = None) -> DataFrame:
    """Whether the sea gets to each flooded place, and over how many cells.

    ``flooded`` and ``harbours`` have a column ``cell``, ``cell_means`` has ``cell``
    and ``elevation``.  Water enters at harbours in low cells; cells without an
    elevation stop it.  Adds ``reached`` and ``cells_crossed`` (NULL when not
    reached) to ``flooded`` and drops the cell.
    """
    low = cell_means.where(F.col("elevation") <= sea_level)
    moves = water_moves(low, harbours, flooded, side, state_dir)
    return flooded.join(moves, "cell", "left").select(
        *[c for c in flooded.columns if c != "cell"],
        F.col("moves").isNotNull().alias("reached"),
        F.col("moves").alias("cells_crossed"),
    )
