"""Water over the grid against a plain breadth-first search, cell by cell."""

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from tidemark.functions.geo import cell_from_axes
from tidemark.operators.inundation import flooded_places_reached, water_moves

NEIGHBOURS = [(2, 0), (-2, 0), (1, 1), (1, -1), (-1, 1), (-1, -1)]


def plain_moves(low, sources):
    moves = {s: 0 for s in sources if s in low}
    queue = deque(moves)
    while queue:
        at = queue.popleft()
        for dc, dr in NEIGHBOURS:
            to = at[0] + dc, at[1] + dr
            if to in low and to not in moves:
                moves[to] = moves[at] + 1
                queue.append(to)
    return moves


def cells(spark, axes):
    table = spark.createDataFrame(sorted(axes), "col long, row long")
    return table.select("col", "row", cell_from_axes(F.col("col"), F.col("row")).alias("cell"))


def grid(width, height):
    return [(2 * i + j % 2, j) for i in range(-width // 2, width // 2) for j in range(-height // 2, height // 2)]


@pytest.mark.parametrize("seed, share, side", [(1, 0.62, 8), (3, 0.9, 16)])
def test_same_moves_as_cell_by_cell(spark, seed, share, side):
    rnd = random.Random(seed)
    everywhere = grid(40, 24)
    low = {c for c in everywhere if rnd.random() < share}
    sources = rnd.sample(everywhere, 4)
    wanted = cells(spark, everywhere)
    found = water_moves(cells(spark, low), cells(spark, sources), wanted, side)
    got = {(r.col, r.row): r.moves for r in found.join(wanted, "cell").collect()}
    assert got == plain_moves(low, sources)


def test_long_winding_channel_takes_few_rounds(spark, scratch):
    # A channel that winds over 40 lines of 60 cells: about 1,260 moves from end to end.
    low = {(2 * i + j % 2, j) for j in range(0, 40, 2) for i in range(60)}
    low |= {(2 * (59 if j % 4 == 1 else 0) + 1, j) for j in range(1, 39, 2)}
    end = (0 if 38 % 4 else 118, 38)
    found = water_moves(cells(spark, low), cells(spark, [(0, 0)]), cells(spark, [end]), 32, f"{scratch}/water")
    moves = plain_moves(low, [(0, 0)])[end]
    assert [r.moves for r in found.collect()] == [moves] and moves > 1000
    import os

    assert len(os.listdir(f"{scratch}/water/known")) < 20


def test_dry_cases(spark):
    low, nothing = cells(spark, [(0, 0), (2, 0), (8, 0)]), cells(spark, [(0, 0)]).where("false")
    assert water_moves(low, nothing, low, 8).isEmpty() and water_moves(nothing, low, low, 8).isEmpty()
    means = low.withColumn("elevation", F.when(F.col("col") == 2, 5.0).otherwise(1.0))
    places = low.union(cells(spark, [(40, 0)])).select("cell", F.col("col").alias("id"))
    for level, expected in ((1, [(0, 0), (2, None), (8, None), (40, None)]), (5, [(0, 0), (2, 1), (8, None), (40, None)])):
        found = flooded_places_reached(places, means, cells(spark, [(0, 0), (40, 0)]), level, 8).collect()
        assert sorted((r.id, r.cells_crossed) for r in found) == expected
        assert all(r.reached == (r.cells_crossed is not None) for r in found)
    with pytest.raises(ValueError):
        water_moves(low, low, low, 7)
