"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the first member of each row's component."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = first
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b: long); component is its smallest node.

    Each round ties every node to the smallest one near it: first the larger
    neighbours of each node, then the smaller ones, until all are tied to their
    component's smallest.  Minima are partial aggregates and are joined back, so
    a node with very many neighbours is never gathered in one place.  No edges
    give no rows; an edge from a node to itself is a component of one.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node")))
    links = written(_tied(edges.where("a <> b"), larger=True), "links")
    state = None
    while True:
        links = written(_tied(_tied(links, larger=False), larger=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (
        nodes.distinct()
        .join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def _tied(links: DataFrame, larger: bool) -> DataFrame:
    """Move links onto the smallest node near their end.

    ``larger``: every node's larger neighbours are tied to the smallest node
    among it and its neighbours.  Otherwise its smaller neighbours and itself are.
    Returns distinct (a, b) with a > b.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger:
        near = down.union(down.select(F.col("b"), F.col("a"))).toDF("u", "v")
    else:
        near = down.toDF("u", "v")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    ends = near.where("v > u") if larger else near
    moved = ends.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select("u", "m"))
    return moved.where("a <> b").distinct()
