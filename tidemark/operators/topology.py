"""Way and relation topology: positions for ways, broken references, members.

Ways reference nodes by id and relations reference members by type and id;
these operators resolve the references with equi-joins on the exploded lists,
so no object's list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def way_centroids(objects: DataFrame) -> DataFrame:
    """Per way: mean position of its distinct referenced nodes that exist with
    coordinates, their count, and the count of referenced ids that do not.

    ``objects`` should hold one row per ``(type, id)``.
    """
    refs = (
        objects.where(F.col("type") == "way")
        .select(F.col("id").alias("way_id"), F.explode("nds").alias("nd"))
        .select("way_id", F.col("nd.ref").alias("ref"))
        .where(F.col("ref").isNotNull())
        .distinct()
    )
    nodes = objects.where(
        (F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(F.col("id").alias("ref"), "lat", "lon")
    joined = refs.join(nodes, "ref", "left")
    return (
        joined.groupBy("way_id")
        .agg(
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.count("lat").alias("nodes"),
            F.count(F.when(F.col("lat").isNull(), 1)).alias("missing"),
        )
        .where(F.col("nodes") > 0)
        .select(F.col("way_id").alias("id"), "lat", "lon", "nodes", "missing")
    )


def dangling_references(objects: DataFrame) -> DataFrame:
    """Way node references and relation members naming an object absent from
    the extract.  ``objects`` should hold one row per ``(type, id)``."""
    way_refs = objects.where(F.col("type") == "way").select(
        F.col("type").alias("from_type"),
        F.col("id").alias("from_id"),
        F.lit("node").alias("ref_type"),
        F.explode("nds.ref").alias("ref_id"),
    )
    member_refs = (
        objects.where(F.col("type") == "relation")
        .select(F.col("type").alias("from_type"), F.col("id").alias("from_id"), F.explode("members").alias("m"))
        .select("from_type", "from_id", F.col("m.type").alias("ref_type"), F.col("m.ref").alias("ref_id"))
    )
    present = objects.select(F.col("type").alias("ref_type"), F.col("id").alias("ref_id")).distinct()
    return (
        way_refs.unionByName(member_refs)
        .where(F.col("ref_id").isNotNull())
        .join(present, ["ref_type", "ref_id"], "left_anti")
        .select("from_type", "from_id", "ref_type", "ref_id")
        .distinct()
    )


def relation_members(objects: DataFrame) -> DataFrame:
    """One row per member of each relation, in list order (0-based position)."""
    return (
        objects.where(F.col("type") == "relation")
        .select(F.col("id").alias("relation_id"), F.posexplode("members").alias("position", "m"))
        .select(
            "relation_id",
            F.col("position").cast("int").alias("position"),
            F.col("m.type").alias("member_type"),
            F.col("m.ref").alias("member_id"),
            F.col("m.role").alias("role"),
        )
    )
