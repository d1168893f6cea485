"""Meet all members of a group with each other without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Cut every group of ``keys`` into blocks of about ``size`` and pair the blocks.

    Returns the members with two more columns, ``block`` (their own) and
    ``meets``, a pair (i <= j) of blocks: grouped by ``keys`` and ``meets``, the
    rows hold every pair of members of a group at least once, at most two blocks
    at a time.  Groups up to ``size`` are one block; those of one are left out.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size)
    own = F.pmod(F.xxhash64(F.col(member), F.lit(17)), blocks)
    others: Column = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda j: F.struct(F.least(F.col("block"), j).alias("i"), F.greatest(F.col("block"), j).alias("j")),
    )
    return (
        members.join(sizes, keys)
        .withColumn("block", own)
        .withColumn("meets", F.explode(others))
        .drop("_n")
    )
