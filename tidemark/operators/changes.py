"""The stream of map edits as bounded tables: dedup, merge, audits.

Streaming versions of the same jobs live in ``tidemark.streaming``; these
batch forms define the results the streams must reach and serve for
backfills.  A change carries one object version; redelivered changes repeat
their ``change_id`` with identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURRENT_COLUMNS = ["id", "type", "tags", "lat", "lon", "version", "timestamp"]


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies are identical, so any one serves)."""
    return changes.dropDuplicates(["change_id"])


def _versions(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Extract rows and changes as one table of object versions with a
    ``deleted`` flag; deletes carry no tags or position."""
    base = objects.select(*CURRENT_COLUMNS, F.lit(False).alias("deleted"))
    edits = changes.select(*CURRENT_COLUMNS, (F.col("action") == "delete").alias("deleted"))
    return base.unionByName(edits)


def winners(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Per ``(type, id)`` the version that wins: the highest version among the
    extract and all changes.  Arrival order plays no part, so any order of
    delivery gives the same table.  Deletes are kept as tombstones
    (``deleted``) so that a stale change cannot bring an object back."""
    return merge_versions(objects.select(*CURRENT_COLUMNS, F.lit(False).alias("deleted")), changes)


def merge_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a current table that carries a ``deleted`` flag.

    The highest version wins; on an equal version the current row stays, as a
    change that does not raise the version is stale.  A grouped ``max_by``, so Spark aggregates partially before the shuffle.
    """
    base = current.select(*CURRENT_COLUMNS, "deleted", F.lit(1).alias("_s"))
    edits = changes.select(*CURRENT_COLUMNS, (F.col("action") == "delete").alias("deleted"), F.lit(0).alias("_s"))
    cols = [c for c in CURRENT_COLUMNS if c not in ("type", "id")] + ["deleted"]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        base.unionByName(edits)
        .groupBy("type", "id")
        .agg(F.max_by(packed, F.struct("version", "_s")).alias("_w"))
        .select("type", "id", *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def apply_changes(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """The current object table after all changes: live objects only."""
    return winners(objects, changes).where(~F.col("deleted")).select(*CURRENT_COLUMNS)


def deleted_objects(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Objects whose winning version is a delete, with the name and place of
    their highest non-delete version."""
    w = winners(objects, changes).where(F.col("deleted"))
    versions = _versions(objects, changes).where(~F.col("deleted"))
    last_live = versions.groupBy("type", "id").agg(F.max_by(F.col("tags"), F.col("version")).alias("_tags"))
    return w.join(last_live, ["type", "id"], "left").select(
        "type",
        "id",
        F.col("_tags").getItem("name").alias("last_name"),
        F.col("_tags").getItem("place").alias("last_place"),
        F.col("version").alias("deleted_version"),
        F.col("timestamp").alias("deleted_at"),
    )


def late_changes(changes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes delayed by more than ``max_delay_seconds``, or overtaken: some
    other change of the same object with a higher version arrived earlier.

    "Overtaken" compares each change with the earliest arrival among higher
    versions of its object: a minimum over the frame of strictly higher
    versions, computed on one row per version.
    """
    d = dedup_changes(changes)
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    # One row per object version (its first arrival), then per version the
    # earliest arrival among strictly higher versions: the window sees
    # versions, not deliveries.
    first_arrival = d.groupBy("type", "id", "version").agg(F.min("received_at").alias("_first"))
    higher = Window.partitionBy("type", "id").orderBy("version").rangeBetween(1, Window.unboundedFollowing)
    per_version = first_arrival.select(
        "type", "id", "version", F.min("_first").over(higher).alias("_first_higher")
    )
    return (
        d.join(per_version, ["type", "id", "version"])
        .select(
            "change_id",
            "type",
            "id",
            "version",
            F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
            (delay_us > max_delay_seconds * 1_000_000).alias("_slow"),
            F.coalesce(F.col("_first_higher") < F.col("received_at"), F.lit(False)).alias("overtaken"),
        )
        .where(F.col("_slow") | F.col("overtaken"))
        .drop("_slow")
    )


def version_gaps(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Skipped versions per object touched by the stream, counted from the
    extract's highest version (or from version 1 for objects the stream
    creates)."""
    touched = changes.select("type", "id").distinct()
    base = objects.join(touched, ["type", "id"], "left_semi").groupBy("type", "id").agg(
        F.max("version").alias("_start")
    )
    stream_versions = changes.select("type", "id", "version").distinct()
    start = touched.join(base, ["type", "id"], "left").select(
        "type", "id", F.coalesce("_start", F.lit(1).cast("long")).alias("version")
    )
    # Versions at or above the starting point, from both sources.
    versions = (
        stream_versions.join(start.withColumnRenamed("version", "_start"), ["type", "id"])
        .where(F.col("version") >= F.col("_start"))
        .select("type", "id", "version")
        .unionByName(start)
        .distinct()
    )
    nxt = F.lead("version").over(Window.partitionBy("type", "id").orderBy("version"))
    return (
        versions.select("type", "id", F.col("version").alias("from_version"), nxt.alias("to_version"))
        .where(F.col("to_version") - F.col("from_version") > 1)
        .withColumn("missing", F.col("to_version") - F.col("from_version") - 1)
    )


def changeset_summary(changes: DataFrame) -> DataFrame:
    """Per edit batch: counts per action, editors, time span and bounding box."""
    d = dedup_changes(changes)
    action = F.col("action")
    return d.groupBy("changeSet").agg(
        F.count(F.when(action == "create", 1)).alias("creates"),
        F.count(F.when(action == "modify", 1)).alias("modifies"),
        F.count(F.when(action == "delete", 1)).alias("deletes"),
        F.count_distinct("uid").alias("editors"),
        F.min("timestamp").alias("first_edit"),
        F.max("timestamp").alias("last_edit"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def editor_sessions(changes: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per editor: a new session starts after a gap of more than
    ``gap_seconds`` between consecutive changes (exactly the gap stays in).

    One editor can make a large share of all edits, so rows are never ordered
    per editor as a whole.  They are ordered within (editor, day) partitions;
    what crosses midnight (the previous active day's last edit, the session
    still open at the end of a day) is carried through a per-(editor, day)
    table, which has one row per active day.
    """
    gap_us = gap_seconds * 1_000_000
    d = (
        dedup_changes(changes)
        .where(F.col("uid").isNotNull())
        .select("uid", "type", "id", "timestamp", "change_id", F.date_trunc("day", "timestamp").alias("_day"))
    )
    in_day = Window.partitionBy("uid", "_day").orderBy("timestamp", "change_id")
    d = d.withColumn("_prev", F.lag("timestamp").over(in_day))
    # New session inside a day; the first row of a day is settled below.
    d = d.withColumn(
        "_new_in_day",
        F.when(F.col("_prev").isNull(), None).otherwise(
            F.unix_micros("timestamp") - F.unix_micros("_prev") > gap_us
        ),
    )
    days = d.groupBy("uid", "_day").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    by_day = Window.partitionBy("uid").orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day)).withColumn(
        "_day_opens",
        F.col("_prev_last").isNull() | (F.unix_micros("_first") - F.unix_micros("_prev_last") > gap_us),
    )
    d = d.join(days.select("uid", "_day", "_day_opens"), ["uid", "_day"])
    d = d.withColumn("_new", F.coalesce(F.col("_new_in_day"), F.col("_day_opens")))
    # Start of the session each row belongs to, as far as its own day shows.
    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_start_in_day", F.max(F.when(F.col("_new"), F.col("timestamp"))).over(upto))
    # Session still open at the end of each day, carried to later days.
    day_starts = d.groupBy("uid", "_day").agg(F.max(F.when(F.col("_new"), F.col("timestamp"))).alias("_day_start"))
    carried = day_starts.withColumn(
        "_carried", F.max("_day_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    ).select("uid", "_day", "_carried")
    d = d.join(carried, ["uid", "_day"]).withColumn(
        "_session", F.coalesce(F.col("_start_in_day"), F.col("_carried"))
    )
    return d.groupBy("uid", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("type", "id").alias("objects"),
    ).drop("_session")


def changes_per_hour(changes: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Edits per hour of edit time and action; a change arriving at or after
    the window end plus the lateness limit is counted as dropped instead."""
    d = dedup_changes(changes)
    win = F.window("timestamp", "1 hour")
    late = F.col("received_at") >= F.col("w.end") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    return (
        d.select(win.alias("w"), "action", "uid", "received_at")
        .groupBy(F.col("w.start").alias("window_start"), "action")
        .agg(
            F.count(F.when(~late, 1)).alias("changes"),
            F.count_distinct(F.when(~late, F.col("uid"))).alias("editors"),
            F.count(F.when(late, 1)).alias("late_dropped"),
        )
    )
