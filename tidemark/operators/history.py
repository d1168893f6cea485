"""The map as it stood at given times, from versions turned into periods of validity."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.elevation import cell_means_for_places, place_elevation
from tidemark.operators.places import job_tags_only, place_columns, settlement_harbour_filter
from tidemark.settings import CORRECTED, Rules, Scenario


def month_starts(first: tuple[int, int], last: tuple[int, int]) -> list[datetime]:
    """Midnight UTC on the first day of every month from ``first`` to ``last``, both (year, month)."""
    months = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])
    return [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in months]


def _versions(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of the extract and of the edits in one table.  ``rank`` puts the
    later version higher, then the extract's, then that of the lowest change_id."""
    columns = ["type", "id", "tags", "lat", "lon", "timestamp"]

    def rank(from_extract: bool, change_id: Column) -> Column:
        return F.struct(F.col("version"), F.lit(from_extract).alias("extract"), (-change_id).alias("change")).alias("rank")

    extract = objects.select(*columns, F.lit(False).alias("deleted"), rank(True, F.lit(0).cast("long")))
    edits = changes.select(*columns, (F.col("action") == "delete").alias("deleted"), rank(False, F.col("change_id")))
    return job_tags_only(extract.unionByName(edits))


def versions_in_force(objects: DataFrame, changes: DataFrame, times: list[datetime]) -> DataFrame:
    """Which version of each object holds at which of the ascending ``times``.

    A version holds from the first time at or after its edit until a higher
    version of the object was made; what counts is when an edit was made, not
    when it arrived.  Returns the versions that hold at any of the times, with
    ``since`` and ``until``, positions in ``times`` (``until`` is not included).

    Of an object's versions between two times only the highest matters.  They are
    reduced to that before the shuffle, so an object has at most one row for each
    time, however often it was edited.
    """
    since = sum((F.col("timestamp") > F.lit(t)).cast("int") for t in times)
    rows = _versions(objects, changes).withColumn("since", since).where(F.col("since") < len(times))
    version = F.struct("tags", "lat", "lon", "deleted")
    highest = rows.groupBy("type", "id", "since").agg(
        F.max("rank").alias("rank"), F.max_by(version, F.col("rank")).alias("version")
    )
    by_time = Window.partitionBy("type", "id").orderBy("since")
    earlier = F.max("rank").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (
        highest.withColumn("_earlier", earlier)
        .where(F.col("_earlier").isNull() | (F.col("rank") > F.col("_earlier")))
        .withColumn("until", F.coalesce(F.lead("since").over(by_time), F.lit(len(times))))
        .select("type", "id", "version.*", "since", "until")
    )


def exposure_history(objects: DataFrame, changes: DataFrame, samples: DataFrame, scenario: Scenario,
                     times: list[datetime], rules: Rules = CORRECTED) -> DataFrame:
    """Flooded objects, their people and safe cities on the map of each of ``times``.

    All times share one pass: a version is judged once and then counted at every
    time at which it holds.
    """
    held = settlement_harbour_filter(versions_in_force(objects, changes, times).where(~F.col("deleted")), rules.settlement_kinds)
    places = held.select(*place_columns(rules), "since", "until")
    places = place_elevation(places, cell_means_for_places(places, samples, scenario.box, scenario.resolution), scenario.resolution)
    flooded = ~F.col("harbour") & (F.col("elevation") <= scenario.sea_level)
    safe = F.col("city_type") & (F.col("elevation") > scenario.sea_level)
    periods = places.groupBy("since", "until").agg(
        F.count(F.when(flooded, 1)).alias("flooded_objects"),
        F.sum(F.when(flooded, F.col("num_evacuees").cast("long"))).alias("evacuees"),
        F.count(F.when(safe, 1)).alias("safe_cities"),
    )
    as_of = places.sparkSession.createDataFrame(list(enumerate(times)), "place int, as_of timestamp")
    holds = (F.col("since") <= F.col("place")) & (F.col("place") < F.col("until"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("flooded_objects", "evacuees", "safe_cities")]
    # Both sides have a few rows: one for each time, and one for each pair of times.
    return as_of.join(periods, holds, "left").groupBy("as_of").agg(*totals)
