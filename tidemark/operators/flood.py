"""Which places are safe, which flood, where the harbours are, and how many move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.elevation import cell_means_for_places, place_elevation
from tidemark.operators.places import rule_places
from tidemark.settings import COMPAT, Rules, Scenario


def elevated_places(objects: DataFrame, samples: DataFrame, scenario: Scenario, rules: Rules = COMPAT,
                    state_dir: str | None = None) -> DataFrame:
    """Places under ``rules`` with the mean elevation of their cell (NULL
    when the cell has no sample inside the scenario's box).

    With ``state_dir`` the places are written there first, so they are
    computed once for both the cell lookup and the join."""
    places = rule_places(objects, rules)
    if state_dir:
        places.write.mode("overwrite").parquet(f"{state_dir}/rule-places")
        places = places.sparkSession.read.parquet(f"{state_dir}/rule-places")
    means = cell_means_for_places(places, samples, scenario.box, scenario.resolution)
    return place_elevation(places, means, scenario.resolution)


def safe_city_rows(places: DataFrame, sea_level: int) -> DataFrame:
    """Cities strictly above the sea level; a city may also be a harbour."""
    return places.where(F.col("city_type") & (F.col("elevation") > F.lit(sea_level)))


def flooded_rows(places: DataFrame, sea_level: int) -> DataFrame:
    """Non-harbour places at or below the sea level; NULL elevation never floods."""
    return places.where(~F.col("harbour") & (F.col("elevation") <= F.lit(sea_level)))


def harbour_rows(places: DataFrame) -> DataFrame:
    """Harbours at any elevation or none, inside the box or not."""
    return places.where(F.col("harbour"))


def safe_cities(places: DataFrame, sea_level: int) -> DataFrame:
    return safe_city_rows(places, sea_level).select(
        "id",
        F.col("place").alias("destination"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("num_evacuees").alias("old_population"),
    )


def flooded_places(places: DataFrame, sea_level: int) -> DataFrame:
    return flooded_rows(places, sea_level).select("id", "type", "place", "lat", "lon", "num_evacuees")


def harbours(places: DataFrame) -> DataFrame:
    return harbour_rows(places).select(
        "id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    )


def total_evacuees(flooded: DataFrame) -> DataFrame:
    """One row: the sum of the flooded counts (NULLs skipped, NULL when none)."""
    return flooded.agg(F.sum("num_evacuees").cast("long").alias("total_evacuees"))


def places_without_elevation(places: DataFrame, box) -> DataFrame:
    """Selected places left without an elevation, with the reason."""
    inside = (
        (F.col("lat") > box.lat_min)
        & (F.col("lat") < box.lat_max)
        & (F.col("lon") > box.lon_min)
        & (F.col("lon") < box.lon_max)
    )
    return (
        places.where(F.col("elevation").isNull())
        .select("type", "id", "place", "num_evacuees", "lat", "lon")
        .distinct()
        .withColumn("reason", F.when(inside, "no_samples").otherwise("outside_box"))
    )


def exposure_by_kind(objects: DataFrame, samples: DataFrame, scenario: Scenario, rules: Rules) -> DataFrame:
    """Places with an elevation, flooded places and people per settlement kind."""
    from tidemark.operators.places import job_tags_only, latest_version, place_columns, settlement_harbour_filter, tag

    objs = objects
    if rules.latest_version_only:
        objs = latest_version(job_tags_only(objects.select("id", "type", "tags", "lat", "lon", "version")))
    sel = settlement_harbour_filter(objs, rules.settlement_kinds).select(
        *place_columns(rules), tag("place").alias("place_kind")
    )
    means = cell_means_for_places(sel, samples, scenario.box, scenario.resolution)
    pe = place_elevation(sel, means, scenario.resolution)
    flooded = ~F.col("harbour") & (F.col("elevation") <= F.lit(scenario.sea_level))
    return (
        pe.where(F.col("place_kind").isin(*rules.settlement_kinds) & F.col("elevation").isNotNull())
        .groupBy("place_kind")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.count(F.when(flooded, 1)).alias("flooded"),
            F.coalesce(F.sum(F.when(flooded, F.col("num_evacuees"))), F.lit(0)).cast("long").alias("evacuees"),
            F.count(F.when(flooded & F.col("num_evacuees").isNull(), 1)).alias("unknown_population"),
        )
    )
