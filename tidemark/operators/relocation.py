"""Routing flooded places to safe cities and harbours, and the resulting totals.

Two rule presets (see ``tidemark.settings.Rules``):

* compat: nearest matches decided per place *name* with ties kept, shares
  of 75% and 25% truncated separately, a NULL city count when no harbour is
  nearer.  This is the legacy arithmetic, kept for comparison.
* corrected: one decision per object with a deterministic winner (lowest
  ``(distance, type, id)``), a harbour share of ``trunc(n / 4)`` and the rest
  to the city, and a ``none`` row when there is no safe city at all, so every
  counted person appears exactly once.

Both use :func:`tidemark.operators.nearest.nearest_targets`, which never pairs
every place with every city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.nearest import nearest_targets
from tidemark.settings import WATERWORLD

# ----------------------------------------------------------------------------
# compat rules


def _min_per_name(rows: DataFrame, dist: str) -> DataFrame:
    """Keep the rows whose ``dist`` equals the minimum of their place name
    (NULL names form one group).  The minimum is a grouped aggregate, computed
    partially before the shuffle, so a very common name costs no more than a
    rare one; the rows then meet it in a join that adaptive execution can
    split when one name is hot."""
    mins = rows.groupBy(F.col("place").alias("_name")).agg(F.min(dist).alias("_min"))
    return (
        rows.join(mins, F.col("place").eqNullSafe(F.col("_name")))
        .where(F.col(dist) == F.col("_min"))
        .drop("_name", "_min")
    )


def nearest_safe_city_by_name(flooded: DataFrame, cities: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Flooded rows with their nearest safe cities, decided per place name.

    ``flooded``: ``place, num_evacuees, lat, lon``; ``cities``: ``destination,
    latitude, longitude, old_population``.  Of places sharing a name only the
    ones nearest any city survive; equally near cities all stay.
    """
    targets = cities.select(
        "destination", "old_population", F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon")
    )
    near = nearest_targets(
        flooded.select("lat", "lon"), targets, ties=True, distance="distance_to_city", state_dir=state_dir
    )
    rows = flooded.select("place", "num_evacuees", "lat", "lon").join(near, ["lat", "lon"])
    return _min_per_name(rows, "distance_to_city").select(
        "place", "num_evacuees", "destination", "distance_to_city", "lat", "lon", "old_population"
    )


def nearest_harbour_by_name(survivors: DataFrame, harbours: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Survivors of city matching with their nearest harbours per place name,
    ties kept, and ``go_to_harbour`` when the harbour is strictly nearer."""
    targets = harbours.select(F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
    near = nearest_targets(
        survivors.select("lat", "lon"), targets, ties=True, distance="distance_to_harbour", state_dir=state_dir
    )
    rows = survivors.join(near, ["lat", "lon"])
    return _min_per_name(rows, "distance_to_harbour").select(
        "place",
        "num_evacuees",
        "destination",
        "distance_to_city",
        "distance_to_harbour",
        (F.col("distance_to_harbour") < F.col("distance_to_city")).alias("go_to_harbour"),
        "old_population",
    )


def relocation_shares(routed: DataFrame, harbour_share: float = 0.25) -> DataFrame:
    """City row per routed row (``trunc((1 - share) n)`` when going to a
    harbour, else NULL) plus a Waterworld row ``trunc(share n)`` per harbour
    row.  One pass: each row emits one or two rows through ``explode``."""
    n = F.col("num_evacuees")
    go = F.col("go_to_harbour")
    city = F.struct(
        F.when(go, (n * F.lit(1.0 - harbour_share)).cast("int")).alias("num_evacuees"),
        F.col("destination").alias("destination"),
        F.col("old_population").alias("old_population"),
    )
    water = F.struct(
        (n * F.lit(harbour_share)).cast("int").alias("num_evacuees"),
        F.lit(WATERWORLD).alias("destination"),
        F.lit(0).alias("old_population"),
    )
    rows = F.when(go, F.array(city, water)).otherwise(F.array(city))
    return routed.select("place", F.explode(rows).alias("r")).select(
        "place", "r.num_evacuees", "r.destination", "r.old_population"
    )


def destination_arrivals(shares: DataFrame) -> DataFrame:
    """Arrivals per (city name, old population); groups with a NULL sum dropped.
    Cities without a name count like any other."""
    return (
        shares.where(~F.col("destination").eqNullSafe(WATERWORLD))
        .groupBy("destination", "old_population")
        .agg(F.sum("num_evacuees").cast("long").alias("new_population"))
        .where(F.col("new_population").isNotNull())
    )


def waterworld_arrivals(shares: DataFrame) -> DataFrame:
    """At most one row: everyone sent to a harbour, kept even when the sum is NULL."""
    return (
        shares.where(F.col("destination") == WATERWORLD)
        .groupBy("destination", "old_population")
        .agg(F.sum("num_evacuees").cast("long").alias("new_population"))
    )


def compat_destination_totals(shares: DataFrame) -> DataFrame:
    return destination_arrivals(shares).unionByName(waterworld_arrivals(shares))


# ----------------------------------------------------------------------------
# corrected rules


def _winner(points: DataFrame, targets: DataFrame, dist: str, state_dir: str | None, group) -> DataFrame:
    return nearest_targets(
        points.select(*group, "lat", "lon"),
        targets,
        ties=False,
        order_by=["_ttype", "_tid"],
        distance=dist,
        state_dir=state_dir,
        group=group,
    )


def nearest_city_per_object(
    flooded: DataFrame, cities: DataFrame, state_dir: str | None = None, group: list[str] | None = None
) -> DataFrame:
    """Each flooded object with its one nearest safe city: the lowest
    ``(distance, type, id)``.  ``flooded``: ``type, id, lat, lon``;
    ``cities``: ``type, id, place, lat, lon`` and optionally ``num_evacuees``
    (returned as ``old_population``).  No row without a safe city.
    With ``group`` columns (on both sides), the search runs per group."""
    group = list(group or [])
    near = _nearest_cities(flooded, cities, state_dir, group)
    return flooded.select(*group, "type", "id", "lat", "lon").join(near, group + ["lat", "lon"]).select(
        *group,
        "type",
        "id",
        F.col("_ttype").alias("city_type"),
        F.col("_tid").alias("city_id"),
        "city_name",
        "old_population",
        "distance",
    )


def _nearest_cities(flooded: DataFrame, cities: DataFrame, state_dir: str | None, group: list[str]) -> DataFrame:
    """The nearest safe city of each distinct position."""
    pop = F.col("num_evacuees") if "num_evacuees" in cities.columns else F.lit(None).cast("int")
    targets = cities.select(
        *group,
        F.col("type").alias("_ttype"),
        F.col("id").alias("_tid"),
        F.col("place").alias("city_name"),
        pop.alias("old_population"),
        F.col("lat").alias("t_lat"),
        F.col("lon").alias("t_lon"),
    )
    return _winner(flooded, targets, "distance", state_dir, group)


def nearest_harbour_per_object(
    points: DataFrame, harbours: DataFrame, state_dir: str | None = None, group: list[str] | None = None
) -> DataFrame:
    """Each point object with its one nearest harbour object (lowest
    ``(distance, type, id)``).  ``points``/``harbours``: ``type, id, lat, lon``."""
    group = list(group or [])
    targets = harbours.select(
        *group,
        F.col("type").alias("_ttype"),
        F.col("id").alias("_tid"),
        F.col("lat").alias("t_lat"),
        F.col("lon").alias("t_lon"),
    )
    near = _winner(points, targets, "distance", state_dir, group)
    return points.select(*group, "type", "id", "lat", "lon").join(near, group + ["lat", "lon"]).select(
        *group, "type", "id", F.col("_ttype").alias("harbour_type"), F.col("_tid").alias("harbour_id"), "distance"
    )


def harbour_distances(points: DataFrame, harbours: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``lat, lon, distance_to_harbour`` of each distinct position of ``points``."""
    targets = harbours.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")).distinct()
    return nearest_targets(points, targets, distance="distance_to_harbour", state_dir=state_dir)


def routing(
    flooded: DataFrame,
    cities: DataFrame,
    harbours: DataFrame | None,
    state_dir: str | None = None,
    group: list[str] | None = None,
) -> DataFrame:
    """Per flooded object: its city (or none) and harbour distances and the
    routing flag.  Columns: the flooded columns plus ``city_type, city_id,
    city_name, old_population, distance_to_city, distance_to_harbour,
    go_to_harbour``.  With ``group`` columns, each group is routed on its own.
    Without ``harbours``, ``flooded`` must already have its ``distance_to_harbour``."""
    group = list(group or [])
    sub = (lambda name: f"{state_dir}/{name}") if state_dir else (lambda name: None)
    # The city's population travels with the search result, so no join on the
    # city is needed (a popular destination would be a hot join key).
    city = _nearest_cities(flooded, cities, sub("city"), group).select(
        *group,
        "lat",
        "lon",
        F.col("_ttype").alias("city_type"),
        F.col("_tid").alias("city_id"),
        "city_name",
        "old_population",
        F.col("distance").alias("distance_to_city"),
    )
    if harbours is not None:
        flooded = flooded.join(harbour_distances(flooded, harbours, sub("harbour")), ["lat", "lon"], "left")
    return (
        flooded.join(city, group + ["lat", "lon"], "left")
        .withColumn(
            "go_to_harbour",
            F.coalesce(F.col("distance_to_harbour") < F.col("distance_to_city"), F.lit(False)),
        )
    )


def corrected_plan_rows(routed: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Plan rows from :func:`routing`: ``harbour`` + ``city`` rows when the
    harbour is strictly nearer (harbour gets ``trunc(n / 4)``, city the rest),
    else one ``city`` row, or one ``none`` row without a safe city.  Keeps
    ``old_population`` for the totals."""
    n = F.col("num_evacuees")
    h = (n / F.lit(4)).cast("int")
    has_city = F.col("city_id").isNotNull()
    go = has_city & F.col("go_to_harbour")

    def row(share, dest, dest_type, dest_id, count, old):
        return F.struct(
            F.lit(share).alias("share"),
            dest.cast("string").alias("destination"),
            dest_type.cast("string").alias("destination_type"),
            dest_id.cast("long").alias("destination_id"),
            count.cast("int").alias("num_evacuees"),
            old.cast("int").alias("old_population"),
        )

    null = F.lit(None)
    city_full = row("city", F.col("city_name"), F.col("city_type"), F.col("city_id"), n, F.col("old_population"))
    city_rest = row("city", F.col("city_name"), F.col("city_type"), F.col("city_id"), n - h, F.col("old_population"))
    water = row("harbour", F.lit(WATERWORLD), null, null, h, F.lit(0))
    nowhere = row("none", null, null, null, n, null)
    rows = (
        F.when(~has_city, F.array(nowhere))
        .when(go, F.array(water, city_rest))
        .otherwise(F.array(city_full))
    )
    group = list(group or [])
    return routed.select(*group, "type", "id", "place", F.explode(rows).alias("r")).select(
        *group, "type", "id", "place", "r.*"
    )


PLAN_COLUMNS = ["type", "id", "place", "share", "destination", "destination_id", "num_evacuees"]


def corrected_totals(plan_rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per destination city object: ``coalesce(old, 0) + arrivals``, for
    named cities with at least one non-NULL arrival, plus one Waterworld row when any
    harbour share is non-NULL.  Same-named cities stay separate rows."""
    group = list(group or [])
    cities = (
        plan_rows.where((F.col("share") == "city") & F.col("destination").isNotNull())
        .groupBy(*group, "destination_type", "destination_id", "destination", "old_population")
        .agg(F.sum("num_evacuees").alias("_arrivals"), F.count("num_evacuees").alias("_counted"))
        .where(F.col("_counted") > 0)
    )
    water = (
        plan_rows.where(F.col("share") == "harbour")
        .groupBy(*group, "destination")
        .agg(F.sum("num_evacuees").alias("_arrivals"), F.count("num_evacuees").alias("_counted"))
        .where(F.col("_counted") > 0)
        .select(
            *group,
            F.lit(None).cast("string").alias("destination_type"),
            F.lit(None).cast("long").alias("destination_id"),
            "destination",
            F.lit(0).alias("old_population"),
            "_arrivals",
            "_counted",
        )
    )
    return cities.unionByName(water).select(
        *group,
        "destination_id",
        "destination",
        "old_population",
        (F.coalesce(F.col("old_population").cast("long"), F.lit(0).cast("long")) + F.col("_arrivals").cast("long"))
        .alias("new_population"),
    )
