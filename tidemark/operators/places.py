"""From map objects to places: coordinate checks, tag filters, flattening.

All operators are lazy ``DataFrame -> DataFrame`` functions over the map
extract schema (``sources.schemas.MAP_OBJECT_SCHEMA``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_population
from tidemark.settings import COMPAT, SETTLEMENT_KINDS, Rules
from tidemark.sources.published import publish


def tag(key: str, tags: str = "tags") -> Column:
    """Value of one tag; NULL when the map or the key is missing."""
    return F.col(tags).getItem(key)


def latest_version(objects: DataFrame, keys=("type", "id")) -> DataFrame:
    """One row per object: the row with the highest version.

    Rows equal in ``(type, id, version)`` are copies, so any one of them
    serves.  Written as ``max_by`` over a grouped aggregate, which Spark plans
    as a partial aggregation before the shuffle, so an object with many
    versions or copies never lands whole in one task.
    """
    cols = [c for c in objects.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        objects.groupBy(*keys)
        .agg(F.max_by(packed, F.col("version")).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
        .select(*objects.columns)
    )


def valid_coordinates(objects: DataFrame) -> DataFrame:
    """Objects usable as points: latitude and longitude both present.
    No range check, so (0, 0) and far-away points stay."""
    return objects.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def settlement_harbour_predicate(kinds=SETTLEMENT_KINDS) -> Column:
    """``harbour = 'yes'``, or a population tag with a place of one of the
    settlement kinds.  Comparisons are exact (case and white space matter)."""
    return (tag("harbour") == "yes") | (tag("population").isNotNull() & tag("place").isin(*kinds))


def settlement_harbour_filter(objects: DataFrame, kinds=SETTLEMENT_KINDS) -> DataFrame:
    """Harbours and populated settlements with coordinates; NULL results count as FALSE."""
    return valid_coordinates(objects).where(F.coalesce(settlement_harbour_predicate(kinds), F.lit(False)))


def harbour_flag(rules: Rules = COMPAT) -> Column:
    """Whether a place is a harbour: any harbour tag (compat) or exactly 'yes'."""
    if rules.harbour_requires_yes:
        return F.coalesce(tag("harbour") == "yes", F.lit(False))
    return tag("harbour").isNotNull()


def place_columns(rules: Rules = COMPAT) -> list[Column]:
    return [
        F.col("id"),
        F.col("type"),
        tag("name").alias("place"),
        parse_population(tag("population")).alias("num_evacuees"),
        F.col("lat"),
        F.col("lon"),
        (tag("place") == "city").alias("city_type"),
        harbour_flag(rules).alias("harbour"),
    ]


def place_attributes(objects: DataFrame, rules: Rules = COMPAT) -> DataFrame:
    """Selected objects flattened to ``id, type, place, num_evacuees, lat, lon,
    city_type, harbour``.  ``city_type`` is NULL without a place tag."""
    selected = settlement_harbour_filter(objects, rules.settlement_kinds)
    return selected.select(*place_columns(rules))


# The tags the relocation job reads.
JOB_TAGS = ("name", "place", "population", "harbour")


def job_tags_only(objects: DataFrame) -> DataFrame:
    """Objects with their tag maps cut down to the keys the job reads.

    Tag maps can hold long free-text values; dropping them before a shuffle
    keeps the rows small (the version reduction sorts whole rows)."""
    return objects.withColumn("tags", F.map_filter("tags", lambda k, v: k.isin(*JOB_TAGS)))


def rule_places(objects: DataFrame, rules: Rules) -> DataFrame:
    """Places under a rule preset; ``corrected`` first keeps each object's latest version."""
    if rules.latest_version_only:
        objects = latest_version(job_tags_only(objects.select("id", "type", "tags", "lat", "lon", "version")))
    return place_attributes(objects, rules)


def population_table(objects: DataFrame) -> DataFrame:
    """Every object with a population tag: raw text, parsed value and ``ok``."""
    raw = tag("population")
    return (
        objects.where(raw.isNotNull())
        .select("id", "type", raw.alias("raw"))
        .withColumn("value", parse_population("raw"))
        .withColumn("ok", F.col("value").isNotNull())
    )


def population_quarantine(objects: DataFrame, kinds=SETTLEMENT_KINDS) -> DataFrame:
    """Selected settlements whose population tag is present but unparseable."""
    raw = tag("population")
    return (
        settlement_harbour_filter(objects, kinds)
        .where(raw.isNotNull() & parse_population(raw).isNull())
        .select("id", "type", tag("name").alias("name"), tag("place").alias("place"), raw.alias("raw"))
    )


def write_population_quarantine(objects: DataFrame, out_dir: str, kinds=SETTLEMENT_KINDS) -> None:
    """Publish the settlements with unparseable populations as a table of their own."""
    publish({"quarantined": population_quarantine(objects, kinds)}, out_dir)


def coordinate_validation(objects: DataFrame, box=None) -> DataFrame:
    """Nodes with a coordinate problem, the first that applies of: missing,
    out_of_range, null_island, outside_box (box bounds inclusive)."""
    from tidemark.settings import Box

    box = box or Box()
    lat, lon = F.col("lat"), F.col("lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .when((lat == 0) & (lon == 0), "null_island")
        .when(
            ~(lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)),
            "outside_box",
        )
    )
    return (
        objects.where(F.col("type") == "node")
        .select("id", "version", "lat", "lon", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def homonym_places(objects: DataFrame, rules: Rules = COMPAT) -> DataFrame:
    """Names (exact; NULL is one group) shared by at least two non-harbour
    selected objects, with each object's people counted once from its highest
    selected version."""
    kept = settlement_harbour_filter(objects, rules.settlement_kinds).where(~harbour_flag(rules))
    latest = latest_version(job_tags_only(kept.select("id", "type", "tags", "lat", "lon", "version")))
    return (
        latest.select(tag("name").alias("place"), parse_population(tag("population")).alias("n"))
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("n").alias("people"))
        .where(F.col("objects") >= 2)
    )


def tag_key_frequency(objects: DataFrame) -> DataFrame:
    """Per object type and tag key: rows carrying it and the longest value (characters)."""
    return (
        objects.where(F.col("tags").isNotNull())
        .select("type", F.explode("tags").alias("key", "value"))
        .groupBy("type", "key")
        .agg(F.count(F.lit(1)).alias("objects"), F.max(F.char_length("value")).alias("max_value_length"))
    )


def tag_value_audit(objects: DataFrame, kinds=SETTLEMENT_KINDS) -> DataFrame:
    """Raw values of the place and harbour tags with counts, the normalised form
    and whether the exact filter accepts them."""
    values = objects.select(
        F.explode(
            F.array(
                F.struct(F.lit("place").alias("tag_key"), tag("place").alias("value")),
                F.struct(F.lit("harbour").alias("tag_key"), tag("harbour").alias("value")),
            )
        ).alias("t")
    ).select("t.tag_key", "t.value")
    accepted = F.when(F.col("tag_key") == "place", F.col("value").isin(*kinds)).otherwise(
        F.col("value") == "yes"
    )
    return (
        values.where(F.col("value").isNotNull())
        .groupBy("tag_key", "value")
        .agg(F.count(F.lit(1)).alias("objects"))
        .select(
            "tag_key",
            "value",
            F.lower(F.trim("value")).alias("normalized"),
            "objects",
            accepted.alias("accepted"),
        )
    )


def editor_activity(objects: DataFrame) -> DataFrame:
    """Object versions per editor (NULL uid is one anonymous group), with the
    editor's share of all versions and the user name on its latest version."""
    versions = objects.select("type", "id", "version", "uid", "user", "timestamp").dropDuplicates(
        ["type", "id", "version"]
    )
    per_uid = versions.groupBy("uid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("type", "id").alias("objects"),
        F.min("timestamp").alias("first_edit"),
        F.max("timestamp").alias("last_edit"),
        F.max_by("user", F.struct("timestamp", "version", "type", "id")).alias("user"),
    )
    # One scalar: the number of distinct versions, computed by a small aggregate job.
    total = per_uid.agg(F.sum("versions")).first()[0] or 0
    return per_uid.select(
        "uid",
        F.when(F.col("uid").isNotNull(), F.col("user")).alias("user"),
        "versions",
        "objects",
        "first_edit",
        "last_edit",
        (F.col("versions") / F.lit(float(total))).alias("share"),
    )


def population_estimates(objects: DataFrame, kinds=SETTLEMENT_KINDS, square_deg: float = 0.5) -> DataFrame:
    """Estimated people for settlements (latest version) whose population tag
    is missing or unparseable.

    The estimate is the median parsed population of settlements of the same
    kind in the same ``square_deg`` square, or of the same kind anywhere when
    the square has none; ``basis`` says which.  Medians are approximate
    (``percentile_approx``), computed as grouped aggregates.
    """
    latest = valid_coordinates(
        latest_version(job_tags_only(objects.select("id", "type", "tags", "lat", "lon", "version")))
    ).where(tag("place").isin(*kinds))
    rows = latest.select(
        "type",
        "id",
        tag("place").alias("place_kind"),
        parse_population(tag("population")).alias("n"),
        F.floor(F.col("lat") / square_deg).alias("_sy"),
        F.floor(F.col("lon") / square_deg).alias("_sx"),
    )
    known = rows.where(F.col("n").isNotNull())
    local = known.groupBy("place_kind", "_sy", "_sx").agg(
        F.percentile_approx("n", 0.5).alias("_local"), F.count(F.lit(1)).alias("_local_n")
    )
    overall = known.groupBy("place_kind").agg(F.percentile_approx("n", 0.5).alias("_kind"))
    return (
        rows.where(F.col("n").isNull())
        .join(local, ["place_kind", "_sy", "_sx"], "left")
        .join(overall, "place_kind", "left")
        .select(
            "type",
            "id",
            "place_kind",
            F.coalesce("_local", "_kind").alias("estimate"),
            F.when(F.col("_local").isNotNull(), "square").when(F.col("_kind").isNotNull(), "kind").alias("basis"),
            F.coalesce("_local_n", F.lit(0)).alias("neighbours"),
        )
    )
