"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` with the fixed schemas, and returns a lazy
DataFrame.  The defaults are the study's standard scenario: sea level 12 and
the sample box latitude (50, 54), longitude (3, 8), strict bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import geo
from tidemark.operators import changes as ch
from tidemark.operators.capacity import fill_nearest
from tidemark.operators import elevation as elev
from tidemark.operators import flood
from tidemark.operators import history, inundation
from tidemark.operators import neighbours as nb
from tidemark.operators import places as pl
from tidemark.operators import relocation as rel
from tidemark.operators import topology as topo
from tidemark.plans import scenarios as sc
from tidemark.plans.relocation import compat_run, conservation, corrected_run, run_corrected_job
from tidemark.settings import COMPAT, CORRECTED, Box, Scenario, fresh_work_path
from tidemark.streaming import alerts
from tidemark.streaming import changes as sch
from tidemark.sources.published import newest_run, read_published, write_run
from tidemark.sources.readers import (
    box_filter,
    read_elevation_samples,
    read_map_objects,
    read_object_changes,
    read_scenarios,
    table_path,
    unreadable_files,
)

STANDARD = Scenario(12, Box(50.0, 54.0, 3.0, 8.0))


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_map_objects(spark, table_path(data_dir, "map_objects"))


def _samples(spark: SparkSession, data_dir: str, with_tile: bool = False) -> DataFrame:
    return read_elevation_samples(spark, table_path(data_dir, "elevation_samples"), with_tile=with_tile)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_object_changes(spark, table_path(data_dir, "object_changes"))


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scenarios(spark, table_path(data_dir, "scenarios"))


# --- loading and places ------------------------------------------------------


def map_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with its 13 fixed columns and ``usable`` (both coordinates
    present); unreadable files are skipped and their names logged."""
    unreadable_files(spark, table_path(data_dir, "map_objects"))
    return _objects(spark, data_dir).withColumn("usable", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def elevation_sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples strictly inside the standard box, with the fixed three-column schema."""
    return box_filter(_samples(spark, data_dir), STANDARD.box)


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map objects usable as points: latitude and longitude both present (no range check)."""
    return pl.valid_coordinates(_objects(spark, data_dir)).select("id", "type", "lat", "lon")


def settlement_harbour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbours (harbour=yes) and settlements of the four kinds with a population tag, with coordinates; exact comparisons."""
    return pl.settlement_harbour_filter(_objects(spark, data_dir)).select("id", "type", "tags", "lat", "lon")


def place_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected objects flattened to name, parsed population, position, city flag and harbour flag (original rules)."""
    return pl.place_attributes(_objects(spark, data_dir), COMPAT)


def population_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every population tag with its leniently parsed integer value."""
    return pl.population_table(_objects(spark, data_dir))


def population_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected settlements whose population tag cannot be parsed, so their people
    are visibly missing; written to a table of their own and read from there."""
    out = fresh_work_path(spark, "population-quarantine")
    pl.write_population_quarantine(_objects(spark, data_dir), out)
    return read_published(spark, out, "quarantined")


def coordinate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with missing, out-of-range, (0, 0) or out-of-study-area coordinates, first problem only."""
    return pl.coordinate_validation(_objects(spark, data_dir), STANDARD.box)


def tag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw place and harbour tag values with counts, normalised form and whether the exact filter accepts them."""
    return pl.tag_value_audit(_objects(spark, data_dir))


def tag_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects carrying each tag key per object type, and the longest value."""
    return pl.tag_key_frequency(_objects(spark, data_dir))


def homonym_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement names shared by several objects, which per-name matching merges into one decision."""
    return pl.homonym_places(_objects(spark, data_dir), COMPAT)


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object versions per editor, with first and last edit and share of all versions."""
    return pl.editor_activity(_objects(spark, data_dir))


def object_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object: its highest version."""
    objs = _objects(spark, data_dir).select("id", "type", "tags", "lat", "lon", "version", "timestamp")
    return pl.latest_version(objs)


# --- elevation ---------------------------------------------------------------


def hex_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample and every selected place with its hexagonal cell id."""
    places = pl.place_attributes(_objects(spark, data_dir), COMPAT)
    return elev.hex_cell_index(_samples(spark, data_dir), places, STANDARD.resolution)


def cell_mean_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the samples inside the box per cell, no-data values included, with the sample count."""
    return elev.cell_mean_elevation(_samples(spark, data_dir), STANDARD.box, STANDARD.resolution)


def place_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected place with the mean elevation of its cell, NULL without samples."""
    return flood.elevated_places(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD, COMPAT)


def places_without_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected places left without elevation, and why (outside the box or no samples)."""
    return flood.places_without_elevation(place_elevation(spark, data_dir), STANDARD.box)


def cell_elevation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean per-cell statistics over all samples: counts, no-data count, min, max, mean and spread."""
    return elev.cell_elevation_stats(_samples(spark, data_dir), STANDARD.resolution)


def nodata_sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that cannot be trusted (NULL, -9999, implausible height) with the
    reason; written beside the clean samples and read from there."""
    out = fresh_work_path(spark, "sample-quarantine")
    elev.write_sample_quarantine(_samples(spark, data_dir, with_tile=True), out)
    return read_published(spark, out, "quarantined")


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points sampled more than once, flagging conflicting heights."""
    return elev.conflicting_samples(_samples(spark, data_dir))


def tile_sample_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct points, share and in-box rows per source tile."""
    return elev.tile_sample_density(_samples(spark, data_dir, with_tile=True), STANDARD.box)


def approx_distinct_cells_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cells per tile by HyperLogLog, recounted exactly for small tiles."""
    return elev.approx_distinct_cells_per_tile(_samples(spark, data_dir, with_tile=True), STANDARD.resolution)


def approx_elevation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of clean elevation per tile."""
    return elev.approx_elevation_quantiles(_samples(spark, data_dir, with_tile=True))


# --- flood selection (legacy rules) --------------------------------------------


def safe_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities above the sea level: the possible destinations (original rules)."""
    return flood.safe_cities(place_elevation(spark, data_dir), STANDARD.sea_level)


def flooded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-harbour places at or below the sea level (original rules)."""
    return flood.flooded_places(place_elevation(spark, data_dir), STANDARD.sea_level)


def harbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbour positions, any elevation (original rules: any harbour tag)."""
    return flood.harbours(pl.place_attributes(_objects(spark, data_dir), COMPAT))


def flood_total_evacuees(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who must move at sea level 12 under the original rules."""
    return flood.total_evacuees(flood.flooded_rows(place_elevation(spark, data_dir), STANDARD.sea_level))


def flood_exposure_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, flooded places and people per settlement kind (corrected rules)."""
    return flood.exposure_by_kind(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD, CORRECTED)


# --- relocation, legacy rules ----------------------------------------------------


def _compat(spark: SparkSession, data_dir: str):
    return compat_run(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD)


def nearest_safe_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flooded places with their nearest safe cities, decided per name with ties kept (original rules)."""
    return _compat(spark, data_dir).nearest_city


def nearest_harbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of city matching with their nearest harbours per name and the routing flag (original rules)."""
    return _compat(spark, data_dir).routed


def relocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and Waterworld rows with the original 75%/25% truncated arithmetic."""
    return _compat(spark, data_dir).shares


def destination_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per city name and old population (original rules)."""
    return rel.destination_arrivals(_compat(spark, data_dir).shares)


def waterworld_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone sent to harbours, as one Waterworld row (original rules)."""
    return rel.waterworld_arrivals(_compat(spark, data_dir).shares)


def flood_relocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job under the original rules: the relocation plan."""
    return _compat(spark, data_dir).plan


def flood_destination_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job under the original rules: arrivals per destination."""
    return _compat(spark, data_dir).totals


# --- relocation, corrected rules -------------------------------------------------


def _corrected(spark: SparkSession, data_dir: str):
    return corrected_run(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD)


def flood_relocation_plan_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job under corrected rules: each flooded object routed once, people conserved."""
    return _corrected(spark, data_dir).plan


def flood_destination_totals_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected totals per destination city object, plus Waterworld."""
    return _corrected(spark, data_dir).totals


def flood_total_evacuees_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who must move under corrected rules (latest versions, only harbour=yes exempt)."""
    return _corrected(spark, data_dir).total_evacuees


def nearest_safe_city_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flooded object's single nearest safe city, ties broken by (type, id)."""
    r = _corrected(spark, data_dir)
    return r.routed.where(F.col("city_id").isNotNull()).select(
        "type", "id", "city_type", "city_id", "city_name", F.col("distance_to_city").alias("distance")
    )


def nearest_city_grid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest safe city per flooded object by widening grid rounds; each
    round is persisted under the shared checkpoint folder."""
    r = _corrected(spark, data_dir)
    return rel.nearest_city_per_object(r.flooded, r.cities).drop("old_population")


def routing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flooded object, city and harbour distances and whether the harbour is strictly nearer."""
    r = _corrected(spark, data_dir)
    return r.routed.where(F.col("city_id").isNotNull()).select(
        "type", "id", "distance_to_city", "distance_to_harbour", "go_to_harbour"
    )


def nearest_harbour_all_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settlement (latest version) with its nearest ``harbour=yes`` object."""
    objs = pl.latest_version(pl.job_tags_only(_objects(spark, data_dir).select("id", "type", "tags", "lat", "lon", "version")))
    objs = pl.valid_coordinates(objs)
    places = objs.where(pl.tag("place").isin(*CORRECTED.settlement_kinds)).select("type", "id", "lat", "lon")
    harbours_ = objs.where(pl.tag("harbour") == "yes").select("type", "id", "lat", "lon")
    return rel.nearest_harbour_per_object(places, harbours_)


def evacuation_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances travelled per destination city under the corrected plan."""
    r = _corrected(spark, data_dir)
    city_rows = r.plan_rows.where(F.col("share") == "city").select(
        "type", "id", "destination", "destination_type", "destination_id", "num_evacuees"
    )
    dist = r.routed.select("type", "id", F.col("distance_to_city").alias("d"))
    rows = city_rows.join(dist, ["type", "id"])
    counted = F.col("num_evacuees").isNotNull() & (F.col("num_evacuees") > 0)
    return rows.groupBy("destination_type", "destination_id", "destination").agg(
        F.count(F.lit(1)).alias("places"),
        F.avg("d").alias("mean_distance"),
        F.max("d").alias("max_distance"),
        (
            F.sum(F.when(counted, F.col("d") * F.col("num_evacuees")))
            / F.sum(F.when(counted, F.col("num_evacuees")))
        ).alias("weighted_distance"),
    ).select("destination_id", "destination", "places", "mean_distance", "max_distance", "weighted_distance")


def population_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that balances the corrected plan against the flooded total
    (the corrected job fails when it does not balance)."""
    return conservation(_corrected(spark, data_dir))


def capacity_limited_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who moves to which city when each safe city takes in at most its own
    population and the rest go on to the next nearest; harbour shares are left out."""
    r = _corrected(spark, data_dir)
    to_cities = r.plan_rows.where(F.col("share").isin("city", "none")).select(
        "type", "id", F.col("num_evacuees").alias("people")
    )
    places = r.flooded.select("type", "id", "lat", "lon").join(to_cities, ["type", "id"])
    cities = r.cities.select(
        F.col("type").alias("city_type"), F.col("id").alias("city_id"), "lat", "lon", F.col("num_evacuees").alias("room")
    )
    return fill_nearest(places, cities)


def sea_connected_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which flooded objects the sea can really reach, entering at harbours and
    spreading over connected low cells, and how many cells it crosses."""
    r = _corrected(spark, data_dir)
    cell = geo.hex_cell("lat", "lon", STANDARD.resolution).alias("cell")
    flooded = r.flooded.select("type", "id", "place", "num_evacuees", cell)
    return inundation.flooded_places_reached(
        flooded, cell_mean_elevation(spark, data_dir), r.harbours.select(cell), STANDARD.sea_level
    )


def relocation_job_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corrected job into a folder where an earlier run stopped between
    its plan and its totals, and read the plan back: one run's rows, each once."""
    out = fresh_work_path(spark, "relocation-output")
    write_run({"plan": _corrected(spark, data_dir).plan}, out)
    run_corrected_job(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD, out)
    return read_published(spark, out, "plan")


def compat_vs_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """People lost or double counted by the legacy rules, per destination name."""
    ref = (
        _compat(spark, data_dir)
        .totals.groupBy("destination")
        .agg(F.sum("new_population").alias("reference_arrivals"))
    )
    cor = (
        _corrected(spark, data_dir)
        .totals.groupBy("destination")
        .agg(
            F.sum(F.col("new_population") - F.coalesce(F.col("old_population").cast("long"), F.lit(0)))
            .alias("corrected_arrivals")
        )
    )
    return ref.join(cor, ref["destination"].eqNullSafe(cor["destination"]), "full").select(
        F.coalesce(ref["destination"], cor["destination"]).alias("destination"),
        F.coalesce("reference_arrivals", F.lit(0)).cast("long").alias("reference_arrivals"),
        F.coalesce("corrected_arrivals", F.lit(0)).cast("long").alias("corrected_arrivals"),
        (
            F.coalesce("corrected_arrivals", F.lit(0)) - F.coalesce("reference_arrivals", F.lit(0))
        ).cast("long").alias("difference"),
    )


# --- change stream (bounded) ---------------------------------------------------


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delayed more than an hour or overtaken by a newer version of the same object."""
    return ch.late_changes(_changes(spark, data_dir))


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped versions in objects' histories across extract and stream."""
    return ch.version_gaps(_objects(spark, data_dir), _changes(spark, data_dir))


def changeset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edit batch: counts per action, editors, time span and bounding box."""
    return ch.changeset_summary(_changes(spark, data_dir))


def deleted_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects removed by the stream, with their last name and place."""
    return ch.deleted_objects(_objects(spark, data_dir), _changes(spark, data_dir))


def monthly_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flooded objects, evacuees and safe cities on the map as it stood at the
    start of each month from June 2026 to January 2027."""
    return history.exposure_history(
        _objects(spark, data_dir), _changes(spark, data_dir), _samples(spark, data_dir), STANDARD,
        history.month_starts((2026, 6), (2027, 1)),
    )


# --- topology ------------------------------------------------------------------


def _latest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.latest_version(_objects(spark, data_dir))


def way_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ways positioned at the mean of their existing nodes, with found and missing node counts."""
    return topo.way_centroids(_latest_objects(spark, data_dir))


def way_place_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements mapped as ways (areas without coordinates of their own),
    placed at the centroid of their nodes, with their cell elevation and
    whether they flood at the standard sea level (corrected rules).  Without
    this, the people of such places are missing from every plan."""
    latest = _latest_objects(spark, data_dir)
    centroids = topo.way_centroids(latest).select("id", "lat", "lon")
    ways = (
        pl.job_tags_only(latest.where(F.col("type") == "way").select("id", "type", "tags", "version"))
        .join(centroids, "id")
        .where(pl.tag("population").isNotNull() & pl.tag("place").isin(*CORRECTED.settlement_kinds))
    )
    places = ways.select(*pl.place_columns(CORRECTED))
    means = elev.cell_means_for_places(places, _samples(spark, data_dir), STANDARD.box, STANDARD.resolution)
    pe = elev.place_elevation(places, means, STANDARD.resolution)
    return pe.select(
        "id", "place", "num_evacuees", "lat", "lon", "elevation",
        F.coalesce(~F.col("harbour") & (F.col("elevation") <= STANDARD.sea_level), F.lit(False)).alias("flooded"),
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way nodes and relation members that point at objects absent from the extract."""
    return topo.dangling_references(_latest_objects(spark, data_dir))


def relation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations exploded into members with position and role."""
    return topo.relation_members(_latest_objects(spark, data_dir))


# --- streaming -------------------------------------------------------------------


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def change_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edits once through the dedup job into a fresh sink and read it."""
    state = fresh_work_path(spark, "change-dedup")
    _run_stream(sch.run_dedup(spark, table_path(data_dir, "object_changes"), f"{state}/sink", f"{state}/checkpoint"))
    return sch.read_dedup(spark, f"{state}/sink")


def change_stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edits in beside the extract; the live objects after the stream."""
    state = fresh_work_path(spark, "change-apply")
    _run_stream(sch.run_edit_log(spark, table_path(data_dir, "object_changes"), state))
    return sch.current_map(_objects(spark, data_dir), state)


def streaming_flooded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flooded objects of the map after all edits of the stream."""
    state = fresh_work_path(spark, "stream-flooded")
    _run_stream(sch.run_edit_log(spark, table_path(data_dir, "object_changes"), state))
    run = sch.current_run(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD, state)
    return run.flooded.select("type", "id", "place", "num_evacuees", "elevation")


def streaming_flooded_places_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit by which an object enters or leaves the flooded set, as alerts of a stream."""
    state = fresh_work_path(spark, "flood-alerts")
    _run_stream(alerts.run_flood_alerts(
        spark, _objects(spark, data_dir), _samples(spark, data_dir), table_path(data_dir, "object_changes"), state, STANDARD
    ))
    return alerts.read_flood_alerts(spark, state)


def streaming_flood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected destination totals, published anew with each micro-batch of edits."""
    state = fresh_work_path(spark, "stream-totals")
    objects, samples = _objects(spark, data_dir), _samples(spark, data_dir)
    _run_stream(sch.run_flood_totals(spark, objects, samples, table_path(data_dir, "object_changes"), state, STANDARD))
    if newest_run(spark, f"{state}/published") is None:  # no edit arrived
        return sch.current_run(objects, samples, STANDARD, state).totals
    return read_published(spark, f"{state}/published", "totals")


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits per hour and action with late arrivals counted apart, as a stream."""
    state = fresh_work_path(spark, "changes-per-hour")
    _run_stream(sch.run_changes_per_hour(spark, table_path(data_dir, "object_changes"), state))
    return ch.changes_per_hour(sch.edits_so_far(spark, state))


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editing sessions per editor (30-minute gaps) in the edits that streamed in."""
    state = fresh_work_path(spark, "editor-sessions")
    _run_stream(sch.run_edit_log(spark, table_path(data_dir, "object_changes"), state))
    return ch.editor_sessions(sch.edits_so_far(spark, state))


# --- scenarios -------------------------------------------------------------------


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested run's parsed sea level, validity and first failing check."""
    return sc.scenario_validation(_scenarios(spark, data_dir))


def scenario_total_evacuees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evacuees, flooded objects and safe cities for every valid run, in one pass."""
    return sc.scenario_total_evacuees(_objects(spark, data_dir), _samples(spark, data_dir), _scenarios(spark, data_dir))


def scenario_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid run's corrected destination totals, computed together, written
    to a folder for each output name and read from there."""
    totals = sc.scenario_batch_totals(_objects(spark, data_dir), _samples(spark, data_dir), _scenarios(spark, data_dir))
    out = fresh_work_path(spark, "scenario-totals")
    sc.write_scenario_outputs(totals, out)
    return spark.read.schema(totals.schema).parquet(out).select(*[c for c in totals.columns if c != "output"])


def scenario_relocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid run's corrected relocation plan, computed together."""
    return sc.scenario_relocation_plan(
        _objects(spark, data_dir), _samples(spark, data_dir), _scenarios(spark, data_dir)
    )


def scenario_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid requests, write plan and totals under each output name, and
    report what can be read back from there."""
    return sc.publish_scenarios(
        _objects(spark, data_dir), _samples(spark, data_dir), _scenarios(spark, data_dir),
        fresh_work_path(spark, "scenario-outputs"),
    )


def sea_level_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure curve: flooded objects, evacuees and safe cities for sea levels -10 to 300."""
    places = flood.elevated_places(_objects(spark, data_dir), _samples(spark, data_dir), STANDARD, CORRECTED)
    return sc.sea_level_sweep(places, -10, 300)


# --- gaps and models ---------------------------------------------------------------


def missing_elevation_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place object, the elevation of the nearest ring of cells with clean samples."""
    stats = elev.cell_elevation_stats(_samples(spark, data_dir), STANDARD.resolution)
    clean = stats.where(F.col("valid") > 0).select("cell", "mean_elevation")
    objs = pl.latest_version(
        pl.job_tags_only(pl.settlement_harbour_filter(_objects(spark, data_dir)))
        .select("id", "type", "tags", "lat", "lon", "version")
    )
    places = objs.select("type", "id", geo.hex_cell("lat", "lon", STANDARD.resolution).alias("cell"))
    filled = nb.fill_from_neighbours(places, clean, fresh_work_path(spark, "neighbour-fill"))
    return places.join(filled, "cell", "left").select(
        "type", "id", F.col("ring").cast("int").alias("ring"), "filled_elevation"
    )


def elevation_surface_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted elevation for selected places whose cell has no sample in the box,
    from per-tile quadratic surfaces fitted to clean samples."""
    samples = elev.clean_samples(_samples(spark, data_dir))
    surfaces = nb.fit_tile_surfaces(samples)
    missing = place_elevation(spark, data_dir).where(F.col("elevation").isNull()).select(
        "type", "id", "place", "lat", "lon"
    ).distinct()
    return nb.predict_surface(missing, surfaces)


def population_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated people for settlements without a usable population tag."""
    return pl.population_estimates(_objects(spark, data_dir))
