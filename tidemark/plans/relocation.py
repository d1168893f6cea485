"""The flood relocation job, end to end.

``compat_run`` reproduces the legacy rules (``compat``);
``corrected_run`` is the default for planning: objects deduplicated by latest
version, only ``harbour=yes`` exempt, one decision per object and no people
lost.  Both return lazy DataFrames; the ``write_*`` functions write them.

Run from the command line::

    spark-submit --py-files tidemark.zip tidemark/plans/relocation.py \\
        SEA_LEVEL REGION LAT_MIN LAT_MAX LON_MIN LON_MAX OUTPUT \\
        --objects s3://bucket/extracts --samples s3://bucket/elevation --out s3://bucket/output

Intermediate tables (elevated places, nearest-neighbour rounds) are written
under a state folder in the shared checkpoint directory, so a rerun with the
same ``--state`` resumes instead of recomputing.
"""

from __future__ import annotations

import argparse
import logging
import re
import sys
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.elevation import place_elevation
from tidemark.operators.flood import (
    elevated_places,
    flooded_rows,
    harbour_rows,
    safe_city_rows,
    total_evacuees,
)
from tidemark.operators.places import rule_places
from tidemark.operators.relocation import (
    PLAN_COLUMNS,
    corrected_plan_rows,
    corrected_totals,
    nearest_harbour_by_name,
    nearest_safe_city_by_name,
    compat_destination_totals,
    relocation_shares,
    routing,
)
from tidemark.settings import COMPAT, CORRECTED, Box, Scenario, WATERWORLD, fresh_work_path
from tidemark.sources.published import publish

log = logging.getLogger(__name__)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class CompatResult:
    """Stages of a run under the legacy rules.  Every input row counts
    (repeats too), any harbour tag makes a harbour, and matches are decided
    per place name with ties kept.  Stages are built on first use, so asking
    for the flooded total never runs the nearest-neighbour search."""

    def __init__(self, objects: DataFrame, samples: DataFrame, scenario: Scenario, state_dir: str | None = None):
        self.spark = objects.sparkSession
        self.scenario = scenario
        self.state_dir = state_dir or fresh_work_path(self.spark, "compat-run")
        # Only a folder that the caller named can hold rounds of an earlier search.
        self._rounds = f"{state_dir}/{{}}".format if state_dir else lambda name: None
        self._objects, self._samples = objects, samples

    @cached_property
    def places(self) -> DataFrame:
        pe = elevated_places(self._objects, self._samples, self.scenario, COMPAT, self.state_dir)
        return _save(pe, f"{self.state_dir}/places")

    @cached_property
    def flooded(self) -> DataFrame:
        return flooded_rows(self.places, self.scenario.sea_level).select("place", "lat", "lon", "num_evacuees")

    @cached_property
    def safe(self) -> DataFrame:
        return safe_city_rows(self.places, self.scenario.sea_level).select(
            F.col("place").alias("destination"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
            F.col("num_evacuees").alias("old_population"),
        )

    @cached_property
    def harbours(self) -> DataFrame:
        return harbour_rows(self.places).select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))

    @cached_property
    def nearest_city(self) -> DataFrame:
        near = nearest_safe_city_by_name(self.flooded, self.safe, self._rounds("nearest-city"))
        # The harbour search goes over the matches several times.
        return _save(near, f"{self.state_dir}/city-matches")

    @cached_property
    def routed(self) -> DataFrame:
        return nearest_harbour_by_name(self.nearest_city, self.harbours, self._rounds("nearest-harbour"))

    @cached_property
    def shares(self) -> DataFrame:
        return relocation_shares(self.routed, COMPAT.harbour_share)

    @property
    def plan(self) -> DataFrame:
        return self.shares.select("place", "num_evacuees", "destination")

    @property
    def totals(self) -> DataFrame:
        return compat_destination_totals(self.shares)

    @property
    def total_evacuees(self) -> DataFrame:
        return total_evacuees(self.flooded)


def compat_run(
    objects: DataFrame, samples: DataFrame, scenario: Scenario, state_dir: str | None = None
) -> CompatResult:
    return CompatResult(objects, samples, scenario, state_dir)


class CorrectedResult:
    """Stages of a run under corrected rules: each object once (latest
    version), harbour only when tagged ``yes``, one nearest city and harbour
    per object, people conserved.  Stages are built on first use.  Where the mean
    elevation of all cells in the scenario's box is known already, the samples are
    not read."""

    def __init__(self, objects: DataFrame, samples: DataFrame, scenario: Scenario, state_dir: str | None = None,
                 cell_means: DataFrame | None = None):
        self.spark = objects.sparkSession
        self._cell_means = cell_means
        self.scenario = scenario
        self.state_dir = state_dir or fresh_work_path(self.spark, "corrected-run")
        self._rounds = f"{state_dir}/routing" if state_dir else None
        self._objects, self._samples = objects, samples

    @cached_property
    def places(self) -> DataFrame:
        if self._cell_means is not None:
            pe = place_elevation(rule_places(self._objects, CORRECTED), self._cell_means, self.scenario.resolution)
        else:
            pe = elevated_places(self._objects, self._samples, self.scenario, CORRECTED, self.state_dir)
        return _save(pe, f"{self.state_dir}/places")

    @cached_property
    def flooded(self) -> DataFrame:
        return flooded_rows(self.places, self.scenario.sea_level).select(
            "type", "id", "place", "num_evacuees", "lat", "lon", "elevation"
        )

    @cached_property
    def cities(self) -> DataFrame:
        return safe_city_rows(self.places, self.scenario.sea_level).select(
            "type", "id", "place", "num_evacuees", "lat", "lon"
        )

    @cached_property
    def harbours(self) -> DataFrame:
        return harbour_rows(self.places).select("type", "id", "lat", "lon")

    @cached_property
    def routed(self) -> DataFrame:
        return routing(self.flooded.drop("elevation"), self.cities, self.harbours, self._rounds)

    @cached_property
    def plan_rows(self) -> DataFrame:
        return corrected_plan_rows(self.routed)

    @property
    def plan(self) -> DataFrame:
        return self.plan_rows.select(*PLAN_COLUMNS)

    @property
    def totals(self) -> DataFrame:
        return corrected_totals(self.plan_rows)

    @property
    def total_evacuees(self) -> DataFrame:
        return total_evacuees(self.flooded)


def corrected_run(
    objects: DataFrame, samples: DataFrame, scenario: Scenario, state_dir: str | None = None,
    cell_means: DataFrame | None = None,
) -> CorrectedResult:
    return CorrectedResult(objects, samples, scenario, state_dir, cell_means)


# ----------------------------------------------------------------------------
# writing


def write_compat_outputs(result: CompatResult, out_dir: str, name: str, fmt: str = "orc") -> int | None:
    """Write the plan and the totals the way the legacy job does: city rows
    by overwrite, then Waterworld rows by append, into ``<name>_excellent1``
    and ``<name>_excellent2``.  Prints and returns the total evacuees."""
    total = result.total_evacuees.first()[0]
    print(f"Population that need to move: {total}")
    plan_path = f"{out_dir.rstrip('/')}/{name}_excellent1.{fmt}"
    totals_path = f"{out_dir.rstrip('/')}/{name}_excellent2.{fmt}"
    is_water = F.col("destination").eqNullSafe(WATERWORLD)  # cities may have no name
    result.plan.where(~is_water).write.mode("overwrite").format(fmt).save(plan_path)
    result.plan.where(is_water).write.mode("append").format(fmt).save(plan_path)
    result.totals.where(~is_water).write.mode("overwrite").format(fmt).save(totals_path)
    result.totals.where(is_water).write.mode("append").format(fmt).save(totals_path)
    return total


def write_corrected_outputs(result: CorrectedResult, out_dir: str, fmt: str = "parquet") -> None:
    """Plan and totals replace any earlier output together; read them with ``read_published``."""
    publish({"plan": result.plan, "totals": result.totals}, out_dir, fmt)


def conservation(result: CorrectedResult) -> DataFrame:
    """One row balancing the corrected plan against the flooded total:
    ``evacuees, planned, unplaced, unknown, balanced``.  Flooded objects and
    plan rows are stacked and summed in one aggregate."""
    flooded = result.flooded.select(
        F.lit(True).alias("_flooded"), "num_evacuees", F.lit(None).cast("string").alias("destination")
    )
    plan = result.plan.select(F.lit(False).alias("_flooded"), "num_evacuees", "destination")
    is_f = F.col("_flooded")
    n = F.col("num_evacuees")
    totals = flooded.unionByName(plan).agg(
        F.coalesce(F.sum(F.when(is_f, n)), F.lit(0)).cast("long").alias("evacuees"),
        F.coalesce(F.sum(F.when(~is_f, n)), F.lit(0)).cast("long").alias("planned"),
        F.coalesce(F.sum(F.when(~is_f & F.col("destination").isNull(), n)), F.lit(0)).cast("long").alias("unplaced"),
        F.count(F.when(is_f & n.isNull(), 1)).alias("unknown"),
    )
    return totals.withColumn("balanced", F.col("evacuees") == F.col("planned"))


class UnbalancedPlan(RuntimeError):
    """The plan does not place every counted evacuee exactly once."""


def assert_conserved(result: CorrectedResult) -> None:
    row = conservation(result).first()
    if not row.balanced:
        raise UnbalancedPlan(f"{row.evacuees} evacuees but {row.planned} planned")


def run_corrected_job(objects: DataFrame, samples: DataFrame, scenario: Scenario, out_dir: str,
                      state_dir: str | None = None) -> CorrectedResult:
    """The corrected job: check conservation, then publish plan and totals together.
    Running it again with the same arguments replaces both."""
    result = corrected_run(objects, samples, scenario, state_dir)
    print(f"Population that need to move: {result.total_evacuees.first()[0]}")
    assert_conserved(result)
    write_corrected_outputs(result, out_dir)
    return result


# ----------------------------------------------------------------------------
# command line


def parse_sea_level(text: str) -> int:
    """A whole 32-bit number with an optional sign, as in the scenarios table;
    anything else ends the job with status 1."""
    if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "") and -(2**31) <= int(text) < 2**31:
        return int(text)
    print(f"The sea level must be a whole number of metres, not {text!r}", file=sys.stderr)
    raise SystemExit(1)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Plan relocation under a sea-level rise.")
    ap.add_argument("sea_level")
    ap.add_argument("region")
    ap.add_argument("lat_min", type=float)
    ap.add_argument("lat_max", type=float)
    ap.add_argument("lon_min", type=float)
    ap.add_argument("lon_max", type=float)
    ap.add_argument("output")
    ap.add_argument("--objects", required=True, help="folder holding <region>.orc (or .parquet)")
    ap.add_argument("--samples", required=True, help="folder or file of elevation samples")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--format", default="orc", help="format of the map extract")
    ap.add_argument("--rules", choices=["compat", "corrected"], default="corrected")
    ap.add_argument("--state", default=None, help="state folder for resuming (default: fresh)")
    args = ap.parse_args(argv)
    level = parse_sea_level(args.sea_level)

    from tidemark.sources.readers import read_elevation_samples, read_map_objects, unreadable_files

    started_here = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("tidemark-relocation").getOrCreate()
    scenario = Scenario(level, Box(args.lat_min, args.lat_max, args.lon_min, args.lon_max))
    extract = f"{args.objects.rstrip('/')}/{args.region}.{args.format}"
    for name in unreadable_files(spark, extract, args.format):
        print(f"skipping unreadable file {name}", file=sys.stderr)
    objects = read_map_objects(spark, extract, args.format)
    samples = read_elevation_samples(spark, args.samples)
    if args.rules == "compat":
        result = compat_run(objects, samples, scenario, args.state)
        write_compat_outputs(result, args.out, args.output)
    else:
        run_corrected_job(objects, samples, scenario, f"{args.out.rstrip('/')}/{args.output}", args.state)
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
