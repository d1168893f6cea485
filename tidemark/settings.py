"""Run parameters: the sample box, the scenario and the two rule presets."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Kinds of settlement that hold people to move, as tag place values.
SETTLEMENT_KINDS = ("city", "town", "village", "hamlet")
# Destination label for people sent to a harbour.
WATERWORLD = "Waterworld"


@dataclass(frozen=True)
class Box:
    """Strict latitude/longitude bounds that limit the elevation samples."""

    lat_min: float = 50.0
    lat_max: float = 54.0
    lon_min: float = 3.0
    lon_max: float = 8.0


@dataclass(frozen=True)
class Scenario:
    """One requested run: sea-level rise in whole metres and the sample box.

    ``resolution`` selects the hexagonal grid (9: cells of about 0.105 km2);
    it may also be a function ``(lat, lon) -> Column`` giving another cell id,
    such as an H3 expression, to group samples and places by that grid."""

    sea_level: int = 12
    box: Box = field(default_factory=Box)
    resolution: object = 9

    def __post_init__(self):
        if isinstance(self.sea_level, bool) or not isinstance(self.sea_level, int):
            raise ValueError(f"sea level must be an integer, got {self.sea_level!r}")


@dataclass(frozen=True)
class Rules:
    """Rule preset for selecting and routing places.

    ``compat`` reproduces the legacy rules: every input row counts,
    any harbour tag makes a harbour, nearest matches are decided per place
    name with ties kept, shares are truncated separately and a place with no
    nearer harbour gets a NULL count.  ``corrected`` dedups objects by latest
    version, exempts only ``harbour=yes``, decides per object with one winner
    and conserves people.
    """

    name: str
    latest_version_only: bool
    harbour_requires_yes: bool
    harbour_share: float = 0.25
    settlement_kinds: tuple = SETTLEMENT_KINDS


COMPAT = Rules("compat", latest_version_only=False, harbour_requires_yes=False)
CORRECTED = Rules("corrected", latest_version_only=True, harbour_requires_yes=True)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream state.

    This is the cluster's ``spark.checkpoint.dir`` (a shared filesystem such
    as HDFS or an object store), so state survives the loss of an executor or
    of the driver.  The caller owns that setting; a missing one is an error.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to lose: a scratch folder serves.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        return work_dir(spark)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running "
        "jobs that keep state between rounds or micro-batches"
    )


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work dir for one run of ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
