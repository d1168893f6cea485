"""Readers for the inputs.

Every reader of a table applies a fixed schema and skips unreadable files
(``ignoreCorruptFiles``), as the relocation job must keep going when one file
of a large extract is damaged.  Files of another schema are not damaged: their
columns are converted where no value changes, and fail the read otherwise.  The format is a parameter: the legacy job
reads the extract as ORC, the test tables are Parquet.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.settings import Box
from tidemark.sources.published import is_folder
from tidemark.sources.schemas import (
    ELEVATION_SCHEMA,
    MAP_OBJECT_SCHEMA,
    OBJECT_CHANGE_SCHEMA,
    SCENARIO_SCHEMA,
    TILED_ELEVATION_SCHEMA,
)

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.<fmt>``)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Stored types whose every value also exists in the declared type.
_FITTING = {
    T.IntegerType: _WHOLE[:2],
    T.LongType: _WHOLE[:3],
    T.DoubleType: (*_WHOLE, T.FloatType, T.DecimalType),
    T.StringType: (*_WHOLE, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType, T.BinaryType),
}


def stored_as(stored: T.DataType, declared: T.DataType, name: str) -> T.DataType:
    """The type to read column ``name`` with, so that a cast to the declared type keeps its values.

    Struct fields keep the declared order; those that the files lack read as NULL.
    """
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        have = {f.name.lower(): f.dataType for f in stored.fields}
        return T.StructType(
            [
                T.StructField(f.name, stored_as(have.get(f.name.lower(), f.dataType), f.dataType, f"{name}.{f.name}"))
                for f in declared.fields
            ]
        )
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return T.ArrayType(stored_as(stored.elementType, declared.elementType, f"{name}[]"))
    if isinstance(declared, T.MapType) and isinstance(stored, T.MapType):
        return T.MapType(
            stored_as(stored.keyType, declared.keyType, f"{name} keys"),
            stored_as(stored.valueType, declared.valueType, f"{name} values"),
        )
    if stored == declared or isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return declared
    if isinstance(stored, _FITTING.get(type(declared), ())):
        return stored
    raise ValueError(f"{name} is stored as {stored.simpleString()} and cannot be read as {declared.simpleString()}")


def _read(spark: SparkSession, path, schema: T.StructType, fmt: str, tolerant: bool) -> DataFrame:
    """Read with the stored types and cast to the declared ones.

    A tolerant read skips files that it cannot open, and Spark counts a column
    that it cannot convert as such a file.  So the footers of all files are
    compared first: files that disagree on a type, or have one that does not
    fit, fail the read instead of losing their rows.
    """
    reader = spark.read.format(fmt).option("ignoreCorruptFiles", str(tolerant).lower())
    stored = reader.option("mergeSchema", "true").load(path).schema
    types = stored_as(stored, schema, "row")
    rows = reader.option("mergeSchema", "false").schema(types).load(path)
    return rows.select(
        *[
            F.col(have.name) if have.dataType == field.dataType else F.col(have.name).cast(field.dataType).alias(field.name)
            for have, field in zip(types.fields, schema.fields, strict=True)
        ]
    )


def read_map_objects(
    spark: SparkSession, path, fmt: str = "parquet", tolerant: bool = True
) -> DataFrame:
    """Map extract with the fixed 13-column schema.

    Columns absent from a file read as NULL; a column whose stored type cannot
    be read as the declared one fails the read.
    """
    return _read(spark, path, MAP_OBJECT_SCHEMA, fmt, tolerant)


def read_elevation_samples(
    spark: SparkSession, path, fmt: str = "parquet", tolerant: bool = True, with_tile: bool = False
) -> DataFrame:
    """Elevation samples ``(lat, lon, elevation[, tile])``."""
    schema = TILED_ELEVATION_SCHEMA if with_tile else ELEVATION_SCHEMA
    return _read(spark, path, schema, fmt, tolerant)


def read_object_changes(spark: SparkSession, path, fmt: str = "parquet", tolerant: bool = True) -> DataFrame:
    """Map edits as a bounded table."""
    return _read(spark, path, OBJECT_CHANGE_SCHEMA, fmt, tolerant)


def stream_object_changes(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Map edits as a stream: every new file in ``folder`` (optionally only
    names matching ``file_pattern``) is a batch of arrivals.

    A file that cannot be read stops the stream, as skipping it would lose its
    edits for good: a restart does not look at it again."""
    reader = (
        spark.readStream.schema(OBJECT_CHANGE_SCHEMA)
        .format(fmt)
        .option("ignoreCorruptFiles", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.load(folder)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file pattern)`` for a stream over ``path``: a folder, whatever
    its name, streams all its files, a single file streams itself."""
    path = path.rstrip("/")
    if path.endswith((".parquet", ".orc")) and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return folder, name
    return path, None


def read_scenarios(spark: SparkSession, path, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, SCENARIO_SCHEMA, fmt, True)


def box_filter(samples: DataFrame, box: Box, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Samples strictly inside the box.  Plain comparisons on the raw columns
    reach the Parquet scan as pushed filters, so row groups outside the box
    are skipped using their statistics."""
    return samples.where(
        (F.col(lat) > F.lit(float(box.lat_min)))
        & (F.col(lat) < F.lit(float(box.lat_max)))
        & (F.col(lon) > F.lit(float(box.lon_min)))
        & (F.col(lon) < F.lit(float(box.lon_max)))
    )


def unreadable_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Names of the files under ``path`` that the format cannot open.

    Spark's own readers do the work, so any storage that Spark reads will do.
    Files that give rows are readable; only the others, which are damaged or
    empty, are opened one by one.
    """
    file = F.col("_metadata.file_path").alias("file")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", file)
    reader = spark.read.format(fmt).schema("_none int").option("recursiveFileLookup", "true")
    with_rows = reader.option("ignoreCorruptFiles", "true").load(path).select(file).distinct()
    bad = []
    for row in files.join(with_rows, "file", "left_anti").toLocalIterator():
        try:
            spark.read.format(fmt).option("ignoreCorruptFiles", "false").load(row.path).schema
        except Exception as error:  # each format has its own errors for damaged files
            log.warning("skipping unreadable file %s: %s", row.path, str(error).splitlines()[0])
            bad.append(row.path)
    return bad
