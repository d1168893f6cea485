"""Structured Streaming jobs over the stream of map edits.

Arriving edits are appended as plain Parquet, one folder for each micro-batch.
The current map, the flooded set and the reports are then aggregations over the
extract and all edits so far (``tidemark.operators.changes``), so they do not
depend on the order of arrival, and an edit delivered again changes nothing.
Progress lives in the checkpoint location.  A batch that is replayed after a stop
replaces its own folders, so a restart neither loses nor repeats anything.

Every job accepts ``available_now=True`` to process what is there and stop,
which is how backfills and tests drive them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators import changes as ch
from tidemark.operators.elevation import cell_mean_elevation
from tidemark.plans.relocation import corrected_run
from tidemark.settings import Scenario
from tidemark.sources.published import path_exists, publish
from tidemark.sources.readers import stream_object_changes, stream_source
from tidemark.sources.schemas import OBJECT_CHANGE_SCHEMA

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DELIVERED = ["change_id", "action", "id", "type", "version", "timestamp", "received_at"]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB instead of in memory.

    A query keeps the settings that it was started with, so the session's own
    setting is put back afterwards."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if before:
            spark.conf.set(_STORE, before)
        else:
            spark.conf.unset(_STORE)


def arriving_edits(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The edits in ``source``, a folder or a single file, as a stream."""
    folder, pattern = stream_source(spark, source)
    return stream_object_changes(spark, folder, max_files_per_trigger=max_files_per_trigger, file_pattern=pattern)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that handles what is there and stops, or one that looks for more every minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each change once to the Parquet folder ``sink``.

    The stream's state holds the id of every change seen: a time limit would
    also drop changes that arrive late for the first time."""
    stream = arriving_edits(spark, source).dropDuplicates(["change_id"]).select(*_DELIVERED)
    with state_on_disk(spark):
        return start(stream.writeStream.format("parquet").option("path", sink), checkpoint, available_now)


def read_dedup(spark: SparkSession, sink: str) -> DataFrame:
    """The changes in ``sink`` so far; none if none has arrived."""
    return spark.read.schema(StructType([OBJECT_CHANGE_SCHEMA[c] for c in _DELIVERED])).parquet(sink)


def run_edit_log(
    spark: SparkSession,
    source: str,
    state: str,
    after_batch: Callable[[int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving edits under ``state``; ``after_batch(number)`` then runs for each micro-batch."""

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/edits/batch={number}")
        if after_batch:
            after_batch(number)

    return start(arriving_edits(spark, source).writeStream.foreachBatch(append), f"{state}/checkpoint", available_now)


def edits_so_far(spark: SparkSession, state: str) -> DataFrame:
    """All edits that have arrived, deliveries of the same change included, with
    the ``batch`` that each came with."""
    schema = StructType([*OBJECT_CHANGE_SCHEMA.fields, StructField("batch", LongType())])
    path = f"{state}/edits"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def current_map(extract: DataFrame, state: str) -> DataFrame:
    """The live objects of the extract after all edits so far."""
    return ch.apply_changes(extract, edits_so_far(extract.sparkSession, state))


# ----------------------------------------------------------------------------
# results kept current


def current_run(extract: DataFrame, samples: DataFrame, scenario: Scenario, state: str):
    """The corrected relocation run on the current map.

    The samples do not change with the map, so their cell means are computed once
    and kept under ``state``."""
    spark, means = extract.sparkSession, f"{state}/cell-means"
    if not path_exists(spark, f"{means}/_SUCCESS"):
        cell_mean_elevation(samples, scenario.box, scenario.resolution).write.mode("overwrite").parquet(means)
    return corrected_run(current_map(extract, state), samples, scenario, cell_means=spark.read.parquet(means))


def run_flood_totals(
    spark: SparkSession, extract: DataFrame, samples: DataFrame, source: str, state: str, scenario: Scenario,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the corrected totals per destination anew after each micro-batch,
    as table ``totals`` in ``<state>/published``."""

    def refresh(number: int) -> None:
        publish({"totals": current_run(extract, samples, scenario, state).totals}, f"{state}/published")

    return run_edit_log(spark, source, state, refresh, available_now)


def run_changes_per_hour(
    spark: SparkSession, source: str, state: str, lateness_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Write each hour's counts once, when no edit that counts can arrive any more.

    An hour is closed by the micro-batch with which the latest arrival passes the
    hour's end plus the lateness limit, and is appended to ``<state>/closed``.
    Counts of all hours, open ones included, are ``changes_per_hour`` of the edits
    so far."""
    lateness = F.expr(f"INTERVAL {lateness_hours + 1} HOURS")

    def close_hours(number: int) -> None:
        edits = edits_so_far(spark, state).where(F.col("batch") <= number)
        arrival = F.max("received_at")
        before, now = edits.agg(F.max(F.when(F.col("batch") < number, F.col("received_at"))), arrival).first()
        if now is None or before is not None and now <= before:
            return
        closes = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600) + lateness
        newly = closes <= F.lit(now) if before is None else (closes <= F.lit(now)) & (closes > F.lit(before))
        closed = ch.changes_per_hour(edits.where(newly), lateness_hours)
        closed.write.mode("overwrite").parquet(f"{state}/closed/batch={number}")

    return run_edit_log(spark, source, state, close_hours, available_now)
