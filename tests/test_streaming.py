"""Streaming jobs: the same final state as the batch result, restarts resume."""

import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.sources.readers import read_map_objects, read_object_changes
from tidemark.streaming.changes import (
    current_map,
    current_run,
    edits_so_far,
    run_changes_per_hour,
    run_edit_log,
    run_flood_totals,
)


def _split_changes(spark, data_dir, folder, parts=3):
    changes = read_object_changes(spark, f"{data_dir}/object_changes.parquet")
    ordered = changes.orderBy("received_at", "change_id").collect()
    n = len(ordered)
    for i in range(parts):
        chunk = ordered[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, changes.schema).write.parquet(f"{folder}/batch={i}")
    return changes


def _stage(src_root, dst, i):
    shutil.copytree(f"{src_root}/batch={i}", f"{dst}/batch-{i}")


def test_apply_matches_batch_merge_and_survives_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    changes = _split_changes(spark, data, f"{scratch}/all")
    extract = read_map_objects(spark, f"{data}/map_objects.parquet")
    incoming = f"{scratch}/incoming"
    _stage(f"{scratch}/all", incoming, 0)
    state = f"{scratch}/state"
    run_edit_log(spark, incoming, state).awaitTermination()
    # A restart after more files arrived resumes from the checkpoint.
    _stage(f"{scratch}/all", incoming, 1)
    _stage(f"{scratch}/all", incoming, 2)
    # Redeliver a whole batch: its changes must not apply twice.
    shutil.copytree(f"{scratch}/all/batch=0", f"{incoming}/batch-0-again")
    run_edit_log(spark, incoming, state).awaitTermination()
    got = sorted(tuple(r) for r in current_map(extract, state).select("type", "id", "version").collect())
    want = sorted(tuple(r) for r in ch.apply_changes(extract, changes).select("type", "id", "version").collect())
    assert got == want


def test_dedup_keeps_one_row_per_change(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    from tidemark.plans.catalog import change_stream_dedup

    df = change_stream_dedup(spark, data)
    assert df.count() == df.select("change_id").distinct().count()
    assert df.count() == read_object_changes(spark, f"{data}/object_changes.parquet").select("change_id").distinct().count()


def test_a_table_of_several_files_streams_all_of_them(spark, data_root, scratch):
    from tidemark.plans.catalog import change_stream_dedup, changes_per_hour

    changes = read_object_changes(spark, f"{data_root}/sf0.001/object_changes.parquet")
    changes.repartition(3).write.parquet(f"{scratch}/parts/object_changes.parquet")
    ids = change_stream_dedup(spark, f"{scratch}/parts").select("change_id").collect()
    assert sorted(ids) == sorted(changes.select("change_id").distinct().collect())
    assert not changes_per_hour(spark, f"{scratch}/parts").isEmpty()
    changes.limit(0).write.parquet(f"{scratch}/none/object_changes.parquet")
    assert change_stream_dedup(spark, f"{scratch}/none").isEmpty()


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_hourly_counts_and_sessions_across_batches_and_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    changes = _split_changes(spark, data, f"{scratch}/all")
    incoming = f"{scratch}/incoming"
    assert edits_so_far(spark, f"{scratch}/state").isEmpty()
    _stage(f"{scratch}/all", incoming, 0)
    _stage(f"{scratch}/all", incoming, 1)
    run_changes_per_hour(spark, incoming, f"{scratch}/state").awaitTermination()
    # More arrivals, a redelivered file, then a restart.
    _stage(f"{scratch}/all", incoming, 2)
    shutil.copytree(f"{scratch}/all/batch=1", f"{incoming}/batch-1-again")
    run_changes_per_hour(spark, incoming, f"{scratch}/state").awaitTermination()
    edits = edits_so_far(spark, f"{scratch}/state")
    cols = ["window_start", "action", "changes", "editors", "late_dropped"]
    assert _rows(ch.changes_per_hour(edits), cols) == _rows(ch.changes_per_hour(changes), cols)
    cols = ["uid", "session_start", "session_end", "changes", "objects"]
    assert _rows(ch.editor_sessions(edits), cols) == _rows(ch.editor_sessions(changes), cols)


def test_hourly_windows_close_once(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    changes = _split_changes(spark, data, f"{scratch}/all")
    incoming = f"{scratch}/incoming"
    for i in range(3):
        _stage(f"{scratch}/all", incoming, i)
        run_changes_per_hour(spark, incoming, f"{scratch}/hourly").awaitTermination()
    closed = spark.read.parquet(f"{scratch}/hourly/closed")
    assert closed.count() == closed.select("window_start", "action").distinct().count()
    horizon = changes.agg(F.max("received_at")).first()[0]
    expected = ch.changes_per_hour(changes).where(
        F.col("window_start") + F.expr("INTERVAL 25 HOURS") <= F.lit(horizon)).count()
    assert closed.count() == expected


def test_apply_takes_changes_in_any_order(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    changes = _split_changes(spark, data, f"{scratch}/all")
    extract = read_map_objects(spark, f"{data}/map_objects.parquet")
    for i in (2, 0, 1):  # the latest arrivals first, each in a run of its own
        _stage(f"{scratch}/all", f"{scratch}/incoming", i)
        run_edit_log(spark, f"{scratch}/incoming", f"{scratch}/state").awaitTermination()
    columns = ["type", "id", "version"]
    assert _rows(current_map(extract, f"{scratch}/state"), columns) == _rows(ch.apply_changes(extract, changes), columns)


def test_a_batch_written_again_after_a_stop_counts_once(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    changes = _split_changes(spark, data, f"{scratch}/all")
    for i in range(3):
        _stage(f"{scratch}/all", f"{scratch}/incoming", i)

    def stop(number):
        raise RuntimeError("stopped after the batch was written")

    with pytest.raises(Exception, match="stopped after"):
        run_edit_log(spark, f"{scratch}/incoming", f"{scratch}/state", stop).awaitTermination()
    assert edits_so_far(spark, f"{scratch}/state").count() > 0
    run_edit_log(spark, f"{scratch}/incoming", f"{scratch}/state").awaitTermination()
    columns = ["change_id", "received_at"]
    assert _rows(edits_so_far(spark, f"{scratch}/state"), columns) == _rows(changes, columns)
