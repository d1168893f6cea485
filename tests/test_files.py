"""Reading and writing files: fixed schemas, unreadable files, overwrite/append, one-commit publish."""

import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tidemark.plans.relocation import compat_run, write_compat_outputs
from tidemark.sources.readers import read_elevation_samples, read_map_objects, unreadable_files


def _junk(path):
    # Deliberately corrupted bytes, made up for the test.
    with open(path, "wb") as f:
        f.write(b"this is not a columnar file" * 10)


def test_orc_extract_with_decimal_coordinates_and_lowercase_changeset(spark, scratch):
    df = golden.objects_df(spark).select(
        "id", "type", "tags",
        F.col("lat").cast("decimal(10,7)").alias("lat"), F.col("lon").cast("decimal(10,7)").alias("lon"),
        F.col("changeSet").alias("changeset"), "version",
    )
    df.write.orc(f"{scratch}/objs.orc")
    got = read_map_objects(spark, f"{scratch}/objs.orc", fmt="orc")
    assert len(got.columns) == 13
    assert dict(got.dtypes)["lat"] == "double"
    rows = {r.id: r for r in got.collect()}
    assert rows[1].lat == 52.0 and rows[1].changeSet == 1 and rows[1].uid is None


def test_unreadable_files_are_skipped_and_named(spark, scratch):
    folder = f"{scratch}/samples"
    golden.samples_df(spark).repartition(3).write.parquet(folder)
    _junk(f"{folder}/part-99999-junk.parquet")
    tolerant = read_elevation_samples(spark, folder)
    assert tolerant.count() == golden.samples_df(spark).count()
    with pytest.raises(Exception):
        read_elevation_samples(spark, folder, tolerant=False).count()
    bad = unreadable_files(spark, folder)
    assert len(bad) == 1 and bad[0].endswith("part-99999-junk.parquet")


def test_schema_that_cannot_be_applied_fails(spark, scratch):
    spark.createDataFrame([("x", "y")], "id string, lat string").write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_map_objects(spark, f"{scratch}/bad").collect()


@pytest.mark.parametrize(
    "column",
    ["cast(lat AS decimal(10,7)) AS lat", "cast(lat AS bigint) AS lat", "map('population', 7) AS tags"],
)
def test_other_stored_types_keep_every_row(spark, scratch, column):
    name = column.split()[-1]
    objects = golden.objects_df(spark)
    other = objects.withColumn(name, F.expr(column.rsplit(" AS ", 1)[0]))
    other.write.parquet(f"{scratch}/other")
    got = read_map_objects(spark, f"{scratch}/other")
    declared = objects.schema[name].dataType
    assert got.schema[name].dataType == declared
    wanted = other.select("id", F.col(name).cast(declared).cast("string"))
    assert sorted(map(tuple, got.select("id", F.col(name).cast("string")).collect()), key=str) == sorted(
        map(tuple, wanted.collect()), key=str
    )


def test_files_that_disagree_on_a_type_fail_the_read(spark, scratch):
    objects = golden.objects_df(spark)
    objects.write.parquet(f"{scratch}/mixed")
    objects.withColumn("lat", F.col("lat").cast("bigint")).write.mode("append").parquet(f"{scratch}/mixed")
    with pytest.raises(Exception, match="(?i)merge"):
        read_map_objects(spark, f"{scratch}/mixed")


def test_files_without_rows_are_readable(spark, scratch):
    golden.samples_df(spark).where("false").write.parquet(f"{scratch}/empty")
    assert unreadable_files(spark, f"{scratch}/empty") == []


def test_reference_outputs_overwrite_then_append(spark, scratch):
    run = compat_run(golden.objects_df(spark), golden.samples_df(spark), golden.SCENARIO)
    out = f"{scratch}/out"
    spark.createDataFrame([("old", 1, "old")], "place string, num_evacuees int, destination string") \
        .write.orc(f"{out}/test_excellent1.orc")
    total = write_compat_outputs(run, out, "test")
    assert total == 2281
    plan = spark.read.orc(f"{out}/test_excellent1.orc")
    assert plan.count() == 9 and plan.where("place = 'old'").count() == 0
    totals = spark.read.orc(f"{out}/test_excellent2.orc")
    assert {r.destination for r in totals.collect()} == {"Highburg", "Waterworld"}
