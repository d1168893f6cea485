"""Physical plans: pushdown, pruning, no Python in the hot path, no pair explosion."""

from tidemark.operators.nearest import _round
from tidemark.plans import catalog


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_box_filter_reaches_the_parquet_scan(spark, data_root):
    df = catalog.cell_mean_elevation(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for bound in ("GreaterThan(lat,50.0)", "LessThan(lat,54.0)", "GreaterThan(lon,3.0)", "LessThan(lon,8.0)"):
        assert bound in plan
    assert "ReadSchema: struct<lat:double,lon:double,elevation:int>" in plan


def test_place_elevation_prunes_columns_and_has_no_python(spark, data_root):
    df = catalog.place_elevation(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "nds" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_grid_round_is_an_equi_join(spark):
    pts = spark.createDataFrame([(52.0, 4.0)], "lat double, lon double")
    tgt = spark.createDataFrame([(1, 52.1, 4.1)], "k long, t_lat double, t_lon double")
    found = _round(pts, tgt, 0.5, "lat", "lon", "t_lat", "t_lon", ["k"], ["k"], False, "distance", True, [])
    plan = _plan(found)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
