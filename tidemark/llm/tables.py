"""Tables that a job writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.settings import fresh_work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    Cuts the lineage: later steps, and tasks run again after an executor is
    lost, read the files instead of repeating the work.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
