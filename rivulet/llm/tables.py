"""Intermediate results as tables in the cluster's shared folder, and names for added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The plan starts afresh from files that outlive any executor, and what was
    computed once is not computed again by every later use. Spark also knows the
    size of a written table, so joins broadcast it if, and only if, it is small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
