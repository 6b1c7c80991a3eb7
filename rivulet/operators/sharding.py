"""Content-hash sharding, task tagging and repartitioning of line tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import hash_shard, java_string_hash


def with_shard(df: DataFrame, shards: int, value: Column | str = "value") -> DataFrame:
    """Add ``hash`` (Java string hash of ``value``) and ``shard`` = |hash| mod n.

    A deterministic split by content: equal values share a shard and are all
    kept. The shard is a native expression, so filters on it run before any
    Python stage.
    """
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn("hash", java_string_hash(v)).withColumn(
        "shard", hash_shard(F.col("hash"), shards)
    )


def shard_balance(df: DataFrame, shards: int, value: str = "value") -> DataFrame:
    """Lines and distinct values per shard, one row for each shard 0..n-1."""
    spark = df.sparkSession
    counted = (
        with_shard(df.select(value), shards, value)
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(value).alias("distinct_values"))
    )
    all_shards = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return all_shards.join(F.broadcast(counted), "shard", "left").select(
        "shard",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def repartition_lines(df: DataFrame, n: int) -> DataFrame:
    """Spread the rows over exactly ``n`` partitions (round robin), rows unchanged."""
    return df.repartition(n)


def tag_with_task(
    df: DataFrame,
    tasks: int,
    value: str = "value",
    keep: list[str] | None = None,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[int, object], None] | None = None,
) -> DataFrame:
    """Upper-case each line in a per-task function and tag it with the task index.

    The rows are spread over ``tasks`` partitions; each task runs ``setup``
    once before its first row and ``teardown`` once after its last, the way a
    rich map function opens and closes. Output: keep columns, ``upper``,
    ``task`` and ``tagged`` = upper + ':' + task.
    """
    keep = keep if keep is not None else ["line_id"]
    schema = T.StructType(
        [f for f in df.select(*keep).schema.fields]
        + [
            T.StructField("upper", T.StringType()),
            T.StructField("task", T.IntegerType()),
            T.StructField("tagged", T.StringType()),
        ]
    )

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        handle = setup(task) if setup else None
        try:
            for pdf in batches:
                up = pdf[value].map(lambda s: None if s is None else s.upper())
                out = pdf[keep].copy()
                out["upper"] = up
                out["task"] = task
                out["tagged"] = [None if u is None else f"{u}:{task}" for u in up]
                yield out
        finally:
            if teardown:
                teardown(task, handle)

    return df.select(*keep, value).repartition(tasks).mapInPandas(per_task, schema)
