"""A table with one current row per key that micro-batches change: running totals, or the newest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Micro-batches whose changed rows are kept apart before they are merged into the whole table.
MERGE_EVERY = 20


class ChangingTable:
    """Current rows by key, as a whole table and the rows that later batches changed.

    A batch writes only the keys it touched. Every ``merge_every`` batches the changes
    are merged into a new whole table, so readers never meet more than that many
    parts. Whole tables use two folders in turn, changes twice ``merge_every``: what a batch
    reads is not overwritten while it may run again, so one that is repeated after a
    failure starts from the same rows, and disk use does not grow with the number of batches.
    """

    def __init__(self, path: str, key: str, merge_every: int = MERGE_EVERY):
        self.path, self.key, self.merge_every = path, key, merge_every

    def _whole(self, span: int) -> str:
        return f"{self.path}/part=whole-{span % 2}"

    def _changes(self, batch_id: int) -> str:
        return f"{self.path}/part=changes-{batch_id % (2 * self.merge_every)}"

    def _joined(self, spark: SparkSession, span: int, batches: range) -> DataFrame | None:
        """The whole table of a span of batches with the changes of some of its batches."""
        whole = spark.read.parquet(self._whole(span)) if span else None
        if not batches:
            return whole
        changes = spark.read.parquet(*map(self._changes, batches))
        row = F.struct(*[name for name in changes.columns if name != self.key])
        newest = changes.groupBy(self.key).agg(F.max_by(row, "batch").alias("row")).select(self.key, "row.*")
        if whole is None:
            return newest
        same = whole[self.key].eqNullSafe(newest[self.key])
        return whole.join(newest.select(self.key), same, "left_anti").unionByName(newest)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The current row of every key before batch ``batch_id``; None before the first."""
        if not batch_id:
            return None
        span = batch_id // self.merge_every
        start = span * self.merge_every
        if batch_id == start:  # the first batch of a span merges the one before it
            earlier = self._joined(spark, span - 1, range(start - self.merge_every, start))
            earlier.write.mode("overwrite").parquet(self._whole(span))
        return self._joined(spark, span, range(start, batch_id)).drop("batch")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Set the rows of all keys in ``changed``, one row for each."""
        rows = changed.withColumn("batch", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(self._changes(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key."""
        last = spark.read.parquet(self.path).agg(F.max("batch")).first()[0]
        if last is None:  # nothing but empty batches
            return spark.read.parquet(self.path).drop("batch", "part")
        span = last // self.merge_every
        return self._joined(spark, span, range(span * self.merge_every, last + 1)).drop("batch")


def touched(earlier: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The rows of ``earlier`` whose key occurs in ``changes``."""
    return earlier.join(changes.select(key).distinct(), earlier[key].eqNullSafe(changes[key]), "left_semi")
