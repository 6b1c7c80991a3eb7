"""Running streaming queries into durable, exactly-once sinks.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. File sinks commit through their own metadata
log. ``foreachBatch`` sinks write each micro-batch into a folder named by
its batch id with dynamic partition overwrite, so a batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import work_dir


def stream_locations(spark: SparkSession, job: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders; fresh ones below the shared root by default."""
    base = None
    if out_dir is None or checkpoint is None:
        base = work_dir(spark, job)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def start_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    query_name: str | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet file sink."""
    w = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def idempotent_batch_writer(
    path: str, partition_by: list[str] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch under ``batch=<id>``.

    With dynamic partition overwrite a replayed batch replaces exactly the
    folders it wrote before.
    """
    parts = list(partition_by or []) + ["batch"]

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )

    return write


def start_foreach_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``fn`` on every micro-batch."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a file sink, or a ``foreachBatch`` folder, back as a table."""
    return spark.read.schema(schema).parquet(path)
