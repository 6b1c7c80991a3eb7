"""Writers: text lines, labelled folders, split accept/reject tables, topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps start from durable files in
    the shared folder instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(text: Column, df: DataFrame, path: str) -> None:
    """Write one UTF-8 text line per row of ``df``."""
    df.select(text.alias("value")).write.mode("overwrite").text(path)


def write_split(
    df: DataFrame, accepted: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one pass, one subfolder each.

    Returns (accepted rows, rejected rows) read back from
    ``path/accepted=true`` and ``path/accepted=false``.
    """
    staged = df.withColumn("accepted", accepted)
    staged.write.mode("overwrite").partitionBy("accepted").parquet(path)
    table = df.sparkSession.read.schema(staged.schema).parquet(path)
    return (
        table.filter(F.col("accepted")).drop("accepted"),
        table.filter(~F.col("accepted")).drop("accepted"),
    )


def write_labelled(df: DataFrame, label: str, path: str) -> DataFrame:
    """Route rows to one folder per value of ``label`` (a labelled sink each)."""
    return write_table(df, path, partition_by=[label])


def write_files_by(
    df: DataFrame, file_col: str, order: list[str], text: Column, path: str
) -> None:
    """Write one text file per value of ``file_col``, lines in ``order``.

    Each file's rows are gathered by one task (hash partitioning on the file)
    and sorted within it; the partitioned writer then emits exactly one file
    per folder ``file_col=<value>``.
    """
    (
        df.select(F.col(file_col), *order, text.alias("value"))
        .repartition(file_col)
        .sortWithinPartitions(file_col, *order)
        .select(file_col, "value")
        .write.mode("overwrite")
        .partitionBy(file_col)
        .text(path)
    )


# ---------------------------------------------------------------------------
# Message topics
# ---------------------------------------------------------------------------

# Producer settings the line publisher uses: acknowledgement by all replicas,
# one retry and a 16384-byte batch.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "1",
    "kafka.batch.size": "16384",
}


def topic_records(df: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Records for a topic: no key, the UTF-8 bytes of ``value``."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
    )


def publish(records: DataFrame, brokers: str) -> None:
    """Write topic records with the producer settings; returns once flushed.

    The Kafka sink sends each task's records in batches and flushes before
    the task completes, so the job ends only after every record is handed
    over. Needs Spark's Kafka connector on the classpath.
    """
    if not brokers:
        raise ValueError("brokers are required")
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", brokers)
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save()


def subscribe(
    spark: SparkSession, brokers: str, topics: str, group_id: str, stream: bool = True
) -> DataFrame:
    """Consume topics from the earliest offsets under a consumer group.

    Progress is tracked by the query checkpoint, so a restarted query
    resumes where it stopped. Needs Spark's Kafka connector.
    """
    if not brokers:
        raise ValueError("brokers are required")
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("kafka.group.id", group_id)
        .load()
    )
