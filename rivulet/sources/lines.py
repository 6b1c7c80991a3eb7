"""Line and record sources besides tables: sockets, collections, feeds, files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.cipher import check_password, decrypt_col
from rivulet.sources.text_files import scan_text_folder


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of newline-delimited text from a socket: ``value``.

    A socket cannot replay, so a restarted query may miss lines; use a folder
    of files or a topic where restarts must be lossless.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def from_elements(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType) -> DataFrame:
    """A bounded table from a driver-side list, with its list position as ``seq``.

    For small literal inputs only; the position makes list order explicit, so
    order-dependent operators can use ``seq``.
    """
    full = T.StructType([T.StructField("seq", T.LongType(), False)] + list(schema.fields))
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], full)


def message_feed(stream: DataFrame, prefix: str, value_col: str = "value", time_col: str = "timestamp") -> DataFrame:
    """Numbered messages ``<prefix><i>,<epoch ms>`` from a counter stream.

    ``stream`` is, for example, ``spark.readStream.format("rate")``, whose
    ``value`` is the counter and ``timestamp`` the send time.
    """
    return stream.select(
        F.concat(F.lit(prefix), F.col(value_col).cast("string"), F.lit(","),
                 F.unix_millis(F.col(time_col)).cast("string")).alias("value")
    )


def encrypted_files(spark: SparkSession, folder: str, password: str, copies: int = 1) -> DataFrame:
    """Read encrypted line files and decrypt every line once per copy.

    Output: file_path, line_no, copy, plain, ok. Lines that fail keep their
    text with ``ok = false``.
    """
    check_password(password)
    lines = scan_text_folder(spark, folder).withColumn("__d", decrypt_col("value", password))
    return lines.select(
        "file_path", "line_no", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        F.col("__d.plain").alias("plain"), F.col("__d.ok").alias("ok"),
    )


def print_stream(stream: DataFrame, label: str | None = None, checkpoint: str | None = None):
    """Print each record of a stream on the console, optionally labelled."""
    out = stream
    if label is not None:
        out = stream.select(F.concat(F.lit(f"{label}> "), F.concat_ws(",", *[F.col(c).cast("string") for c in stream.columns])).alias("value"))
    w = out.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()
