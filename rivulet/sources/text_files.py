"""Text folders to line tables: one row per line with its file and line number.

Spark's text source splits files into blocks and reads them in parallel but
does not number lines. Within one task, lines come in file order, so
``monotonically_increasing_id`` minus the smallest id of the same (file,
block) is the line's index in its block. A small aggregate gives each
block's line count and a window over the blocks of a file turns those into
the number of lines before each block. No file is ever read by one task as
a whole. The numbered lines are written once, and both the counts and the lines
come from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import work_dir
from rivulet.sources.sinks import write_table

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``.

    Lines end at ``\\n`` only; one ``\\r`` right before it is removed and
    nothing else is trimmed. Output: file_path (relative to ``folder``),
    line_no (1-based) and value.
    """
    # Numbers hold within one scan only: a second one may split the files differently.
    lines = number_lines(_lines(spark.read, folder, "\n"), folder, work_dir(spark, "text_lines"))
    return lines.withColumn("value", without_carriage_return("value"))


def text_folder_stream(spark: SparkSession, folder: str, line_sep: str | None = "\n", max_files: int | None = None) -> DataFrame:
    """The lines of files as they appear below ``folder``, each file whole, for ``number_lines`` in each micro-batch.

    Without ``line_sep`` lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return _lines(reader, folder, line_sep)


def _lines(reader, folder: str, line_sep: str | None) -> DataFrame:
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block")
    )


def number_lines(lines: DataFrame, folder: str, path: str) -> DataFrame:
    """Number the lines of whole files, read by blocks; they are written to ``path`` once.

    Takes value, uri and block; gives file_path, line_no and value as ``scan_text_folder`` does.
    """
    raw = write_table(lines.withColumn("rid", F.monotonically_increasing_id()), path)
    blocks = raw.groupBy("uri", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "uri", "block", "first_rid",
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
    )
    root_uri = _folder_uri(lines.sparkSession, folder)
    return (
        raw.join(offsets, ["uri", "block"])
        .select(
            _relative(F.col("uri"), root_uri).alias("file_path"),
            (F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
            "value",
        )
    )


def without_carriage_return(value: str) -> Column:
    """The line without one ``\\r`` at its end."""
    return F.regexp_replace(value, "\r\\z", "")


def _folder_uri(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toString().rstrip("/") + "/"


def _relative(uri_col, root_uri: str):
    # File URIs may spell the root as file:/x or file:///x; compare on the path part.
    root_path = root_uri.split(":", 1)[1].lstrip("/")
    path_part = F.regexp_replace(uri_col, "^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    rel = F.substring(path_part, len(root_path) + 1, 1 << 30)
    return F.url_decode(F.regexp_replace(rel, "\\+", "%2B"))
