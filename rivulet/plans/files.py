"""Jobs over the delivered text files: search index, keywords and delivery audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import files
from rivulet.session import work_dir
from rivulet.sources.sinks import write_table
from rivulet.sources.tables import read_table

INDEX_COLUMNS = ["word", "file_path", "line_nos", "n_lines"]


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None, buckets: int = 32) -> DataFrame:
    """Search index: for every word the files and the numbers of the lines where it stands.

    Words are spread over ``buckets`` folders and sorted within their files, so that
    ``look_up`` opens one folder and skips the row groups of other words. Adaptive
    execution writes the folder of a very frequent word as several files.
    """
    places = files.word_places(read_table(spark, tables_dir, "text_lines"))
    placed = places.withColumn("bucket", _bucket(F.col("word"), buckets))
    index = placed.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "file_path")
    return write_table(index, out_dir or work_dir(spark, "word_index"), ["bucket"]).select(INDEX_COLUMNS)


def look_up(spark: SparkSession, index_dir: str, word: str, buckets: int = 32) -> DataFrame:
    """The rows of one word in an index that ``word_index`` wrote with the same ``buckets``."""
    index = spark.read.parquet(index_dir)
    return index.where((F.col("bucket") == _bucket(F.lit(word), buckets)) & (F.col("word") == word)).select(INDEX_COLUMNS)


def file_keywords(spark: SparkSession, tables_dir: str, out_dir: str | None = None, top: int = 10) -> DataFrame:
    """Up to ``top`` words that set each file apart from the others, best first."""
    lines = read_table(spark, tables_dir, "text_lines")
    counts = write_table(files.words_by_file(lines), out_dir or work_dir(spark, "file_keywords"))
    return files.keywords(counts, lines.agg(F.count_distinct("file_path")).scalar(), top)


def file_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing lines, repeated deliveries and contradicting content of every file."""
    return files.delivery_audit(read_table(spark, tables_dir, "text_lines"))


# ---------------------------------------------------------------------------
# The result as DuckDB SQL, over the tables registered as views by name
# ---------------------------------------------------------------------------

WORD_INDEX_SQL = """
WITH words AS (
  SELECT DISTINCT unnest(string_split(value, ' ')) AS word, file_path, line_no FROM text_lines
)
SELECT word, file_path, list(line_no ORDER BY line_no) AS line_nos, count(*) AS n_lines
FROM words WHERE word <> '' GROUP BY word, file_path
"""

FILE_KEYWORDS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_path, line_no, value FROM text_lines
), words AS (
  SELECT file_path, unnest(string_split(value, ' ')) AS word FROM lines
), counts AS (
  SELECT file_path, word, count(*) AS n FROM words WHERE word <> '' GROUP BY file_path, word
), scored AS (
  SELECT file_path, word, n, count(*) OVER (PARTITION BY word) AS d,
         (SELECT count(DISTINCT file_path) FROM text_lines) AS files
  FROM counts
), ranked AS (
  SELECT file_path, word, n, round(n * ln(files / d), 6) AS score,
         row_number() OVER (PARTITION BY file_path ORDER BY round(n * ln(files / d), 6) DESC, encode(word)) AS place
  FROM scored WHERE d < files
)
SELECT file_path, CAST(place AS INTEGER) AS rank, word, n, score FROM ranked WHERE place <= 10
"""

FILE_DELIVERY_AUDIT_SQL = """
WITH numbers AS (
  SELECT file_path, line_no, count(DISTINCT value) AS n_values FROM text_lines GROUP BY file_path, line_no
), conflicts AS (
  SELECT file_path, count(*) FILTER (n_values > 1) AS conflicts FROM numbers GROUP BY file_path
)
SELECT file_path, count(DISTINCT line_no) AS n_lines, max(line_no) AS last_line,
       max(line_no) - count(DISTINCT line_no) AS missing, count(*) - count(DISTINCT line_id) AS copies,
       any_value(conflicts) AS conflicts, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM text_lines JOIN conflicts USING (file_path) GROUP BY file_path
"""
