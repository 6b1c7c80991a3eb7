"""What delivered text files hold: where words stand, what sets a file apart, what is missing.

Lines carry ``file_path``, ``line_no`` and ``value``. A file may be delivered in any
order, and lines of it more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens
from rivulet.operators.words import word_count


def word_places(lines: DataFrame) -> DataFrame:
    """For every word and file the ascending numbers of the lines holding it.

    A word's repeats within a line go before the shuffle; each task then combines its
    own line numbers, so a word that stands everywhere is spread over its files.
    """
    words = lines.select("file_path", "line_no", F.explode(F.array_distinct(split_tokens("value"))).alias("word"))
    return (
        words.where(F.length("word") > 0)
        .groupBy("word", "file_path")
        .agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
        .withColumn("n_lines", F.size("line_nos").cast("bigint"))
    )


def words_by_file(lines: DataFrame) -> DataFrame:
    """How often each word occurs in each file (file_path, word, n); lines delivered again count once."""
    return word_count(
        lines.select("file_path", "line_no", "value").distinct(), by=["file_path"], drop_empty=True
    )


def keywords(counts: DataFrame, n_files: Column, top: int) -> DataFrame:
    """The ``top`` words of each file by tf-idf: occurrences there times ln(files / files with the word).

    ``counts`` is the result of ``words_by_file``; it is read twice, so pass a written table.
    Words that every file holds are left out. Scores are rounded to 6 decimals; of equal
    scores the smaller word in byte order comes first.
    """
    spread = counts.groupBy("word").agg(F.count("*").alias("d")).where(F.col("d") < n_files)
    scored = counts.join(spread, "word").select(
        "file_path", "word", "n", F.round(F.col("n") * F.ln(n_files / F.col("d")), 6).alias("score")
    )
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("file_path", "rank", "word", "n", "score")
    )


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, the last line's number, missing numbers, copies, conflicting lines, first and last arrival.

    Rows that share a ``line_id`` are copies of one delivered line. Values are compared by
    their SHA-256, so texts are not shuffled. Copies are combined first, then values by
    line, then lines by file: a file of any size is counted by many tasks.
    """
    span = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    delivered = (
        lines.select(
            "file_path", "line_no", "line_id", F.unhex(F.sha2("value", 256)).alias("digest"),
            F.col("ingested_at").alias("first_at"), F.col("ingested_at").alias("last_at"),
        )
        .groupBy("file_path", "line_no", "digest", "line_id")
        .agg((F.count("*") - 1).alias("copies"), *span)
        .repartition("file_path", "line_no")  # serves both steps that follow
    )
    values = delivered.groupBy("file_path", "line_no", "digest").agg(F.sum("copies").alias("copies"), *span)
    numbers = values.groupBy("file_path", "line_no").agg(
        F.count("*").alias("n_values"), F.sum("copies").alias("copies"), *span
    )
    last_line = F.max("line_no")
    return numbers.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        last_line.alias("last_line"),
        (F.greatest(last_line, F.lit(0)) - F.count_if(F.col("line_no") > 0)).alias("missing"),
        F.sum("copies").alias("copies"),
        F.count_if(F.col("n_values") > 1).alias("conflicts"),
        *span,
    )
