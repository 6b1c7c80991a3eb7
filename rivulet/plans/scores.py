"""Jobs over keyed score records: grouped and rolling aggregates.

Keys are names exactly as stored (null names form one key) or a name's
length in UTF-16 code units. Order is ``seq``, the arrival order. Sums are
64-bit and skip nulls; a null score never holds a maximum or minimum.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import java_text, utf16_length
from rivulet.operators.rolling import (
    ROWS_PER_RANGE, ArgMax, ArgMin, Count, First, Max, Min, Sum, final_concat, running, running_concat,
)
from rivulet.operators.udf import fold_in_parts, ordered_fold
from rivulet.operators.words import tuple_text
from rivulet.session import work_dir
from rivulet.sources.sinks import write_labelled, write_lines, write_table
from rivulet.sources.tables import read_table



def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_records").select("seq", "name", "score")


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of non-null scores per name, 64-bit; null when all are null."""
    return _scores(spark, tables_dir).groupBy("name").agg(
        F.sum(F.col("score").cast("bigint")).alias("total")
    )


def _rolling(spark, tables_dir, aggs, rows_per_range):
    return running(
        _scores(spark, tables_dir), key=["name"], order=["seq"], aggs=aggs, rows_per_range=rows_per_range,
    )


def rolling_sum(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Running 64-bit total per name, one row per record."""
    return _rolling(spark, tables_dir, {"total": Sum("score")}, rows_per_range).select(
        "seq", "name", "total"
    )


def rolling_max(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Running maximum score per name."""
    return _rolling(spark, tables_dir, {"max_score": Max("score")}, rows_per_range).select(
        "seq", "name", "max_score"
    )


def rolling_min(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Running minimum score per name."""
    return _rolling(spark, tables_dir, {"min_score": Min("score")}, rows_per_range).select(
        "seq", "name", "min_score"
    )


def rolling_max_by(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The earliest record of the name holding the highest score so far."""
    r = _rolling(spark, tables_dir, {"held": ArgMax("score", "seq", seq="seq")}, rows_per_range)
    return r.select("seq", "name", F.col("held.seq").alias("held_seq"), F.col("held.v").alias("score"))


def rolling_min_by(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The earliest record of the name holding the lowest score so far."""
    r = _rolling(spark, tables_dir, {"held": ArgMin("score", "seq")}, rows_per_range)
    return r.select("seq", "name", F.col("held.o").alias("held_seq"), F.col("held.v").alias("score"))


def rolling_concat(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Running comma-joined scores per name; a null score reads ``null``."""
    scores = _scores(spark, tables_dir).withColumn("item", java_text("score"))
    return running_concat(scores, "name", "item", "seq", rows_per_range=rows_per_range)


def rolling_concat_index(
    spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Each record's place in its name's running score list, and its own item.

    The list at any record is the items of positions 1 to ``pos`` joined by
    commas, ``list_length`` characters in all. Storing places instead of lists
    keeps the output in proportion to the records.
    """
    scores = _scores(spark, tables_dir).withColumn("item", java_text("score"))
    placed = running(
        scores.withColumn("__length", F.length("item")), key=["name"], order=["seq"],
        aggs={"pos": Count(), "__letters": Sum("__length")}, rows_per_range=rows_per_range,
    )
    return placed.select("seq", "name", "pos", "item", (F.col("__letters") + F.col("pos") - 1).alias("list_length"))


def final_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: rows, total, max, min and the earliest records holding them.

    One hash aggregate with map-side partials; the arg-extremes are max/min
    over (score, seq) structs, which combine like any other partial.
    """
    s = _scores(spark, tables_dir)
    scored = F.col("score").isNotNull()
    top = F.max(F.when(scored, F.struct(F.col("score").alias("v"), (-F.col("seq")).alias("o"))))
    low = F.min(F.when(scored, F.struct(F.col("score").alias("v"), F.col("seq").alias("o"))))
    return s.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("score").cast("bigint")).alias("total"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
        (-top["o"]).alias("max_seq"),
        low["o"].alias("min_seq"),
    )


def _named(spark, tables_dir):
    return _scores(spark, tables_dir).filter(F.col("name").isNotNull()).withColumn(
        "key", utf16_length("name")
    )


def final_concat_by_length(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All names per UTF-16 name length, comma-joined in seq order."""
    return final_concat(_named(spark, tables_dir), "key", "name", "seq", rows_per_range=rows_per_range)


def rolling_concat_by_length(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Running comma-joined names per UTF-16 name length, one row per record."""
    return running_concat(_named(spark, tables_dir), "key", "name", "seq", rows_per_range=rows_per_range)


#: The rolling aggregates of ``labelled``.
NAMED_AGGS = {
    "first": First("seq", name="name"),
    "sum": Sum("score"),
    "max": Max("score"),
    "min": Min("score"),
    "maxBy": ArgMax("score", "seq", name="name", seq="seq"),
    "minBy": ArgMin("score", "seq", name="name", seq="seq"),
}


def labelled(rolled: DataFrame, *keep: str) -> DataFrame:
    """Five labelled rows per record from its rolling ``NAMED_AGGS``.

    ``holder`` is the name of the key's first row for sum, max and min, and that
    of the row holding the extreme for maxBy and minBy; only these two have a ``held_seq``.
    """
    def row(agg: str, score: str, holder: str, held_seq: Column) -> Column:
        return F.struct(
            F.lit(agg).alias("agg"), F.col(holder).alias("holder"), F.col(score).cast("bigint").alias("value"),
            held_seq.alias("held_seq"),
        )

    none = F.lit(None).cast("bigint")
    rows = [row(agg, agg, "first.name", none) for agg in ("sum", "max", "min")]
    rows += [row(agg, f"{agg}.v", f"{agg}.name", F.col(f"{agg}.seq")) for agg in ("maxBy", "minBy")]
    return rolled.select(*keep, F.inline(F.array(*rows)))


def rolling_aggregates_by_length(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Five rolling aggregates keyed by name length, routed to labelled sinks.

    All five come from one keyed scan (one shuffle); the rows are then
    unpivoted to (agg, seq, key, name, score) and written to one folder per
    agg label.
    """
    rolled = running(
        _named(spark, tables_dir), key=["key"], order=["seq"], rows_per_range=rows_per_range, aggs=NAMED_AGGS
    )
    out = labelled(rolled, "seq", "key").select(
        "agg", "seq", "key", F.col("holder").alias("name"), F.col("value").alias("score")
    )
    target = out_dir or work_dir(spark, "rolling_aggregates_by_length")
    return write_labelled(out, "agg", target).select("agg", "seq", "key", "name", "score")


def batch_print_format(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records as ``(name,score)`` tuple text, also written as text lines."""
    lines = _scores(spark, tables_dir).select("seq", tuple_text("name", "score").alias("line"))
    out = out_dir or work_dir(spark, "batch_print_format")
    table = write_table(lines, f"{out}/table")
    write_lines(F.col("line"), table, f"{out}/lines")
    return table


def _checksum_step(acc: Any, value: Any) -> Any:
    """A non-commutative fold: a 64-bit polynomial checksum of the scores."""
    v = 0 if value is None else value
    a = 0 if acc is None else acc
    return (a * 31 + v) % (1 << 61)


def user_fold(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[Any, Any], Any] = _checksum_step,
    acc_type: T.DataType = T.LongType(),
) -> DataFrame:
    """Rolling fold of each name's scores with ``fn``, in seq order, no initial value."""
    return ordered_fold(
        _scores(spark, tables_dir), key="name", order="seq", value="score", fn=fn,
        acc_type=acc_type, keep=["seq", "name"],
    )


RISE = "struct<length: bigint, first_seq: bigint, last_seq: bigint, first_score: bigint, last_score: bigint>"


def _joined_rises(left: dict, right: dict) -> dict:
    """The longest rise over two neighbouring stretches, with the rises at both of their outer ends."""
    end, start = left["tail"], right["head"]
    rises = [left["best"], right["best"]]
    head, tail = left["head"], right["tail"]
    if end["last_score"] < start["first_score"]:
        through = {**start, "length": end["length"] + start["length"], "first_seq": end["first_seq"], "first_score": end["first_score"]}
        rises.append(through)
        head = through if head == end else head  # a stretch that rises all along has one rise
        tail = through if tail == start else tail
    return {"head": head, "tail": tail, "best": max(rises, key=lambda rise: (rise["length"], -rise["first_seq"]))}


def _with_score(acc: dict | None, record: dict) -> dict:
    seq, score = record["seq"], record["score"]
    alone = {"length": 1, "first_seq": seq, "last_seq": seq, "first_score": score, "last_score": score}
    one = {"head": alone, "tail": alone, "best": alone}
    return one if acc is None else _joined_rises(acc, one)


def longest_score_rise(spark: SparkSession, tables_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Each name's longest run of records with rising scores; the earliest of equally long ones.

    Records without a score neither count nor interrupt a run.
    """
    scores = read_table(spark, tables_dir, "score_records").where(F.col("score").isNotNull())
    found = fold_in_parts(
        scores, "name", "seq", F.struct("seq", "score"), _with_score, _joined_rises,
        f"struct<head: {RISE}, tail: {RISE}, best: {RISE}>", rows_per_range,
    )
    best = F.col("acc.best")
    return found.select(
        "name", best["length"].alias("length"), best["first_seq"].alias("first_seq"), best["last_seq"].alias("last_seq"),
        (best["last_score"] - best["first_score"]).alias("gain"),
    )


# ---------------------------------------------------------------------------
# The result as DuckDB SQL, over the tables registered as views by name
# ---------------------------------------------------------------------------

_RUNNING = "(PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

GROUPED_SUM_SQL = "SELECT name, CAST(sum(score) AS BIGINT) AS total FROM score_records GROUP BY name"

ROLLING_SUM_SQL = f"SELECT seq, name, CAST(sum(score) OVER {_RUNNING} AS BIGINT) AS total FROM score_records"

ROLLING_MAX_SQL = f"SELECT seq, name, CAST(max(score) OVER {_RUNNING} AS INTEGER) AS max_score FROM score_records"

ROLLING_MIN_SQL = f"SELECT seq, name, CAST(min(score) OVER {_RUNNING} AS INTEGER) AS min_score FROM score_records"

ROLLING_MAX_BY_SQL = f"""
SELECT seq, name, CAST(-(m.o) AS BIGINT) AS held_seq, CAST(m.v AS INTEGER) AS score FROM (
  SELECT seq, name,
         max(CASE WHEN score IS NOT NULL THEN {{'v': score, 'o': -seq}} END) OVER {_RUNNING} AS m
  FROM score_records)
"""

ROLLING_MIN_BY_SQL = f"""
SELECT seq, name, CAST(m.o AS BIGINT) AS held_seq, CAST(m.v AS INTEGER) AS score FROM (
  SELECT seq, name,
         min(CASE WHEN score IS NOT NULL THEN {{'v': score, 'o': seq}} END) OVER {_RUNNING} AS m
  FROM score_records)
"""

ROLLING_CONCAT_SQL = f"""
SELECT seq, name,
       string_agg(coalesce(CAST(score AS VARCHAR), 'null'), ',' ORDER BY seq) OVER {_RUNNING} AS acc
FROM score_records
"""

FINAL_AGGREGATES_SQL = """
SELECT name, count(*) AS n_rows, CAST(sum(score) AS BIGINT) AS total,
       max(score) AS max_score, min(score) AS min_score,
       CAST(-(max(CASE WHEN score IS NOT NULL THEN {'v': score, 'o': -seq} END)).o AS BIGINT) AS max_seq,
       CAST((min(CASE WHEN score IS NOT NULL THEN {'v': score, 'o': seq} END)).o AS BIGINT) AS min_seq
FROM score_records GROUP BY name
"""

# Named records keyed by the name's length in UTF-16 code units.
_NAMED = """
SELECT seq, name, score,
       CAST(length(name) + length(regexp_replace(name, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS key
FROM score_records WHERE name IS NOT NULL
"""

_BY_KEY = "(PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

FINAL_CONCAT_BY_LENGTH_SQL = f"SELECT key, string_agg(name, ',' ORDER BY seq) AS acc FROM ({_NAMED}) GROUP BY key"

ROLLING_CONCAT_BY_LENGTH_SQL = f"""
SELECT seq, key, string_agg(name, ',' ORDER BY seq) OVER {_BY_KEY} AS acc FROM ({_NAMED})
"""

ROLLING_AGGREGATES_BY_LENGTH_SQL = f"""
WITH r AS (
  SELECT seq, key,
         first_value(name) OVER {_BY_KEY} AS first_name,
         CAST(sum(score) OVER {_BY_KEY} AS BIGINT) AS s,
         CAST(max(score) OVER {_BY_KEY} AS BIGINT) AS mx,
         CAST(min(score) OVER {_BY_KEY} AS BIGINT) AS mn,
         max(CASE WHEN score IS NOT NULL THEN {{'v': score, 'o': -seq, 'name': name}} END) OVER {_BY_KEY} AS hb,
         min(CASE WHEN score IS NOT NULL THEN {{'v': score, 'o': seq, 'name': name}} END) OVER {_BY_KEY} AS lb
  FROM ({_NAMED}))
SELECT 'sum' AS agg, seq, key, first_name AS name, s AS score FROM r
UNION ALL SELECT 'max', seq, key, first_name, mx FROM r
UNION ALL SELECT 'min', seq, key, first_name, mn FROM r
UNION ALL SELECT 'maxBy', seq, key, hb.name, CAST(hb.v AS BIGINT) FROM r
UNION ALL SELECT 'minBy', seq, key, lb.name, CAST(lb.v AS BIGINT) FROM r
"""

BATCH_PRINT_FORMAT_SQL = """
SELECT seq, '(' || coalesce(name, 'null') || ',' || coalesce(CAST(score AS VARCHAR), 'null') || ')' AS line
FROM score_records
"""

FAN_OUT_SQL = f"""
SELECT 'sum' AS agg, seq, name, total AS value, CAST(NULL AS BIGINT) AS held_seq FROM ({ROLLING_SUM_SQL})
UNION ALL SELECT 'max', seq, name, CAST(max_score AS BIGINT), NULL FROM ({ROLLING_MAX_SQL})
UNION ALL SELECT 'min', seq, name, CAST(min_score AS BIGINT), NULL FROM ({ROLLING_MIN_SQL})
UNION ALL SELECT 'maxBy', seq, name, CAST(score AS BIGINT), held_seq FROM ({ROLLING_MAX_BY_SQL})
UNION ALL SELECT 'minBy', seq, name, CAST(score AS BIGINT), held_seq FROM ({ROLLING_MIN_BY_SQL})
"""
