"""Jobs that turn delimited lines and topic messages into typed records."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.operators.iterate import trace
from rivulet.operators.records import deplete, parse_feed, parse_pairs, user_text
from rivulet.operators.sharding import tag_with_task
from rivulet.operators.words import word_count
from rivulet.session import work_dir
from rivulet.sources.sinks import publish, topic_records, write_split
from rivulet.sources.tables import read_table

STOCK_DELIMITER = "，"  # full-width comma


def _users(spark, tables_dir):
    return parse_pairs(read_table(spark, tables_dir, "user_lines"))


def parse_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name-age`` lines as (line_id, name, age); bad lines are left out."""
    return _users(spark, tables_dir).filter(F.col("reason").isNull()).select("line_id", "name", "age")


def parse_user_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines ``parse_user_records`` leaves out, with the reason."""
    return _users(spark, tables_dir).filter(F.col("reason").isNotNull()).select(
        "line_id", "value", "reason"
    )


def parse_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Records and rejects written in one pass; returns both tables."""
    out = out_dir or work_dir(spark, "parse_users")
    parsed = _users(spark, tables_dir).select("line_id", "value", "name", "age", "reason")
    acc, rej = write_split(parsed, F.col("reason").isNull(), out)
    return acc.select("line_id", "name", "age"), rej.select("line_id", "value", "reason")


def format_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed user records rendered as ``User{name='...', age=...}``."""
    return parse_user_records(spark, tables_dir).select("line_id", user_text().alias("text"))


def stock_depletion(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``item，quantity`` lines and take 10 while the quantity exceeds 10.

    Accepted lines give (line_id, item, remaining, steps); rejected lines go
    with their line_id and reason to ``out_dir/accepted=false``.
    """
    parsed = parse_pairs(
        read_table(spark, tables_dir, "stock_lines"), delimiter=STOCK_DELIMITER,
        text_name="item", int_name="quantity",
    )
    remaining, steps = deplete("quantity")
    staged = parsed.select(
        "line_id", "value", "item", remaining.alias("remaining"), steps.alias("steps"), "reason"
    )
    out = out_dir or work_dir(spark, "stock_depletion")
    accepted, _ = write_split(staged, F.col("reason").isNull(), out)
    return accepted.select("line_id", "item", "remaining", "steps")


def partition_tag(spark: SparkSession, tables_dir: str, tasks: int = 2) -> DataFrame:
    """Upper-case each line in a per-task function and tag it with the task.

    Each task logs its start and, at the end, how long it took.
    """

    def setup(task: int) -> float:
        logging.getLogger(__name__).info("task %d starts", task)
        return time.monotonic()

    def teardown(task: int, started: float) -> None:
        logging.getLogger(__name__).info("task %d took %.1f s", task, time.monotonic() - started)

    lines = read_table(spark, tables_dir, "user_lines")
    return tag_with_task(lines, tasks, keep=["line_id"], setup=setup, teardown=teardown)


# ---------------------------------------------------------------------------
# Topic messages
# ---------------------------------------------------------------------------

def _topic(spark, tables_dir, topic):
    return read_table(spark, tables_dir, "topic_records").filter(F.col("topic") == topic)


def topic_word_count(spark: SparkSession, tables_dir: str, topic: str = "lines") -> DataFrame:
    """Final word counts over the text messages of one topic."""
    text = _topic(spark, tables_dir, topic).select(decode_utf8("value").alias("value"))
    return word_count(text.filter(F.col("value").isNotNull()))


def topic_duplicate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a producer retry wrote more than once, with their copy count."""
    t = read_table(spark, tables_dir, "topic_records")
    return (
        t.groupBy("topic", "partition", "key", "value", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"))
        .filter(F.col("copies") >= 2)
    )


def topic_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every key of a topic's partition, as a compacted topic keeps it.

    The record with the largest offset counts; a key whose current value is null is
    deleted. Records without a key are left out. ``n_records`` counts all records of the key.
    """
    keyed = read_table(spark, tables_dir, "topic_records").where(F.col("key").isNotNull())
    current = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("current"), F.count("*").alias("n_records")
    )
    return current.where(F.col("current.value").isNotNull()).select("topic", "partition", "key", "current.*", "n_records")


def topic_parse_user_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: str = "users"
) -> DataFrame:
    """``name-age`` messages as typed records; rejects kept with partition and offset."""
    msgs = _topic(spark, tables_dir, topic).select(
        "partition", "offset", decode_utf8("value").alias("text")
    )
    parsed = parse_pairs(msgs, "text").select("partition", "offset", "text", "name", "age", "reason")
    out = out_dir or work_dir(spark, "topic_parse_user_records")
    accepted, _ = write_split(parsed, F.col("reason").isNull(), out)
    return accepted.select("partition", "offset", "name", "age")


def parse_feed_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: str = "feed"
) -> DataFrame:
    """Numbered feed messages split into prefix, counter and send time."""
    msgs = _topic(spark, tables_dir, topic).select(
        "partition", "offset", decode_utf8("value").alias("text")
    )
    parsed = parse_feed(msgs, "text").select("partition", "offset", "text", "prefix", "i", "sent_ms", "reason")
    out = out_dir or work_dir(spark, "parse_feed_messages")
    accepted, _ = write_split(parsed, F.col("reason").isNull(), out)
    return accepted.select("partition", "offset", "prefix", "i", "sent_ms")


def feed_delay_by_hour(spark: SparkSession, tables_dir: str, topic: str = "feed") -> DataFrame:
    """Delay from sending to the topic record, per hour and partition, in milliseconds.

    Percentiles are delays that occurred: the smallest that the given share of
    records does not exceed.
    """
    sent = parse_feed(
        _topic(spark, tables_dir, topic).select("partition", "timestamp", decode_utf8("value").alias("text")), "text"
    ).filter(F.col("reason").isNull())
    hour = F.timestamp_seconds(F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(3600)))
    # Records are counted by delay first, so a busy hour is not sorted record by record.
    delays = sent.groupBy(
        hour.alias("hour"), "partition", (F.unix_millis("timestamp") - F.col("sent_ms")).alias("ms")
    ).agg(F.count("*").alias("n"))
    own = Window.partitionBy("hour", "partition")
    ranked = delays.select(
        "*", F.sum("n").over(own).alias("all"), F.sum("n").over(own.orderBy("ms")).alias("up_to")
    )

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("ms"))).alias(f"p{percent}_ms")

    return ranked.groupBy("hour", "partition").agg(
        F.sum("n").alias("n_records"), reached(50), reached(99), F.max("ms").alias("max_ms")
    )


def topic_messages(spark: SparkSession, tables_dir: str, topic: str = "lines") -> DataFrame:
    """Every text line as one keyless message for ``topic``."""
    return topic_records(read_table(spark, tables_dir, "text_lines"), topic)


def topic_write(spark: SparkSession, tables_dir: str, brokers: str, topic: str = "lines") -> DataFrame:
    """Publish every text line as one keyless message; returns the messages once they are handed over.

    Acknowledged by all replicas, with one retry and batches of 16384 bytes.
    """
    messages = topic_messages(spark, tables_dir, topic)
    publish(messages, brokers)
    return messages


def stock_forecast(
    spark: SparkSession, tables_dir: str, daily_sales: Callable[[Column], Column] | None = None,
    goes_on: Callable[[Column], Column] | None = None, max_days: int = 10_000,
) -> DataFrame:
    """Every item's stock day by day until it has run down.

    ``daily_sales`` gives a day's sales from the stock before it, by default a tenth of
    it and at least 10; ``goes_on`` tells whether there is a next day, by default while more than 10 are left.
    """
    daily_sales = daily_sales or (lambda stock: F.greatest(F.lit(10), F.floor(stock.cast("decimal(19,0)") / 10).cast("bigint")))
    goes_on = goes_on or (lambda stock: stock > 10)
    parsed = parse_pairs(
        read_table(spark, tables_dir, "stock_lines"), delimiter=STOCK_DELIMITER, text_name="item", int_name="quantity"
    )
    stocks = parsed.where(F.col("reason").isNull()).groupBy("item").agg(F.sum("quantity").alias("stock"))

    def next_day(day: Column) -> Column:
        sold = daily_sales(day["stock"])
        return F.struct(sold.alias("sold"), (day["stock"] - sold).alias("stock"))

    days = trace(
        stocks.select("item", F.struct(F.lit(0).alias("sold"), "stock").alias("state")), "struct<sold: bigint, stock: bigint>",
        next_day, lambda day: goes_on(day["stock"]), max_days,
    )
    return days.select("item", F.col("step").alias("day"), "state.sold", "state.stock")


# ---------------------------------------------------------------------------
# The result as DuckDB SQL, over the tables registered as views by name
# ---------------------------------------------------------------------------

def _pair_sql(table: str, id_cols: str, text: str, delimiter: str) -> str:
    """Split ``text`` Java-style and parse field 2 as a Java int (any-script digits)."""
    from rivulet.functions.text import _decimal_digits

    src, dst, klass = _decimal_digits()
    return f"""
WITH f AS (
  SELECT {id_cols}, {text} AS text,
         CASE WHEN regexp_replace({text}, '{delimiter}+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace({text}, '{delimiter}+$', ''), '{delimiter}') END AS fields
  FROM {table}
), p AS (
  SELECT *, len(fields) >= 2 AS has_two,
         CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[{klass}]+')
              THEN TRY_CAST(translate(fields[2], '{src}', '{dst}') AS INTEGER) END AS number
  FROM f
)
"""


_USERS = _pair_sql("user_lines", "line_id", "value", "-")

PARSE_USER_RECORDS_SQL = _USERS + "SELECT line_id, fields[1] AS name, number AS age FROM p WHERE number IS NOT NULL"

PARSE_USER_REJECTS_SQL = _USERS + """
SELECT line_id, text AS value,
       CASE WHEN NOT has_two THEN 'missing field' ELSE 'bad integer' END AS reason
FROM p WHERE number IS NULL
"""

FORMAT_USER_RECORDS_SQL = _USERS + """
SELECT line_id, 'User{name=''' || fields[1] || ''', age=' || CAST(number AS VARCHAR) || '}' AS text
FROM p WHERE number IS NOT NULL
"""

STREAM_USER_RECORDS_SQL = _USERS + """
SELECT line_id, fields[1] AS name, number AS age,
       'User{name=''' || fields[1] || ''', age=' || CAST(number AS VARCHAR) || '}' AS text
FROM p WHERE number IS NOT NULL
"""

# Stock lines: remaining and steps of taking 10 while the quantity exceeds 10.
STOCK_DEPLETION_SQL = _pair_sql("stock_lines", "line_id", "value", STOCK_DELIMITER) + """
SELECT line_id, fields[1] AS item,
       CAST(number - 10 * CASE WHEN number > 10 THEN (CAST(number AS BIGINT) - 1) // 10 ELSE 0 END AS INTEGER) AS remaining,
       CAST(CASE WHEN number > 10 THEN (CAST(number AS BIGINT) - 1) // 10 ELSE 0 END AS BIGINT) AS steps
FROM p WHERE number IS NOT NULL
"""

TOPIC_DUPLICATE_VALUES_SQL = """
SELECT topic, partition, key, value, timestamp, count(*) AS copies, min("offset") AS first_offset
FROM topic_records GROUP BY topic, partition, key, value, timestamp HAVING count(*) >= 2
"""

TOPIC_COMPACT_SQL = """
WITH ranked AS (
  SELECT topic, partition, key, "offset", value, timestamp,
         count(*) OVER (PARTITION BY topic, partition, key) AS n_records,
         row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS age
  FROM topic_records WHERE key IS NOT NULL
)
SELECT topic, partition, key, "offset", value, timestamp, n_records
FROM ranked WHERE age = 1 AND value IS NOT NULL
"""
