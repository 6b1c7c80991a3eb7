"""Delimited lines to typed records, and the text forms records print as.

Parsing follows Java's ``split`` (trailing empty fields dropped) and
``Integer.parseInt`` (optional sign, decimal digits of any script, 32-bit
range). Lines that do not parse are kept with a reason instead of failing
the job, so one pass yields both the records and the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import parse_java_int, split_fields

MISSING_FIELD = "missing field"
BAD_INTEGER = "bad integer"


def parse_pairs(
    df: DataFrame,
    value: Column | str = "value",
    delimiter: str = "-",
    text_name: str = "name",
    int_name: str = "age",
) -> DataFrame:
    """Add ``text_name``, ``int_name`` and ``reason`` (null when the line parses).

    Field 1 is the text as written; field 2 must be a Java int. Fields after
    the second are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    fields = split_fields(v, delimiter)
    second = F.get(fields, 1)
    number = parse_java_int(second)
    reason = (
        F.when(v.isNull() | (F.size(fields) < 2), F.lit(MISSING_FIELD))
        .when(number.isNull(), F.lit(BAD_INTEGER))
    )
    return (
        df.withColumn("__fields", fields)
        .withColumn("reason", reason)
        .withColumn(text_name, F.when(F.col("reason").isNull(), F.get(F.col("__fields"), 0)))
        .withColumn(int_name, F.when(F.col("reason").isNull(), number))
        .drop("__fields")
    )


def user_text(name: Column | str = "name", age: Column | str = "age") -> Column:
    """``User{name='NAME', age=AGE}`` - the printed form of a user record."""
    return F.format_string("User{name='%s', age=%d}", name, age)


def deplete(quantity: Column | str, step: int = 10, threshold: int = 10) -> tuple[Column, Column]:
    """Repeatedly take ``step`` while the quantity exceeds ``threshold``.

    Returns (remaining, steps) in closed form: the loop runs
    ceil((q - threshold) / step) times when q > threshold, else never.
    """
    q = (F.col(quantity) if isinstance(quantity, str) else quantity).cast("bigint")
    steps = F.when(q > threshold, F.floor((q - threshold + step - 1) / step)).otherwise(0).cast("bigint")
    remaining = (q - steps * step).cast("int")
    return remaining, steps


FEED_PATTERN = r"\A([^,]*?)([0-9]+),([0-9]+)\z"


def parse_feed(df: DataFrame, text: Column | str = "text") -> DataFrame:
    """Split ``<prefix><i>,<epoch ms>`` messages; add prefix, i, sent_ms, reason.

    The prefix holds no comma; ``i`` is the longest digit run before the
    comma and must fit 32 bits; ``sent_ms`` must fit 64 bits.
    """
    t = F.col(text) if isinstance(text, str) else text
    matched = t.rlike(FEED_PATTERN)
    i = F.regexp_extract(t, FEED_PATTERN, 2).try_cast("int")
    sent = F.regexp_extract(t, FEED_PATTERN, 3).try_cast("bigint")
    reason = (
        F.when(t.isNull(), F.lit("null value"))
        .when(~matched, F.lit("malformed"))
        .when(i.isNull(), F.lit("counter out of range"))
        .when(sent.isNull(), F.lit("time out of range"))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("prefix", F.when(F.col("reason").isNull(), F.regexp_extract(t, FEED_PATTERN, 1)))
        .withColumn("i", F.when(F.col("reason").isNull(), i))
        .withColumn("sent_ms", F.when(F.col("reason").isNull(), sent))
    )
