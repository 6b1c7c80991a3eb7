"""Tokenizing and word counting over text lines.

Tokens follow Java's ``String.split(" ")``: split at every U+0020, keep
leading and inner empty tokens, drop trailing ones; an empty line gives one
empty token, a line of spaces none. Counting is exact: no trimming, case
folding or Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens, utf16_length
from rivulet.operators.rolling import RANGE, ROWS_PER_RANGE, Count, continued, in_ranges


def tokenize(
    lines: DataFrame,
    value: str = "value",
    keep: list[str] | None = None,
    token: str = "token",
) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based int) and the token."""
    keep = keep if keep is not None else ["line_id"]
    return lines.select(
        *keep, F.posexplode(split_tokens(value)).alias("pos", token)
    ).withColumn("pos", F.col("pos").cast("int"))


def nonempty(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Drop empty tokens; positions stay those before dropping."""
    return tokens.filter(F.length(token) > 0)


def word_pairs(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every token with the weight 1, the input of a word count."""
    return tokenize(lines, value, keep, token="word").withColumn("n", F.lit(1))


def word_count(
    lines: DataFrame, value: str = "value", by: list[str] | None = None, drop_empty: bool = False
) -> DataFrame:
    """Final count per (``by``..., word).

    Generate followed by a hash aggregate with a map-side partial count: a
    hot word is combined within each task before the shuffle.
    """
    by = by or []
    words = lines.select(*by, F.explode(split_tokens(value)).alias("word"))
    if drop_empty:
        words = words.filter(F.length("word") > 0)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def count_by_utf16_length(lines: DataFrame, value: str = "value") -> DataFrame:
    """Number of tokens per token length in UTF-16 code units."""
    tokens = lines.select(F.explode(split_tokens(value)).alias("token"))
    return tokens.groupBy(utf16_length("token").alias("len")).agg(
        F.count(F.lit(1)).alias("n")
    )


def counted_on(
    lines: DataFrame,
    earlier: DataFrame | None = None,
    *,
    value: str = "value",
    order: list[str],
    drop_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Running count per word of lines from ``in_ranges``, and the counts to go on from.

    One row per token: the ``order`` columns, pos, word and n. See ``rolling.continued``.
    """
    tokens = tokenize(lines, value, keep=[*order, RANGE], token="word")
    if drop_empty:
        tokens = nonempty(tokens, "word")
    return continued(tokens, ["word"], [*order, "pos"], {"n": Count()}, earlier)


def running_word_count(
    lines: DataFrame,
    value: str = "value",
    order: str = "line_id",
    drop_empty: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Running count per word in (``order``, pos) order, one row per token.

    The lines are cut into ranges before tokenizing, so the hot word's tokens
    are spread over all ranges and counted in parallel.
    """
    ranged = in_ranges(lines.select(order, value), order, rows_per_range)
    return counted_on(ranged, value=value, order=[order], drop_empty=drop_empty)[0]


def tuple_text(*cols: Column | str) -> Column:
    """The ``(a,b)`` text a tuple prints as; null fields print as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    inner = parts[0]
    for p in parts[1:]:
        inner = F.concat(inner, F.lit(","), p)
    return F.concat(F.lit("("), inner, F.lit(")"))
