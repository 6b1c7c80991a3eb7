"""Column expressions for the text semantics of the line jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors; nothing calls Python per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Tokenizer
# ---------------------------------------------------------------------------

def split_tokens(value: ColumnOrName, delimiter: str = " ") -> Column:
    """Split at every ``delimiter`` character the way Java's ``String.split`` does.

    Leading and inner empty tokens are kept, trailing empty tokens dropped; an
    empty string gives one empty token and a string made only of delimiters
    gives none. Only the delimiter character itself separates tokens: tabs,
    carriage returns and other white space belong to the tokens.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    v = _col(value)
    stripped = F.rtrim(v, F.lit(delimiter))
    # An empty line splits to [""]; a line of delimiters only gives nothing.
    return F.when(
        (v != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, _literal_pattern(delimiter), -1))


def _literal_pattern(ch: str) -> str:
    """A regex matching the single character ``ch`` literally."""
    return "\\" + ch if ch in ".$|()[]{}^?*+\\" else ch


def utf16_length(value: ColumnOrName) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it.

    A character outside the Basic Multilingual Plane counts 2; Spark's own
    ``length`` counts code points instead.
    """
    return (F.octet_length(F.encode(_col(value), "UTF-16BE")) / 2).cast("int")


def java_string_hash(value: ColumnOrName) -> Column:
    """Java's ``String.hashCode()``: h = 31*h + unit over UTF-16 units, 32-bit.

    The JVM's own method does the work; null stays null.
    """
    value = _col(value)
    hashed = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), value).cast("int")
    return F.when(value.isNotNull(), hashed)


def upper_case(value: ColumnOrName) -> Column:
    """Upper-case text by Unicode's full mapping, whatever the JVM's locale.

    ``upper`` follows the locale for text beyond ASCII, where a Turkish one maps
    ``i`` to a dotted capital. With a Unicode collation it does not.
    """
    return F.collate(F.upper(F.collate(_col(value), "UNICODE")), "UTF8_BINARY")


def hash_shard(hash_col: ColumnOrName, shards: int) -> Column:
    """``|h| mod n`` with the absolute value taken in 64 bits.

    Taking it in 64 bits keeps the smallest int positive, so every line lands
    in a shard in ``0 .. n-1``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return (F.abs(_col(hash_col).cast("bigint")) % F.lit(shards)).cast("int")


# ---------------------------------------------------------------------------
# Field parsing
# ---------------------------------------------------------------------------

@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str, str]:
    """Non-ASCII Unicode decimal digits, their ASCII values and a regex class.

    Built from the Unicode database by rule (general category Nd), so it
    follows the runtime's Unicode version rather than a hand-kept table.
    """
    chars, values, ranges = [], [], []
    start = prev = None
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) != "Nd":
            continue
        if cp >= 0x80:
            chars.append(ch)
            values.append(str(unicodedata.decimal(ch)))
        if prev is not None and cp == prev + 1:
            prev = cp
        else:
            if start is not None:
                ranges.append((start, prev))
            start = prev = cp
    ranges.append((start, prev))
    klass = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return "".join(chars), "".join(values), klass


def signed_int_pattern() -> str:
    """Regex for an optional sign and one or more Unicode decimal digits."""
    return "\\A[+-]?[" + _decimal_digits()[2] + "]+\\z"


def parse_java_int(field: ColumnOrName) -> Column:
    """Parse a field as ``Integer.parseInt`` would; null when it would throw.

    Accepts an optional single ``+`` or ``-`` and one or more decimal digits of
    any script, nothing else (no white space), within the 32-bit range.
    """
    f = _col(field)
    src, dst, _ = _decimal_digits()
    ascii_digits = F.translate(f, src, dst)
    return F.when(f.rlike(signed_int_pattern()), ascii_digits.try_cast("int"))


def split_fields(value: ColumnOrName, delimiter: str) -> Column:
    """Split at every ``delimiter`` and drop trailing empty fields (Java rules)."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    quoted = "\\Q" + delimiter + "\\E"
    stripped = F.regexp_replace(_col(value), "(?:" + quoted + ")+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def java_text(value: ColumnOrName) -> Column:
    """A value as Java string concatenation writes it: null becomes ``null``."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def decode_utf8(binary: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(timestamp)) / 86400)
    return F.date_from_unix_date(days.cast("int"))
