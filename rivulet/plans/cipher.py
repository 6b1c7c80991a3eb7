"""Jobs over the legacy encrypted line files and hash shards.

The password is checked on the driver before any data is read. The shard is
a native expression on the ciphertext, computed before the cipher UDF; the
cipher runs once per line even when a line is emitted several times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.cipher import (
    check_password, decrypt_bytes_col, decrypt_col, encrypt_col, recode_col, roundtrip_col, seal, unseal,
)
from rivulet.functions.text import upper_case
from rivulet.operators.sharding import shard_balance, with_shard
from rivulet.operators.words import word_count
from rivulet.session import work_dir
from rivulet.sources.sinks import write_files_by, write_table
from rivulet.sources.tables import read_table

PASSWORD = "nightly7Q-ledger"

NEXT_PASSWORD = "copper4W-ledger"

ARCHIVE_KEY = "quartz7N-archive-key-for-ledgers"


def _cipher_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "cipher_lines")


def _decrypted(spark, tables_dir, password):
    check_password(password)
    d = _cipher_lines(spark, tables_dir).withColumn("__d", decrypt_col("value", password))
    return d.select("file_path", "line_no", "value", F.col("__d.plain").alias("plain"), F.col("__d.ok").alias("ok"))


def _written_run(rows, out_dir):
    """Write a run's rows into a new folder below ``out_dir`` and read that folder.

    Earlier runs stay as they are, and a repeated run does not add to them.
    """
    return write_table(rows, f"{out_dir}/run={uuid.uuid4().hex}")


def encrypt_column(spark: SparkSession, tables_dir: str, password: str = PASSWORD) -> DataFrame:
    """Every text line encrypted into the Base64 line-cipher format."""
    check_password(password)
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", encrypt_col("value", password).alias("cipher"))


def cipher_roundtrip(spark: SparkSession, tables_dir: str, password: str = PASSWORD) -> DataFrame:
    """Encrypt each text line and decrypt it again (one pass through the cipher)."""
    check_password(password)
    lines = read_table(spark, tables_dir, "text_lines")
    r = lines.select("line_id", roundtrip_col("value", password).alias("r"))
    return r.select("line_id", "r.cipher", "r.plain")


def decrypt_column(spark: SparkSession, tables_dir: str, password: str = PASSWORD) -> DataFrame:
    """Every encrypted line decrypted; failures keep their text with ok=false."""
    return _decrypted(spark, tables_dir, password).select("file_path", "line_no", "plain", "ok")


def decrypt_rejects(spark: SparkSession, tables_dir: str, password: str = PASSWORD) -> DataFrame:
    """Encrypted lines that fail to decrypt, for review."""
    return _decrypted(spark, tables_dir, password).filter(~F.col("ok")).select(
        "file_path", "line_no", "value"
    )


def encrypt_text_file(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, password: str = PASSWORD
) -> DataFrame:
    """Each text file written as an encrypted line file, lines in order.

    The distinct lines are encrypted once into a table; the files are then
    written from it, one file per ``file_path=<path>`` folder.
    """
    check_password(password)
    out = out_dir or work_dir(spark, "encrypt_text_file")
    lines = read_table(spark, tables_dir, "text_lines").select("file_path", "line_no", "value").distinct()
    table = write_table(
        lines.select("file_path", "line_no", encrypt_col("value", password).alias("cipher")),
        f"{out}/table",
    )
    write_files_by(table, "file_path", ["line_no"], F.col("cipher"), f"{out}/files")
    return table


def rotate_cipher_password(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    password: str = PASSWORD, new_password: str = NEXT_PASSWORD,
) -> DataFrame:
    """The encrypted line files written anew under another password.

    Lines that do not decrypt keep their place and text in the new files and are
    also listed in a table of rejects.
    """
    out = out_dir or work_dir(spark, "rotate_cipher_password")
    moved = _cipher_lines(spark, tables_dir).withColumn("__r", recode_col("value", password, new_password))
    table = write_table(moved.select("file_path", "line_no", "__r.cipher", "__r.ok"), f"{out}/table")
    write_files_by(table, "file_path", ["line_no"], F.col("cipher"), f"{out}/files")
    write_table(table.where(~F.col("ok")).select("file_path", "line_no", "cipher"), f"{out}/rejects")
    return table


def migrate_cipher_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, password: str = PASSWORD, key: str = ARCHIVE_KEY,
) -> DataFrame:
    """The encrypted lines under authenticated encryption, so that changed or damaged ones are noticed.

    ``table`` below ``out_dir`` has the new ciphers and ``rejects`` the lines that do not
    decrypt. The written table is read back and compared with the old lines.
    """
    out = out_dir or work_dir(spark, "migrate_cipher_files")
    plain = _cipher_lines(spark, tables_dir).withColumn("plain", decrypt_bytes_col("value", password))
    moved = plain.select("file_path", "line_no", "value", seal("plain", key).alias("cipher"), F.col("plain").isNotNull().alias("ok"))
    moved = write_table(moved, f"{out}/moved")  # a cipher differs each time it is computed
    table = write_table(moved.select("file_path", "line_no", "cipher", "ok"), f"{out}/table")
    write_table(moved.where(~F.col("ok")).select("file_path", "line_no", "value"), f"{out}/rejects")
    both = moved.select("file_path", "line_no", "value").join(table, ["file_path", "line_no"], "full")
    if not both.where(~unseal("cipher", key).eqNullSafe(decrypt_bytes_col("value", password))).isEmpty():
        raise RuntimeError(f"lines in {out}/table differ from the old ones")
    return table


def encrypted_file_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    password: str = PASSWORD, copies: int = 2,
) -> DataFrame:
    """Decrypt every line once and emit it ``copies`` times; each run writes its own folder."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    rows = _decrypted(spark, tables_dir, password).select(
        "file_path", "line_no", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        "plain", "ok",
    )
    return _written_run(rows, out_dir or work_dir(spark, "encrypted_file_scan"))


def sharded_lines(spark: SparkSession, tables_dir: str, shards: int, password: str) -> DataFrame:
    """Lines with shard (hash of the ciphertext), decrypted plain text and ok."""
    check_password(password)
    s = with_shard(_cipher_lines(spark, tables_dir), shards)
    d = s.withColumn("__d", decrypt_col("value", password))
    return d.select("file_path", "line_no", "shard", F.col("__d.plain").alias("plain"), F.col("__d.ok").alias("ok"))


def tag_shard(plain, shard):
    """``UPPER(plain + '[index' + shard + ']') + ':' + shard``."""
    return F.concat(
        upper_case(F.concat(plain, F.lit("[index"), shard.cast("string"), F.lit("]"))),
        F.lit(":"), shard.cast("string"),
    )


def sharded_encrypted_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    shards: int = 2, password: str = PASSWORD,
) -> DataFrame:
    """Shard, decrypt and tag every line once; each run writes its own folder."""
    rows = sharded_lines(spark, tables_dir, shards, password).select(
        "file_path", "line_no", "shard", tag_shard(F.col("plain"), F.col("shard")).alias("value"), "ok"
    )
    return _written_run(rows, out_dir or work_dir(spark, "sharded_encrypted_scan"))


def sharded_write(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    shards: int = 2, password: str = PASSWORD,
) -> DataFrame:
    """Decrypted lines written into one subfolder per shard."""
    rows = sharded_lines(spark, tables_dir, shards, password)
    out = out_dir or work_dir(spark, "sharded_write")
    return write_table(rows, out, partition_by=["shard"]).select(
        "shard", "file_path", "line_no", "plain", "ok"
    )


def shard_write_balance(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    shards: int = 2, password: str = PASSWORD,
) -> DataFrame:
    """Lines, text bytes and file bytes that ``sharded_write`` puts into each shard's folder."""
    out = out_dir or work_dir(spark, "shard_write_balance")
    written = sharded_write(spark, tables_dir, out, shards, password)
    lines = written.groupBy("shard").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("plain")).alias("plain_bytes")
    )
    files = spark.read.parquet(out).select("shard", "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy("shard").agg(F.sum("file_size").alias("file_bytes"))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return every.join(lines, "shard", "left").join(sizes, "shard", "left").na.fill(0)


def decrypted_word_count(spark: SparkSession, tables_dir: str, password: str = PASSWORD) -> DataFrame:
    """Word counts over the lines that decrypt."""
    lines = _decrypted(spark, tables_dir, password)
    # A null line has no tokens. A filter would make Spark decrypt once more for it.
    return word_count(lines.select(F.when(F.col("ok"), F.col("plain")).alias("value")))


def hash_shard(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Every encrypted line with its Java string hash and shard."""
    return with_shard(_cipher_lines(spark, tables_dir), shards).select(
        "file_path", "line_no", "hash", "shard"
    )


def shard_counts(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Lines and distinct values per shard, empty shards included."""
    return shard_balance(_cipher_lines(spark, tables_dir), shards)


# ---------------------------------------------------------------------------
# The result as DuckDB SQL, over the tables registered as views by name
# ---------------------------------------------------------------------------

# Java String.hashCode of cipher_lines.value over UTF-16 units (code points
# above the BMP count as their two surrogates), as a signed 32-bit int.
_HASHED = """
WITH h AS (
  SELECT file_path, line_no, value,
         CASE WHEN value = '' THEN 0 ELSE list_reduce(
           list_transform(string_split(value, ''), lambda c: ord(c)),
           lambda acc, c: CASE WHEN c > 65535
             THEN ((acc * 31 + (55296 + ((c - 65536) >> 10))) % 4294967296 * 31
                   + (56320 + ((c - 65536) & 1023))) % 4294967296
             ELSE (acc * 31 + c) % 4294967296 END,
           CAST(0 AS BIGINT)) END AS u
  FROM cipher_lines
), s AS (
  SELECT *, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS hash
  FROM h
)
"""

HASH_SHARD_SQL = _HASHED + "SELECT file_path, line_no, hash, CAST(abs(CAST(hash AS BIGINT)) % 2 AS INTEGER) AS shard FROM s"

SHARD_COUNTS_SQL = _HASHED + """
, c AS (SELECT CAST(abs(CAST(hash AS BIGINT)) % 2 AS INTEGER) AS shard, value FROM s)
SELECT CAST(r.range AS INTEGER) AS shard, CAST(count(c.value) AS BIGINT) AS lines,
       CAST(count(DISTINCT c.value) AS BIGINT) AS distinct_values
FROM range(2) r LEFT JOIN c ON c.shard = r.range GROUP BY r.range
"""
