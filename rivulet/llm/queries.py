"""The operators applied to whole tables with production settings.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Digests stand
for outputs that are as large as the texts themselves.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe, chat, clusters, exact_dedup, library_tokens, licenses, mixing, periodic_runs, quality_rules, secret_scan, simhash,
    token_counts, token_files, toxicity,
)
from rivulet.llm.texts import bound_batches
from rivulet.session import work_dir

MAX_TOKENS = 2048

MIX = {"weights": (3.0, 1.0, 2.0), "share": 1.5, "max_epochs": 2.0}


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", *(columns or ("text",)))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: Column | str) -> Column:
    """Runs without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def encode_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every text to token ids and decode them again; digests of both."""
    ranks = ranks or _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = _documents(spark, tables_dir).select("doc_id", bpe.encode("text", ranks).alias("tokens"))
    return tokens.select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("tokens", ranks), 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds the context length."""
    counts = token_counts.count_tokens("text", tokenizer or _tokenizer("word_bpe_49k.json"))
    return (
        _documents(spark, tables_dir)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*", (F.col("counts.n_tokens") > MAX_TOKENS).alias("over_limit"))
    )


def _digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order, one turn in memory at a time."""
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    schema = pa.schema(list(zip(names, types)))
    now = turns = trained = None
    count = loss = size = 0

    def row() -> tuple:
        return now, count, turns.hexdigest(), loss, trained.hexdigest(), size

    for batch in batches:
        done = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "trained", "size"))
        for conversation, role, text, trained_text, length in zip(*columns):
            if turns is None or conversation != now:
                if turns is not None:
                    done.append(row())
                now, turns, trained = conversation, hashlib.sha256(), hashlib.sha256()
                count = loss = size = 0
            turns.update(f"{role}\n{text}\n".encode())
            trained.update(trained_text.encode())
            count, loss, size = count + 1, loss + len(trained_text), size + length
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], schema=schema)
    if turns is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema=schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations of ``conv_id``, ``turn``, ``role`` and ``text``; digests of what is read back.

    Turns without a number come last; turns of equal number are ordered by role and text.
    """
    bound_batches(conversations.sparkSession)
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"),
        *[F.lit(None).cast("int").alias(name) for name in ("width", "height")],
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )
    formatted = conversations.select("conv_id", "turn", chat.format_turn("role", F.array(part)).alias("turn_text"))
    read = formatted.select("conv_id", "turn", F.length("turn_text.segment").alias("size"), chat.read_turn("turn_text").alias("own"))
    return (
        read.select("conv_id", "turn", "own.*", "size")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .mapInArrow(
            _digest_turns,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text, learned from four fifths of the labelled documents."""
    documents = _documents(spark, tables_dir, "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    net = toxicity.fit(documents, labels.where(~held_out))
    return (
        documents.select("doc_id", "lang", toxicity.toxicity("text", net)["score"].alias("score"))
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                toxicity.flagged(F.col("score"), F.col("lang"), net).alias("flagged"))
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints of three-word shingles, two bits apart at most."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every text."""
    found = _documents(spark, tables_dir).select("doc_id", secret_scan.secrets("text")["spans"].alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every text, and whether fixed and learned quality rules keep it."""
    documents = _documents(spark, tables_dir)
    rules = quality_rules.fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    counts = F.col("counts")
    measured = documents.select("doc_id", quality_rules.text_counts("text").alias("counts"))
    return measured.select(
        "doc_id", *[counts[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.base_failed(counts).alias("base_failed"), quality_rules.verdict(counts, rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    documents = _documents(spark, tables_dir, "text", "source")
    mixed = mixing.mix(documents, word_count("text"), **MIX)
    taken = (F.col("repeats") * F.col("size") + F.col("part")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "repeats", "part")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every text, one row per document."""
    found = _documents(spark, tables_dir).select("doc_id", licenses.license_notices("text")["notices"].alias("notices"))
    names = F.array_sort(F.array_distinct(F.col("notices.license")))
    return found.select("doc_id", F.size("notices").alias("n_notices"), names.alias("licenses"), "notices")


def write_token_files(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all texts as packed blocks in document order, and read them back.

    Each document ends with id 0. The result has one row per document of the files: where it
    starts among all ids, its size and a checksum of its ids as 32-bit integers.
    """
    tokenizer = tokenizer or _tokenizer("byte_bpe_50k.json")
    out_dir = out_dir or work_dir(spark, "token_files")
    token_files.write(_documents(spark, tables_dir), library_tokens.encoder(tokenizer, end_id=0), out_dir)
    return token_files.read(spark, out_dir).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every 64-dimensional embedding, after five rounds of moving them."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    assigned, centroids = clusters.cluster_vectors(embeddings, clusters=40, rounds=5, seed=2)
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    digest = F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster"))
    return clusters.with_inertia(assigned).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )


def find_repetitions(documents: DataFrame) -> DataFrame:
    """Word-for-word repetitions in texts: their number, the one with most periods, and digests.

    Of equally periodic repetitions the first counts, then the one with the shortest period.
    """
    bound_batches(documents.sparkSession)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")

    def more_periodic(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    listed = F.transform("found.runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return (
        documents.select("doc_id", periodic_runs.runs("text").alias("found"))
        .select(
            "doc_id", F.size("found.runs").cast("bigint").alias("n_runs"),
            F.aggregate("found.runs", none, more_periodic).alias("best"),
            F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
        .select(
            "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            "runs_sha256", "collapsed_sha256",
        )
    )
