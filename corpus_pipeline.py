"""Turn a folder of raw documents into token sequences for training.

Each stage reads what the one before it kept and is written as a table, so a
failed run can resume there. Every stage takes an empty table, and columns with any
other names stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from rivulet.llm.queries import MIX, word_count
from rivulet.llm.tables import saved, unused_name
from rivulet.llm.texts import bound_batches


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fixed or learned quality rules reject.

    Null and empty texts have no words and are dropped; repeated rows are judged alike.
    """
    bound_batches(spark)
    rules = quality_rules.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    name = unused_name(docs, "text_counts")
    counts = F.col(name)
    rejected = quality_rules.base_failed(counts) | quality_rules.verdict(counts, rules).isNotNull()
    return docs.withColumn(name, quality_rules.text_counts("text")).where(~rejected).drop(name)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id.

    White space aside, texts are compared whole; null equals empty. Of repeated rows one stays.
    """
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same three-word shingles, that with the smallest id.

    Texts without words form one group. Of repeated rows one stays.
    """
    bound_batches(spark)
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share.

    Documents without a source form a source of their own. The draw depends on ids alone, so reruns agree.
    """
    return mixing.mixed_documents(docs, word_count("text"), **MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the byte where each token starts, and whether they decode to the text.

    Null and empty texts have no tokens. Repeated rows, which the mix makes on purpose, stay.
    """
    bound_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "source", bpe.encode_checked("text", ranks).alias("tokens"))
    return encoded.select("doc_id", "source", "tokens.*")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
