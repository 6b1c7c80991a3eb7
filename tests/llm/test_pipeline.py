"""Each stage and the whole corpus pipeline on small made-up tables."""

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from rivulet.llm import bpe

WORDS = [f"w{chr(97 + i % 26)}{i}" for i in range(2000)]

# The columns after ``lang`` are named like those that stages add for themselves.
SCHEMA = "doc_id bigint, text string, source string, lang string, text_counts string, text_sha256 string, mix_end string, tokens string"


def made_rows():
    draw = random.Random(11)
    good = [" ".join(draw.choices(WORDS, k=draw.randint(60, 200))) for _ in range(60)]
    long = " ".join(draw.choices(WORDS, k=60_000))
    near = long + " end"
    odd = [None, "", " \n", "short text", "same words here " * 40]
    texts = [*good, long, near, *good[:10], good[0].replace(" ", "\n"), *odd]
    rows = [(i, text, (None, "a", "b")[i % 3], None, "c", "s", None, "t") for i, text in enumerate(texts)]
    return [*rows, rows[3]], good, long


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def written(rows):
        folder = str(tmp_path_factory.mktemp("tables"))
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1) for i in range(20)] + [(None, 0), (5, None)] if rows else []
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return written


def test_stages_keep_whole_rows(spark, tables):
    rows, good, long = made_rows()
    folder = tables(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        left[name] = found.collect()
        assert {tuple(x) for x in left[name]} <= set(rows)
        docs = spark.createDataFrame(left[name], SCHEMA)
    texts = {name: [x.text for x in kept] for name, kept in left.items()}
    assert len(texts["quality rules"]) == len(rows) - 5  # all but the odd ones
    assert sorted(texts["exact duplicates"]) == sorted([*good, long, long + " end"])
    assert sorted(texts["near duplicates"]) == sorted([*good, long])
    assert set(texts["source mix"]) <= {*good, long}


def test_whole_pipeline(spark, tables):
    rows, good, long = made_rows()
    found = corpus_pipeline.run(spark, tables(rows)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=r".", mergeable_ranks=ranks, special_tokens={})
    text_of = {i: text for i, text, *_ in rows}
    assert all(x.restored for x in found)
    assert found and all(library.decode(x.ids) == text_of[x.doc_id] for x in found)
    assert {text_of[x.doc_id] for x in found} <= {*good, long}


def test_tokens_that_lose_text_are_marked(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, None, "a"), (3, "é", "b")], "doc_id long, text string, source string")
    assert [x.restored for x in corpus_pipeline.encode_texts(spark, docs, "").collect()] == [True] * 3
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = bpe.Encoder(bpe.parse_ranks(file.read()), bpe.character_classes())
    shortened = encoder(["one", "", "é"])
    assert bpe.restored(["one two", "", "é"], shortened, encoder.tokens) == [False, True, True]


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).collect() == []
