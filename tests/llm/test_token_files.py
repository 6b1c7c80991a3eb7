"""Token ids in packed files: exact round trips, order and the tokenizer library's ids."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm import library_tokens, token_files
from rivulet.llm.texts import struct

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_ids_are_restored():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2, 59, 60, 61, 239, 240, 241, 3000):
        for limit in (1, 2, 5, 300, 50_257, 2**30, 2**32):
            ids = draw.integers(0, limit, size).astype(np.uint32)
            ids[size // 3 : size // 2] = 0
            words = token_files.pack(ids)
            assert (token_files.unpack(words, size) == ids).all()
            assert len(words) <= size


def test_ids_at_the_edge_of_every_width():
    edges = [value for width in range(1, 33) for value in (2**width - 1, 2 ** (width - 1))]
    for value in edges:
        ids = np.full(7, value, dtype=np.uint32)
        assert (token_files.unpack(token_files.pack(ids), 7) == ids).all()
    ids = np.array(edges, dtype=np.uint32)
    assert (token_files.unpack(token_files.pack(ids), len(ids)) == ids).all()


def test_small_ids_share_words():
    assert len(token_files.pack(np.full(1200, 0, dtype=np.uint32))) == 5
    assert len(token_files.pack(np.full(1200, 32_767, dtype=np.uint32))) == 300
    assert len(token_files.pack(np.array([-100, 7], dtype=np.int32).astype(np.uint32))) == 2  # an escape and a pair


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with white space, control strings and scripts in every order."""
    draw = random.Random(8)
    parts = ["a", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "​", "　", "1", "'s", "<|endoftext|>", "é", "!", "漢"]
    return [None, "", " ", "word " * 40_000, *("".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000))]


def test_files_hold_the_librarys_ids_in_order(spark, scratch, texts):
    ids = [7 * i % 4001 for i in range(len(texts))]
    rows = [(i, text, "clash", 1) for i, text in zip(ids, texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, id string, ids int").repartition(5)
    token_files.write(documents, library_tokens.encoder(TOKENIZER, end_id=0), f"{scratch}/ids")
    found = token_files.read(spark, f"{scratch}/ids").orderBy("start").collect()
    column = documents.select("doc_id", library_tokens.token_ids("text", TOKENIZER, end_id=0).alias("found")).collect()
    assert {row.doc_id: row.found for row in column} == {
        row.doc_id: np.frombuffer(row.ids, dtype="<i4").tolist() for row in found}
    library, start = Tokenizer.from_file(TOKENIZER), 0
    assert [row.doc_id for row in found] == sorted(ids)
    text_of = dict(zip(ids, texts))
    for row in found:
        expected = [*library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected
        assert row.start == start
        start += len(expected)


def test_missing_and_repeated_ids_and_no_tokens(spark, scratch):
    rows = [(None, "b"), (None, "a"), (3, "a"), (3, "a"), (3, None), (-1, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")

    def two_ids():
        return lambda texts: struct(ids=pa.array([[5, -100] if text else [] for text in texts], type=pa.list_(pa.int32())))

    token_files.write(documents, two_ids, f"{scratch}/ids")
    found = token_files.read(spark, f"{scratch}/ids").collect()
    assert sorted((row.doc_id is not None, row.doc_id or 0, len(row.ids)) for row in found) == [
        (False, 0, 8), (False, 0, 8), (True, -1, 0), (True, 3, 0), (True, 3, 8), (True, 3, 8)]
    assert {tuple(np.frombuffer(row.ids, dtype="<i4")) for row in found} == {(), (5, -100)}


def test_no_documents(spark, scratch):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write(documents, library_tokens.encoder(TOKENIZER), f"{scratch}/ids")
    assert token_files.read(spark, f"{scratch}/ids").collect() == []
