"""Tokenizing and counting against the tokenizer libraries."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from rivulet.llm import bpe, token_counts
from rivulet.llm.automaton import Automaton

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COUNTED = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that put apostrophes, spaces, digits and scripts in every order."""
    draw = random.Random(5)
    parts = [*"''  \n\t strevmldSTREΣİéß12٣漢🙂.,!\x00　\x85", "'s", "'re", "'ll", "é", "hello", "<|endoftext|>"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1500)]
    return [None, "", " ", "'", "x" * 3000, "ab'" * 200, *mixed]


@pytest.fixture(scope="module")
def frame(spark, texts):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens string").repartition(3)


def test_encoding_equals_library_and_decodes(frame, texts):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = frame.select("doc_id", bpe.encode("text", RANKS).alias("tokens"))
    found = tokens.select("doc_id", "tokens", bpe.decode("tokens", RANKS).alias("data")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.tokens.ids == library.encode_ordinary(text)
        assert bytes(row.data) == text.encode()
        ends = [*row.tokens.offsets[1:], len(text.encode())]
        cut = [text.encode()[i:j] for i, j in zip(row.tokens.offsets, ends)]
        assert cut == [library.decode_single_token_bytes(i) for i in row.tokens.ids]


def test_counts_equal_library(frame, texts):
    library = Tokenizer.from_file(COUNTED)
    expected = [len(x.ids) for x in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    found = frame.select("doc_id", token_counts.count_tokens("text", COUNTED).alias("counts")).collect()
    assert {row.doc_id: row.counts.n_tokens for row in found} == dict(enumerate(expected))


def test_no_rows(frame):
    assert frame.limit(0).select(bpe.encode("text", RANKS), token_counts.count_tokens("text", COUNTED)).collect() == []


def test_blocks_of_an_automaton_join():
    import numpy as np

    table = [[1, 0, 2], [2, 0, 1], [0, 2, 1]]
    symbols = np.random.default_rng(2).integers(0, 3, 5000).astype(np.uint8)
    state, expected = 0, []
    for symbol in symbols:
        expected.append(state)
        state = table[state][symbol]
    assert Automaton(table).run(symbols).tolist() == expected
