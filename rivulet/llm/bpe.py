"""Byte-level BPE: encode whole texts to token ids and decode them again.

The vocabulary is a rank file: one token per line, in Base64, with its rank,
which is also its id. Texts are split by character classes (``words``), each
piece is merged pair by pair with results kept for pieces seen before, and every
token keeps the byte where it starts in its text.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.llm.texts import struct, text_function
from rivulet.llm.words import LETTER, NUMBER, SPACE, Splitter

#: Bytes of pieces and their ids that one task remembers; all are dropped when it is full.
CACHE_BYTES = 48_000_000

#: What Python needs for one remembered piece besides its bytes.
ENTRY_BYTES = 170

#: Longer pieces are merged with a heap and not remembered.
SHORT_PIECE = 100

NEVER = 1 << 40


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point, as tiktoken sees them."""
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    every = "".join(map(chr, points))
    classes = np.zeros(0x110000, dtype=np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for pattern, label in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding(label, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = label
    return classes


class Merger(dict):
    """Token ids by piece, as the bytes of an int32 array; missing ones are merged on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.used = 0
        self.byte_ids = [ranks[bytes([i])] for i in range(256)]
        self.pairs = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }

    def __missing__(self, piece: bytes) -> bytes:
        ids = [self.byte_ids[x] for x in piece]
        if len(ids) > SHORT_PIECE:
            return array("i", self._merge_long(ids)).tobytes()
        found = array("i", self._merge(ids)).tobytes()
        if self.used > CACHE_BYTES:
            self.forget()
        self.used += ENTRY_BYTES + len(piece) + len(found)
        self[piece] = found
        return found

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.clear()
        self.used = 0

    def _merge(self, ids: list[int]) -> list[int]:
        rank_of = self.pairs.get
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NEVER:
                break
            i = ranks.index(lowest)
            ids[i : i + 2] = [lowest]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], lowest), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((lowest, ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of pairs: n log n for pieces of any length."""
        rank_of, size = self.pairs.get, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= size or rank_of((ids[i], ids[j])) != rank:
                continue  # one of the two has merged with another token since
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[j] < size:
                before[after[j]] = i
                if (new := rank_of((rank, ids[after[j]]))) is not None:
                    heapq.heappush(heap, (new, i))
            if before[i] >= 0 and (new := rank_of((ids[before[i]], rank))) is not None:
                heapq.heappush(heap, (new, before[i]))
        return [x for x in ids if x is not None]


class Encoder:
    """Encodes lists of texts; one per Python worker."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.splitter, self.merger = Splitter(classes, spaces=True), Merger(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.width = np.array([len(token) for token in self.tokens], dtype=np.int32)

    def close(self) -> None:
        """Free what was remembered of the texts of one task."""
        self.merger.forget()

    def __call__(self, texts: list[str]) -> pa.StructArray:
        pieces = self.splitter.split(texts)
        ids = np.frombuffer(b"".join(map(self.merger.__getitem__, pieces.values())), dtype=np.int32)
        byte = np.zeros(len(ids) + 1, dtype=np.int64)  # without the separators between texts
        np.cumsum(self.width[ids], out=byte[1:])
        text_start = pieces.text_start - np.arange(len(texts))
        first = np.append(np.searchsorted(byte[:-1], text_start), len(ids)).astype(np.int32)
        offsets = byte[:-1] - np.repeat(text_start, np.diff(first))
        return struct(
            ids=pa.ListArray.from_arrays(first, ids),
            offsets=pa.ListArray.from_arrays(first, offsets.astype(np.int32)),
        )


def restored(texts: list[str], encoded: pa.StructArray, tokens: list[bytes]) -> list[bool]:
    """Whether the ids of each text decode to it; ``tokens`` holds the vocabulary by id."""
    ids, ends = encoded.field("ids").values.to_numpy(), encoded.field("ids").offsets.to_pylist()
    return [
        b"".join([tokens[i] for i in ids[start:end].tolist()]) == text.encode()
        for text, start, end in zip(texts, ends, ends[1:])
    ]


class CheckedEncoder:
    """An encoder that decodes each text again at once."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.close = encoder, encoder.close

    def __call__(self, texts: list[str]) -> pa.StructArray:
        found = self.encoder(texts)
        return struct(
            ids=found.field("ids"), offsets=found.field("offsets"),
            restored=pa.array(restored(texts, found, self.encoder.tokens), type=pa.bool_()),
        )


@cache
def _encoder(rank_file: bytes, classes: bytes) -> Encoder:
    return Encoder(parse_ranks(rank_file), np.frombuffer(classes, dtype=np.uint8))


def _loader(rank_path: str) -> Callable[[], Encoder]:
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    classes = character_classes().tobytes()
    return lambda: _encoder(rank_file, classes)


def encode(text: Column | str, rank_path: str) -> Column:
    """Token ids of a text column and the byte where each token starts.

    The result is a struct of ``ids`` and ``offsets``, two arrays of one length.
    Null and empty texts give empty arrays. Strings that other tokenizers treat
    as control tokens are ordinary text. The vocabulary is read here and
    travels with the job, so executors need no file.
    """
    load = _loader(rank_path)
    return text_function("ids array<int>, offsets array<int>", load)(text)


def encode_checked(text: Column | str, rank_path: str) -> Column:
    """As ``encode``, with a third field ``restored``: whether the ids decode to the text.

    Both directions run in one Python worker, which holds the vocabulary once.
    """
    load = _loader(rank_path)
    schema = "ids array<int>, offsets array<int>, restored boolean"
    return text_function(schema, lambda: CheckedEncoder(load()))(text)


@cache
def _tokens_by_id(rank_file: bytes) -> list[bytes]:
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decode(tokens: Column | str, rank_path: str) -> Column:
    """The bytes of encoded texts, from the struct that ``encode`` returns.

    A text ends where its last token does, by that token's offset. A null struct
    gives null, empty arrays give no bytes.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    @F.arrow_udf("binary")
    def run(encoded: pa.Array) -> pa.Array:
        by_id, out, start = _tokens_by_id(rank_file), [], 0
        ids, offsets = (encoded.field(name).flatten().to_numpy() for name in ("ids", "offsets"))
        sizes = pc.fill_null(pc.list_value_length(encoded.field("ids")), 0).to_pylist()
        for size, present in zip(sizes, encoded.is_valid().to_pylist()):
            own = ids[start : start + size].tolist()
            text = b"".join([by_id[i] for i in own])
            start += size
            if own and len(text) != offsets[start - 1] + len(by_id[own[-1]]):
                raise ValueError("token offsets do not fit the vocabulary")
            out.append(text if present else None)
        return pa.array(out, type=pa.binary())

    return run(tokens)
