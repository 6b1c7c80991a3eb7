"""Count a tokenizer's tokens without building them.

The tokenizer is compiled into two deterministic transducers. The first splits
text into words; it runs over arrays, its blocks joined by a prefix scan
(``automaton``). The second reads a word byte by byte and adds, on every
transition, how many tokens the BPE encoding of the text so far gained. Its
states are made when a text first needs them.

A BPE encoding of a prefix ends in one certain token, and all before that token
is the encoding of the shorter prefix. So the last token at each recent position
is all that the next byte depends on, and that window is the state.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from rivulet.llm.texts import struct, text_function
from rivulet.llm.words import LETTER, NUMBER, SPACE, Splitter

#: Words whose counts one Python worker remembers; all are dropped when it is full.
CACHED_WORDS = 400_000

#: Compiled states one Python worker keeps; compilation starts afresh beyond.
KEPT_STATES = 150_000

NEVER = 1 << 40


def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the tokenizer library sees them."""
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    every = "".join(map(chr, points))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for pattern, label in ((r"[\p{L}]+", LETTER), (r"[\p{N}]+", NUMBER), (r"\s+", SPACE)):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        found = "".join(piece for piece, _ in matcher.pre_tokenize_str(every))
        classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = label
    return classes


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(i if i in printable else next(spare)) for i in range(256)]


class CountingTransducer(dict):
    """Token count by word; a missing word is read by the transducer.

    A symbol is a byte, plus 256 if it ends the word. A state is a tuple of the
    symbols that a later token may still take in, the last token at each position
    between them, and the token count there relative to the newest position.
    """

    START = ((), (None,), (0,))

    def __init__(self, model: dict):
        super().__init__()
        characters = byte_characters()
        ending = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        single = [vocabulary[c] for c in characters] + [vocabulary[c + ending] for c in characters]
        self.symbols_of = {token: (symbol,) for symbol, token in enumerate(single)}
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b] = (rank, both)
            self.symbols_of[both] = self.symbols_of[a] + self.symbols_of[b]
        self.single = single
        self.token_of = {
            symbols: token for token, symbols in self.symbols_of.items() if self._merge(symbols) == [token]
        }
        self.openings = {symbols[:i] for symbols in self.token_of for i in range(1, len(symbols))}
        self.fits: dict[tuple, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states = [self.START]
        self.numbers = {self.START: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _merge(self, symbols: tuple[int, ...]) -> list[int]:
        """The BPE encoding of a few symbols."""
        ids = [self.single[x] for x in symbols]
        while len(ids) > 1:
            (rank, both), i = min(
                (self.merges.get(pair, (NEVER, 0)), i) for i, pair in enumerate(zip(ids, ids[1:]))
            )
            if rank == NEVER:
                break
            ids[i : i + 2] = [both]
        return ids

    def _follows(self, last: int | None, token: int) -> bool:
        """Whether ``token`` can stand after ``last`` in an encoding."""
        if last is None:
            return True
        pair = (last, token)
        if (known := self.fits.get(pair)) is None:
            if len(self.fits) >= 2 * KEPT_STATES:
                self.fits.clear()
            known = self.fits[pair] = self._merge(self.symbols_of[last] + self.symbols_of[token]) == [last, token]
        return known

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The state after ``symbol``, and how many tokens it adds."""
        window, last, count = self.states[state]
        window += (symbol,)
        for i in range(len(window)):
            token = self.token_of.get(window[i:])
            if token is not None and self._follows(last[i], token):
                break
        added = count[i] + 1
        if symbol >= 256:
            move = (0, added)
        else:
            last, count = (*last, token), (*(c - added for c in count), 0)
            keep = next((i for i in range(len(window)) if window[i:] in self.openings), len(window))
            after = (window[keep:], last[keep:], count[keep:])
            if (number := self.numbers.get(after)) is None:
                number = self.numbers[after] = len(self.states)
                self.states.append(after)
                self.moves.append({})
            move = (number, added)
        self.moves[state][symbol] = move
        return move

    def __missing__(self, word: bytes) -> int:
        if len(self.states) > KEPT_STATES:
            self._forget()
        if len(self) >= CACHED_WORDS:
            self.clear()
        state = total = 0
        for symbol in (*word[:-1], word[-1] + 256):
            move = self.moves[state].get(symbol)
            state, added = self._compile(state, symbol) if move is None else move
            total += added
        if len(word) < 100:
            self[word] = total
        return total


class Counter:
    """Counts the tokens of lists of texts; one per Python worker."""

    def __init__(self, tokenizer: dict, classes: np.ndarray):
        self.splitter = Splitter(classes, spaces=False)
        self.count = CountingTransducer(tokenizer["model"])
        special = [re.escape(token["content"]) for token in tokenizer["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    @staticmethod
    def _normal(text: str) -> str:
        # Lower-casing goes character by character: a final sigma has no form of its own.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def __call__(self, texts: list[str]) -> pa.StructArray:
        parts, owner = [], []
        totals = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            between = self.special.split(text) if self.special else [text]
            totals[i] = len(between) - 1
            parts += map(self._normal, between)
            owner += [i] * len(between)
        pieces = self.splitter.split(parts)
        counts = np.fromiter(map(self.count.__getitem__, pieces.values()), dtype=np.int64)
        running = np.append(0, np.cumsum(counts))
        np.add.at(totals, owner, np.diff(running[pieces.first]))
        return struct(n_bytes=np.array([len(text.encode()) for text in texts], dtype=np.int64), n_tokens=totals)


@cache
def _counter(tokenizer: str, classes: bytes) -> Counter:
    return Counter(json.loads(tokenizer), np.frombuffer(classes, dtype=np.uint8))


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """Bytes and tokens of a text column, as a struct of ``n_bytes`` and ``n_tokens``.

    ``tokenizer_path`` names a lower-casing BPE tokenizer with word ends, in the
    JSON format of the tokenizers library. Its control tokens count as one token
    where their strings stand in a text; none are added at the ends. Null and
    empty texts have no bytes and no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    classes = character_classes().tobytes()
    return text_function("n_bytes bigint, n_tokens bigint", lambda: _counter(tokenizer, classes))(text)
