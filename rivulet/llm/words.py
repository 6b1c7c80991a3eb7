"""Cut texts at the boundaries of a tokenizer's split pattern, without a regex.

Characters become symbols by a table of character classes and a look at their
neighbours; an automaton then tells where a piece starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rivulet.llm.automaton import Automaton

# Character classes, as the class tables hold them.
OTHER, LETTER, NUMBER, SPACE = range(4)

# Symbols: the classes, then what a look at the neighbours tells apart.
# GLUE is a plain space and LAST another white-space character before a visible
# one. SHORT and LONG are apostrophes that can open a contraction of one or two
# letters. EDGE stands between texts.
GLUE, LAST, SHORT, LONG, EDGE = range(4, 9)

# States: what the piece is that a character would continue.
FRESH, IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_SPACES, AFTER_GLUE, TWO_LEFT, ONE_LEFT = range(8)

CONTRACTION_LETTERS = ("s", "t", "re", "ve", "m", "ll", "d")


def _table(glue_joins: bool) -> list[list[int]]:
    after = {
        OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACES,
        GLUE: AFTER_GLUE if glue_joins else IN_SPACES, LAST: FRESH if glue_joins else IN_SPACES,
        SHORT: ONE_LEFT, LONG: TWO_LEFT, EDGE: FRESH,
    }
    table = [[after[symbol] for symbol in range(EDGE + 1)] for _ in range(ONE_LEFT + 1)]
    for state in (IN_OTHER, AFTER_GLUE):  # there an apostrophe is ordinary punctuation
        table[state][SHORT] = table[state][LONG] = IN_OTHER
    table[TWO_LEFT][LETTER], table[ONE_LEFT][LETTER] = ONE_LEFT, FRESH
    return table


def _starts(glue_joins: bool) -> np.ndarray:
    """Whether a symbol starts a piece, by the state before it."""
    starts = np.ones((ONE_LEFT + 1, EDGE + 1), dtype=bool)
    for state, symbols in {
        IN_OTHER: (OTHER, SHORT, LONG), IN_LETTERS: (LETTER,), IN_SPACES: (SPACE,),
        TWO_LEFT: (LETTER,), ONE_LEFT: (LETTER,),
    }.items():
        starts[state, list(symbols)] = False
    if glue_joins:
        starts[IN_NUMBERS, NUMBER] = False
        starts[AFTER_GLUE, [OTHER, LETTER, NUMBER, SHORT, LONG]] = False
    return starts


@dataclass
class Pieces:
    """Pieces of several texts: byte ranges in ``data`` and, per text, its first piece."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more entry than texts
    text_start: np.ndarray  # byte where each text starts

    def values(self) -> list[bytes]:
        data = self.data
        return [data[i:j] for i, j in zip(self.start.tolist(), self.end.tolist())]


class Splitter:
    """Splits texts into the pieces that a tokenizer encodes one by one.

    With ``spaces`` every character belongs to a piece and a single space joins
    the visible run after it. Without, white space is dropped and each digit is
    a piece of its own.
    """

    def __init__(self, classes: np.ndarray, spaces: bool):
        self.classes, self.spaces = classes, spaces
        self.automaton, self.starts = Automaton(_table(spaces)), _starts(spaces)

    def _symbols(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        symbols = self.classes[points]
        symbols[edges] = EDGE
        if self.spaces:
            white = np.flatnonzero(symbols == SPACE)
            follower = symbols[np.minimum(white + 1, len(points) - 1)]
            single = white[(follower < SPACE)]
            symbols[single] = np.where(points[single] == ord(" "), GLUE, LAST)
        quotes = np.flatnonzero(points == ord("'"))
        if len(quotes):
            padded = np.zeros((len(quotes), 2), dtype=np.uint32)
            for k in (1, 2):
                at = np.minimum(quotes + k, len(points) - 1)
                padded[:, k - 1] = points[at]
            for letters in CONTRACTION_LETTERS:
                codes = [ord(x) for x in letters]
                hit = (padded[:, : len(codes)] == codes).all(axis=1)
                symbols[quotes[hit]] = SHORT if len(codes) == 1 else LONG
        return symbols

    def split(self, texts: list[str]) -> Pieces:
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        edges = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1
        if not texts:
            edges = np.zeros(1, dtype=np.int64)
        symbols = self._symbols(points, edges)
        starts = np.flatnonzero(self.starts[self.automaton.run(symbols), symbols])
        width = np.ones(len(points), dtype=np.int64)
        for bound in (0x7F, 0x7FF, 0xFFFF):
            width += points > bound
        byte = np.zeros(len(points) + 1, dtype=np.int64)
        np.cumsum(width, out=byte[1:])
        ends = np.append(starts[1:], len(points))
        text_bytes = np.append(0, byte[edges + 1])
        kept = symbols[starts] != EDGE
        if not self.spaces:
            kept &= ~np.isin(symbols[starts], (SPACE, GLUE, LAST))
        starts, ends = starts[kept], ends[kept]
        first = np.append(0, np.searchsorted(starts, edges))
        return Pieces(joined.encode(), byte[starts], byte[ends], first[: len(texts) + 1], text_bytes[:-1][: len(texts)])
