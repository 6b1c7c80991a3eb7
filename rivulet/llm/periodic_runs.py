"""Find stretches where a text repeats itself word for word, and collapse them.

The words are compressed by Re-Pair: pairs of neighbours are replaced by a new
symbol, the most frequent first, until each text is one symbol. A repetition
crosses the middle of the smallest symbol that contains it, so it is enough to
look at the middle of each symbol once and to carry what is found there to every
place where the symbol stands. Parts of longer repetitions are then dropped.

Texts are handled in batches that share one grammar; all steps are array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rivulet.llm.texts import struct, text_function

#: A repetition has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3

#: Words that stand twice in a text if it repeats itself: two thirds of the shortest repetition.
WINDOW = 16

#: Periods tried at once; a longer symbol is handled alone.
TRIED = 1 << 20


def repeated_stretches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words in windows that occur twice or more in their text; all repetitions lie among them.

    Windows are compared by hash. Different windows with one hash only cause more work.
    """
    size = len(words) - WINDOW + 1
    marked = np.zeros(len(words), dtype=bool)
    if size < 2:
        return marked
    seen = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < WINDOW:
        seen = (seen[:-width] ^ (seen[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + seen[width:]
        width *= 2
    seen = (seen ^ (seen >> np.uint64(32))) + text[:size].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    inside = np.flatnonzero(text[:size] == text[WINDOW - 1 :])
    order = inside[np.argsort(seen[inside])]
    same = seen[order[1:]] == seen[order[:-1]]
    starts = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + WINDOW, 1)
    return np.cumsum(change[:-1]) > 0


@dataclass
class Symbols:
    """Every place of every symbol of a grammar, and where its two halves meet."""

    number: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def re_pair(words: np.ndarray, gaps: np.ndarray) -> Symbols:
    """Compress ``words`` to one symbol between any two ``gaps``.

    A round replaces every pair that is more frequent than the pairs it overlaps;
    taking them one by one would replace the same ones, in more rounds. Equally frequent
    pairs are ranked by a fixed shuffle, which keeps the grammar flat.
    """
    symbol = words.astype(np.int64)
    start = np.arange(len(words) + 1)
    gap = gaps.copy()
    next_symbol = int(symbol.max(initial=0)) + 1
    found = []
    while True:
        joined = ~gap[:-1] & ~gap[1:]
        if not joined.any():
            break
        pair, number, count = np.unique((symbol[:-1] << 31 | symbol[1:])[joined], return_inverse=True, return_counts=True)
        rank = np.full(len(symbol) + 1, -1, dtype=np.int64)  # shifted by one, with an edge on each side
        shuffled = np.arange(len(pair), dtype=np.int64) * 0x9E3779B1 % (1 << 32)
        rank[1:-1][joined] = ((count << 32) | shuffled)[number]
        # In a row of one word, equal pairs overlap; every other one is taken.
        first = np.flatnonzero(np.diff(rank) != 0) + 1
        size = np.diff(np.append(first, len(rank)))
        top = (rank[first] > rank[first - 1]) & (rank[first] > np.append(rank[first[1:]], -1))
        first, size = first[top], size[top]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        taken = (np.repeat(first, size) + within)[within % 2 == 0] - 1
        numbers = np.zeros(len(symbol), dtype=np.int64)
        numbers[np.flatnonzero(joined)] = number
        symbol[taken] = next_symbol + numbers[taken]
        found.append((symbol[taken], start[taken], start[taken + 1], start[taken + 2]))
        next_symbol += len(pair)
        kept = np.ones(len(symbol), dtype=bool)
        kept[taken + 1] = False
        symbol, gap, start = symbol[kept], gap[kept], start[np.append(kept, True)]
    return Symbols(*(np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in (zip(*found) if found else [()] * 4)))


class CommonWords:
    """Tells how far two places of a text agree, from exact names of all stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.size, self.names, width = len(words), [words], 1
        while 2 * width <= longest:
            last = self.names[-1].astype(np.int64)
            both = last[:-width] << 32 | last[width:]
            self.names.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on; ``i`` is the smaller."""
        size = np.zeros(len(i), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            a, b = i + size, j + size
            size += ((b < len(names)) & (names[np.minimum(a, len(names) - 1)] == names[np.minimum(b, len(names) - 1)])) << level
        return size

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words before ``i`` and ``j``; ``i`` is the smaller."""
        size = np.zeros(len(i), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            a, b = i - size - (1 << level), j - size - (1 << level)
            size += ((a >= 0) & (names[np.maximum(a, 0)] == names[np.maximum(b, 0)])) << level
        return size


def _across_middles(words: np.ndarray, common: CommonWords, start, middle, end) -> tuple[np.ndarray, ...]:
    """Repetitions across the middle of each symbol, as symbol index, start, end and period."""
    periods = (end - start) // MIN_PERIODS
    owner = np.repeat(np.arange(len(start)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    at, found = middle[owner], []
    # More than one period lies behind the middle, or more than one before it.
    behind = np.flatnonzero((at + period < end[owner]) & (words[at] == words[np.minimum(at + period, len(words) - 1)]))
    before = np.flatnonzero((at - 1 - period >= start[owner]) & (words[at - 1] == words[np.maximum(at - 1 - period, 0)]))
    for own, left in ((behind, at[behind]), (before, at[before] - period[before])):
        symbol, right = owner[own], left + period[own]
        first = np.maximum(left - common.before(left, right), start[symbol])
        last = np.minimum(right + common.after(left, right), end[symbol])
        long = last - first >= np.maximum(MIN_WORDS, MIN_PERIODS * period[own])
        found.append((symbol[long], first[long], last[long], period[own][long]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _distinct(*keys: np.ndarray) -> np.ndarray:
    """Places of the first of rows that are equal in all but the last key, which is smallest there."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([np.diff(key[order]) != 0 for key in keys[:-1]], axis=0)
    return order[new]


def _repetitions(words: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and smallest period of all repetitions between gaps; every gap has a word of its own."""
    symbols = re_pair(words, gaps)
    long = symbols.end - symbols.start >= MIN_WORDS
    number, start, middle, end = (x[long] for x in (symbols.number, symbols.start, symbols.middle, symbols.end))
    order = np.argsort(number, kind="stable")
    number, start, middle, end = number[order], start[order], middle[order], end[order]
    first = np.flatnonzero(np.append(True, np.diff(number) != 0)[: len(number)])  # one place of each symbol
    places = np.diff(np.append(first, len(number)))
    common = CommonWords(words, int((end - start).max(initial=1)))
    tried = np.cumsum((end - start)[first] // MIN_PERIODS)
    found = []
    for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(tried // TRIED)) + 1):
        own = first[part]
        symbol, left, right, period = _across_middles(words, common, start[own], middle[own], end[own])
        once = _distinct(symbol, left, right, period)
        symbol, left, right, period = part[symbol[once]], left[once], right[once], period[once]
        copies = places[symbol]
        copy = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        moved = start[np.repeat(first[symbol], copies) + copy] - np.repeat(start[first[symbol]], copies)
        found.append((np.repeat(left, copies) + moved, np.repeat(right, copies) + moved, np.repeat(period, copies)))
    left, right, period = (np.concatenate(x) for x in zip(*found))
    # Of overlapping parts of one repetition the whole one starts first or, starting there too, ends last.
    order = np.lexsort((-right, left, period))
    left, right, period = left[order], right[order], period[order]
    reach = right + period * (len(words) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[: len(reach)]
    left, right, period = left[whole], right[whole], period[whole]
    once = _distinct(left, right, period)
    return left[once], right[once], period[once]


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repetitions in several texts of numbered words; text ``i`` ends before word ``ends[i]``.

    Returns the text, the first word's place among all words, the length and the
    period of each, ordered by place and period.
    """
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    place = np.flatnonzero(repeated_stretches(words, text))
    if not len(place):
        return (np.zeros(0, dtype=np.int64),) * 4
    cuts = np.flatnonzero((np.diff(place) != 1) | (np.diff(text[place]) != 0)) + 1
    gaps = np.insert(np.zeros(len(place), dtype=bool), cuts, True)
    place = np.insert(place, cuts, -1)
    numbers = np.unique(words[place], return_inverse=True)[1].astype(np.int32)
    numbers[gaps] = numbers.max() + 1 + np.arange(gaps.sum())
    left, right, period = _repetitions(numbers, gaps)
    order = np.lexsort((period, left))
    start = place[left[order]]
    return text[start], start, (right - left)[order], period[order]


def _collapse(texts: list[str]) -> pa.StructArray:
    """Repetitions of each text and its words without them."""
    split = pc.ascii_split_whitespace(pa.array(texts, type=pa.string()))
    flat = split.flatten()
    visible = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(visible))[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    flat = flat.filter(pa.array(visible))
    words = flat.dictionary_encode().indices.to_numpy() if len(flat) else np.zeros(0, dtype=np.int32)
    text, start, length, period = find_runs(words, ends)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.subtract.at(change, start + length, 1)
    kept = np.cumsum(change[:-1]) == 0
    left = np.append(0, np.append(0, np.cumsum(kept))[ends])
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), flat.filter(pa.array(kept))), " ")
    runs = struct(start=start - np.append(0, ends)[text], length=length, period=period)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return struct(runs=pa.ListArray.from_arrays(bounds, runs), collapsed=collapsed)


def runs(text: Column | str) -> Column:
    """Repetitions of a text column, and the text without them.

    Words are runs of characters other than ASCII white space. A repetition is a
    stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` times its smallest
    period that no neighbouring word continues. The result has ``runs``, an array
    of ``start``, ``length`` and ``period`` in words ordered by start and period, and
    ``collapsed``, the words joined by one space, of each repetition only the first
    period. Null and empty texts give no runs and an empty text.
    """
    schema = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return text_function(schema, lambda: _collapse)(text)
