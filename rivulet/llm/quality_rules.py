"""Reject low-quality texts by a decision list learned from labelled statistics.

Each text is measured once. From the measures of labelled texts, sequential
covering learns rules of the form "reject if a >= x and b < y": a rule is grown
condition by condition on two thirds of the rows, pruned on the rest, and the
rows it covers are set aside before the next is grown. The list becomes ordered
Spark conditions over the measures.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.texts import struct, text_function

COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

#: Labelled rows that rules are learned from at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000

SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"!?"


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def measure(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.

    Words are runs without ASCII white space. Repeated words stand in a window
    of three words that occurs twice or more; repeated lines have a word and
    equal an earlier line.
    """
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        covered = 0  # end of the last repeated window
        for i, window in enumerate(windows):
            if window in twice:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    blanks = _count(data, b" \t\n\x0b\x0c\r")
    return (
        len(text), len(words), len(text) - blanks, _count(data, SYMBOLS), len(lines) - len(set(lines)),
        repeated, _count(data, CAPITALS), _count(data, MARKS),
    )


def _measure_all(texts: list[str]) -> pa.StructArray:
    table = np.array([measure(text) for text in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return struct(**{name: np.ascontiguousarray(table[:, i]) for i, name in enumerate(COUNTS)})


def text_counts(text: Column | str) -> Column:
    """The ``COUNTS`` of a text column as a struct; null counts as empty."""
    return text_function(", ".join(f"{name} bigint" for name in COUNTS), lambda: _measure_all)(text)


def ratios(counts: Column) -> dict[str, Column]:
    """What rules compare: measures that do not depend on a text's length, and its words."""
    words, characters = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": counts["word_chars"] / words,
        "symbols": counts["n_symbols"] / words,
        "repeats": counts["n_repeat_words"] / words,
        "same_lines": counts["n_dup_lines"] / words,
        "capitals": counts["n_capitals"] / characters,
        "marks": counts["n_marks"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """``name >= bound`` or, if not ``above``, ``name < bound``."""

    name: str
    above: bool
    bound: float

    def holds(self, values):
        return values[self.name] >= self.bound if self.above else values[self.name] < self.bound


Rule = tuple[Condition, ...]


def covers(rule: Rule, values):
    """Whether all conditions hold, for a pandas table or for named Spark columns."""
    held = rule[0].holds(values)
    for condition in rule[1:]:
        held = held & condition.holds(values)
    return held


def _candidates(values: pd.DataFrame) -> list[Condition]:
    """Bounds half-way between neighbouring quantiles of each measure."""
    found = []
    for name in values:
        levels = np.unique(np.quantile(values[name], np.linspace(0, 1, 65)))
        found += [
            Condition(name, above, round(float(bound), 4)) for bound in (levels[1:] + levels[:-1]) / 2 for above in (True, False)
        ]
    return found


def _grow(values: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < longest and bad.any() and not bad.all():
        options = _candidates(values)
        held = np.array([option.holds(values) for option in options])
        hits, all_held = held @ bad.astype(np.int64), held.sum(axis=1)
        gain = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(all_held, 1)) - np.log2(bad.mean()))
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        # A tighter bound on the same side takes the place of the earlier one.
        side = (options[best].name, options[best].above)
        rule = (*(c for c in rule if (c.name, c.above) != side), options[best])
        values, bad = values[held[best]], bad[held[best]]
    return rule


def learn_rules(
    values: pd.DataFrame, bad: np.ndarray, *, precision: float = 0.95, least: int = 3, longest: int = 3
) -> list[Rule]:
    """An ordered list of rules that cover bad rows.

    Every third row prunes: of a grown rule, the opening conditions with the best
    balance of bad over good rows there stay. A rule must reach ``precision`` on
    either part and cover ``least`` bad rows, else learning ends.
    """
    rules: list[Rule] = []
    prune = np.arange(len(bad)) % 3 == 2
    while bad.any():
        rule = _grow(values[~prune], bad[~prune], longest)
        if not rule:
            break

        def worth(size: int, rule: Rule = rule) -> float:
            held = covers(rule[:size], values[prune])
            return (2 * bad[prune][held].sum() - held.sum()) / max(1, held.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        held = np.asarray(covers(rule, values))
        parts = [held & part for part in (prune, ~prune)]
        if bad[held].sum() < least or any(bad[part].sum() < precision * part.sum() for part in parts):
            break
        rules.append(rule)
        values, bad, prune = values[~held], bad[~held], prune[~held]
    return rules


def fit(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> list[Rule]:
    """Learn rules from documents whose ``quality`` label is 0 (bad) or 1 (good).

    ``labels`` has the id column and ``quality``. At most ``SAMPLE_ROWS`` labelled
    ids are used; only their measures reach the driver. Without labels of both
    kinds there are no rules.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1))
        .select(F.col(id_column).alias("id"), "quality")
        .orderBy(F.xxhash64("id"), "id", "quality")
        .limit(SAMPLE_ROWS)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = texts.join(F.broadcast(sample), "id").select("id", "quality", text_counts("text").alias("counts"))
    table = measured.select("id", "quality", *[v.alias(k) for k, v in ratios(F.col("counts")).items()]).toPandas()
    table = table.sort_values(list(table.columns), ignore_index=True)
    return learn_rules(table.drop(columns=["id", "quality"]), (table["quality"] == 0).to_numpy())


def verdict(counts: Column, rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text, from 1, or null for a text to keep."""
    values, found = ratios(counts), F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(covers(rule, values), number).otherwise(found)
    return found


def base_failed(counts: Column) -> Column:
    """Whether a text has under 50 words or repeats more than half of them."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
