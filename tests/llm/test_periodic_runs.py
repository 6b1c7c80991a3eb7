"""Repetitions in texts against trying every period."""

import random

from rivulet.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place + period - start >= max(24, 3 * period):
                found.setdefault((start, place + period), period)
            place += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_words(draw):
    """Made-up words: some parts repeat, with few or many different words."""
    words, kinds = [], draw.choice([1, 2, 3, 30])
    for _ in range(draw.randint(0, 6)):
        part = [str(draw.randrange(kinds)) for _ in range(draw.randint(1, draw.choice([2, 8, 20])))]
        words += part * draw.randint(1, draw.choice([2, 5, 30]))
        words = words[: len(words) - draw.randint(0, 3)]
    return words


def test_equals_trying_every_period(spark):
    draw = random.Random(7)
    made = [made_words(draw) for _ in range(1500)]
    long = [str(draw.randrange(500)) for _ in range(9000)]
    made += [long * 4, ["w"] * 50_000, []]
    rows = [(i, "\n " + draw.choice([" ", "\t\x0b"]).join(words), 1, 2) for i, words in enumerate(made)]
    table = spark.createDataFrame([*rows, (-1, None, 1, 2)], "doc_id bigint, text string, runs int, collapsed int").repartition(4)
    found = {row.doc_id: row.found for row in table.select("doc_id", periodic_runs.runs("text").alias("found")).collect()}
    assert len(found) == len(made) + 1
    assert found[-1].runs == [] and found[-1].collapsed == ""
    total = 0
    for i, words in enumerate(made):
        expected = [(0, 36_000, 9000)] if words[:9000] == long else [(0, 50_000, 1)] if len(words) == 50_000 else plain_runs(words)
        assert [tuple(run) for run in found[i].runs] == expected
        dropped = {place for start, length, period in expected for place in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(word for place, word in enumerate(words) if place not in dropped)
        total += len(expected)
    assert total > 1000


def test_white_space_beyond_ascii_belongs_to_words(spark):
    text = "a\xa0b " * 24
    found = spark.createDataFrame([(text,)], "text string").select(periodic_runs.runs("text").alias("found")).first().found
    assert [tuple(run) for run in found.runs] == [(0, 24, 1)] and found.collapsed == "a\xa0b"


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs.runs("text")).collect() == []
