"""Iteration with data-dependent steps and folds in parts, against plain loops."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.iterate import trace
from rivulet.operators.udf import fold_in_parts
from rivulet.plans import records, scores


def test_forecast_equals_a_plain_loop(spark, tiny):
    expected, stocks = set(), {}
    lines = records.parse_pairs(spark.read.parquet(f"{tiny}/stock_lines.parquet"), delimiter=records.STOCK_DELIMITER, int_name="quantity")
    for row in lines.where("reason is null").collect():
        stocks[row.name] = stocks.get(row.name, 0) + row.quantity
    for item, stock in stocks.items():
        day, sold = 0, 0
        expected.add((item, day, sold, stock))
        while stock > 10:
            sold = max(10, stock // 10)
            day, stock = day + 1, stock - sold
            expected.add((item, day, sold, stock))
    found = [tuple(row) for row in records.stock_forecast(spark, tiny).collect()]
    assert set(found) == expected and len(found) == len(expected) and max(day for _, day, *_ in found) > 10


def test_step_and_condition_come_from_the_caller(spark, tiny):
    found = records.stock_forecast(spark, tiny, lambda stock: stock, lambda stock: stock > 0)
    assert {row.stock for row in found.where("day = 1").collect()} == {0}
    assert found.agg(F.max("day")).first()[0] == 1


def test_trace_counts_steps_and_stops(spark):
    rows = spark.createDataFrame([(i, (i,)) for i in (0, 1, 7, 12)] + [(None, (None,))], "id int, state struct<n: int>")

    def states(most, per_round):
        down = trace(rows, "struct<n: int>", lambda s: F.struct(s["n"] - 1), lambda s: s["n"] > 0, most, per_round)
        return sorted((row.id, row.step, row.state.n) for row in down.where("id is not null").collect())

    expected = sorted((i, step, i - step) for i in (0, 1, 7, 12) for step in range(i + 1))
    assert states(12, 5) == states(12, 6) == states(50, 100) == expected
    for per_round in (4, 11, 50):
        with pytest.raises(RuntimeError):
            states(11, per_round)


def plain_rises(rows):
    """Start, end and gain of the longest rise of each name."""
    found = {}
    for name in {name for _, name, _ in rows}:
        own = sorted((seq, score) for seq, n, score in rows if n == name and score is not None)
        best, start = None, 0
        for i in range(len(own)):
            if i and own[i][1] <= own[i - 1][1]:
                start = i
            if best is None or i - start + 1 > best[0]:
                best = (i - start + 1, own[start][0], own[i][0], own[i][1] - own[start][1])
        if best:
            found[name] = best
    return found


def test_longest_rise_for_every_cut(spark, tiny):
    rows = [tuple(row) for row in spark.read.parquet(f"{tiny}/score_records.parquet").select("seq", "name", "score").collect()]
    for size in (10**9, 61):
        found = scores.longest_score_rise(spark, tiny, rows_per_range=size).collect()
        assert {row.name: tuple(row)[1:] for row in found} == plain_rises(rows) and len(found) == len(plain_rises(rows))


def test_joining_stretches_equals_one_fold():
    draw = random.Random(3)
    for _ in range(3000):
        rows = [{"seq": i, "score": draw.randrange(5)} for i in range(draw.randint(2, 12))]
        cut, parts = draw.randrange(1, len(rows)), []
        for part in (rows, rows[:cut], rows[cut:]):
            acc = None
            for row in part:
                acc = scores._with_score(acc, row)
            parts.append(acc)
        assert scores._joined_rises(*parts[1:]) == parts[0]
        assert tuple(parts[0]["best"].values())[:3] == plain_rises([(x["seq"], "", x["score"]) for x in rows])[""][:3]


def test_fold_keeps_order_and_null_keys(spark):
    rows = [(i, ("a", None, "b")[i % 3], str(i)) for i in range(60)]
    table = spark.createDataFrame(rows, "seq long, name string, text string").repartition(5)
    found = fold_in_parts(
        table, "name", "seq", F.struct("text"), lambda acc, row: {"all": (acc["all"] + "," if acc else "") + row["text"]},
        lambda left, right: {"all": f"{left['all']},{right['all']}"}, "struct<all: string>", rows_per_range=7)
    assert {row.name: row.acc["all"] for row in found.collect()} == {
        key: ",".join(text for _, name, text in rows if name == key) for key in ("a", None, "b")}
    assert fold_in_parts(table.limit(0), "name", "seq", F.struct("text"), max, max, "struct<all: string>").collect() == []
