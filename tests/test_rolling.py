from pyspark.sql import functions as F

from rivulet.functions.text import java_text, utf16_length
from rivulet.operators.rolling import (
    RANGE, ArgMax, ArgMin, Concat, Count, First, Max, Min, Sum, final_concat, in_ranges, running,
)

AGGS = lambda: {
    "first": First("seq", name="name"),
    "sum": Sum("score"), "max": Max("score"), "min": Min("score"),
    "maxBy": ArgMax("score", "seq", name="name"), "minBy": ArgMin("score", "seq", name="name"),
    "cnt": Count(), "cat": Concat(java_text("score"), "seq"),
}


def _scores(spark, rows):
    return spark.createDataFrame(rows, "seq long, name string, score int")


def test_aggregates_keyed_by_name_length(spark):
    rows = [(1, "kiwi", -4), (2, "fig", 9), (3, "plum", None), (7, "pear", -4), (8, "nut", 9), (9, "lime", 6)]
    df = _scores(spark, rows).withColumn("key", utf16_length("name"))
    out = {r.seq: r for r in running(df, ["key"], ["seq"], AGGS()).collect()}
    got = {seq: (r.sum, r.max, r.maxBy.name, r.min, r.minBy.name, r.cnt, r.first.name) for seq, r in out.items()}
    assert got == {
        1: (-4, -4, "kiwi", -4, "kiwi", 1, "kiwi"), 3: (-4, -4, "kiwi", -4, "kiwi", 2, "kiwi"),
        7: (-8, -4, "kiwi", -4, "kiwi", 3, "kiwi"), 9: (-2, 6, "lime", -4, "kiwi", 4, "kiwi"),
        2: (9, 9, "fig", 9, "fig", 1, "fig"), 8: (18, 9, "fig", 9, "fig", 2, "fig"),
    }


def test_ties_hold_the_earliest_row(spark):
    df = _scores(spark, [(0, "p", 5), (1, "q", 5)]).withColumn("k", F.lit(1))
    rows = running(df, ["k"], ["seq"], AGGS()).orderBy("seq").collect()
    assert [r.maxBy.name for r in rows] == ["p", "p"]
    assert [r.minBy.name for r in rows] == ["p", "p"]


def test_nulls_and_null_keys(spark):
    rows = [(0, None, None), (1, None, 3), (2, "a", None), (3, "a", -2), (4, None, None), (5, "a", 2147483647),
            (6, "a", 2147483647)]
    out = {r.seq: r for r in running(_scores(spark, rows), ["name"], ["seq"], AGGS()).collect()}
    assert out[0].sum is None and out[0].maxBy is None and out[0].cnt == 1 and out[0].cat == "null"
    assert out[1].sum == 3 and out[4].sum == 3 and out[4].cat == "null,3,null"
    assert out[2].sum is None and out[3].sum == -2 and out[3].min == -2
    assert out[6].sum == 2 * 2147483647 - 2
    assert out[6].maxBy.o == -5


def test_concatenation_over_ranges(spark):
    rows = [(2, "x", "up"), (3, "y", "to"), (50, "x", None), (51, "x", "it"), (900, "y", "")]
    df = spark.createDataFrame(rows, "seq long, key string, v string")
    out = running(df, ["key"], ["seq"], {"acc": Concat(F.coalesce("v", F.lit("-")), "seq")}, rows_per_range=2)
    assert {r.seq: r.acc for r in out.collect()} == {2: "up", 3: "to", 50: "up,-", 51: "up,-,it", 900: "to,"}
    finals = final_concat(df, "key", F.coalesce("v", F.lit("-")), "seq", rows_per_range=2).collect()
    assert {r.key: r.acc for r in finals} == {"x": "up,-,it", "y": "to,"}


def test_ranges_hold_equal_row_counts_despite_gaps(spark):
    ids = [*range(1000), 10**9, 10**15, *range(10**17, 10**17 + 1000)]
    df = spark.createDataFrame([(i,) for i in ids], "seq long")
    sizes = [r["count"] for r in in_ranges(df, "seq", rows_per_range=200).groupBy(RANGE).count().collect()]
    assert len(sizes) >= 9 and max(sizes) < 400


def test_list_is_rebuilt_from_its_index(spark, tiny):
    from rivulet.plans import scores

    lists = {r.seq: r.acc for r in scores.rolling_concat(spark, tiny).collect()}
    texts = {}
    for r in sorted(scores.rolling_concat_index(spark, tiny, rows_per_range=50).collect(), key=lambda r: r.seq):
        own = texts.setdefault(r.name, [])
        own.append(r.item)
        assert r.pos == len(own) and ",".join(own) == lists[r.seq] and r.list_length == len(lists[r.seq])


def test_ranged_scan_equals_single_window(spark, tiny):
    from rivulet.sources.tables import read_table

    s = read_table(spark, tiny, "score_records").select("seq", "name", "score")
    one = running(s, ["name"], ["seq"], AGGS(), rows_per_range=10**9)
    many = running(s, ["name"], ["seq"], AGGS(), rows_per_range=17)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    named = s.filter(F.col("name").isNotNull()).withColumn("key", utf16_length("name"))
    a = running(named, ["key"], ["seq"], AGGS(), rows_per_range=10**9)
    b = running(named, ["key"], ["seq"], AGGS(), rows_per_range=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_last_rolling_row_equals_final_aggregate(spark, tiny):
    from rivulet.plans import scores

    fin = {r.name: r for r in scores.final_aggregates(spark, tiny).collect()}
    roll = scores.rolling_sum(spark, tiny, rows_per_range=13).collect()
    last = {}
    for r in roll:
        if r.name not in last or r.seq > last[r.name].seq:
            last[r.name] = r
    assert {k: v.total for k, v in last.items()} == {k: v.total for k, v in fin.items()}
