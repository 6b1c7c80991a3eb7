"""Jobs without a SQL statement, checked against plain-Python versions."""

import collections
import os
import re

import pyarrow.parquet as pq
from rivulet.plans import records, scores


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _java_split(v):
    if v == "":
        return [""]
    s = v.rstrip(" ")
    return s.split(" ") if s else []


def test_partition_tag_and_folds(spark, tiny):
    rows = records.partition_tag(spark, tiny).collect()
    src = {r["line_id"]: r["value"] for r in _table(tiny, "user_lines")}
    assert len(rows) == len(src)
    assert {r.task for r in rows} <= {0, 1}
    for r in rows:
        assert r.upper == src[r.line_id].upper() and r.tagged == f"{r.upper}:{r.task}"
    folded = {r.seq: r.acc for r in scores.user_fold(spark, tiny).collect()}
    acc = {}
    expected = {}
    for r in sorted(_table(tiny, "score_records"), key=lambda r: r["seq"]):
        k = r["name"]
        if k not in acc:
            acc[k] = r["score"]
        else:
            a = 0 if acc[k] is None else acc[k]
            acc[k] = (a * 31 + (0 if r["score"] is None else r["score"])) % (1 << 61)
        expected[r["seq"]] = acc[k]
    assert folded == expected


def test_rejects_tables(spark, tiny, scratch):
    out = os.path.join(scratch, "stock")
    accepted = {r.line_id for r in records.stock_depletion(spark, tiny, out).collect()}
    rejected = {r.line_id for r in spark.read.parquet(os.path.join(out, "accepted=false")).collect()}
    every = {r["line_id"] for r in _table(tiny, "stock_lines")}
    assert accepted | rejected == every and not accepted & rejected
    recs, rejs = records.parse_users(spark, tiny, os.path.join(scratch, "users"))
    assert {r.line_id for r in recs.collect()} == {r.line_id for r in records.parse_user_records(spark, tiny).collect()}
    assert {r.line_id for r in rejs.collect()} == {r.line_id for r in records.parse_user_rejects(spark, tiny).collect()}
    feed_out = os.path.join(scratch, "feed")
    good = records.parse_feed_messages(spark, tiny, feed_out).count()
    bad = spark.read.parquet(os.path.join(feed_out, "accepted=false")).count()
    assert good + bad == sum(1 for r in _table(tiny, "topic_records") if r["topic"] == "feed")
