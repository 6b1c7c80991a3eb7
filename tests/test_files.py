"""Search index, keywords and delivery audit of text files, and compacted topics, on made-up rows."""

import datetime
import math

from rivulet.operators import files
from rivulet.plans import files as jobs
from rivulet.plans import records
from rivulet.sources.tables import TEXT_LINES, TOPIC_RECORDS

START = datetime.datetime(2026, 3, 2, 6, tzinfo=datetime.timezone.utc)


def _lines(spark, rows):
    """Rows of (line_id, file_path, line_no, value), each arriving a minute after the one before."""
    return spark.createDataFrame(
        [(i, "relay", path, no, value, START + datetime.timedelta(minutes=m)) for m, (i, path, no, value) in enumerate(rows)],
        TEXT_LINES,
    )


def test_index_lists_each_line_of_a_word_once(spark, scratch):
    _lines(spark, [
        (1, "a", 12, "oak  elm oak"), (2, "a", 3, "elm Oak\t"), (3, "b", 1, " oak, elm"), (1, "a", 12, "oak  elm oak"),
        (4, "a", 7, ""), (5, "a", 8, "   "), (6, "b", 2, None), (7, "a", 3, "oak"),
    ]).write.parquet(f"{scratch}/text_lines.parquet")
    index = jobs.word_index(spark, scratch, f"{scratch}/index", buckets=3)
    got = {(r.word, r.file_path): (r.line_nos, r.n_lines) for r in index.collect()}
    assert got == {
        ("oak", "a"): ([3, 12], 2), ("elm", "a"): ([3, 12], 2), ("Oak\t", "a"): ([3], 1),
        ("oak,", "b"): ([1], 1), ("elm", "b"): ([1], 1),
    }
    found = jobs.look_up(spark, f"{scratch}/index", "elm", buckets=3)
    assert sorted(r.file_path for r in found.collect()) == ["a", "b"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,elm)" in plan
    assert jobs.look_up(spark, f"{scratch}/index", "ash", buckets=3).count() == 0


def test_keywords_leave_out_what_every_file_holds(spark, scratch):
    _lines(spark, [
        (1, "a", 1, "the fir fir"), (1, "a", 1, "the fir fir"), (2, "a", 2, "fir yew ash"), (3, "b", 1, "the yew"),
        (4, "c", 1, "the"), (5, "d", 1, "the the ivy"),
    ]).write.parquet(f"{scratch}/text_lines.parquet")
    got = [tuple(r) for r in jobs.file_keywords(spark, scratch, top=2).orderBy("file_path", "rank").collect()]
    one, two = round(math.log(4), 6), round(math.log(2), 6)
    assert got == [
        ("a", 1, "fir", 3, round(3 * math.log(4), 6)), ("a", 2, "ash", 1, one), ("b", 1, "yew", 1, two), ("d", 1, "ivy", 1, one),
    ]


def test_audit_tells_copies_from_conflicts(spark):
    out = files.delivery_audit(_lines(spark, [
        (9, "a", 5, "x"), (1, "a", 1, "x"), (2, "a", 2, "y"), (2, "a", 2, "y"), (2, "a", 2, "y"),
        (3, "b", 2, "z"), (4, "b", 2, "z "), (5, "b", 2, None), (6, "b", 1, "z"), (7, "b", 1, "z"), (8, "c", 0, ""),
    ]))
    got = {r.file_path: tuple(r)[1:6] for r in out.collect()}
    # n_lines, last_line, missing, copies, conflicts
    assert got == {"a": (3, 5, 2, 2, 0), "b": (2, 2, 0, 0, 1), "c": (1, 0, 0, 0, 0)}
    spans = {r.file_path: (r.last_at - r.first_at).total_seconds() / 60 for r in out.collect()}
    assert spans == {"a": 4, "b": 4, "c": 0}


def test_no_lines_give_no_rows(spark, scratch):
    _lines(spark, []).write.parquet(f"{scratch}/text_lines.parquet")
    for job in (jobs.word_index, jobs.file_keywords, jobs.file_delivery_audit):
        assert job(spark, scratch).count() == 0


def test_compacted_topic_keeps_the_latest_value_of_a_key(spark, scratch):
    rows = [  # topic, partition, offset, key, value
        ("t", 0, 9, b"k", b"new"), ("t", 0, 4, b"k", None), ("t", 0, 1, b"k", b"old"),
        ("t", 0, 2, b"gone", b"v"), ("t", 0, 3, b"gone", None), ("t", 1, 3, b"k", b""), ("u", 0, 1, b"", b"\xff"),
        ("u", 0, 2, None, b"keyless"), ("u", 0, 7, b"K", b"w"),
    ]
    spark.createDataFrame(
        [(t, p, o, k, v, START - datetime.timedelta(seconds=o), 0) for t, p, o, k, v in rows],
        TOPIC_RECORDS,
    ).write.parquet(f"{scratch}/topic_records.parquet")
    got = {(r.topic, r.partition, bytes(r.key)): (r.offset, bytes(r.value), r.n_records)
           for r in records.topic_compact(spark, scratch).collect()}
    assert got == {
        ("t", 0, b"k"): (9, b"new", 3), ("t", 1, b"k"): (3, b"", 1), ("u", 0, b""): (1, b"\xff", 1), ("u", 0, b"K"): (7, b"w", 1),
    }
