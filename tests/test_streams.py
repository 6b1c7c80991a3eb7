import os
import re
import time

import pyarrow.parquet as pq

from rivulet.operators.rolling import TOTALS_KEY, Sum, continued, in_ranges
from rivulet.sources.tables import read_table
from rivulet.streaming.changing import ChangingTable


def _stage_in_order(src_dir, dst_dir, table, order, chunks):
    """Copy a table as ``chunks`` files in ``order``, oldest file first."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order)
    folder = os.path.join(dst_dir, f"{table}.parquet")
    staging = os.path.join(dst_dir, "staging")
    os.makedirs(folder, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    size = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = t.slice(i * size, size)
        name = f"part-{i:05d}.parquet"
        pq.write_table(part, os.path.join(staging, name))
        paths.append((os.path.join(staging, name), os.path.join(folder, name)))
    return paths


def _release(paths, first_time):
    for i, (staged, final) in enumerate(paths):
        os.utime(staged, (first_time + i, first_time + i))
        os.rename(staged, final)


def _rows(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_a_repeated_batch_starts_from_the_same_totals(spark, scratch):
    totals = ChangingTable(f"{scratch}/totals", TOTALS_KEY, merge_every=2)

    def run(batch_id, rows):
        batch = spark.createDataFrame(rows, "seq long, name string, score int")
        found, after = continued(
            batch, ["name"], ["seq"], {"total": Sum("score")}, totals.before(spark, batch_id), rows_per_range=1)
        got = {r.seq: r.total for r in found.collect()}
        totals.write(after, batch_id)
        return got

    assert run(0, [(1, "a", 5), (2, None, 1), (3, "a", 2)]) == {1: 5, 2: 1, 3: 7}
    for _ in range(2):
        assert run(1, [(4, None, 10), (5, "b", None)]) == {4: 11, 5: None}
    assert run(2, [(6, "a", 1), (7, "b", 3), (8, None, 1)]) == {6: 8, 7: 3, 8: 12}
    assert totals.read(spark).count() == 3


def test_batches_write_the_keys_they_touch(spark, scratch):
    """Many merges, repeated and empty batches leave the same table as one dictionary."""
    table, expected = ChangingTable(f"{scratch}/table", "key", merge_every=3), {}
    for batch_id in range(11):
        rows = [] if batch_id in (4, 10) else [(None if batch_id % 2 else "n", batch_id), (f"k{batch_id % 5}", batch_id)]
        for _ in range(2 if batch_id % 3 < 2 else 1):
            before = table.before(spark, batch_id)
            assert {r.key: r.value for r in before.collect()} == expected if batch_id else before is None
            table.write(spark.createDataFrame(rows, "key string, value int"), batch_id)
        expected |= dict(rows)
        assert {r.key: r.value for r in table.read(spark).collect()} == expected
        written = spark.read.parquet(f"{scratch}/table/part=changes-{batch_id % 6}")
        assert written.count() == len(rows)


def test_totals_of_a_batch_are_those_of_its_keys(spark, scratch):
    batch = in_ranges(spark.createDataFrame([(4, "a", 1), (5, None, 2)], "seq long, name string, score int"), "seq")
    earlier = spark.range(1000).selectExpr("struct(cast(id as string) as name) as `__key`", "id as __s_total")
    _, after = continued(batch, ["name"], ["seq"], {"total": Sum("score")}, earlier)
    assert {(r[0].name, r[1]) for r in after.collect()} == {("a", 1), (None, 2)}
