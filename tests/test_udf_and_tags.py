from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.rolling import Concat, running
from rivulet.operators.sharding import shard_balance, tag_with_task, with_shard
from rivulet.operators.udf import ordered_fold


def test_ordered_fold_equals_concat(spark, tiny):
    from rivulet.sources.tables import read_table

    s = read_table(spark, tiny, "score_records").select("seq", "name", F.col("score").cast("string").alias("v"))
    s = s.withColumn("v", F.coalesce("v", F.lit("null")))
    folded = ordered_fold(s, "name", "seq", "v", lambda a, b: f"{a},{b}", T.StringType(), keep=["seq", "name"])
    native = running(s, ["name"], ["seq"], {"acc": Concat("v", "seq")}).select("seq", "name", "acc")
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, native.collect()), key=repr)


def test_task_tags(spark):
    df = spark.createDataFrame([(i, f"straße{i}") for i in range(50)], "line_id long, value string")
    rows = tag_with_task(df, 2).collect()
    assert len(rows) == 50
    for r in rows:
        assert r.task in (0, 1) and r.tagged == f"{r.upper}:{r.task}" and r.upper.startswith("STRASSE")


def test_shards_cover_every_line_once(spark, tiny):
    from rivulet.sources.tables import read_table

    lines = read_table(spark, tiny, "cipher_lines")
    for n in (1, 2, 3, 7):
        s = with_shard(lines, n)
        assert s.count() == lines.count()
        assert s.filter((F.col("shard") < 0) | (F.col("shard") >= n)).count() == 0
        bal = shard_balance(lines, n).collect()
        assert len(bal) == n and sum(r.lines for r in bal) == lines.count()
        assert sum(r.distinct_values for r in bal) == lines.select("value").distinct().count()


def test_setup_and_teardown_run_once_per_task(spark, scratch):
    from rivulet.operators.sharding import tag_with_task

    def note(what, task):
        with open(f"{scratch}/{what}", "a") as log:
            log.write(f"{task}\n")

    df = spark.createDataFrame([(i, "a") for i in range(40)], "line_id long, value string")
    tagged = tag_with_task(df, 3, setup=lambda task: note("up", task), teardown=lambda task, _: note("down", task))
    assert len(tagged.collect()) == 40
    for what in ("up", "down"):
        assert sorted(open(f"{scratch}/{what}").read().split()) == ["0", "1", "2"]
