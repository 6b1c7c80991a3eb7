import pytest
from pyspark.sql import functions as F

from rivulet.operators.iterate import iterate
from rivulet.operators.records import deplete, parse_feed, parse_pairs, user_text


def test_user_lines(spark):
    cases = {"otto-731": ("otto", 731), "a-1-2": ("a", 1), "-5": ("", 5), "a-+7": ("a", 7),
             "a-7-": ("a", 7), "mira-٤٥": ("mira", 45)}
    rejects = {"a": "missing field", "a-": "missing field", "-": "missing field", "": "missing field",
               "a--5": "bad integer", "a- 7": "bad integer", "a-7\r": "bad integer", "a-7.5": "bad integer",
               "a-2147483648": "bad integer"}
    rows = [(i, v) for i, v in enumerate(list(cases) + list(rejects))]
    out = {r.value: r for r in parse_pairs(spark.createDataFrame(rows, "line_id long, value string")).collect()}
    for v, (name, age) in cases.items():
        assert (out[v].name, out[v].age, out[v].reason) == (name, age, None)
    for v, reason in rejects.items():
        assert out[v].reason == reason and out[v].name is None
    df = spark.createDataFrame([("mira", 318), ("a'b", -0)], "name string, age int")
    assert [r[0] for r in df.select(user_text()).collect()] == [
        "User{name='mira', age=318}", "User{name='a'b', age=0}"]


def test_stock_depletion_closed_form(spark):
    qs = [37, 12, 640, 30, 11, 10, -5, 99, 110, 2147483647]
    df = spark.createDataFrame([(q,) for q in qs], "q int")
    rem, steps = deplete("q")
    out = [(r[0], r[1]) for r in df.select(rem, steps).collect()]
    expected = []
    for q in qs:
        s = 0
        while q > 10 and s < 10:  # brute force for the small ones
            q -= 10
            s += 1
        expected.append((q, s))
    for (got, exp, q0) in zip(out, expected, qs):
        if q0 <= 110:
            assert got == exp
    assert out[-1] == (7, 214748364)


def test_iterate_agrees_with_closed_form(spark):
    df = spark.createDataFrame([(i, q) for i, q in enumerate([37, 30, 11, 10, -5, 88, 0])], "id long, q int")
    looped = iterate(df, lambda d: d.withColumn("q", F.col("q") - 10), lambda d: F.col("q") > 10,
                     max_rounds=20, checkpoint_every=3)
    rem, steps = deplete("q")
    closed = df.select("id", rem.alias("q"), steps.alias("steps"))
    assert sorted(map(tuple, looped.collect())) == sorted(map(tuple, closed.collect()))


def test_stock_delimiter(spark):
    rows = [(1, "梨子，68"), (2, "x,20"), (3, "y，"), (4, "z，1，2"), (5, "，7")]
    out = {r.line_id: r for r in parse_pairs(spark.createDataFrame(rows, "line_id long, value string"),
                                             delimiter="，", text_name="item", int_name="q").collect()}
    assert (out[1].item, out[1].q) == ("梨子", 68)
    assert out[2].reason == "missing field" and out[3].reason == "missing field"
    assert (out[4].item, out[4].q) == ("z", 1) and (out[5].item, out[5].q) == ("", 7)


def test_feed_messages(spark):
    rows = [("north relay34,1772410092239",), ("ping relay 10,17",), ("x,1",), ("a1b2,3",), ("7,8,9",),
            (None,), ("p99999999999,1",), ("p1,",)]
    out = parse_feed(spark.createDataFrame(rows, "text string")).collect()
    got = [(r.prefix, r.i, r.sent_ms) if r.reason is None else r.reason for r in out]
    assert got[0] == ("north relay", 34, 1772410092239)
    assert got[1] == ("ping relay ", 10, 17)
    assert got[2] == "malformed" and got[3] == ("a1b", 2, 3) and got[4] == "malformed"
    assert got[5] == "null value" and got[6] == "counter out of range" and got[7] == "malformed"


def test_feed_delays(spark, tiny):
    from rivulet.plans import records

    found = records.feed_delay_by_hour(spark, tiny).collect()
    assert sum(r.n_records for r in found) == records.parse_feed_messages(spark, tiny).count()
    topic = spark.read.parquet(f"{tiny}/topic_records.parquet").where("topic = 'feed'")
    sent = topic.select("partition", "timestamp", F.expr("try_cast(split(decode(value, 'UTF-8'), ',')[1] as bigint)").alias("ms"))
    delays = {}
    for r in sent.where("ms is not null").select("*", F.unix_millis("timestamp").alias("at")).collect():
        delays.setdefault((r.at // 3_600_000, r.partition), []).append(r.at - r.ms)
    for r in found[:50]:
        own = sorted(delays[int(r.hour.replace(tzinfo=__import__("datetime").UTC).timestamp()) // 3600, r.partition])
        assert (r.n_records, r.max_ms) == (len(own), own[-1])
        assert (r.p50_ms, r.p99_ms) == (own[-(-len(own) // 2) - 1], own[-(-99 * len(own) // 100) - 1])


def test_feed_delays_in_any_time_zone_and_size(spark, tiny, scratch):
    from rivulet.plans import records

    # Made-up messages: one has a delay that a double cannot hold.
    rows = [("feed", 0, i, f"x{i},{ms}".encode(), at) for i, (ms, at) in enumerate(
        [(-1, 1), (5, 1000), (2**60 + 1, 1_772_410_000), (17, 1_772_411_000), (9, 1_772_413_500)])]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, at long")
    table.selectExpr("topic", "partition", "offset", "cast(null as binary) as key", "value", "timestamp_seconds(at) as timestamp",
                     "0 as timestampType").write.parquet(f"{scratch}/topic_records.parquet")
    found = {}
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            for folder in (tiny, scratch):
                hours = records.feed_delay_by_hour(spark, folder).withColumn("hour", F.unix_seconds("hour"))
                found[zone, folder] = sorted(map(tuple, hours.collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    for folder in (tiny, scratch):
        assert found["UTC", folder] == found["Asia/Kolkata", folder]
    low, high = 1_772_410_000_000 - (2**60 + 1), 1_772_411_000_000 - 17
    assert (1_772_409_600, 0, 2, low, high, high) in found["UTC", scratch]


def test_publishing_needs_brokers_and_sets_the_producer(spark, tiny):
    from rivulet.plans import records
    from rivulet.sources import sinks

    with pytest.raises(ValueError):
        records.topic_write(spark, tiny, "")

    class Writer(dict):  # stands in for Spark's writer: no broker is at hand
        def format(self, name):
            return self.option("format", name)

        def option(self, name, value):
            self[name] = value
            return self

        def save(self):
            self["saved"] = True

    writer = Writer()
    sinks.publish(type("Messages", (), {"write": writer})(), "host:9092")
    assert writer == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "kafka.acks": "all", "kafka.retries": "1",
                      "kafka.batch.size": "16384", "saved": True}
