"""Exact and near duplicates and the mix against plain Python versions."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm import exact_dedup, mixing, simhash
from rivulet.llm.components import connected_components
from rivulet.llm.queries import word_count

SCHEMA = "doc_id bigint, text string, source string, name string, component_id string, size string"


def frame(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, text, source, "clash", "clash", "clash") for (i, text), source in zip(texts, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_texts():
    draw = random.Random(3)
    words = ["the", "of", "rain", "stone", "über", "漢字", "a"]
    long = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)]
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", *long, *long[:15], *(x + " x" for x in long[:5])]
    return [*enumerate(texts), (4, "a b"), (4, "other text")]  # repeats an id with its text and with another


def test_exact_duplicates(spark):
    texts = made_texts()
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = sorted(
        (i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    found = exact_dedup.exact_duplicates(frame(spark, texts), block=16).collect()
    assert sorted((x.doc_id, x.keep_id, x.group_size, x.text_sha256) for x in found) == expected
    assert sum(x.kept for x in found) == len(groups)

    kept = exact_dedup.without_duplicates(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    left = [re.sub(r"[\x20\x09-\x0D]+", " ", x.text or "") for x in kept.collect()]
    assert sorted(left) == sorted(groups)


def test_few_blocks_of_long_texts_are_frequent(spark, monkeypatch):
    sizes, broadcast = [], F.broadcast
    monkeypatch.setattr(exact_dedup.F, "broadcast", lambda df: sizes.append(df.count()) or broadcast(df))
    text = " ".join(str(i) for i in range(10_000, 13_000))  # each block of six characters is another one
    found = exact_dedup.exact_duplicates(frame(spark, [(i, text) for i in range(3)]), block=6).collect()
    assert [x.keep_id for x in found] == [0, 0, 0]
    assert max(sizes) <= 1000


def test_names_do_not_rest_on_the_short_check(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: F.lit(7))  # as if all check digits met
    texts = [f"text {i}" for i in range(50)] * 2
    for ids in ([None] * 100, [5] * 100):
        found = exact_dedup.exact_duplicates(frame(spark, [*zip(ids, texts)]), block=3).collect()
        assert [x.group_size for x in found] == [2] * 100
        assert len({x.text_sha256 for x in found}) == 50


def test_near_duplicates(spark):
    texts = [(i, text) for i, text in made_texts() if i != 4]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    bits = {i: fingerprint(text) for i, text in texts}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
    found = simhash.near_duplicates(frame(spark, texts), shingle_words=3, max_bits=2).collect()
    assert {x.doc_id: x.bits % (1 << 64) for x in found} == bits
    assert {x.doc_id: x.component_id for x in found} == group


def test_close_pairs_misses_none(spark):
    draw = random.Random(8)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        values |= {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(4)}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    found = simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "bits bigint"), 2).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {tuple(x) for x in found} == near and len(found) == len(near)


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 101), (7, 3)]
    random.Random(1).shuffle(chain)
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {x.node: x.component for x in found} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_targets_and_reruns(spark):
    texts = [(i, "w " * (i % 17)) for i in range(300)] + [(300, None)]
    sources = [("big", "small", None, "tiny")[min(3, i % 50 // 15)] for i in range(301)]
    docs = frame(spark, texts, sources)
    settings = {"weights": (3.0, 1.0, 2.0), "share": 1.5, "max_epochs": 2.0}
    found = mixing.mix(docs, word_count("text"), **settings).collect()
    assert len(found) == 301 and all(0 <= x.part <= x.size for x in found)
    assert all(x.repeats * x.size + x.part <= 2 * x.size for x in found)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for x in found:
        source = sources[x.doc_id]
        sizes[source] += x.size
        taken[source] += x.repeats * x.size + x.part
        target[source] = x.target
    open_sources, weight = {"big", "small", "tiny", None}, {"big": 3, "small": 1, "tiny": 2, None: 3}
    expected, rest = {}, 1.5 * sum(sizes.values())
    while open_sources:
        level = rest / sum(weight[x] for x in open_sources)
        full = {x for x in open_sources if weight[x] * level > 2 * sizes[x]}
        expected |= {x: 2 * sizes[x] for x in full} if full else {x: weight[x] * level for x in open_sources}
        rest -= sum(expected[x] for x in full)
        open_sources = open_sources - full if full else set()
    for source in sizes:
        assert abs(target[source] - expected[source]) < 1e-6 and abs(taken[source] - target[source]) <= 0.5
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5), word_count("text"), **settings).collect())

    rows = mixing.mixed_documents(docs, word_count("text"), **settings)
    assert rows.columns == docs.columns
    words = {x.source: x.n for x in rows.groupBy("source").agg(F.sum(word_count("text")).alias("n")).collect()}
    assert all(abs(words[source] - target[source]) <= 8 for source in sizes)


def test_rows_without_an_id(spark):
    """Whole rows stay as they are, also in columns named like the operators' own."""
    schema = "doc_id bigint, text string, source string, text_sha256 string, mix_end string, mix_copy string"
    texts = [(None, "a b"), (None, "a  b"), (None, "other"), (1, "third"), (None, "third"), (2, None), (None, "")]
    docs = spark.createDataFrame([(i, text, None, f"x{n}", f"y{n}", f"z{n}") for n, (i, text) in enumerate(texts)], schema)

    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((x.group_size, x.keep_id or 0, x.kept) for x in found) == [
        (1, 0, True), (2, 0, False), (2, 0, True), (2, 1, False), (2, 1, True), (2, 2, False), (2, 2, True)]
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted((x.doc_id or 0, " ".join((x.text or "").split())) for x in rows) == [(0, "a b"), (0, "other"), (1, "third"), (2, "")]
    assert set(rows) <= set(docs.collect())

    near = simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2).collect()
    assert sorted((x.doc_id or 0, " ".join((x.text or "").split())) for x in near) == [(0, "a b"), (0, "other"), (1, "third"), (2, "")]
    assert set(near) <= set(docs.collect())

    mixed = mixing.mixed_documents(docs, word_count("text"), weights=(1.0,), share=2.0, max_epochs=2.0)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(2 * [str(x) for x in docs.collect()])


def test_no_documents(spark):
    docs = frame(spark, [(0, "a")]).limit(0)
    assert exact_dedup.exact_duplicates(docs).collect() == []
    assert simhash.near_duplicates(docs, shingle_words=3, max_bits=2).collect() == []
    assert mixing.mix(docs, word_count("text"), weights=(1.0,), share=1.5, max_epochs=2.0).collect() == []


def test_near_duplicates_bring_no_table_to_the_driver(spark):
    docs = frame(spark, [(0, "a b c"), (1, "a b c"), (2, "d e f")])
    plan = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
