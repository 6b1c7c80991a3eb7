"""Operators against short, slow versions of themselves on thousands of made-up texts."""

import base64
import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import chat, licenses, quality_rules, queries, secret_scan, toxicity
from rivulet.llm.toxicity import CHANNELS, FILTERS, INPUT, WIDTHS


def made_texts(parts, count, size, seed=1):
    draw = random.Random(seed)
    return ["", *("".join(draw.choices(parts, k=draw.randint(0, size))) for _ in range(count))]


def test_secret_shapes():
    parts = ["password", "API_KEY", "apikey", "Token", "secret", "passwd", '"', "'", " ", ":", "=", "\n", "é", "AKIA", "ab12", "0" * 12,
             "DEADBEEF" * 2, "/x_", "."]  # made up
    name = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in made_texts(parts, 4000, 25):
        expected = [("assign", m.start(), m.end()) for m in re.finditer(name, text) if len(m[1]) >= 6]
        for kind, pattern, size in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
            expected += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= size]
        found = [(kind, start, end) for start, kind, end in secret_scan.find_secrets(text) if kind in ("assign", "access", "hex")]
        assert sorted(found) == sorted(expected)


def test_time_grows_with_the_text():
    """Hostile texts, made up: every line claims to open a key, and every line is a notice."""
    opening = b"openssh-key-v1\0" + (b"\0\0\0\4none" * 2) + bytes(4) + b"\0\0\0\1" + b"\0\1\0\0"
    find_notices = licenses._matcher(licenses.TEMPLATES, licenses.SIMILARITY).find
    for line, find in (
        (base64.b64encode(opening).decode().rstrip("="), lambda text: list(secret_scan.find_secrets(text))),
        ("MIQA" + "AgAC" * 9, lambda text: list(secret_scan.find_secrets(text))),
        ("Released under the MIT License.", find_notices),
    ):
        seconds = []
        for lines in (2000, 16_000):
            start = time.process_time()
            find(f"{line}\n" * lines)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 24 * seconds[0] + 0.2  # eight times the text; its square would be 64


def test_quality_counts():
    for text in made_texts(["a", "b", "c ", " ", "\n", "\t", "#", "%", "É", "!", "a b a\n", "\x0b", "\xa0"], 4000, 40):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = dict(zip(quality_rules.COUNTS, quality_rules.measure(text)))
        assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
        assert counts["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert counts["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
        assert counts["n_repeat_words"] == len(repeated)


def test_license_runs():
    """A text has a run if any stretch of its words is alike enough, and each run's pairs are counted right."""
    template, draw = "a b c a b d e f", random.Random(2)
    matcher = licenses.Matcher((("made-up", template),), 0.8)
    own = licenses.word_pairs(template)
    some = 0
    for _ in range(1500):
        words = draw.choices("abcdefx", k=draw.randint(0, 12))
        for _ in range(draw.randint(0, 2)):
            part = template.split()
            part[draw.randrange(8)] = draw.choice("abx")
            words += part + draw.choices("abcdefx", k=draw.randint(0, 4))
        stretches = (words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1))
        alike = any(licenses.dice(Counter(zip(x, x[1:])), own) >= 0.8 - 1e-9 for x in stretches)
        codes = np.array([0 if "x" in pair else matcher.words[pair[0]] * matcher.base + matcher.words[pair[1]]
                          for pair in zip(words, words[1:])], dtype=np.int64)
        runs = next(iter(matcher.keyed.values()))[0].runs(codes)
        assert bool(runs) == alike
        for _, start, end, shared in runs:
            part = words[start : end + 2]
            assert (Counter(zip(part, part[1:])) & own).total() == shared
            assert licenses.dice(Counter(zip(part, part[1:])), own) >= 0.8 - 1e-9
        some += alike
    assert 100 < some < 1400


def test_network_forward_pass():
    net = toxicity.train([], np.zeros(0, dtype=np.int64), seed=3)
    net.biases[:] = 0.01
    net.table *= 40
    texts = made_texts(["one", "Two", " ", "é", "7", "\n", "three "], 1200, 12)
    words, first = toxicity.hashed_words(texts)
    scores = net.score(words, first)
    for text, start, end, score in zip(texts, first, first[1:], scores):
        assert end - start == len(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower()))
        vectors = net.table[words[start:end]].reshape(-1, INPUT).astype(float)
        total = net.bias
        for n, (width, kernel) in enumerate(zip(WIDTHS, net.filters)):
            for column in range(FILTERS):
                answers = [float((vectors[i : i + width] * kernel[:, :, column]).sum()) + float(net.biases[n * FILTERS + column])
                           for i in range(len(vectors) - width + 1)]
                total += max([0.0, *answers]) * float(net.weights[n * FILTERS + column])
        assert abs(score - 1 / (1 + np.exp(-np.clip(total, -30, 30)))) < 1e-4
    assert CHANNELS * words.shape[1] == INPUT and scores.std() > 0.001


def test_conversation_digests(spark):
    parts = ["</s>", "[INST]", "<|im_end|>", "\\", "<", "|im_end|>", " ok ", "é", "\n"]  # made up
    draw, texts = random.Random(4), made_texts(parts, 1200, 6)
    rows = [(i // 5, i % 5, draw.choice(["user", "assistant", "system"]), text or None, 0) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size int").repartition(4)
    found = {row.conv_id: row for row in queries.format_conversations(table).collect()}
    assert len(found) == len({row[0] for row in rows})
    for conversation, row in found.items():
        turns = [(role, text or "") for i, _, role, text, _ in rows if i == conversation]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_chars == len(trained) and row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert queries.format_conversations(table.limit(0)).collect() == []


def test_control_strings_across_parts(spark):
    """Each control string is cut at every place into two text parts, around other kinds of parts."""
    cuts = [(mark[:i], mark[i:]) for mark in (*chat.CONTROL, "<\\|im_end|>", "[\\\\INST]") for i in range(len(mark) + 1)]
    rows = [(i, [("text", a), ("other", "gone"), ("text", None), ("text", b), ("image", None), ("audio", None), ("text", a), ("text", b)])
            for i, (a, b) in enumerate(cuts)] + [(-1, []), (-2, None), (-3, [("image", None)])]
    turns = spark.createDataFrame(rows, "id int, given array<struct<type string, text string>>").selectExpr(
        "id", "transform(given, x -> struct(x.type, x.text, 'uri' as uri, 28 as width, 28 as height, 1D as seconds, 1 as pages)) as parts")
    turns = turns.withColumn("turn", chat.format_turn(F.col("id").cast("string"), "parts", trained_role="7"))
    expected = {i: f"{a}{b}<|image|><|audio|>{a}{b}" for i, (a, b) in enumerate(cuts)} | {-1: "", -2: "", -3: "<|image|>"}
    for row in turns.select("id", "turn", chat.read_turn("turn").alias("own")).collect():
        assert row.own.text == expected[row.id]
        assert row.own.trained == (expected[7] if row.id == 7 else "")
        marks = Counter(re.findall("|".join(map(re.escape, chat.CONTROL)), row.turn.segment))
        assert marks == Counter([chat.OPEN, chat.BODY, chat.CLOSE] + re.findall(r"<\|image\|>|<\|audio\|>", "<|image|><|audio|>" if row.id >= 0 else expected[row.id]))


def test_no_texts(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string, label int, quality int")
    for column in (secret_scan.secrets("text"), quality_rules.text_counts("text"), licenses.license_notices("text")):
        assert table.select(column).collect() == []
    net = toxicity.fit(table, table)
    assert table.select(toxicity.toxicity("text", net)).collect() == []
    assert quality_rules.fit(table, table) == []
