"""Score texts for toxicity with a small convolutional network, trained on every labelled text.

Words become vectors from a hashed embedding table. Filters over one, two and
three words slide along the text, each keeps its highest answer, and a logistic
layer weighs these. So a single passage can decide for a text of any length.

In each training round every task descends through its own texts from a common
network, and Spark averages what the tasks learned. Only the network, whose
size is fixed, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import saved
from rivulet.llm.texts import slices, struct, text_function

BUCKETS, CHANNELS, WIDTHS, FILTERS = 1 << 18, 4, (1, 2, 3), 6

#: A word is looked up three times: by its first four bytes, its first five and
#: as a whole. Inflected forms share the first two; a chance collision has one.
PREFIXES = (4, 5, None)
INPUT = CHANNELS * len(PREFIXES)

#: Texts that one task should have at least; with few texts an average of many tasks learns little.
TASK_TEXTS = 4_000

#: Texts of one step of descent.
STEP_TEXTS = 32

#: Bits of the filter for ids with a label: 4 MB.
ID_SLOTS = 1 << 25

_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _buckets(code: np.ndarray, salt: int) -> np.ndarray:
    code = (code ^ np.uint64(salt)) * _MIX
    code ^= code >> np.uint64(33)
    return ((code * _MIX) >> np.uint64(64 - 18)).astype(np.int32)


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word (one column per look-up), and where each text's words start.

    Words are runs of letters, digits and any non-ASCII characters, lower-cased.
    """
    data = np.frombuffer("\n".join([*(text.lower() for text in texts), ""]).encode(), dtype=np.uint8)
    inside = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A)) | ((data >= 0x30) & (data <= 0x39))
    change = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    start, length = change[::2], change[1::2] - change[::2]
    if not len(start):
        return np.zeros((0, len(PREFIXES)), dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(first, length)
    terms = letters * _POWERS[place & 63]
    rows = np.empty((len(start), len(PREFIXES)), dtype=np.int32)
    for i, size in enumerate(PREFIXES):
        codes = np.add.reduceat(terms if size is None else np.where(place < size, terms, np.uint64(0)), first)
        rows[:, i] = _buckets(codes, i)
    ends = np.cumsum([len(text.lower().encode()) + 1 for text in texts])
    return rows, np.append(0, np.searchsorted(start, ends))


@dataclass
class Network:
    """Embeddings, filters by width, and the weights and bias of the last layer."""

    table: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer in each text, and the word where it starts (-1 for none)."""
        texts = len(first) - 1
        best = np.zeros((texts, len(self.biases)), dtype=np.float32)
        where = np.full(best.shape, -1, dtype=np.int64)
        vectors = self.table[words].reshape(len(words), INPUT)
        owner = np.repeat(np.arange(texts), np.diff(first))
        for n, (width, kernel) in enumerate(zip(WIDTHS, self.filters)):
            positions = len(words) - width + 1
            if positions <= 0:
                continue
            columns = slice(n * FILTERS, (n + 1) * FILTERS)
            answer = np.broadcast_to(self.biases[columns], (positions, FILTERS)).copy()
            for k in range(width):
                answer += vectors[k : k + positions] @ kernel[k]
            # A window must not reach into the next text.
            answer[owner[:positions] != owner[width - 1 :]] = 0
            for text in np.flatnonzero(np.diff(first) >= width):
                found = answer[first[text] : first[text + 1] - width + 1]
                at = found.argmax(axis=0)
                best[text, columns] = np.maximum(found[at, np.arange(FILTERS)], 0)
                where[text, columns] = np.where(best[text, columns] > 0, first[text] + at, -1)
        return best, where

    def score(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        best, _ = self.pooled(words, first)
        return 1 / (1 + np.exp(-np.clip(best @ self.weights + self.bias, -30, 30).astype(np.float64)))


def _texts_by_row(words: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """In how many texts of each label a table row occurs, counted for each look-up."""
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    seen = np.zeros((2, BUCKETS), dtype=np.int64)
    for column in words.T:
        pairs = np.unique(column.astype(np.int64) * len(labels) + owner)
        np.add.at(seen, (labels[pairs % len(labels)], pairs // len(labels)), 1)
    return seen


def _log_odds(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much likelier a table row is in texts with label 1, from the texts it occurs in and all texts by label."""
    rate = (seen + 0.5) / (texts[:, None] + 1)
    return np.where(seen.sum(axis=0) > 0, np.log(rate[1] / rate[0]), 0)


def new_network(seed: int = 1) -> Network:
    """An untrained network with small random weights."""
    random = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    return Network(
        small(BUCKETS, CHANNELS) * 0.1,
        [np.abs(small(width, INPUT, FILTERS)) for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, -0.3, dtype=np.float32),
        np.abs(small(len(WIDTHS) * FILTERS)),
        -1.0,
    )


def train(
    words: list[np.ndarray], labels: np.ndarray, *, net: Network | None = None, squares: Network | None = None,
    rate: float = 0.05, seed: int = 1,
) -> Network:
    """Go once through texts in random order by gradient descent with per-weight step sizes.

    ``net`` is changed in place, and so are ``squares``, the summed squares of its weights' gradients.
    """
    net = net or new_network(seed)
    if not len(labels):
        return net
    squares = squares or _network(np.full_like(_matrix(net), 1e-3))
    parts, sums = ([*x.filters, x.biases, x.weights, x.table] for x in (net, squares))

    def descend(n: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        sums[n][rows] += gradient**2
        parts[n][rows] -= rate * gradient / np.sqrt(sums[n][rows])

    order = np.random.default_rng(seed).permutation(len(labels))
    for batch in np.array_split(order, max(1, len(order) // STEP_TEXTS)):
        own = np.concatenate([words[i] for i in batch])
        edges = np.append(0, np.cumsum([len(words[i]) for i in batch]))
        best, where = net.pooled(own, edges)
        error = 1 / (1 + np.exp(-np.clip(best @ net.weights + net.bias, -30, 30))) - labels[batch]
        back = (error[:, None] * net.weights * (best > 0)).astype(np.float32) / len(batch)
        net.bias -= rate * float(error.mean())
        touched, moved = [], []
        for n, (width, kernel) in enumerate(zip(WIDTHS, net.filters)):
            found = where[:, n * FILTERS : (n + 1) * FILTERS]
            texts, columns = np.nonzero(found >= 0)
            rows = own[found[texts, columns][:, None] + np.arange(width)]
            g = back[texts, n * FILTERS + columns][:, None, None]
            slope = np.zeros((FILTERS, width, INPUT), dtype=np.float32)
            np.add.at(slope, columns, g * net.table[rows].reshape(-1, width, INPUT))
            touched.append(rows.ravel())
            moved.append((g * kernel.transpose(2, 0, 1)[columns]).reshape(-1, CHANNELS))
            descend(n, slope.transpose(1, 2, 0))
        descend(len(WIDTHS), back.sum(axis=0))
        descend(len(WIDTHS) + 1, (best.T @ error / len(batch)).astype(np.float32))
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        gradient = np.zeros((len(rows), CHANNELS), dtype=np.float32)
        np.add.at(gradient, inverse, np.concatenate(moved))
        descend(len(parts) - 1, gradient, rows)
    return net


def _matrix(net: Network) -> np.ndarray:
    """All weights as rows of ``CHANNELS`` numbers, those of the embedding table first."""
    rest = np.concatenate([*(x.ravel() for x in net.filters), net.biases, net.weights, [net.bias]])
    rest = np.pad(rest, (0, -len(rest) % CHANNELS)).reshape(-1, CHANNELS)
    return np.concatenate([net.table, rest]).astype(np.float32)


def _network(matrix: np.ndarray) -> Network:
    """The network with the weights of ``_matrix``."""
    shapes = [*((width, INPUT, FILTERS) for width in WIDTHS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS,)]
    *parts, rest = np.split(matrix[BUCKETS:].ravel().copy(), np.cumsum([np.prod(shape) for shape in shapes]))
    *filters, biases, weights = (part.reshape(shape) for part, shape in zip(parts, shapes))
    return Network(matrix[:BUCKETS].copy(), filters, biases, weights, float(rest[0]))


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed words, where each text's words start, and labels, for a bounded number of texts at once."""
    for batch in batches:
        labels, done = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64), 0
        for texts in slices(batch.column("text")):
            yield *hashed_words(texts), labels[done : done + len(texts)]
            done += len(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a task by table row and label; row -1 stands for all texts."""
    seen, texts = np.zeros((2, BUCKETS), dtype=np.int64), np.zeros(2, dtype=np.int64)
    for words, first, labels in _labelled_words(batches):
        seen += _texts_by_row(words, first, labels)
        texts += np.bincount(labels, minlength=2)
    rows = np.flatnonzero(seen.any(axis=0))
    numbers = np.append(-1, rows).astype(np.int32)
    counts = np.concatenate([texts[:, None], seen[:, rows]], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (numbers, *counts)], names=["row", "clean", "toxic"])


_WEIGHTS = [f"{kind}{i}" for kind in ("weight", "square") for i in range(CHANNELS)]


def _descent(weights: np.ndarray, squares: np.ndarray, seed: int) -> Callable:
    """One training round of a task: the rows of weights that its texts changed, with their squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, sums = _network(weights), _network(squares)
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for words, first, labels in _labelled_words(batches):
            train(np.split(words, first[1:-1]), labels, net=net, squares=sums, seed=int(random.integers(1 << 31)))
        after = np.concatenate([_matrix(net), _matrix(sums)], axis=1)
        rows = np.flatnonzero((after != np.concatenate([weights, squares], axis=1)).any(axis=1))
        columns = (rows.astype(np.int32), *after[rows].T)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], names=["row", *_WEIGHTS])

    return run


def best_threshold(scores: np.ndarray, counts: np.ndarray) -> float:
    """The score from which calling texts toxic gives the highest F1, half-way to the next lower score.

    ``counts`` has the clean and the toxic texts of each score; no score occurs twice.
    """
    order = np.argsort(-scores, kind="stable")
    scores, (misses, hits) = scores[order], np.cumsum(counts[order], axis=0).T
    if not len(scores) or not hits[-1]:
        return 0.5
    cut = int((2 * hits / (misses + hits + hits[-1])).argmax())
    return float((scores[cut] + (scores[cut + 1] if cut + 1 < len(scores) else 0)) / 2)


def _calibrate(net: Network, held: DataFrame) -> None:
    """Set the offset and the languages' thresholds of a network by texts that it has not seen.

    Texts are counted by their score's log odds, to a hundredth, so what the driver
    receives does not grow with them.
    """
    score = F.col("score")
    counts = (
        held.select("language", "label", toxicity("text", net)["score"].alias("score"))
        .groupBy("language", F.round(100 * F.ln(score / (1 - score))).cast("int").alias("odds"))
        .agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
        .toPandas()
    )
    if counts.empty:
        return

    def threshold(among, offset: float) -> float:
        by_odds = among.groupby("odds")[["clean", "toxic"]].sum()
        return best_threshold(1 / (1 + np.exp(offset - by_odds.index.to_numpy() / 100)), by_odds.to_numpy())

    middle = np.clip(threshold(counts, 0), 1e-6, 1 - 1e-6)
    offset = float(np.log(middle / (1 - middle)))
    net.bias -= offset
    for language, among in counts.groupby("language"):
        if among["clean"].any() and among["toxic"].any():
            net.thresholds[language] = threshold(among, offset)


def _may_match(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` occurs in ``known``, and a few others.

    A bitmap of hashed ids decides. Its size is fixed, so it can be sent to every
    executor; the more ids there are, the more other documents it lets through.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)) + 1  # bitmaps count from 1
    bitmaps = (
        known.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
        .repartition("bucket")  # ids are smaller to move than partial bitmaps
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(slot) == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return documents.join(F.broadcast(bitmaps), found, "left_semi")


def fit(documents: DataFrame, labels: DataFrame, *, calibrated: int = 5, rounds: int = 6) -> Network:
    """Train on documents of ``doc_id``, ``text`` and ``lang`` with labels of ``doc_id`` and ``label`` (0 or 1).

    Every labelled text counts, in full length. The first embedding channel starts from how
    a word is spread over the labels, the others at random; all are trained along. One id in
    ``calibrated``, chosen by a hash, is left out of training. These set the score's offset, so
    that 0.5 is the best threshold over all languages, and ``thresholds`` for each language that
    has both labels among them.
    """
    own_id = F.col("doc_id").try_cast(documents.schema["doc_id"].dataType)  # equal ids of two types have different hashes
    known = saved(
        labels.where(F.col("label").isin(0, 1)).select(own_id.alias("doc_id"), F.col("label").cast("int").alias("label")),
        "known_labels",
    )
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").alias("language"),
        F.monotonically_increasing_id().alias("place"),
    )
    held = F.pmod(F.xxhash64("doc_id"), F.lit(calibrated)) == 0
    # Only texts that may have a label are shuffled, and by the same plan for any number of labels.
    # Training goes through them in the documents' order.
    labelled = _may_match(texts, known).join(known.hint("merge"), "doc_id").sortWithinPartitions("place")
    rows = saved(labelled.select("text", "language", "label", held.alias("held")), "labelled_texts")
    learned = rows.where("not held").select("text", "label")

    counts = learned.mapInArrow(_count, "row int, clean bigint, toxic bigint").groupBy("row")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas().set_index("row")
    net = new_network()
    if counts.to_numpy().any():
        total = counts.loc[-1].to_numpy()
        counts = counts.drop(-1)
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        seen[:, counts.index] = counts.to_numpy().T
        net.table[:, 0] += np.clip(_log_odds(seen, total) / 4, -1, 1)
        weights = _matrix(net)
        squares = np.full_like(weights, 1e-3)
        learned = learned.coalesce(max(1, int(total.sum()) // TASK_TEXTS))
        for number in range(rounds):
            changed = learned.mapInArrow(_descent(weights, squares, number), f"row int, {' float, '.join(_WEIGHTS)} float")
            means = changed.groupBy("row").agg(*[F.avg(x).cast("float").alias(x) for x in _WEIGHTS]).toPandas()
            weights[means["row"]] = means[_WEIGHTS[:CHANNELS]]
            squares[means["row"]] = means[_WEIGHTS[CHANNELS:]]
        net = _network(weights)
    _calibrate(net, rows.where("held"))
    return net


@cache
def _loaded(table: bytes, rest: tuple) -> Network:
    filters, biases, weights, bias = rest
    shapes = [(width, INPUT, FILTERS) for width in WIDTHS]
    return Network(
        np.frombuffer(table, dtype=np.float16).astype(np.float32).reshape(BUCKETS, CHANNELS),
        [np.frombuffer(x, dtype=np.float32).reshape(shape) for x, shape in zip(filters, shapes)],
        np.frombuffer(biases, dtype=np.float32),
        np.frombuffer(weights, dtype=np.float32),
        bias,
    )


def toxicity(text: Column | str, net: Network) -> Column:
    """Score a text column from 0 to 1 as a struct with ``score``.

    Only the text counts. Null and empty texts get the score of a text in which
    no filter finds anything.
    """
    table = net.table.astype(np.float16).tobytes()
    rest = (tuple(x.tobytes() for x in net.filters), net.biases.tobytes(), net.weights.tobytes(), net.bias)

    def load():
        own = _loaded(table, rest)

        def compute(texts: list[str]) -> pa.StructArray:
            return struct(score=own.score(*hashed_words(texts)) if texts else np.zeros(0))

        return compute

    return text_function("score double", load)(text)


def flagged(score: Column, language: Column, net: Network) -> Column:
    """Whether a score reaches the threshold of its language, or 0.5 where none was calibrated."""
    threshold = F.lit(0.5)
    for name, value in sorted(net.thresholds.items()):
        threshold = F.when(language == name, value).otherwise(threshold)
    return score >= threshold
