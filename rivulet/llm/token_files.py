"""Token ids in compact binary blocks, in the order of their documents.

Ids are packed by Simple-8b: each 64-bit word starts with a selector that tells
how many ids share its other 60 bits. Ids too wide to share a word, such as
negative label masks, are escapes with a word of their own. A block holds whole
documents and says where each starts, so readers decode it at once with array
operations and can skip the others. Spark's writer stores the blocks, which
makes the files complete or absent on any file system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import slices

#: Ids per word and bits per id, by selector; selector 0 marks an escape.
PACKINGS = (
    (1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7),
    (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1), (120, 0), (240, 0),
)
COUNTS = np.array([count for count, _ in PACKINGS])

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = "shard int, first bigint, doc_ids array<bigint>, starts array<bigint>, n_ids bigint, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """Unsigned 32-bit ids as 64-bit words; each word takes as many ids as fit."""
    size, longest = len(ids), int(COUNTS.max())
    padded = np.zeros(size + longest, dtype=np.uint64)
    padded[:size] = ids
    bits = np.zeros(len(padded), dtype=np.uint8)
    bits[:size] = np.frexp(ids.astype(np.float64))[1]  # exact: a double holds every 32-bit id
    choice, widest, seen = np.zeros(size, dtype=np.uint8), bits, 1
    for selector, (count, width) in enumerate(PACKINGS[1:], start=1):  # the last that fits takes the most ids
        # The widest of the next ``count`` ids, from two overlapping stretches of ``seen`` ids.
        widest = np.maximum(widest[: len(widest) + seen - count], widest[count - seen :])
        seen = count
        np.maximum(choice, (widest[:size] <= width) * np.uint8(selector), out=choice)
    selector_at, counts, starts, place = choice.tobytes(), COUNTS.tolist(), [], 0
    while place < size:
        starts.append(place)
        place += counts[selector_at[place]]
    starts = np.array(starts, dtype=np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors).tolist():
        count, width = PACKINGS[selector]
        if width:
            own = np.flatnonzero(selectors == selector)
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            words[own] |= np.bitwise_or.reduce(padded[starts[own, None] + np.arange(count)] << shifts, axis=1)
    return words


def unpack(words: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack`` put into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
    starts = ends - COUNTS[selectors]
    for selector in np.unique(selectors).tolist():
        count, width = PACKINGS[selector]
        if width:
            own = np.flatnonzero(selectors == selector)
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            mask = np.uint64((1 << width) - 1)
            ids[starts[own, None] + np.arange(count)] = (words[own, None] >> shifts) & mask
    return ids[:size]


def _blocks(load: Callable[[], Callable[[list[str]], pa.StructArray]]) -> Callable:
    """Blocks of whole documents from the documents of one task, in their order."""
    schema = pa.schema([
        ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = load(), TaskContext.get().partitionId()
        first, size, documents, starts, parts = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            words = pack(np.concatenate(parts)).astype("<u8").tobytes()
            values = (shard, first, documents, starts, size, words)
            return pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(values, schema.types)], schema=schema)

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1)):
                lists = encode(texts).field("ids")
                ends = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint32)
                for start, end in zip(ends, ends[1:]):
                    documents.append(next(names))
                    starts.append(size)
                    parts.append(ids[start:end])
                    size += end - start
                    if size >= BLOCK_IDS:
                        yield block()
                        first, size, documents, starts, parts = first + size, 0, [], [], []
        if documents:
            yield block()

    return run


def write(
    documents: DataFrame, load: Callable[[], Callable[[list[str]], pa.StructArray]], path: str, *,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Write the token ids of all documents to ``path``, in ascending order of their ids.

    ``load`` runs once per task and returns the function that encodes texts: an Arrow
    struct with 32-bit ``ids`` for each text of a list, such as ``library_tokens.encoder``
    or an encoder of ``bpe`` gives. Documents without an id come first; those that share one
    are ordered by a hash of their text. Null texts are encoded as empty ones. Other
    columns are ignored.
    """
    order = (F.col("id"), F.xxhash64("text"))
    (
        documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_blocks(load), BLOCK_SCHEMA)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("shard", "doc_id", "start", "ids")
    for batch in batches:
        for block in batch.to_pylist():
            ids = unpack(np.frombuffer(block["words"], dtype="<u8"), block["n_ids"]).astype("<u4")
            starts = np.array(block["starts"], dtype=np.int64)
            ends = np.append(starts[1:], block["n_ids"]) * 4
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(starts), block["shard"], dtype=np.int32)),
                pa.array(block["doc_ids"], type=pa.int64()),
                pa.array(starts + block["first"]),
                pa.Array.from_buffers(pa.large_binary(), len(starts), [
                    None, pa.py_buffer(np.append(starts[:1] * 4, ends)), pa.py_buffer(ids)]).cast(pa.binary()),
            ], names=names)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before it. ``ids`` is binary:
    unsigned 32-bit integers, little-endian, as ``numpy.frombuffer`` reads them.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))  # one row per file
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        blocks.mapInArrow(_documents, "shard int, doc_id bigint, start bigint, ids binary")
        .join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
    )
