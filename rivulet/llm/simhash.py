"""SimHash near-duplicate groups from a byte-position index of fingerprints.

Two 64-bit fingerprints that differ in at most k bits share at least 8 - k of
their eight bytes, position by position. Every fingerprint is therefore listed
under each choice of 8 - k positions with its bytes there: all pairs in a list
have the guaranteed number of shared bytes, pairs in no common list cannot be
close, and only bits of the k free bytes are left to verify. A list holds at
most 256^k different fingerprints however many documents there are, and it is
never written out as pairs: one pass over the sorted lists keeps the close ones.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm.components import connected_components
from rivulet.llm.tables import saved, unused_name
from rivulet.llm.texts import struct, text_function

SEED = 42

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    hashes = np.array(
        [xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, ends[size - 1 :].tolist())], dtype=np.uint64
    )
    # Eight one-byte counters per number; 255 hashes fit before one could overflow.
    groups = np.arange(0, len(hashes), 255)
    ones = np.zeros(64, dtype=np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, groups)
        ones[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """SimHash fingerprints of a text column as a struct with ``bits``, a signed 64-bit number."""

    def compute(texts: list[str]) -> pa.StructArray:
        values = [fingerprint(text, shingle_words) for text in texts]
        return struct(bits=np.array(values, dtype=np.uint64).view(np.int64))

    return text_function("bits bigint", lambda: compute)(text)


def _position_masks(max_bits: int) -> list[int]:
    """Masks over the bytes that a list of the index has in common, as signed numbers."""
    masks = []
    for free in combinations(range(8), max_bits):
        mask = sum(0xFF << (8 * i) for i in range(8) if i not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column ``bits`` without repeats.
    """
    masks = F.array(*[F.lit(mask) for mask in _position_masks(max_bits)])
    index = fingerprints.select("bits", F.posexplode(masks).alias("positions", "mask")).select(
        "bits", "positions", F.col("bits").bitwiseAND(F.col("mask")).alias("shared")
    )
    left, right = index.alias("l"), index.alias("r")
    close = (F.col("l.bits") < F.col("r.bits")) & (
        F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits
    )
    same_list = (F.col("l.positions") == F.col("r.positions")) & (F.col("l.shared") == F.col("r.shared"))
    return left.join(right.hint("merge"), same_list & close).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame, *, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row with the id column, ``bits``, ``component_id``,
    the smallest id in its group, and ``component``, one of the group's
    fingerprints, which names the group even where rows have no id. Null and empty texts have
    fingerprint 0 and group like any other. Rows that repeat an id are compared
    one by one and may land in different groups. ``component_id`` is null only
    if no row of the group has an id. Other columns are ignored.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: with more free bytes the lists have no useful bound")
    rows = saved(
        documents.select(
            F.col(id_column).alias("id"), fingerprints(text_column, shingle_words)["bits"].alias("bits")
        ),
        "fingerprints",
    )
    groups = saved(rows.groupBy("bits").agg(F.min("id").alias("first_id")), "fingerprint_groups")
    components = connected_components(close_pairs(groups.select("bits"), max_bits))
    # All of these grow with the documents, so none is broadcast by way of the driver.
    linked = groups.join(components.hint("merge"), groups["bits"] == components["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(lowest.hint("merge"), "component").select("bits", "component_id", "component")
    return rows.join(found.hint("merge"), "bits").select(F.col("id").alias(id_column), "bits", "component_id", "component")


def without_near_duplicates(
    documents: DataFrame, *, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with one row of each near-duplicate group, that with the smallest id, all columns kept.

    Texts are not shuffled: the ids that go are joined away. Ids that occur in
    several rows are settled by id and fingerprint; so are rows without an id,
    which stay only if no row of their group has one.
    """
    found = saved(
        near_duplicates(
            documents, shingle_words=shingle_words, max_bits=max_bits, id_column=id_column, text_column=text_column
        ),
        "near_duplicates",
    )
    leads = F.col(id_column).eqNullSafe(F.col("component_id"))
    ids = found.groupBy(id_column).agg(F.count("*").alias("rows"), F.max(leads).alias("leads"))
    gone = saved(ids.where("rows > 1 or not leads").select(id_column, "rows"), "dropped_ids")
    once = documents.join(gone, documents[id_column].eqNullSafe(gone[id_column]), "left_anti")

    several = saved(gone.where("rows > 1"), "repeated_ids")
    bits = unused_name(documents, "bits")
    often = documents.join(several, documents[id_column].eqNullSafe(several[id_column]), "left_semi").withColumn(
        bits, fingerprints(text_column, shingle_words)["bits"]
    )
    kept = found.where(leads).groupBy(id_column, "component").agg(F.min("bits").alias("bits"))
    # A plain = would add a filter for null that reads every text before the join above.
    same = often[id_column].eqNullSafe(kept[id_column]) & often[bits].eqNullSafe(kept["bits"])
    return once.unionByName(often.join(kept, same, "left_semi").dropDuplicates([id_column, bits]).drop(bits))
