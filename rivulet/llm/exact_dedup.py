"""Exact duplicates by naming blocks: equal texts get equal integers, others never do.

Each text is cut into blocks of a fixed size, and equal blocks get one integer
name. Adjacent names are then paired and named again, halving each document's
list until a single name stands for the whole text. Where ids are unique no hash
decides, so two different texts cannot meet; rows without an id of their own rest
on the texts' SHA-256. A text of any length is compared in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import saved, unused_name

BLOCK_CHARACTERS = 4096

SPACES = r"[\x20\x09-\x0D]+"


def normalized(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _names() -> dict[str, Column]:
    """Two integers that together name a content, as the smallest of all its places in documents.

    The first has the id in the digits from the nineteenth up, and sets contents
    apart wherever ids are unique. The second has 104 bits of the text's SHA-256,
    for rows that repeat an id or have none: a text and a place determine the
    content. In both a place has six digits.
    """
    check = F.pmod(F.xxhash64("sha256"), F.lit(10**12))
    by_id = (
        F.coalesce("id", F.lit(-(2**63))).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
        + (check * F.lit(10**6) + F.col("place")).cast("decimal(19,0)")
    )
    high, low = (F.conv(F.substring("sha256", start, 13), 16, 10).cast("decimal(16,0)") for start in (1, 14))
    by_text = high * F.lit(f"{10**22}").cast("decimal(23,0)") + low * F.lit(10**6).cast("decimal(7,0)") + F.col("place")
    return {"name": F.min(by_id.cast("decimal(38,0)")), "text_name": F.min(by_text.cast("decimal(38,0)"))}


def _with_group(rows: DataFrame, often: int, **values: Column) -> DataFrame:
    """Replace ``content`` by aggregates over all rows with that content.

    Aggregates are partly computed before the shuffle and joined back. Contents
    that occur ``often`` or more are few; they are broadcast, and their rows then
    travel under a key of their own, so that no task gets all copies of a text.
    """
    groups = rows.groupBy("content").agg(F.count("*").alias("n"), *[v.alias(k) for k, v in values.items()])
    frequent = groups.where(F.col("n") >= often).select("content", F.struct(*values).alias("frequent"))
    others = groups.where(F.col("n") < often).select("content", F.struct(*values).alias("other"))
    own = F.concat_ws(":", "id", "sha256", "place")
    found = (
        rows.join(F.broadcast(frequent), "content", "left")
        .withColumn("content", F.when(F.col("frequent").isNull(), F.col("content")).otherwise(own))
        .join(others, "content", "left")
    )
    return found.withColumn("found", F.coalesce("frequent", "other")).select(
        *[name for name in rows.columns if name != "content"], "found.*"
    )


def _often(rows: int) -> int:
    """A thousandth of the rows, rounded up: a thousand contents at most can occur that often."""
    return max(2, -(-rows // 1000))


def _count_blocks(documents: DataFrame, text_column: str, block: int) -> int:
    """The number of blocks of all texts, or more where white space will shrink."""
    length = F.coalesce(F.char_length(text_column), F.lit(0))
    return documents.agg(F.sum(F.greatest(F.lit(1), F.ceil(length / block)))).first()[0] or 0


def exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", block: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Group documents with equal texts, white space aside.

    Returns one row per input row: the id column, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` (whether the row stays) and
    ``text_sha256`` of the normalised text. Null counts as empty, and empty texts
    are equal. Ids are integers. Of rows that repeat both id and text one stays;
    rows that repeat an id with another text are apart. Rows without an id stay
    only if no equal text has one; ``keep_id`` is then null. Other columns are ignored.
    """
    text = normalized(text_column)
    blocks = F.regexp_extract_all("content", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    rows = (  # no list of blocks is empty; the outer form spares a filter that would cut each text again
        documents.select(F.col(id_column).cast("bigint").alias("id"), text.alias("content"))
        .select("id", F.sha2("content", 256).alias("sha256"), blocks.alias("blocks"))
        .withColumn("blocks", F.when(F.size("blocks") == 0, F.array(F.lit(""))).otherwise(F.col("blocks")))
        .select("id", "sha256", F.size("blocks").alias("blocks"), F.posexplode_outer("blocks").alias("place", "content"))
    )
    names = saved(_with_group(rows, _often(_count_blocks(documents, text_column, block)), **_names()), "block_names")
    document = ("id", "sha256", "blocks")
    names = names.groupBy(*document, "place").agg(
        F.min("name").alias("name"), F.min("text_name").alias("text_name"), F.count("*").alias("copies")
    )
    longest = names.agg(F.max("blocks")).first()[0] or 1
    width, done = 1, names.where("blocks = 1")
    while width < longest:
        halves = [[F.min(F.when(F.col("place") % 2 == side, F.col(x))) for side in (0, 1)] for x in ("name", "text_name")]
        both = [part for left, right in halves for part in (left, F.coalesce(right, left))]
        pairs = (
            names.where(f"blocks > {width}")
            .groupBy(*document, F.floor(F.col("place") / 2).cast("int").alias("place"))
            # A last name without a neighbour is paired with itself; the number of blocks tells such texts apart.
            .agg(F.concat_ws(",", *both).alias("content"), F.min("copies").alias("copies"))
        )
        names = saved(_with_group(pairs, _often(names.count()), **_names()), "pair_names")
        width *= 2
        done = done.unionByName(names.where(f"blocks <= {width}"))
    texts = saved(done.withColumn("content", F.concat_ws(",", "blocks", "name", "text_name")), "text_names")
    return (
        _with_group(texts, _often(texts.count()), keep_id=F.min("id"), group_size=F.sum("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )


def without_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept.

    Texts are not shuffled again: the ids that go are joined away. Ids that occur
    in several rows are settled by id and text; so are rows without an id.
    """
    found = saved(exact_duplicates(documents, id_column=id_column, text_column=text_column), "duplicates")
    ids = found.groupBy(id_column).agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    gone = saved(ids.where("rows > 1 or not kept").select(id_column, "rows"), "dropped_ids")
    several = saved(gone.where("rows > 1"), "repeated_ids")
    once = documents.join(gone, documents[id_column].eqNullSafe(gone[id_column]), "left_anti")
    digest = unused_name(documents, "text_sha256")
    often = (
        documents.join(several, documents[id_column].eqNullSafe(several[id_column]), "left_semi")
        .withColumn(digest, F.sha2(normalized(text_column), 256))
        .dropDuplicates([id_column, digest])
    )
    kept = found.where("kept")
    # A plain = would add a filter for null that reads every text before the join above.
    same = often[id_column].eqNullSafe(kept[id_column]) & often[digest].eqNullSafe(kept["text_sha256"])
    return once.unionByName(often.join(kept, same, "left_semi").drop(digest))
