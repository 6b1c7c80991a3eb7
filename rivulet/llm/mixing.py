"""Mix sources to target weights within a limit on repetition.

The mix's total size is shared among sources by weight. No source may be
repeated more than a given number of times: what a small source cannot fill is
shared again among the others, like water rising in vessels of limited height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import saved, unused_name

#: Ranges of the random order that are summed on their own before documents are
#: placed, so that one source's documents need not be counted in one task.
RANGES = 4096


def source_targets(
    sources: DataFrame, *, weights: tuple[float, ...], share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, by code point with null last. All targets
    together are ``share`` times all sizes, as far as ``max_epochs`` times each
    source's size allows. Weights are positive.

    Water-filling ends at one level: a source gets its weight times the level, or
    its cap if that is less. With sources ordered by the level at which they fill
    up, it follows from the caps before a source and the weights from it on; the
    first source that this level does not fill up gives the right one, the highest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = sources.withColumns(
        {
            "weight": F.get(
                F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)
            ),
            "cap": F.col("source_size") * F.lit(float(max_epochs)),
            "total": F.sum("source_size").over(everything) * F.lit(float(share)),
        }
    ).withColumn("fill", F.col("cap") / F.col("weight"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _draw(id_column: str, seed: int) -> Column:
    """A document's place in the random order, from 0 up."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1)


def _placed(
    documents: DataFrame,
    size: Column,
    *,
    weights: tuple[float, ...],
    share: float,
    max_epochs: float,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """The rows of ``mix`` with ``source`` and ``draw``, the place in the random order."""
    rows = saved(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        ),
        "mix_sizes",
    ).withColumn("draw", _draw("id", seed))
    rows = rows.withColumn("range", F.shiftright("draw", 63 - (RANGES.bit_length() - 1)))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sources, weights=weights, share=share, max_epochs=max_epochs)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("earlier", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    starts = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    starts = starts.select("r.source", "r.range", "r.earlier", "t.source_size", "t.target", "t.epochs", "t.rest")

    within = Window.partitionBy("source", "range").orderBy("draw", "id", "size")
    rows = rows.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("d")
    placed = rows.join(
        starts.alias("s"),
        F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")),
    )
    left = F.col("rest") - F.col("earlier") - (F.col("upto") - F.col("size"))
    return placed.select(
        F.col("id").alias(id_column),
        "d.source",
        "draw",
        "size",
        "source_size",
        "target",
        F.col("epochs").cast("int").alias("repeats"),
        F.greatest(F.lit(0), F.least("size", left)).alias("part"),
    )


def mix(documents: DataFrame, size: Column, **settings) -> DataFrame:
    """How often each document goes into the mix.

    ``size`` is an expression over the documents. Settings are ``weights``,
    ``share`` and ``max_epochs`` as in ``source_targets``, ``seed`` and the names
    ``id_column`` and ``source_column``.

    Returns one row per input row: the id column, ``size``, ``source_size``,
    ``target`` of its source, ``repeats`` (whole copies) and ``part`` (the size
    taken of one more copy). A source needing 1.3 epochs takes every document
    once and 0.3 of its size from documents in a seeded random order; ``part`` is
    less than ``size`` only for the document where that is reached, so targets
    are met exactly. Null sources are one source, null sizes count as 0, and rows
    that repeat an id are separate documents. Reruns agree. Other columns are ignored.
    """
    return _placed(documents, size, **settings).drop("source", "draw")


def mixed_documents(
    documents: DataFrame,
    size: Column,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    **settings,
) -> DataFrame:
    """The mix itself: each document as many times as ``mix`` takes it, all columns kept.

    Only whole documents are written, so the last one of a source counts if at
    least half of it was taken. Where the extra copies of a source end is one row
    per source, which is joined to the documents: texts stay where they are.
    """
    placed = _placed(documents, size, seed=seed, id_column=id_column, source_column=source_column, **settings)
    extra = F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), F.struct("draw", id_column))
    ends = placed.groupBy("source").agg(F.first("repeats").alias("repeats"), F.max(extra).alias("end"))
    mix_end, copy = unused_name(documents, "mix_end"), unused_name(documents, "mix_copy")
    ends = saved(ends.select(F.struct("source", "repeats", "end").alias(mix_end)), "mix_ends")
    place = F.struct(_draw(id_column, seed).alias("draw"), F.col(id_column))
    joined = documents.join(ends, F.col(source_column).eqNullSafe(ends[mix_end]["source"]))
    copies = F.col(mix_end)["repeats"] + F.coalesce((place <= F.col(mix_end)["end"]).cast("int"), F.lit(0))
    return (
        joined.where(copies > 0)
        .select(*[documents[name] for name in documents.columns], F.explode(F.array_repeat(F.lit(0), copies)).alias(copy))
        .drop(copy)
    )
