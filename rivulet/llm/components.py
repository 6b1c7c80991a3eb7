"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import saved


def _state(links: DataFrame) -> tuple:
    """Tells whether two sets of links are the same."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Nodes without a link to another node are left out. Rounds of
    joins hang each node's larger neighbours, then all its smaller ones, on its
    smallest neighbour until only stars remain. A node's neighbours are never
    gathered in one row or task. Links compress well, so a small file may hold millions;
    the joins are merges, which never bring one side to the driver.
    """
    pair = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.where("a <> b").select(*pair).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "a")
        links = saved(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low"))
            .where("a <> b")
            .distinct(),
            "links",
        )
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
