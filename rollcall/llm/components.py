"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), both long.

    ``root`` is the smallest node reachable. Each round hangs the neighbours of
    a node under its smallest neighbour, first the larger ones and then the
    smaller ones, which takes a number of rounds that is logarithmic in the
    length of the longest chain. Links live in tables only; the driver sees one
    count per round. Self links and repeated links have no effect; without
    links the result is empty.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = checkpointed(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    children = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return children.unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
