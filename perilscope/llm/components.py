"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``id`` and ``root`` (one id of its component) for every id in the columns ``a`` and ``b`` of ``links``.

    In each turn every node joins its smallest neighbour, and links between what has become one node vanish; the
    links left at least halve. A node with many links is folded by partial aggregation before any shuffle.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = scratch.save(both, f"{name}-edges-0")
    roots, turn = None, 0
    while not edges.isEmpty():
        parents = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("parent"))
        parents = scratch.save(parents, f"{name}-parents-{turn}")
        if roots is None:
            new = parents.withColumnRenamed("parent", "root")
        else:
            up = parents.withColumnRenamed("id", "root")
            new = roots.join(up, "root", "left").select("id", F.coalesce("parent", "root").alias("root"))
        new = scratch.save(new, f"{name}-roots-{turn}")
        moved = edges.join(parents.select(F.col("id").alias("a"), F.col("parent").alias("x")), "a").join(parents.select(F.col("id").alias("b"), F.col("parent").alias("y")), "b")
        turn += 1
        edges = scratch.save(moved.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"{name}-edges-{turn}")
        scratch.drop(f"{name}-edges-{turn - 1}", f"{name}-parents-{turn - 1}", *[f"{name}-roots-{turn - 2}"] * (turn > 1))
        roots = new
    return links.select(F.col("a").alias("id"), F.col("a").alias("root")).limit(0) if roots is None else roots
