"""Connected components of a table of links, in rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``doc_id, component_id`` for every id in ``links`` (``a``, ``b``), with the
    smallest id of its component.

    Each round ties the larger neighbours of every id to its smallest one, then the
    smaller ones, until links are stars around the smallest ids.  The number of
    rounds grows with the logarithm of a component's size.
    """
    edges = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-edges-0"
    )
    before, n = None, 0
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before, n = now, n + 1
        both = edges.union(edges.select("b", "a"))
        least = scratch.store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{name}-least-{n}")
        large = scratch.store(
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), f"{name}-large-{n}"
        )
        low = scratch.store(large.groupBy("a").agg(F.min("b").alias("low")), f"{name}-low-{n}")
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        )
        edges = scratch.store(small.select("col.*").where("a <> b").distinct(), f"{name}-edges-{n}")
        scratch.drop(f"{name}-edges-{n - 1}", f"{name}-least-{n}", f"{name}-large-{n}", f"{name}-low-{n}")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct()
    )
