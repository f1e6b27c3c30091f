"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.storage import staged


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (longs ``a, b``): the smallest node it is connected to.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node seen, until only stars are left. The rounds grow with the
    logarithm of the longest chain. A node's neighbours are never gathered in
    one place: minima combine before the shuffle.
    """
    edges = staged(_pairs(edges.filter("a <> b"), "a", "b"), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = _pairs(both.filter("b > a").join(lowest, "a"), "b", "low")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(lowest, "a")
        edges = staged(_pairs(linked, "b", "low").union(_pairs(linked, "a", "low")).distinct(), "components")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _pairs(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links as (larger node ``a``, smaller node ``b``)."""
    return links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
