"""Connected components of a large graph, by turning it into stars.

Each round links every node's larger neighbours to its smallest neighbour,
then its smaller neighbours to the smallest of them.  Components keep their
nodes throughout and end as stars around their smallest node, after a number
of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for nodes in ``links`` other than the roots.

    ``links`` has two columns of longs; order and repeats don't matter.
    """
    a, b = links.columns
    edges = _pairs(links, F.greatest(a, b), F.least(a, b))
    edges, before = written(edges, "components"), None
    while (now := _digest(edges)) != before:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        centre = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("centre"))
        larger = both.filter("other > node").join(centre, "node")
        edges = _pairs(larger, F.col("other"), F.col("centre"))
        centre = edges.groupBy("high").agg(F.min("low").alias("centre"))
        smaller = edges.join(centre, "high").select(F.explode(F.array("high", "low")).alias("node"), "centre")
        edges, before = written(_pairs(smaller, F.col("node"), F.col("centre")), "components"), now
    return edges.toDF("node", "root")


def _pairs(rows: DataFrame, high, low) -> DataFrame:
    return rows.select(high.alias("high"), low.alias("low")).filter("high != low").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
