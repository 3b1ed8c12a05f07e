"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nimbusline.llm.common import stored


def _state(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of node ids (long); order, repeats and links of a
    node to itself do not matter.  Returns node and root, the smallest node of
    its component.

    Alternates two steps until nothing changes: hang a node's larger
    neighbours on its smallest one, then hang its smaller neighbours there
    too.  Every component ends as a star round its smallest node, after a
    number of rounds that grows with the logarithm of its size.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links"
    )
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("near"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = both.join(lowest, "node").where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.least("low", "node").alias("near"))
        larger = stored(larger.distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(lowest, "node").where(F.col("near") != F.col("low")).select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = stored(smaller.union(lowest).distinct(), "links")
        before, now = now, _state(edges)
    return edges.toDF("node", "root").union(edges.select("near", "near").distinct())
