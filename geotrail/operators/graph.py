"""Connected components of an undirected graph given as an edge DataFrame.

Star contraction: in turn, every node hangs its larger neighbours on its
smallest one (large star), then its smaller neighbours on the smallest of them
(small star). Distances shrink by a constant factor each time, so even a long
chain converges in a logarithmic number of rounds, and the edge table never
grows. Every round is an aggregation and a join, and is written to the
reliable checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.operators.hubs import hub_limit, join_spread
from geotrail.session import cut_lineage


def _hang(edges: DataFrame, larger: bool, degree: int) -> DataFrame:
    """One large-star (`larger`) or small-star step over edges (a, b) with a > b.

    Nodes with more than `degree` edges are hubs, few enough to be broadcast; their edges
    stay where they are instead of meeting in one task.
    """
    seen = edges
    if larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("edges"))
    joined = join_spread(seen, low, ["a"], F.col("edges") > degree)
    if larger:
        out = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        out = out.unionByName(low.select("a", F.col("low").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id in the node's component.

    Node ids may be of any orderable type. Nodes appear only through edges;
    an edge with a null end is ignored, and a node linked only with itself is
    its own component.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    alone = e.filter(F.col("a") == F.col("b")).select("a", "b")
    stars = cut_lineage(
        e.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark, size = None, stars.count()
    while True:
        degree = hub_limit(2 * size)  # both directions of an edge count
        stars = cut_lineage(_hang(_hang(stars, True, degree), False, degree))
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark, size = new, new[0]
    roots = stars.select("b").distinct().select(F.col("b").alias("a"), "b")
    return (
        stars.unionByName(roots)
        .unionByName(alone)
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("component"))
    )
