"""Connected components of an undirected graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.session import shared_dir


def _both_ways(hi: str, lo: str):
    return F.array(F.struct(F.col(hi).alias("hi"), F.col(lo).alias("lo")),
                   F.struct(F.col(lo).alias("hi"), F.col(hi).alias("lo")))


def _towards_lowest(links: DataFrame, above_only: bool) -> DataFrame:
    """Link neighbours of each node ``hi`` to the lowest of them and itself."""
    near = links.join(links.groupBy("hi").agg(F.min("lo").alias("least")), "hi")
    if above_only:
        return near.where("lo > hi").select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))
    return near.select(F.explode(F.array(
        F.struct("hi", F.col("least").alias("lo")),
        F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("l")).select("l.*").where("hi != lo")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns).

    The component is the smallest node that can be reached. Two star operations
    alternate, one over the larger and one over the smaller neighbours of each
    node, until the links no longer change. That takes about as many passes as the
    logarithm of the longest path, and a node's links are only ever reduced to
    their minimum, never gathered. Each pass is written to the session's shared
    checkpoint folder. Links of a node to itself keep it as its own component;
    links with a NULL end are ignored; no links give no rows.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    loops = links.where("hi = lo").select("hi", "lo")
    current, before = links.where("hi > lo"), None
    while True:
        both = current.select(F.explode(_both_ways("hi", "lo")).alias("l")).select("l.*")
        current = _towards_lowest(_towards_lowest(both, above_only=True), above_only=False).distinct().checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = current.union(current.select("lo", "lo")).union(loops)
    return nodes.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
