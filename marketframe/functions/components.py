"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """(id, component_id) of every node that a link (a, b) touches; component_id is the smallest id.

    Each round is stored in the shared folder.  Stars have settled when a round changes nothing,
    after a number of rounds that grows with the logarithm of the largest component.  Self-links
    and links with a NULL end are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, job)
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = _small_star(_large_star(edges)).distinct()
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
