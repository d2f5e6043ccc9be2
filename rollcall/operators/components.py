"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id, from a table of links (a, b).

    Each round points every neighbour of an id at the smallest id around it, first towards larger ids and then
    towards smaller ones (large-star and small-star), until each component is a star around its smallest id. The
    minimum per id combines before its shuffle, so an id with very many links is not gathered in one task. Every
    round is a stored table, so a lost executor costs one round at most.

    Returns (id, component) for every id that is linked to a smaller one. Null ids and links of an id to itself
    are ignored. An empty table gives an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.where("a is not null and b is not null and a > b").distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        out = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        nearest = out.groupBy("a").agg(F.min("b").alias("low"))
        inner = out.join(nearest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(inner.union(nearest.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
