"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a long, b long): root is the smallest node it reaches.

    Alternating star contraction: each step hangs the neighbours of a node on the
    smallest of them, first the larger neighbours, then the others, until every
    component is a star. Minima are partial aggregations, so a node with very
    many links costs no task more than its share; steps grow with the logarithm
    of the longest path. Each step is written to the shared folder.
    """
    edges = written(_downward(links), "components")
    state = _summary(edges)
    while state[0]:
        edges = written(_smaller_star(_larger_star(edges)), "components")
        state, before = _summary(edges), state
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without self-links."""
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _larger_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", F.col("m").alias("b"))))


def _smaller_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _downward(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", F.col("m").alias("b"))))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
