"""Connected components of a graph whose nodes are texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): the smallest node that a chain of links reaches.

    Each step hangs the neighbours of a node on the smallest of them, larger
    neighbours first, so that chains shorten by a constant factor a step. A node
    with very many links is reduced by partial aggregation before any shuffle.
    Every step is written to the shared folder, which also cuts the lineage.
    """
    root = run_dir(links.sparkSession, "components")
    single = links.select("a").union(links.select("b")).distinct().withColumnRenamed("a", "node")
    step, before = 0, None
    edges, state = _stored(_downward(links), os.path.join(root, "0"))
    while state != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        hung = _downward(larger.union(least.select("a", F.least("a", "least"))))
        lower = hung.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hung.join(lower, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        step, before = step + 1, state
        edges, state = _stored(_downward(smaller.union(lower)), os.path.join(root, str(step)))
    return single.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without self-links."""
    a, b = edges.columns
    return edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _stored(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The edges as a stored table, and their number and checksum."""
    edges.write.parquet(path)
    stored = edges.sparkSession.read.parquet(path)
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
