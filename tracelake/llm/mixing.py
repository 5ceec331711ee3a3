"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import written

#: A source is used at most this many times over.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds `target` to a table of one row per source: (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... They share
    the total size by weight; a target stops at `max_repeats` times its source's
    size and the excess goes to the others by weight. All targets below their
    stop are then one common level times the weight. With the sources in the
    order in which they reach their stops, the level is the largest of: what is
    left after the first k stops, by the weight that is left. Sources without
    words get target 0. The table has one row per source, so its order may be
    found in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    stops = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    stops = stops.withColumn("stop", F.lit(float(max_repeats)) * F.col("source_size"))
    before = Window.orderBy(F.col("stop") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    left = F.sum("source_size").over(everything) - used("stop")
    levels = stops.withColumn("level", left / (F.sum("weight").over(everything) - used("weight")))
    return (levels.withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("stop", F.col("level") * F.col("weight")).alias("target")))


def source_rates(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target and the rate at which its documents are taken.

    `sizes` has source and size, one row per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return written(source_targets(totals, max_repeats).withColumn("rate", rate), "source-rates")


def copies(rate: Column, seed: int) -> Column:
    """How often a document is taken: floor(rate) times, and once more by a draw of its own.

    The draw compares the fraction of the rate with a seeded hash of the document,
    so reruns agree and equal rows share one decision.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")


def _with_rates(docs: DataFrame, max_repeats: int) -> tuple[DataFrame, Column]:
    """`docs` with a struct of its source's rates, and that struct."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    rates = source_rates(sized, max_repeats).select(F.struct("*").alias("_of_source"))
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_of_source.source")))
    return joined, F.col("_of_source")


def mixing_plan(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """One row per row of `docs`: doc_id, source, size, source_size, target and copies.

    A document is taken floor(rate) times, rate being its source's target by its
    size, and once more with a probability equal to the fraction. Null and blank
    texts have size 0; a source of such texts has target and copies 0; null is a
    source of its own.
    """
    joined, of = _with_rates(docs, max_repeats)
    return joined.select("doc_id", "source", word_count(F.col("text")).alias("size"), of["source_size"].alias("source_size"),
                         of["target"].alias("target"), copies(of["rate"], seed))


def mixed(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it."""
    joined, of = _with_rates(docs, max_repeats)
    times = F.explode(F.array_repeat(F.lit(True), copies(of["rate"], seed).cast("int")))
    return joined.select(*[docs[c] for c in docs.columns], times.alias("_taken")).drop("_taken")
