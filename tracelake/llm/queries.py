"""Corpus queries over a folder of landed tables: each runs one operator over its whole table.

Operators return texts, spans and files; the queries add counts and digests of
these, so that results of two runs or two releases can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_dir
from .decontaminate import benchmark_matches, hit_words
from .exact_dedup import exact_duplicates
from .lattice import in_training, text_likelihoods, vocabulary_path
from .main_text import main_texts
from .mixing import mixing_plan
from .quality import held_out, quality_scores
from .ranked_search import best_documents
from .secrets import secret_spans, spans_text
from .set_links import linked_documents
from .simhash import near_duplicates
from .span_dedup import remove_repeats
from .tables import read_documents
from .tokenfile import token_index, tokenizer_path, write_tokens


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, base)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mixing_plan(read_documents(spark, base)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per kind, and where they lie."""
    spans, base_kinds = F.col("spans"), ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(read_documents(spark, base)).select(
        "doc_id", *[count(kind) for kind in base_kinds],
        F.sha2(spans_text(spans, base_kinds), 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which row stays for every document, and how many rows share its text."""
    return exact_duplicates(spark, os.path.join(base, "documents.parquet"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items whose passages occur in every document, and how many of its words they cover."""
    found = benchmark_matches(read_documents(spark, base), read_documents(spark, base, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (found.select("row.doc_id", "n_words", hit_words(F.col("matches")).alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of every document and reads them back: place, number and checksum."""
    return written_tokens(read_documents(spark, base))


def written_tokens(docs: DataFrame) -> DataFrame:
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_path())
    return token_index(docs.sparkSession, path)


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scores = quality_scores(read_documents(spark, base), read_documents(spark, base, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def likelihood_report(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under the piece lattice and under word frequencies."""
    found = text_likelihoods(read_documents(spark, base), vocabulary_path())
    return found.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    return remove_repeats(read_documents(spark, base)).drop("kept")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    found = main_texts(read_documents(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Distinct word shingles of every document, and its group of documents that share most of theirs."""
    return linked_documents(read_documents(spark, base))


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    return best_documents(read_documents(spark, base), read_documents(spark, base, "benchmark"))
