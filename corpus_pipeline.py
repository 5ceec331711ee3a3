"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder) and returns a table; `run` writes it and
reads it back as the next stage's documents, so a lost executor repeats one
stage at most. All stages but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.llm.decontaminate import without_benchmark
from tracelake.llm.mixing import mixed
from tracelake.llm.quality import good_documents
from tracelake.llm.queries import written_tokens
from tracelake.llm.simhash import one_of_each_group
from tracelake.llm.tables import read_documents, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, read_documents(spark, folder, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return without_benchmark(docs, read_documents(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out the documents of each source to reach its target."""
    return mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token ids of all documents; returns where each document's ids lie."""
    return written_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
