"""Exact deduplication of a stream of documents with keyed state on disk."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import run_dir, stream_path

#: State on disk; without preallocated files, which would take megabytes for each of many small partitions.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Parts that the rows of one group of equal texts are dealt to.
_GROUP_PARTS = 64


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(rows: DataFrame, digest) -> DataFrame:
    """doc_id, normalised text and digest of each row, and where its content lies."""
    where = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = normalised(F.col("text"))
    return rows.select("doc_id", text.alias("text"), digest(text).alias("digest"), where.alias("at"))


def retain_digests(stream: DataFrame, target: str, digest=sha256_digest) -> None:
    """Reads the stream to its present end and retains one state entry per digest.

    An entry holds the smallest doc_id with the place of its content, and the
    number of rows. The state has no watermark, so nothing expires; it lives in
    RocksDB on the executors' disks and in the checkpoint in the shared folder.
    Each micro-batch writes the entries it changed to its own folder under
    `target`, which a replay overwrites.
    """
    spark = stream.sparkSession
    named_first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "at")
    state = (_located(stream, digest).groupBy("digest")
             .agg(F.min(named_first).alias("first"), F.count("*").alias("copies")))

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(target, "entries", f"batch={batch_id}"))

    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(target, "_checkpoint")).foreachBatch(save).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def exact_duplicates(spark: SparkSession, path: str, digest=sha256_digest,
                     files_per_batch: int | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of the Parquet documents at `path`.

    Of equal normalised texts the row with the smallest doc_id stays; rows that
    repeat that doc_id are ordered by where they lie, and rows without a doc_id
    come last. A digest that was seen before is only a hint: the whole text is
    compared with that of the row that stays, and texts that differ from it form
    groups of their own. Null texts are empty texts; a text of white space only
    equals a single space, not the empty text.
    """
    docs = spark.read.parquet(path)
    target = run_dir(spark, "exact-dedup")
    stream = spark.readStream.schema(docs.schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    retain_digests(stream.parquet(stream_path(path)), target, digest)
    entries = (spark.read.schema("digest string, first struct<nameless boolean, doc_id long, "
                                 "at struct<file string, row long>>, copies long, batch long")
               .parquet(os.path.join(target, "entries"))
               .groupBy("digest").agg(F.max_by(F.struct("first", "copies"), "batch").alias("entry"))
               .select("digest", "entry.*"))
    rows = _located(docs, digest)
    repeated = entries.filter("copies > 1").withColumnRenamed("digest", "of")
    first_texts = (rows.join(repeated, (F.col("digest") == F.col("of")) & (F.col("at") == F.col("first.at")))
                   .select("of", F.col("text").alias("first_text"), F.col("first.doc_id").alias("keep_id"),
                           "copies", F.col("at").alias("keep_at")))
    first_texts.write.parquet(os.path.join(target, "first_texts"))
    first_texts = spark.read.parquet(os.path.join(target, "first_texts"))
    hits = rows.join(first_texts, F.col("digest") == F.col("of"), "left").select(
        "doc_id", "at", "of", "keep_id", "copies", (F.col("at") == F.col("keep_at")).alias("first"),
        F.sha2("text", 256).alias("text_sha256"),
        F.when(F.col("text") != F.col("first_text"), F.col("text")).alias("other_text"))
    hits.write.parquet(os.path.join(target, "hits"))
    hits = spark.read.parquet(os.path.join(target, "hits"))
    single = hits.filter("of IS NULL").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                              F.lit(True).alias("kept"), "text_sha256")
    others = hits.filter("other_text IS NOT NULL")
    # Only digests that collide have strays, so repeating those rows is cheap and spreads a large group over tasks.
    strays = (others.groupBy("of").agg(F.count("*").alias("strays"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_GROUP_PARTS - 1)))))
    equal = (hits.filter("of IS NOT NULL AND other_text IS NULL")
             .withColumn("part", F.pmod(F.xxhash64("at"), F.lit(_GROUP_PARTS)).cast("int")).join(strays, ["of", "part"], "left")
             .select("doc_id", "keep_id", (F.col("copies") - F.coalesce("strays", F.lit(0))).alias("group_size"),
                     F.col("first").alias("kept"), "text_sha256"))
    groups = others.groupBy("other_text").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "at")).alias("least"),
        F.count("*").alias("group_size"))
    regrouped = (others.join(groups, "other_text")
                 .select("doc_id", F.col("least.doc_id").alias("keep_id"), "group_size",
                         (F.col("at") == F.col("least.at")).alias("kept"), "text_sha256"))
    return single.unionByName(equal).unionByName(regrouped)
