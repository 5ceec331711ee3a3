"""Counts the records of a stream from a consumer group's stored offsets on, and commits progress."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.documents import exists
from ..operators.offsets import COORDS, latest_commits
from .ingest import batch_folder

TRIGGER = "10 seconds"


def current_ledger(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The committed ledger under `root`: its newest version, or the newest before a micro-batch."""
    versions = spark.read.parquet(os.path.join(root, "ledger"))
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == newest).drop("batch_id")


def counted(ledger: DataFrame, batch: DataFrame, group: str) -> DataFrame:
    """The ledger after a batch of records: groupid, topic, partitions, offset, n and the batch's own count.

    Records before a partition's offset were counted already or are not wanted;
    copies of a record count once. Rows are added or replaced, never removed.
    """
    stored = ledger.select("topic", F.col("partitions").alias("partition"), F.col("offset").alias("stored"), "n")
    fresh = (batch.select(*COORDS).join(F.broadcast(stored), ["topic", "partition"], "left")
             .filter(F.col("stored").isNull() | (F.col("offset") >= F.col("stored"))).select(*COORDS).distinct()
             .groupBy("topic", "partition").agg(F.count("*").alias("new"), (F.max("offset") + 1).alias("next")))
    return stored.join(fresh, ["topic", "partition"], "full_outer").select(
        F.lit(group).alias("groupid"), "topic", F.col("partition").alias("partitions"),
        F.coalesce("next", "stored").alias("offset"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("n"), F.coalesce("new", F.lit(0)).alias("new"))


def lost_offsets(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Stored offsets that lie before the earliest record of their partition, from which records are lost."""
    earliest = records.groupBy("topic", F.col("partition").alias("partitions")).agg(F.min("offset").alias("earliest"))
    return ledger.join(earliest, ["topic", "partitions"]).filter(F.col("offset") < F.col("earliest"))


def offset_count_stream(records: DataFrame, commits: DataFrame, group: str, topics: list[str], root: str,
                        trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Counts new records of `topics` after each micro-batch, from the offsets that `commits` holds for `group`.

    The stream delivers each partition in offset order. A micro-batch's counts
    are written to `counts/batch_id=N` before the next ledger version. Its start
    is the ledger before that micro-batch, so one that runs again, wherever it
    was stopped, writes the same counts and the same ledger. `lost/batch_id=N`
    lists offsets that lay before the earliest record delivered.
    """
    spark = records.sparkSession
    stored = latest_commits(commits, group, topics)
    # Version -1 is where the stream first started; a restart finds it there.
    start = batch_folder(os.path.join(root, "ledger"), -1)
    if not exists(spark, start):
        stored.withColumn("n", F.lit(0).cast("long")).coalesce(1).write.mode("overwrite").parquet(start)

    def count(batch: DataFrame, batch_id: int) -> None:
        before = current_ledger(spark, root, before=batch_id)
        counts = batch_folder(os.path.join(root, "counts"), batch_id)
        counted(before, batch, group).coalesce(1).write.mode("overwrite").parquet(counts)
        lost_offsets(before.filter("n = 0"), batch).coalesce(1).write.mode("overwrite").parquet(
            batch_folder(os.path.join(root, "lost"), batch_id))
        (spark.read.parquet(counts).drop("new").coalesce(1).write.mode("overwrite")
         .parquet(batch_folder(os.path.join(root, "ledger"), batch_id)))

    writer = (records.filter(F.col("topic").isin(*topics)).writeStream.foreachBatch(count)
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
