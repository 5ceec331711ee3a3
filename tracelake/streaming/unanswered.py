"""Partner requests without a response in time, reported while the log stream runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.cells import request_fields
from ..operators.documents import exists
from ..operators.logs import COORDS, DEFAULT_RULES, TraceRules
from ..plans.ingest import framed_items
from ..session import drop_folder
from ..sources.keyed_table import KeyedTable
from .ingest import TRIGGER, batch_folder

WAIT_SECONDS = 60
REPORT = "topic string, partition int, offset bigint, flow_no string, requested_at timestamp, method string"


def partner_calls(records: DataFrame, wait_seconds: int = WAIT_SECONDS, rules: TraceRules = DEFAULT_RULES) -> DataFrame:
    """(slot, flow_no, timestamp, request) of readable partner requests and responses; `request` is null for a response.

    Slots are as long as the wait. A response is placed in its own slot and the
    one before, so every request finds all its possible answers in its own slot.
    """
    items = request_fields(framed_items(records, rules, dedupe=False), ["req.method"], rules, ("partner_request", "partner_response"))
    is_request = F.col("kind") == "partner_request"
    slot = F.floor(F.unix_micros("timestamp") / F.lit(wait_seconds * 1_000_000))
    slots = F.when(is_request, F.array(slot)).otherwise(F.array(slot, slot - 1))
    return items.select(F.explode(slots).alias("slot"), "flow_no", "timestamp",
                        F.when(is_request, F.struct(*COORDS, "method")).alias("request")).distinct()


def without_answered(calls: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """All responses, and the requests that none of them answers.

    Responses stay, since a request can arrive after its response.
    """
    latest_first = Window.partitionBy("slot", "flow_no").orderBy(F.col("timestamp").desc(), F.col("request").isNull().desc())
    answer = F.min(F.when(F.col("request").isNull(), F.col("timestamp"))).over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_time = F.unix_micros("answer") - F.unix_micros("timestamp") <= wait_seconds * 1_000_000
    return (calls.distinct().withColumn("answer", answer)
            .filter(F.col("request").isNull() | ~F.coalesce(in_time, F.lit(False))).drop("answer"))


def report_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """`report` for every request that is new in the list and `withdraw` for every one that has left it."""
    return (now.join(before, COORDS, "left_anti").withColumn("action", F.lit("report"))
            .unionByName(before.join(now, COORDS, "left_anti").withColumn("action", F.lit("withdraw"))))


def newest_batch(spark: SparkSession, folder: str) -> int | None:
    """The highest micro-batch whose output under `folder` is finished."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "batch_id=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(status.getPath().getParent().getName().split("=")[1]) for status in found), default=None)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The requests that are due and unanswered after the newest finished micro-batch."""
    batch_id = newest_batch(spark, os.path.join(root, "reports"))
    if batch_id is None:
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(batch_folder(os.path.join(root, "reports"), batch_id))


def unanswered_call_stream(records: DataFrame, root: str, wait_seconds: int = WAIT_SECONDS, trigger: str | None = TRIGGER,
                           available_now: bool = False, rules: TraceRules = DEFAULT_RULES) -> StreamingQuery:
    """Reports each partner request once a record is more than `wait_seconds` later and no response came in that time.

    `changes/batch_id=N` holds what a micro-batch reports and withdraws; a
    response that lands late but was written in time withdraws a report. Time is
    that of the records. Calls are stored by time, so a micro-batch reads and
    rewrites only the buckets of the minutes it holds. One that runs again after
    a stop starts from the list of the one before and writes the same changes.
    """
    spark = records.sparkSession
    store = KeyedTable(spark, os.path.join(root, "calls"), ["slot"])
    part = lambda name, batch_id: batch_folder(os.path.join(root, name), batch_id)
    finished: list[int] = []

    def report(batch: DataFrame, batch_id: int) -> None:
        partner_calls(batch, wait_seconds, rules).write.mode("overwrite").parquet(part("landed", batch_id))
        store.merge(spark.read.parquet(part("landed", batch_id)), lambda calls: without_answered(calls, wait_seconds))
        drop_folder(spark, part("landed", batch_id))

        times, before = batch.select(F.unix_micros("timestamp").alias("micros")), spark.createDataFrame([], REPORT)
        if exists(spark, part("clock", batch_id - 1)):
            times = times.unionByName(spark.read.parquet(part("clock", batch_id - 1)))
            before = spark.read.schema(REPORT).parquet(part("reports", batch_id - 1))
        times.agg(F.max("micros").alias("micros")).write.mode("overwrite").parquet(part("clock", batch_id))
        newest = spark.read.parquet(part("clock", batch_id)).first().micros
        calls, now = store.read(), spark.createDataFrame([], REPORT)
        if calls is not None:
            due = F.unix_micros("timestamp") + wait_seconds * 1_000_000 < F.lit(newest)
            now = calls.filter(F.col("request").isNotNull() & due).select(
                *[F.col("request")[c].alias(c) for c in COORDS], "flow_no", F.col("timestamp").alias("requested_at"), "request.method")
        now.write.mode("overwrite").parquet(part("reports", batch_id))
        now = spark.read.schema(REPORT).parquet(part("reports", batch_id))
        report_changes(before, now).write.mode("overwrite").parquet(part("changes", batch_id))

        finished.append(batch_id)
        while len(finished) > 2:  # a rerun needs the list before its own
            old = finished.pop(0)
            drop_folder(spark, part("reports", old))
            drop_folder(spark, part("clock", old))

    writer = records.writeStream.foreachBatch(report).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
