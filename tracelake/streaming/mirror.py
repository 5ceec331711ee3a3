"""Keeps a copy of database tables current from their change stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans.mirror import DatabaseMirror, keyed_changes, rejected_changes
from ..session import drop_folder
from .ingest import TRIGGER, batch_folder


def mirror_stream(records: DataFrame, root: str, trigger: str | None = TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Applies every micro-batch of change events to the tables stored under `root`.

    Events that cannot be applied are listed in `rejects/batch_id=N` by their
    coordinates. A micro-batch that runs again changes nothing.
    """
    spark, mirror = records.sparkSession, DatabaseMirror(records.sparkSession, os.path.join(root, "tables"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = batch_folder(os.path.join(root, "changes"), batch_id)
        keyed_changes(batch).write.mode("overwrite").parquet(landed)
        changes = spark.read.parquet(landed)
        rejects = batch_folder(os.path.join(root, "rejects"), batch_id)
        rejected_changes(batch, changes).write.mode("overwrite").parquet(rejects)
        mirror.apply(changes)
        drop_folder(spark, landed)

    writer = records.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
