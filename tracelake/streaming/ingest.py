"""Continuous trace ingest and other micro-batch jobs.

The stream keeps no per-flow state: every micro-batch is framed and flattened
on its own and written into its own `batch_id=N` folder, replacing that folder
if the batch is run again after a failure. Records that a replay landed in two
different micro-batches are removed when the cells are read, and the
latest-write readers are indifferent to them. Flows are refreshed from the
stored cells by a batch job, so flows that never close cost no stream state
and late records are simply cells with an older timestamp.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.cells import trace_cells
from ..operators.changes import change_event_extract
from ..operators.logs import DEFAULT_RULES, TraceRules, trace_rejects
from ..plans.ingest import LINES_PER_TASK, framed_items, tasks_for

TRIGGER = "5 seconds"


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def ingest_micro_batch(cells_root: str, rejects_root: str,
                       rules: TraceRules = DEFAULT_RULES) -> Callable[[DataFrame, int], None]:
    """The per-batch writer: cells and rejects of one micro-batch, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The first micro-batch may hold all that has landed so far.
        framed = framed_items(batch, rules, parts=tasks_for(batch, LINES_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trace_cells(framed, rules).write.mode("overwrite").parquet(batch_folder(cells_root, batch_id))
            trace_rejects(framed).write.mode("overwrite").parquet(batch_folder(rejects_root, batch_id))
        finally:
            framed.unpersist()
    return write


def trace_ingest_stream(records: DataFrame, cells_root: str, rejects_root: str, checkpoint: str,
                        trigger: str | None = TRIGGER, available_now: bool = False,
                        rules: TraceRules = DEFAULT_RULES, name: str | None = None) -> StreamingQuery:
    """Starts trace ingest over a record stream.

    Progress is checkpointed in `checkpoint`; a restart resumes after the last
    committed micro-batch, and a micro-batch run twice rewrites its own folder.
    """
    writer = (records.writeStream.foreachBatch(ingest_micro_batch(cells_root, rejects_root, rules))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def land_stream(stream: DataFrame, root: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame],
                trigger: str | None = TRIGGER, available_now: bool = False,
                preview_rows: int = 0) -> StreamingQuery:
    """Writes `transform(batch)` of every micro-batch into its own batch folder.

    With `preview_rows`, the first rows of each micro-batch are also shown.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(batch_folder(root, batch_id))
        if preview_rows:
            out.show(preview_rows, truncate=80)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def change_event_stream(records: DataFrame, root: str, checkpoint: str, trigger: str | None = TRIGGER,
                        available_now: bool = False, preview_rows: int = 10) -> StreamingQuery:
    """Extracts the data part of change events continuously, showing each batch's first rows."""
    return land_stream(records, root, checkpoint, change_event_extract, trigger, available_now, preview_rows)


def batch_preview(stream: DataFrame, root: str, checkpoint: str, n: int = 10, trigger: str | None = TRIGGER,
                  available_now: bool = False) -> StreamingQuery:
    """Keeps the first `n` records of each micro-batch, tagged with the batch id."""
    def first_rows(batch: DataFrame) -> DataFrame:
        return batch.limit(n)
    return land_stream(stream, root, checkpoint, first_rows, trigger, available_now)


def read_landed(spark, root: str) -> DataFrame:
    """Reads what a landing stream wrote, with its `batch_id` column."""
    return spark.read.parquet(root)

