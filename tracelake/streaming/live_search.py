"""Trace search over a live log stream: each micro-batch is stored, merged into its flows and searched."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.flows import trace_search
from ..operators.logs import DEFAULT_RULES, TraceRules
from ..plans.store import flow_store, merge_cells
from ..session import drop_folder
from .ingest import TRIGGER, batch_folder, ingest_micro_batch


def stored_search(spark: SparkSession, root: str, search: dict) -> DataFrame | None:
    """The answer of a trace search from the flows stored under `root`; None while there are none."""
    flows = flow_store(spark, os.path.join(root, "store")).read("flows")
    return trace_search(flows, **search) if flows is not None else None


def live_trace_search(records: DataFrame, root: str, search: dict, trigger: str | None = TRIGGER,
                      available_now: bool = False, rules: TraceRules = DEFAULT_RULES) -> StreamingQuery:
    """Keeps the flows under `root` current and writes the answer of `search` after each micro-batch.

    A micro-batch's cells land in a folder of their own, are merged into the
    store and then removed, so past micro-batches leave no small files. A
    micro-batch that runs again after a stop lands and merges the same cells,
    which changes nothing. Answers lie in `answers/batch_id=N`.
    """
    spark = records.sparkSession
    cells, rejects = os.path.join(root, "cells"), os.path.join(root, "rejects")
    store, land = flow_store(spark, os.path.join(root, "store")), ingest_micro_batch(cells, rejects, rules)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        merge_cells(store, spark.read.parquet(batch_folder(cells, batch_id)))
        drop_folder(spark, batch_folder(cells, batch_id))
        answer = stored_search(spark, root, search)
        if answer is not None:
            answer.write.mode("overwrite").parquet(batch_folder(os.path.join(root, "answers"), batch_id))

    writer = records.writeStream.foreachBatch(refresh).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
