"""Trace ingest: landed log records to a cells table and a rejects table.

The plan is: substring filter (narrow) -> one shuffle to drop records landed
twice -> classify, frame and parse (narrow) -> write. Framed items feed both
outputs, so they are persisted for the two writes and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators.cells import trace_cells
from ..operators.flows import REQUEST_DAY, assemble_flows, latest_cells, with_request_day
from ..operators.logs import DEFAULT_RULES, TraceRules, dedupe_records, frame_items, log_classify, log_filter, trace_rejects

CELL_COLUMNS = ["topic", "partition", "offset", "kind", "flow_no", "family", "qualifier", "value"]
CELL_KEY = ["topic", "partition", "offset", "kind", "qualifier"]
REJECT_COLUMNS = ["topic", "partition", "offset", "kind", "reason"]


PARSE_PARTITIONS = "tracelake.parse.partitions"
# Rows of which one task removes copies; more of them get more tasks than the session's setting.
LINES_PER_TASK = 50_000
CELLS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, per_task: int) -> int | None:
    """How many tasks keep to `per_task` rows each, or None if the session's shuffles have as many."""
    tasks = -(-rows.count() // per_task)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def framed_items(records: DataFrame, rules: TraceRules = DEFAULT_RULES, dedupe: bool = True,
                 parts: int | None = None) -> DataFrame:
    """Kept, de-duplicated, classified and framed items with their reject reason.

    With `dedupe=False` copies of a replayed record stay: the latest-write merge
    gives the same result either way, and skips a shuffle of all kept lines.
    A table that landed in a few large row groups is read by as few tasks. The
    caller can have its kept lines parsed in `parts` tasks, for which they are
    shuffled; the session setting tracelake.parse.partitions gives the default.
    """
    parts = parts or int(records.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    kept = log_filter(records, rules, dedupe and not parts)
    if parts:
        kept = kept.repartition(parts, "topic", "partition", "offset")
        kept = dedupe_records(kept) if dedupe else kept
    return frame_items(log_classify(kept, rules), rules)


def ingest_batch(records: DataFrame, cells_path: str, rejects_path: str,
                 rules: TraceRules = DEFAULT_RULES) -> None:
    """Writes the cells and rejects of `records`, replacing earlier output.

    A rerun writes the same rows, so repeating the job changes nothing.
    """
    framed = framed_items(records, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trace_cells(framed, rules).write.mode("overwrite").parquet(cells_path)
        trace_rejects(framed).write.mode("overwrite").parquet(rejects_path)
    finally:
        framed.unpersist()


def read_cells(spark: SparkSession, path: str, dedupe: bool = False) -> DataFrame:
    """Reads a cells table.

    A store written by a stream may hold a record twice when a replay landed it
    in two micro-batches; `dedupe` then keeps one copy per cell key. Latest-write
    readers do not need it, since copies are equal in value and write order.
    """
    df = spark.read.parquet(path)
    if not dedupe:
        return df
    # Copies differ only in the batch folder they landed in, so a distinct over
    # the other columns removes them with a hash aggregate. Its memory grows with
    # the rows of a task.
    tasks = tasks_for(df, CELLS_PER_TASK)
    df = df.drop("batch_id")
    return (df.repartition(tasks, "topic", "partition", "offset") if tasks else df).distinct()


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Reads a rejects table (coordinates, kind, reason and record time); copies count once."""
    return spark.read.parquet(path).drop("batch_id").distinct()


def flows_of_cells(cells: DataFrame) -> DataFrame:
    """Flow rows from cells: latest write per cell, then one row per flow."""
    return assemble_flows(latest_cells(cells))


def write_flows(flows: DataFrame, path: str) -> None:
    """Writes flows partitioned by request day, sorted by the search columns.

    Rows of a day go to few tasks of bounded size, and the day leads the sort, as
    the writer would otherwise sort again by the day alone.
    The day partition lets text time bounds prune partitions; sorting inside
    files by connector, uuid and mobile gives Parquet row-group statistics that
    skip row groups for equality searches.
    """
    (with_request_day(flows).hint("rebalance", REQUEST_DAY)
     .sortWithinPartitions(REQUEST_DAY, "connector", "uuid", "mobile")
     .write.mode("overwrite").partitionBy(REQUEST_DAY).parquet(path))


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored flows table, keeping its `request_day` partition column."""
    return spark.read.parquet(path)
