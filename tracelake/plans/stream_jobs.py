"""Stream jobs over landed record files, run until every record is processed.

Offline, the record stream is the landed Parquet table read as a file stream;
against a live cluster the same jobs take a Kafka stream from
`sources.records.record_stream`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import read_table, run_dir, stream_path
from ..sources.records import record_stream as open_stream
from ..streaming import ingest as st
from ..streaming import live_search, mirror, offset_counts, unanswered
from .ingest import CELL_COLUMNS, read_cells
from .mirror import DatabaseMirror
from .offset_jobs import COUNT_GROUP, COUNT_TOPICS

TRACE_TOPICS = ["app-gw-trace", "partner-gw-trace"]
BINLOG_TOPICS = ["loan-db-binlog"]
LIVE_SEARCH = {"uuid": "0123456789abcdef", "min_date": "2024-06-15 00:00:00"}


def _landed(base: str, table: str) -> str:
    return stream_path(os.path.join(base, f"{table}.parquet"))


def _trace_stream(spark: SparkSession, base: str) -> DataFrame:
    return open_stream(spark, TRACE_TOPICS, path=_landed(base, "log_records"))


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def trace_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams all trace records through ingest in five-second micro-batches; returns the cells."""
    root = run_dir(spark, "trace-stream")
    stream = open_stream(spark, TRACE_TOPICS, path=_landed(base, "log_records"))
    cells, rejects = os.path.join(root, "cells"), os.path.join(root, "rejects")
    _run(st.trace_ingest_stream(stream, cells, rejects, os.path.join(root, "_checkpoint")))
    return read_cells(spark, cells, dedupe=True).select(*CELL_COLUMNS)


def record_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the two trace topics, as delivered by the stream."""
    root = run_dir(spark, "record-stream")
    stream = open_stream(spark, TRACE_TOPICS, path=_landed(base, "log_records"))
    _run(st.land_stream(stream, os.path.join(root, "records"), os.path.join(root, "_checkpoint"),
                        lambda b: b))
    return spark.read.parquet(os.path.join(root, "records")).drop("batch_id")


def change_event_extract(spark: SparkSession, base: str) -> DataFrame:
    """The data part of every change event, streamed in five-second micro-batches."""
    root = run_dir(spark, "change-events")
    stream = open_stream(spark, BINLOG_TOPICS, path=_landed(base, "binlog_records"))
    _run(st.change_event_stream(stream, os.path.join(root, "events"), os.path.join(root, "_checkpoint")))
    # Copies of a replayed record are equal in every column but their batch folder.
    return spark.read.parquet(os.path.join(root, "events")).drop("batch_id").distinct()


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first ten records of each micro-batch of the trace stream."""
    root = run_dir(spark, "batch-preview")
    stream = open_stream(spark, TRACE_TOPICS, path=_landed(base, "log_records"))
    _run(st.batch_preview(stream, os.path.join(root, "preview"), os.path.join(root, "_checkpoint")))
    return spark.read.parquet(os.path.join(root, "preview"))


def live_trace_search(spark: SparkSession, base: str) -> DataFrame:
    """The calls of one device since 15 June 2024, answered from flows that the stream keeps current."""
    root = run_dir(spark, "live-search")
    _run(live_search.live_trace_search(_trace_stream(spark, base), root, LIVE_SEARCH))
    answer = live_search.stored_search(spark, root, LIVE_SEARCH)
    return answer if answer is not None else spark.createDataFrame([], "flow_no string, args map<string,string>, resp map<string,string>")


def database_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Every row that the loan database's tables hold after all change events."""
    root = run_dir(spark, "mirror")
    stream = open_stream(spark, BINLOG_TOPICS, path=_landed(base, "binlog_records"))
    _run(mirror.mirror_stream(stream, root))
    rows = DatabaseMirror(spark, os.path.join(root, "tables")).rows()
    return rows if rows is not None else spark.createDataFrame(
        [], "database string, table_name string, id string, fields map<string,string>")


def offset_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Records counted for group count-job from its stored offsets on, with the ledger they end at."""
    root = run_dir(spark, "offset-counts")
    commits = read_table(spark, base, "offset_ledger")
    _run(offset_counts.offset_count_stream(_trace_stream(spark, base), commits, COUNT_GROUP, COUNT_TOPICS, root))
    return offset_counts.current_ledger(spark, root).select("groupid", "topic", "partitions", "offset", "n")


def unanswered_partner_calls(spark: SparkSession, base: str) -> DataFrame:
    """Partner requests that got no response within a minute, after all trace records."""
    root = run_dir(spark, "unanswered-calls")
    _run(unanswered.unanswered_call_stream(_trace_stream(spark, base), root))
    return unanswered.current_reports(spark, root)


# Reference SQL (DuckDB, tables as views of the same names).
RECORD_STREAM_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM log_records
WHERE topic IN ('app-gw-trace', 'partner-gw-trace')
"""
