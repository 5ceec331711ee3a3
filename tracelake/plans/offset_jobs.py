"""Offset jobs: batch counts, consumed ranges, resume, commit and lag reports.

The offset ledger lives as a Parquet commit history. A job that commits writes
its output first and then a new ledger version to a fresh folder, so a restart
before the commit replays the same batches with the same results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import offsets as off
from ..session import read_table, run_dir
from ..sources.records import read_records

TRACE_GROUP = "trace-ingest"
TRACE_TOPICS = ["app-gw-trace", "partner-gw-trace"]
COUNT_GROUP = "count-job"
COUNT_TOPICS = ["app-gw-trace"]
BINLOG_GROUP = "binlog-sync"
BINLOG_TOPICS = ["loan-db-binlog"]


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, os.path.join(base, "log_records.parquet"))


def _binlog(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, os.path.join(base, "binlog_records.parquet"))


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "offset_ledger")


def batch_count(spark: SparkSession, base: str) -> DataFrame:
    return off.batch_count(_logs(spark, base))


def offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    return off.offset_ranges(_logs(spark, base))


def resume_from_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Records group trace-ingest reads from its commits; the loss report is written beside."""
    read, loss = off.resume_from_offsets(_logs(spark, base), _ledger(spark, base), TRACE_GROUP, TRACE_TOPICS)
    loss.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "resume"), "possible_loss"))
    return off.distinct_coordinates(read)


def commit_ledger(ledger: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Writes the next ledger version: the appended commit history and the current ledger.

    Returns the current ledger as written (one row per group and topic partition).
    """
    spark = ledger.sparkSession
    off.append_commits(ledger, commits).write.mode("overwrite").parquet(os.path.join(root, "ledger_history"))
    off.upsert_ledger(ledger, commits).write.mode("overwrite").parquet(os.path.join(root, "ledger"))
    return spark.read.parquet(os.path.join(root, "ledger"))


def offsets_advance(spark: SparkSession, base: str) -> DataFrame:
    """Consumes the records after group trace-ingest's commits as one batch, then commits their end.

    The batch's output (the consumed coordinates) is written before the ledger.
    """
    root = run_dir(spark, "offsets-advance")
    ledger = _ledger(spark, base)
    read, _ = off.resume_from_offsets(_logs(spark, base), ledger, TRACE_GROUP, TRACE_TOPICS)
    consumed = os.path.join(root, "consumed")
    off.distinct_coordinates(read).write.mode("overwrite").parquet(consumed)
    stored = off.latest_commits(ledger, TRACE_GROUP, TRACE_TOPICS)
    commits = off.offsets_advance(stored, spark.read.parquet(consumed), TRACE_GROUP)
    current = commit_ledger(ledger, commits, root)
    return current.filter((F.col("groupid") == TRACE_GROUP) & F.col("topic").isin(*TRACE_TOPICS))


def offsets_replay_point(spark: SparkSession, base: str) -> DataFrame:
    recs = _logs(spark, base).filter(F.col("topic").isin(*TRACE_TOPICS))
    return off.offsets_replay_point(recs, TRACE_GROUP)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    records = _logs(spark, base).unionByName(_binlog(spark, base))
    return off.consumer_lag(_ledger(spark, base), records)


def tracked_count(records: DataFrame, ledger: DataFrame, group: str, topics: list[str],
                  counts_path: str, ledger_path: str) -> DataFrame:
    """Counts the records read since the last commit per batch, then commits.

    The counts are written before the new ledger version, so a failure between
    the two recounts the same batches with the same numbers.
    """
    read, _ = off.resume_from_offsets(records, ledger, group, topics)
    read = read.select(*off.COORDS)
    off.batch_count(read).write.mode("overwrite").parquet(counts_path)
    stored = off.latest_commits(ledger, group, topics)
    commits = off.offsets_advance(stored, read, group)
    commit_ledger(ledger, commits, ledger_path)
    return records.sparkSession.read.parquet(counts_path)


def offset_tracked_count(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "tracked-count")
    return tracked_count(_logs(spark, base), _ledger(spark, base), COUNT_GROUP, COUNT_TOPICS,
                         os.path.join(root, "counts"), os.path.join(root, "ledger"))


def replay_job(records: DataFrame, ledger: DataFrame, group: str, topics: list[str],
               ranges_path: str, ledger_path: str) -> DataFrame:
    """Reports the ranges read since the last commit and stores a replay point."""
    read, _ = off.resume_from_offsets(records, ledger, group, topics)
    read = read.select(*off.COORDS)
    off.offset_ranges(read).write.mode("overwrite").parquet(ranges_path)
    # Partitions without read records keep their commit: only read ones get a new row.
    points = off.offsets_replay_point(read, group)
    commit_ledger(ledger, points, ledger_path)
    return records.sparkSession.read.parquet(ranges_path)


def offset_replay_job(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "replay-job")
    return replay_job(_binlog(spark, base), _ledger(spark, base), BINLOG_GROUP, BINLOG_TOPICS,
                      os.path.join(root, "ranges"), os.path.join(root, "ledger"))


def missing_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Runs of records that never landed, in the trace topics and the change stream."""
    logs = _logs(spark, base).filter(F.col("topic").isin(*TRACE_TOPICS))
    return off.missing_offsets(logs.unionByName(_binlog(spark, base).filter(F.col("topic").isin(*BINLOG_TOPICS))))


# Reference SQL (DuckDB, tables as views of the same names).
_LATEST_COMMITS = """
SELECT groupid, topic, partitions, "offset" AS committed FROM (
  SELECT *, row_number() OVER (PARTITION BY groupid, topic, partitions
                               ORDER BY updated_at DESC, "offset" DESC) AS rn
  FROM offset_ledger) WHERE rn = 1
"""

BATCH_COUNT_SQL = """
SELECT "offset" // 500 AS batch_id, count(*) AS n
FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records) GROUP BY 1
"""

OFFSET_RANGES_SQL = """
SELECT "offset" // 500 AS batch_id, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM log_records GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
WITH latest AS ({_LATEST_COMMITS}),
ends AS (SELECT topic, "partition" AS partitions, max("offset") + 1 AS end_offset FROM (
           SELECT topic, "partition", "offset" FROM log_records
           UNION ALL SELECT topic, "partition", "offset" FROM binlog_records) GROUP BY ALL),
pairs AS (SELECT DISTINCT groupid, topic FROM offset_ledger)
SELECT p.groupid, p.topic, e.partitions, l.committed, e.end_offset, e.end_offset - l.committed AS lag
FROM pairs p JOIN ends e ON e.topic = p.topic
LEFT JOIN latest l ON l.groupid = p.groupid AND l.topic = p.topic AND l.partitions = e.partitions
"""

_TRACE_READ = f"""
WITH latest AS (SELECT * FROM ({_LATEST_COMMITS})
                WHERE groupid = 'trace-ingest' AND topic IN ('app-gw-trace', 'partner-gw-trace')),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records
         WHERE topic IN ('app-gw-trace', 'partner-gw-trace'))
SELECT r.topic, r."partition", r."offset" FROM recs r
LEFT JOIN latest l ON l.topic = r.topic AND l.partitions = r."partition"
WHERE l.committed IS NULL OR r."offset" >= l.committed
"""

RESUME_FROM_OFFSETS_SQL = _TRACE_READ

OFFSETS_ADVANCE_SQL = f"""
WITH latest AS (SELECT * FROM ({_LATEST_COMMITS})
                WHERE groupid = 'trace-ingest' AND topic IN ('app-gw-trace', 'partner-gw-trace')),
ends AS (SELECT topic, "partition" AS partitions, max("offset") + 1 AS until_offset
         FROM ({_TRACE_READ}) GROUP BY ALL)
SELECT 'trace-ingest' AS groupid, coalesce(l.topic, e.topic) AS topic,
       coalesce(l.partitions, e.partitions) AS partitions, greatest(l.committed, e.until_offset) AS "offset"
FROM latest l FULL JOIN ends e ON l.topic = e.topic AND l.partitions = e.partitions
"""

OFFSETS_REPLAY_POINT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "offset" // 500 AS b FROM log_records
           WHERE topic IN ('app-gw-trace', 'partner-gw-trace')),
g AS (SELECT max(b) AS mb FROM r),
p AS (SELECT topic, "partition", max("offset") + 1 AS u,
             min("offset") FILTER (WHERE b = (SELECT mb FROM g)) AS f
      FROM r GROUP BY ALL)
SELECT 'trace-ingest' AS groupid, topic, "partition" AS partitions, coalesce(f, u) AS "offset" FROM p
"""


def offset_loss_report(spark: SparkSession, base: str) -> DataFrame:
    """Commits of every group that point before the earliest retained record."""
    records = _logs(spark, base).unionByName(_binlog(spark, base))
    return off.offset_loss_report(_ledger(spark, base), records)


OFFSET_LOSS_REPORT_SQL = f"""
WITH latest AS ({_LATEST_COMMITS}),
ends AS (SELECT topic, "partition" AS partitions, min("offset") AS earliest FROM (
           SELECT topic, "partition", "offset" FROM log_records
           UNION ALL SELECT topic, "partition", "offset" FROM binlog_records) GROUP BY ALL)
SELECT l.groupid, l.topic, l.partitions, l.committed, e.earliest, e.earliest - l.committed AS lost
FROM latest l JOIN ends e ON e.topic = l.topic AND e.partitions = l.partitions
WHERE l.committed < e.earliest
"""

MISSING_OFFSETS_SQL = """
SELECT topic, "partition", before + 1 AS from_offset, "offset" AS until_offset, before_at, after_at FROM (
  SELECT topic, "partition", "offset", "timestamp" AS after_at,
         lag("offset") OVER w AS before, lag("timestamp") OVER w AS before_at
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records
        WHERE topic IN ('app-gw-trace', 'partner-gw-trace')
        UNION SELECT topic, "partition", "offset", "timestamp" FROM binlog_records WHERE topic = 'loan-db-binlog')
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE "offset" > before + 1
"""
