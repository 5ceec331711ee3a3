"""Trace jobs over a folder of landed tables, one function per report or step.

Each job takes a session and the folder holding `log_records.parquet` (and the
other landed tables) and returns a DataFrame. Jobs that write tables write them
under a fresh folder in the session's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as cellops
from ..operators import devices
from ..operators import flows as flowops
from ..operators import logs, sharing, timeline
from ..session import drop_folder, read_table, run_dir
from ..sources.keyed_table import KeyedTable
from ..sources.records import read_records
from .ingest import (CELL_COLUMNS, REJECT_COLUMNS, flows_of_cells, framed_items, ingest_batch, read_cells,
                     read_flows, read_rejects, write_flows)
from .store import flow_store, merge_cells

# Search parameters of the standing reports.
SEARCH_CONNECTOR = "loanApply"
SEARCH_MIN_DATE = "2024-06-08 00:00:00"
SEARCH_MAX_DATE = "2024-06-14 23:59:59"
EQUAL_CONNECTOR = "queryCredit"
EQUAL_UUID = "0123456789abcdef"
EQUAL_MOBILE = ""
TIME_MIN_DATE = "2024-06-08 00:00:00"
TIME_MAX_DATE = "2024-06-14"
RECENT_NOW = "2024-06-15 12:00:00"
RECENT_MAX_DATE = "2024-06-15 11:58:00"


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, os.path.join(base, "log_records.parquet"))


def _framed(spark: SparkSession, base: str) -> DataFrame:
    return framed_items(records(spark, base))


def log_filter(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_filter(records(spark, base)).select("topic", "partition", "offset", "value")


def log_classify(spark: SparkSession, base: str) -> DataFrame:
    return (logs.log_classify(logs.log_filter(records(spark, base)))
            .select("topic", "partition", "offset", "kind", "rank"))


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_classify(logs.log_filter(records(spark, base)))


def log_frame_delimited(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_frame_delimited(_classified(spark, base))


def log_frame_marker(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_frame_marker(_classified(spark, base))


def flow_key_guard(spark: SparkSession, base: str) -> DataFrame:
    return logs.flow_key_guard(_framed(spark, base))


def trace_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Writes the rejects table and returns it."""
    path = os.path.join(run_dir(spark, "trace-rejects"), "rejects")
    logs.trace_rejects(_framed(spark, base)).write.mode("overwrite").parquet(path)
    return read_rejects(spark, path).select(*REJECT_COLUMNS)


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    return logs.reject_counts(logs.trace_rejects(_framed(spark, base)))


def format_epoch_millis(spark: SparkSession, base: str) -> DataFrame:
    return cellops.epoch_times(_framed(spark, base))


def drop_keys(spark: SparkSession, base: str) -> DataFrame:
    return cellops.drop_keys(_framed(spark, base))


def lift_keys(spark: SparkSession, base: str) -> DataFrame:
    return cellops.lift_keys(_framed(spark, base))


def app_request_cells(spark: SparkSession, base: str) -> DataFrame:
    return cellops.cells_of_kind(_framed(spark, base), "app_request")


def app_response_cells(spark: SparkSession, base: str) -> DataFrame:
    return cellops.cells_of_kind(_framed(spark, base), "app_response")


def partner_request_cells(spark: SparkSession, base: str) -> DataFrame:
    return cellops.cells_of_kind(_framed(spark, base), "partner_request")


def partner_response_cells(spark: SparkSession, base: str) -> DataFrame:
    return cellops.cells_of_kind(_framed(spark, base), "partner_response")


def trace_ingest_batch(spark: SparkSession, base: str) -> DataFrame:
    """Writes the cells and rejects tables of all landed records; returns the cells."""
    root = run_dir(spark, "trace-ingest")
    cells_path, rejects_path = os.path.join(root, "cells"), os.path.join(root, "rejects")
    ingest_batch(records(spark, base), cells_path, rejects_path)
    return read_cells(spark, cells_path).select(*CELL_COLUMNS)


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return cellops.trace_cells(_framed(spark, base))


def _merge_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells for latest-write consumers, which need no removal of replayed copies."""
    return cellops.trace_cells(framed_items(records(spark, base), dedupe=False))


def latest_cells(spark: SparkSession, base: str) -> DataFrame:
    return flowops.latest_cells(_merge_cells(spark, base))


def _flows(spark: SparkSession, base: str) -> DataFrame:
    return flows_of_cells(_merge_cells(spark, base))


def flow_assembly(spark: SparkSession, base: str) -> DataFrame:
    """Writes the flows table and returns it."""
    return _stored_flows(spark, base).select(*flowops.FLOW_COLUMNS)


def flow_scan(spark: SparkSession, base: str) -> DataFrame:
    """Reads back the stored flows table whole."""
    return flow_assembly(spark, base)


def _stored_flows(spark: SparkSession, base: str) -> DataFrame:
    """Writes the flows table and reads it back with its day partition column."""
    path = os.path.join(run_dir(spark, "flow-assembly"), "flows")
    write_flows(_flows(spark, base), path)
    return read_flows(spark, path)


def _written(rows: DataFrame, job: str) -> DataFrame:
    """The rows as a stored table, for jobs that read them more than once."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _heads(cells: DataFrame) -> DataFrame:
    """Flows with the searched columns alone, merged from the few cells that hold them."""
    searched = (F.col("family") == "app") & F.col("qualifier").isin(*flowops.SEARCH_COLUMNS.values())
    return flows_of_cells(cells.filter(searched))


def _search_heads(spark: SparkSession, base: str) -> DataFrame:
    return _heads(_merge_cells(spark, base))


def flow_filter_equal(spark: SparkSession, base: str) -> DataFrame:
    return (flowops.flow_filter_equal(_search_heads(spark, base), EQUAL_CONNECTOR, EQUAL_UUID, EQUAL_MOBILE)
            .select("flow_no", "connector", "uuid", "mobile"))


def flow_filter_time(spark: SparkSession, base: str) -> DataFrame:
    return (flowops.flow_filter_time(_search_heads(spark, base), TIME_MIN_DATE, TIME_MAX_DATE)
            .select("flow_no", "date_time"))


def flow_filter_recent(spark: SparkSession, base: str) -> DataFrame:
    return (flowops.flow_filter_recent(_search_heads(spark, base), RECENT_NOW, RECENT_MAX_DATE)
            .select("flow_no", "date_time"))


def flow_split_maps(spark: SparkSession, base: str) -> DataFrame:
    return flowops.flow_split_maps(_flows(spark, base))


def flow_order(spark: SparkSession, base: str) -> DataFrame:
    return flowops.flow_order(_flows(spark, base))


def trace_search(spark: SparkSession, base: str, flows_path: str | None = None) -> DataFrame:
    """Every loanApply call requested from 8 to 14 June 2024, in flow order.

    It reads the stored flows at `flows_path` if given. Otherwise it writes the
    cells once, finds the flows by their searched cells and merges all cells of
    those flows only.
    """
    search = {"connector": SEARCH_CONNECTOR, "min_date": SEARCH_MIN_DATE, "max_date": SEARCH_MAX_DATE}
    if flows_path:
        return flowops.trace_search(read_flows(spark, flows_path), **search)
    cells = _written(_merge_cells(spark, base), "search-cells")
    chosen = flowops.trace_search(_heads(cells), **search).select("flow_no")
    return flowops.trace_search(flows_of_cells(cells.join(chosen, "flow_no", "left_semi")), **search)


def result_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Writes the search results as JSON lines and returns them."""
    out = os.path.join(run_dir(spark, "trace-search-json"), "results")
    flowops.result_to_json(trace_search(spark, base)).select("json").write.mode("overwrite").text(out)
    written = spark.read.text(out)
    return written.select(F.get_json_object("value", "$.flow_no").alias("flow_no"), F.col("value").alias("json"))


def flow_stage_coverage(spark: SparkSession, base: str) -> DataFrame:
    return flowops.stage_coverage(_flows(spark, base))


def connector_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return flowops.connector_outcomes(_flows(spark, base))


def trace_queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trace_queries")


def trace_search_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every stored trace search request with the flows it selects."""
    return flowops.search_batch(_written(_search_heads(spark, base).drop("app", "partner"), "search-heads"),
                                trace_queries(spark, base))


ARRIVAL_BATCHES = 4


def _filled_store(spark: SparkSession, base: str, flows: bool = True) -> KeyedTable:
    """A flow store into which all cells were merged in batches, the first of them twice."""
    root = run_dir(spark, "flow-store")
    arrival = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(ARRIVAL_BATCHES)).cast("int")
    landing = os.path.join(root, "arriving")
    cells = _merge_cells(spark, base).withColumn("batch_id", arrival)
    cells.write.option("compression", "zstd").partitionBy("batch_id").parquet(landing)
    store = flow_store(spark, os.path.join(root, "store"), flows=flows)
    arriving = spark.read.parquet(landing)
    for batch in (*range(ARRIVAL_BATCHES), 0):
        merge_cells(store, arriving.filter(F.col("batch_id") == batch))
    drop_folder(spark, landing)
    return store


def flow_state_merge(spark: SparkSession, base: str) -> DataFrame:
    """The latest cells of every flow with the record that wrote them, merged batch by batch."""
    return _filled_store(spark, base).read().withColumnRenamed("timestamp", "written_at").select(
        *flowops.CELL_KEY, "value", "written_at", "topic", "partition", "offset", "kind")


def cell_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Writes cells into the flow store batch by batch and reads its cells."""
    return _filled_store(spark, base, flows=False).read().select(*flowops.CELL_KEY, "value")


def flow_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The stored flows, refreshed after each arriving batch of cells."""
    return _filled_store(spark, base).read("flows").select(*flowops.FLOW_COLUMNS)


def identity_links(spark: SparkSession, base: str) -> DataFrame:
    """Devices and phones grouped by the app requests that hold both."""
    items = framed_items(records(spark, base), dedupe=False)
    return devices.identity_links(cellops.request_fields(items, ["req.uuid", "req.mobile"]))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of every device. Producer retries, which differ in their offset only, are one call."""
    items = framed_items(records(spark, base), dedupe=False)
    calls = cellops.request_fields(items, ["req.uuid", "req.connector"])
    once = calls.select("topic", "timestamp", F.sha2("value", 256), "uuid", "connector").distinct()
    return devices.device_sessions(once)


def flow_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything logged for each flow in time order."""
    return timeline.flow_timeline(records(spark, base))


def trace_field_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The fields that flows carry per endpoint."""
    return flowops.field_catalog(_merge_cells(spark, base))


def shareable_traces(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """Writes a copy of all latest cells without personal values and returns it.

    Copies made with one secret can be joined with each other. Without a secret,
    a random one is used for this copy alone and then forgotten.
    """
    return _written(sharing.shareable_cells(latest_cells(spark, base), secret or secrets.token_bytes(32)), "shareable-traces")


# Reference SQL (DuckDB, tables as views of the same names) for timelines and the framing steps.
FLOW_TIMELINE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT left(string_split(value, 'flowNo=')[-1], 36) AS flow_no, "timestamp", topic, "partition", "offset",
    CASE regexp_extract(value, 'DeString|responseToapp|requestToMucfc|respFromMucfc')
      WHEN 'DeString' THEN 'app_request' WHEN 'responseToapp' THEN 'app_response'
      WHEN 'requestToMucfc' THEN 'partner_request' WHEN 'respFromMucfc' THEN 'partner_response' ELSE 'other' END AS kind,
    CASE WHEN regexp_matches(value, '\] [^ ]* ') THEN regexp_extract(value, '\] ([^ ]*) ', 1) END AS level
  FROM log_records WHERE contains(value, 'flowNo='))
SELECT flow_no, row_number() OVER w AS pos, "timestamp",
  (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) // 1000 AS elapsed_ms, kind, level, topic, "partition", "offset"
FROM lines WHERE regexp_full_match(flow_no, '[0-9A-Fa-f-]{36}')
WINDOW w AS (PARTITION BY flow_no ORDER BY "timestamp", topic, "partition", "offset")
"""

_KEPT = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
FROM log_records
WHERE (contains(value, 'DeString') OR contains(value, 'responseToapp')
       OR contains(value, 'requestToMucfc') OR contains(value, 'respFromMucfc'))
  AND contains(value, 'flowNo') AND NOT contains(value, 'facePhoto') AND NOT contains(value, 'backPhoto')
"""

_CLASSIFIED = f"""
WITH kept AS ({_KEPT})
SELECT topic, "partition", "offset", value, kind, rank, marker FROM kept,
  (VALUES ('app_request', 0, 'DeString'), ('app_response', 1, 'responseToapp'),
          ('partner_request', 2, 'requestToMucfc'), ('partner_response', 3, 'respFromMucfc')) AS k(kind, rank, marker)
WHERE contains(value, marker)
"""

LOG_FILTER_SQL = _KEPT

LOG_CLASSIFY_SQL = f"""
SELECT topic, "partition", "offset", kind, CAST(rank AS INTEGER) AS rank FROM ({_CLASSIFIED})
"""

LOG_FRAME_MARKER_SQL = f"""
WITH c AS ({_CLASSIFIED}),
w AS (SELECT *, length(value) AS n, instr(value, marker) + length(marker) + 1 AS s FROM c
      WHERE kind <> 'app_request')
SELECT topic, "partition", "offset", kind, right(value, 36) AS flow_no,
       substring(value, s, (n - 44) - s + 1) AS payload
FROM w WHERE n >= 36 AND n - 44 >= s
"""

LOG_FRAME_DELIMITED_SQL = f"""
WITH c AS ({_CLASSIFIED}),
p AS (SELECT *, string_split(value, '=') AS pieces FROM c WHERE kind = 'app_request')
SELECT topic, "partition", "offset", pieces[4] AS flow_no,
       substring(pieces[2], 2, length(pieces[2]) - 5) AS payload
FROM p WHERE len(pieces) >= 4 AND length(pieces[4]) > 0 AND length(pieces[2]) >= 5
"""

FLOW_KEY_GUARD_SQL = f"""
SELECT topic, "partition", "offset", 'app_request' AS kind, flow_no, NOT contains(flow_no, '=') AS key_ok
FROM ({LOG_FRAME_DELIMITED_SQL})
UNION ALL
SELECT topic, "partition", "offset", kind, flow_no, NOT contains(flow_no, '=') AS key_ok
FROM ({LOG_FRAME_MARKER_SQL})
"""


def hot_flows(spark: SparkSession, base: str) -> DataFrame:
    """The twenty flow numbers with the most readable trace items."""
    readable = framed_items(records(spark, base), dedupe=False).filter(F.col("reason").isNull())
    return flowops.hot_flows(readable)


def connector_latency(spark: SparkSession, base: str) -> DataFrame:
    """App response cost percentiles per endpoint."""
    return flowops.connector_latency(_flows(spark, base))


def partner_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Flows per partner method and partner response code."""
    return flowops.partner_outcomes(_flows(spark, base))


def flow_latency(spark: SparkSession, base: str) -> DataFrame:
    """Request-to-response time per endpoint and day."""
    readable = (framed_items(records(spark, base), dedupe=False)
                .filter(F.col("reason").isNull() & F.col("kind").isin("app_request", "app_response")))
    return flowops.flow_latency(cellops.with_parsed(readable))


def reject_samples(spark: SparkSession, base: str) -> DataFrame:
    """Up to twenty rejected items per day, kind and reason, for inspection."""
    return logs.reject_samples(logs.trace_rejects(_framed(spark, base)))
