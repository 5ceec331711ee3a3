"""The flow store: every flow's latest cells with their write order, and the flows made of them.

Cells arrive in batches, in any split and order. Merging a batch reads only the
stored cells of the buckets it touches, never earlier batches, which can be
deleted once merged. Each merge stores cells and flows together, so a search
sees all flows as of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flows import CELL_KEY, REQUEST_DAY, WRITE_ORDER, flows_of_arrays, with_request_day
from ..sources.keyed_table import PACKED, ROWS_PER_BUCKET, KeyedTable

WRITE = ["timestamp", "topic", "partition", "offset", "kind", "rank", "pos"]
# A stored cell's columns. Those equal in all cells of a log line come first: neighbours
# then begin alike, by which a shuffle compresses them better.
STORED = ["timestamp", "topic", "partition", "offset", "kind", "rank", "family", "pos", "qualifier", "value"]


def latest_writes(cells: DataFrame) -> DataFrame:
    """The last write of every (flow_no, family, qualifier), with the record it came from."""
    # Writes equal in their order are copies, so the columns after it never decide.
    last = F.max(F.struct(*WRITE_ORDER, "kind", "value")).alias("last")
    found = cells.groupBy(*CELL_KEY).agg(last).select(*CELL_KEY, *[F.col("last")[c].alias(c) for c in ("value", *WRITE)])
    return found.select("flow_no", *STORED)


def _flows(stored: DataFrame) -> DataFrame:
    """One row per flow with its request day, by which searches skip most of a bucket's file."""
    return with_request_day(flows_of_arrays(stored, PACKED))


def flow_store(spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET, flows: bool = True) -> KeyedTable:
    """The store at `path`: latest cells as its rows and, unless `flows` is false, one row per flow in its view `flows`."""
    views = {"flows": (_flows, [REQUEST_DAY, "uuid"])} if flows else {}
    return KeyedTable(spark, path, ["flow_no"], views, rows_per_bucket, packed=True)


def merge_cells(store: KeyedTable, cells: DataFrame) -> None:
    """Merges one stored batch of cells; an older write, or a batch merged before, changes nothing."""
    store.merge(cells.select("flow_no", *STORED), latest_writes)
