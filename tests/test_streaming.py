"""The stream gives the batch result for any micro-batch split, after a restart and a replay."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tracelake.operators.cells import trace_cells
from tracelake.operators.flows import FLOW_COLUMNS, latest_cells, trace_search
from tracelake.plans import stream_jobs
from tracelake.plans.ingest import CELL_COLUMNS, CELL_KEY, flows_of_cells, framed_items, read_cells
from tracelake.plans import ingest
from tracelake.plans.store import STORED, flow_store, latest_writes, merge_cells
from tracelake.plans.trace_jobs import records as landed
from tracelake.sources import keyed_table
from tracelake.sources.records import ENVELOPE_SCHEMA, record_stream
from tracelake.streaming.ingest import ingest_micro_batch, trace_ingest_stream
from tracelake.streaming.live_search import live_trace_search, stored_search

TOPICS = ["app-gw-trace", "partner-gw-trace"]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CELL_COLUMNS).collect())


def _batch_files(checkpoint, batch_id):
    """The files a file-stream micro-batch read, from the checkpoint's source log."""
    import json
    from urllib.parse import urlparse
    with open(os.path.join(checkpoint, "sources", "0", str(batch_id))) as f:
        entries = [json.loads(line) for line in f.read().splitlines()[1:] if line.strip()]
    return [urlparse(e["path"]).path for e in entries]


def _split_landing(spark, base, folder, parts):
    recs = landed(spark, base)
    recs.repartition(parts, "offset").write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_equals_batch_with_restart_and_replay(spark, base, scratch):
    batch = trace_cells(framed_items(landed(spark, base)))
    landing = os.path.join(scratch, "landing")
    files = _split_landing(spark, base, os.path.join(scratch, "all"), 4)
    os.makedirs(landing)
    cells, rejects, ckpt = (os.path.join(scratch, n) for n in ("cells", "rejects", "ckpt"))
    # First run sees half the files, one file per micro-batch; the restart sees the rest.
    for step in (files[:2], files[2:]):
        for f in step:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        stream = record_stream(spark, TOPICS, path=landing, max_per_trigger=1)
        q = trace_ingest_stream(stream, cells, rejects, ckpt, available_now=True)
        q.awaitTermination(300)
        assert q.exception() is None
    # Replaying micro-batch 0 over the files its source log recorded rewrites its own folder only.
    first = spark.read.schema(ENVELOPE_SCHEMA).parquet(*_batch_files(ckpt, 0))
    ingest_micro_batch(cells, rejects)(first.filter(F.col("topic").isin(*TOPICS)), 0)
    assert _rows(read_cells(spark, cells, dedupe=True)) == _rows(batch)


def test_flow_store_in_any_split_order_and_size(spark, base, scratch):
    """Batches arrive out of order and twice; small buckets make the store grow while it is filled."""
    cells = trace_cells(framed_items(landed(spark, base)))
    arriving = os.path.join(scratch, "arriving")
    cells.withColumn("batch_id", F.pmod(F.xxhash64("offset"), F.lit(3)).cast("int")).write.partitionBy("batch_id").parquet(arriving)
    store = flow_store(spark, os.path.join(scratch, "store"), rows_per_bucket=700)
    for batch in (1, 0, 2, 1):
        merge_cells(store, spark.read.parquet(arriving).filter(F.col("batch_id") == batch))
    key = ["flow_no", "family", "qualifier", "value"]
    assert sorted(map(tuple, store.read().select(*key).collect())) == sorted(map(tuple, latest_cells(cells).select(*key).collect()))
    flows = {r.flow_no: tuple(r) for r in flows_of_cells(cells).select(*FLOW_COLUMNS).collect()}
    found = store.read("flows").select(*FLOW_COLUMNS).collect()
    assert len(found) == len(flows) and {r.flow_no: tuple(r) for r in found} == flows
    assert len(store._buckets()) > 1 and len(os.listdir(os.path.join(scratch, "store"))) < 6
    merge_cells(store, spark.read.parquet(arriving).limit(0))
    assert store.read("flows").count() == len(flows)


def _stored_cells(spark, base, path):
    trace_cells(framed_items(landed(spark, base))).write.parquet(path)
    return spark.read.parquet(path)


def test_merges_shuffle_stored_cells_once(spark, base, scratch, monkeypatch):
    """Once for the cells, and not again to put them into buckets or to make flows of them."""
    cells, shuffles = _stored_cells(spark, base, f"{scratch}/cells"), []
    save = DataFrameWriter.parquet
    def counted(self, path, *args, **kw):
        shuffles.append(self._df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        save(self, path, *args, **kw)
    store = flow_store(spark, f"{scratch}/store")
    merge_cells(store, cells)
    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    merge_cells(store, cells)
    assert shuffles == [1, 0]


def test_merges_move_cells_compactly(spark, base, scratch):
    """Stored cells begin with what their neighbours share, and files are compressed well."""
    store = flow_store(spark, f"{scratch}/store")
    merge_cells(store, _stored_cells(spark, base, f"{scratch}/cells"))
    files = glob.glob(f"{scratch}/store/*/*/*/*.parquet")
    assert files and {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in files} == {"ZSTD"}
    packed = store._read(store._buckets(), "rows").schema[keyed_table.PACKED].dataType.elementType
    assert packed.names[-2:] == ["qualifier", "value"]


def test_stores_with_columns_in_another_order_are_merged(spark, base, scratch):
    """Some buckets keep their old files, so one read meets both orders."""
    cells, store = _stored_cells(spark, base, f"{scratch}/cells"), flow_store(spark, f"{scratch}/store")
    other_order = lambda rows: latest_writes(rows).select("flow_no", *reversed(STORED))
    store.merge(cells.select("flow_no", *reversed(STORED)), other_order)
    want = sorted(map(tuple, store.read().select("flow_no", *STORED).collect()))
    merge_cells(store, cells.filter(F.col("flow_no") == want[0][0]))
    assert len({bucket.folder for bucket in store._buckets()}) == 2
    assert sorted(map(tuple, store.read().select("flow_no", *STORED).collect())) == want


def test_a_large_first_merge_gets_more_buckets(spark, base, scratch):
    store = flow_store(spark, f"{scratch}/store", rows_per_bucket=200)
    merge_cells(store, _stored_cells(spark, base, f"{scratch}/cells"))
    assert store._buckets()[0].of > keyed_table.FIRST_BUCKETS


def test_buckets_keep_to_what_a_task_sorts_in_memory(spark, scratch):
    table = keyed_table.KeyedTable(spark, f"{scratch}/table", ["id"])
    table.merge(spark.range(4_100_000), lambda rows: rows.distinct())
    assert sum(bucket.rows for bucket in table._buckets()) == 4_100_000
    assert max(bucket.rows for bucket in table._buckets()) < 500_000


def test_crowded_flows_are_combined_first(spark, base, scratch, monkeypatch):
    """The stored cells meet one new row per cell of such a flow, however often it was written."""
    monkeypatch.setattr(keyed_table, "CROWDED_ROWS", 20)
    cells, store = _stored_cells(spark, base, f"{scratch}/cells"), flow_store(spark, f"{scratch}/store", flows=False)
    for _ in range(2):
        merge_cells(store, cells)
    key = ["flow_no", "family", "qualifier", "value"]
    assert sorted(map(tuple, store.read().select(*key).collect())) == sorted(map(tuple, latest_cells(cells).select(*key).collect()))


def test_copies_are_removed_in_bounded_tasks(spark, base, scratch, monkeypatch):
    want = _stored_cells(spark, base, f"{scratch}/cells/batch_id=0").distinct().count()
    _stored_cells(spark, base, f"{scratch}/cells/batch_id=1")
    monkeypatch.setattr(ingest, "CELLS_PER_TASK", 500)
    found = ingest.read_cells(spark, f"{scratch}/cells", dedupe=True)
    assert found.count() == want
    assert f", {-(-2 * want // 500)})" in found._jdf.queryExecution().executedPlan().toString()


def test_live_search_is_right_after_every_micro_batch(spark, base, scratch):
    """Each file is one micro-batch of a new run, so every answer also follows a restart."""
    search = {"connector": "loanApply", "min_date": "2024-06-01 00:00:00"}
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "live")
    os.makedirs(landing)
    files = _split_landing(spark, base, os.path.join(scratch, "all"), 3)
    for count, file in enumerate(files, 1):
        os.link(file, os.path.join(landing, os.path.basename(file)))
        query = live_trace_search(record_stream(spark, TOPICS, path=landing), root, search, available_now=True)
        query.awaitTermination(300)
        so_far = framed_items(spark.read.schema(ENVELOPE_SCHEMA).parquet(*files[:count]).filter(F.col("topic").isin(*TOPICS)))
        want = {r.flow_no: r for r in trace_search(flows_of_cells(trace_cells(so_far)), **search).collect()}
        assert {r.flow_no: r for r in stored_search(spark, root, search).collect()} == want
        assert {r.flow_no: r for r in spark.read.parquet(os.path.join(root, "answers", f"batch_id={count - 1}")).collect()} == want
    assert want and os.listdir(os.path.join(root, "cells")) == []


def test_streams_read_their_own_table_only(spark, base, scratch):
    """A table whose name begins like the one streamed is left alone."""
    landed(spark, base).limit(40).coalesce(1).write.parquet(os.path.join(scratch, "log_records.parquet"))
    landed(spark, base).write.parquet(os.path.join(scratch, "log_records.parquet.old"))
    assert stream_jobs.record_stream(spark, scratch).count() == 40


def test_cell_key_unique(spark, base):
    cells = trace_cells(framed_items(landed(spark, base)))
    assert cells.count() == cells.dropDuplicates(CELL_KEY).count()
