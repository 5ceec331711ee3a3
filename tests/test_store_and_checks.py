"""Rules that hold at any size and for odd input. The rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tracelake.functions.json import is_json_object
from tracelake.functions.time import epoch_millis_text
from tracelake.operators import documents, flows, search
from tracelake.plans import ingest


def test_text_after_an_object_is_found(spark):
    texts = {'{"a":1}': True, ' {"a":"]"} ': True, '{"a":1},0]xyz': False, '{"a":1},"x"]': False, '{"a":1} 0': False, '[{"a":1}]': False, "": False}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t")).collect()
    assert dict(map(tuple, found)) == texts


def test_leading_zeros_of_epoch_text(spark):
    rows = spark.createDataFrame([("0" * 30 + "1000",), ("-0",), ("9" * 25,), ("1000\n",)], "t string")
    assert [r[0] for r in rows.select(epoch_millis_text("t", "HH:mm:ss")).collect()] == ["00:00:01", "00:00:00", "", ""]


def some_flows(spark, n):
    rows = [(f"f{i}", "c%d" % (i % 3), f"u{i % 7}", "m", f"2024-06-{1 + i % 9:02d} 10:00:00", {}, {}) for i in range(n)]
    return spark.createDataFrame(rows, "flow_no string, connector string, uuid string, mobile string, date_time string, "
                                       "app map<string,string>, partner map<string,string>")


def test_open_ended_searches_stay_small(spark):
    queries = spark.createDataFrame([(i, "c1", None, None, "0001-01-01", "9999-12-31", dt.datetime(2024, 6, 1)) for i in range(20)],
                                    "query_id bigint, connector string, uuid string, mobile string, min_date string, max_date string, asked_at timestamp")
    assert flows.search_batch(some_flows(spark, 30), queries).count() == 200


def test_answers_of_similar_flows_lie_together(spark, monkeypatch):
    monkeypatch.setattr(flows, "SEARCHED_PER_TASK", 100)
    queries = spark.createDataFrame([(i, None, None, None, "2024", None, dt.datetime(2024, 6, 1)) for i in range(3)],
                                    "query_id bigint, connector string, uuid string, mobile string, min_date string, max_date string, asked_at timestamp")
    found = flows.search_batch(some_flows(spark, 300), queries).withColumn("task", F.spark_partition_id()).collect()
    places = [(r.task, int(r.flow_no[1:]) % 3, int(r.flow_no[1:]) % 9, r.flow_no) for r in found]
    assert len(places) == 900 and places == sorted(places) and len({p[0] for p in places}) > 1


def test_week_dates_are_text(spark, scratch):
    ingest.write_flows(some_flows(spark, 9), f"{scratch}/flows")
    stored = ingest.read_flows(spark, f"{scratch}/flows")
    assert flows.flow_filter_time(stored, "2024", "2024-W23-1").count() == 9


def test_written_flows_are_sorted(spark, scratch):
    ingest.write_flows(some_flows(spark, 300), f"{scratch}/flows")
    for folder, _, names in os.walk(f"{scratch}/flows"):
        for name in names:
            if name.endswith(".parquet"):
                rows = [(r.connector, r.uuid, r.mobile) for r in spark.read.parquet(f"{folder}/{name}").collect()]
                assert rows == sorted(rows)


def test_appended_ids_survive_other_splits(spark):
    fields = [documents.FieldSpec("title", "title", "string")]
    rows = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "title string")
    empty = documents.conform(rows.limit(0).withColumn("_id", F.lit("x")), fields)
    ids = lambda r: sorted(x._id for x in documents.doc_append(empty, r, fields).collect())
    assert ids(rows) == ids(rows.repartition(3)) and len(set(ids(rows))) == 4


def test_appended_ids_tell_times_apart_in_any_zone(spark):
    fields = [documents.FieldSpec("at", "at", "timestamp")]
    rows = spark.sql("SELECT timestamp_micros(1717200000000000 + 100 * id) AS at FROM range(3)")
    empty = documents.conform(rows.limit(0).withColumn("_id", F.lit("x")), fields)
    ids = lambda: {r._id for r in documents.doc_append(empty, rows, fields).collect()}
    utc = ids()
    assert len(utc) == 3
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert ids() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_search_with_a_condition_keeps_the_statistics(spark):
    coll = spark.createDataFrame([("1", "red fox", 1), ("2", "red red", 2), ("3", None, 3)], "_id string, content string, n int")
    every = {r._id: r.score for r in search.doc_search(coll, "content", ["red"]).collect()}
    some = search.doc_search(coll, "content", ["red"], where=F.col("n") < 2).collect()
    assert len(every) == 2 and [(r._id, r.score) for r in some] == [("1", pytest.approx(every["1"]))]
