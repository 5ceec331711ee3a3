"""Framing, classification, rejects and cells on hand-made lines."""

from pyspark.sql import functions as F

from lines import SCHEMA, K, app_request, marker_line, record
from tracelake.operators.cells import trace_cells
from tracelake.operators.flows import latest_cells
from tracelake.plans.ingest import framed_items

GOLDEN = [
    (app_request('{"call":"apply","timestamp":"1704067200999","args":{"deviceInfo":{"uuid":"d1","os":"a"},'
                 '"body":{"mobile":"m1","os":"b"}}}'),
     {"app:req.dateTime": "2024-01-01 00:00:00", "app:req.connector": "apply", "app:req.uuid": "d1",
      "app:req.mobile": "m1", "app:req.os": "b"}),
    (app_request('{"call":"apply","timestamp":"soon","args":{"body":{"note":null}}}'),
     {"app:req.dateTime": "", "app:req.connector": "apply"}),
    (marker_line("responseToapp", '{"cost":12,"returnCode":"00","returnMsg":"ok","response":{"encryptedData":"x",'
                 '"idCardInfo":{"name":"a","city":"p"},"basicInfo":{"name":"b"},"city":"q","tags":[1,2]}}'),
     {"app:rep.cost": "12", "app:rep.returnCode": "00", "app:rep.returnMsg": "ok", "app:rep.name": "b",
      "app:rep.city": "q", "app:rep.tags": "[1,2]"}),
    (marker_line("requestToMucfc", '{"method":"outer","sign":"s","bizContent":{"amount":500,"method":"inner"}}'),
     {"partner:req.amount": "500", "partner:req.method": "outer", "partner:req.sign": "s"}),
    (marker_line("requestToMucfc", '{"method":"m","bizContent":"{\\"amount\\":7}"}'),
     {"partner:req.amount": "7", "partner:req.method": "m"}),
    (marker_line("respFromMucfc", '{"status":"ok","sign":"s","encryptKey":"x","extra":{"sign":"kept"}}'),
     {"partner:rep.status": "ok", "partner:rep.extra": '{"sign":"kept"}'}),
]

# Deliberately broken lines, made up for the test.
REJECTED = [
    (marker_line("respFromMucfc", '{"status":"ok","detail":"a long enough payload"}', key="null"), "bad_key"),
    (marker_line("respFromMucfc", '{"status":"ok"}', key="null"), "bad_frame"),
    (marker_line("responseToapp", '{"cost":'), "bad_json"),
    (marker_line("responseToapp", '{"cost":1}junk'), "bad_json"),
    (marker_line("responseToapp", '{"cost":1}') + "\r", "bad_json"),
    (app_request('{"call":"apply","timestamp":"1","args":{"body":{"link":"/p?a=1"}}}'), "bad_json"),
    ("INFO DeString flowNo", "bad_frame"),
]

FILTERED = [
    marker_line("responseToapp", '{"cost":1,"returnCode":"00","returnMsg":"backPhoto missing"}'),
    f"INFO heartbeat,flowNo={K}",
]


def _records(spark, values):
    return spark.createDataFrame([record(v, i) for i, v in enumerate(values)], SCHEMA)


def test_golden_cells(spark):
    for line, expected in GOLDEN:
        cells = latest_cells(trace_cells(framed_items(_records(spark, [line]))))
        got = {f"{r.family}:{r.qualifier}": r.value for r in cells.collect()}
        assert got == expected, line


def test_reject_reasons(spark):
    for line, reason in REJECTED:
        framed = framed_items(_records(spark, [line])).collect()
        assert [r.reason for r in framed] == [reason], line


def test_filtered_lines_are_not_rejects(spark):
    assert framed_items(_records(spark, FILTERED)).count() == 0


def test_two_markers_give_two_items(spark):
    # A made-up line holding an app response marker inside a partner response.
    line = marker_line("respFromMucfc", '{"note":"responseToapp seen","code":"1","pad":"xxxxxxxxxxxxxxxxxxxx"}')
    kinds = sorted(r.kind for r in framed_items(_records(spark, [line])).collect())
    assert kinds == ["app_response", "partner_response"]


def test_replayed_records_count_once(spark):
    line = GOLDEN[0][0]
    df = spark.createDataFrame([record(line, 5), record(line, 5), record(line, 6)], SCHEMA)
    cells = trace_cells(framed_items(df))
    assert cells.select("offset").distinct().count() == 2
    assert cells.groupBy("offset", "qualifier").count().filter(F.col("count") > 1).count() == 0


def test_later_record_wins_and_late_record_does_not(spark):
    first = app_request('{"call":"a","timestamp":"1","args":{"body":{"v":"old"}}}')
    second = app_request('{"call":"a","timestamp":"1","args":{"body":{"v":"new"}}}')
    # The second line lands at a later offset but carries an older timestamp: it is late.
    df = spark.createDataFrame([record(first, 1, seconds=10), record(second, 2, seconds=5)], SCHEMA)
    got = {r.qualifier: r.value for r in latest_cells(trace_cells(framed_items(df))).collect()}
    assert got["req.v"] == "old"


def test_latest_cells_ignore_input_order(spark):
    lines = [app_request(f'{{"call":"c{i}","timestamp":"{i}","args":{{}}}}') for i in range(6)]
    recs = [record(v, i, seconds=i % 3) for i, v in enumerate(lines)]
    a = latest_cells(trace_cells(framed_items(spark.createDataFrame(recs, SCHEMA)))).collect()
    b = latest_cells(trace_cells(framed_items(spark.createDataFrame(list(reversed(recs)), SCHEMA)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
