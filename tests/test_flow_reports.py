"""Timelines, the field catalog, shareable copies, row versions and unanswered calls against plain Python versions.

All log lines, events and secrets are made up for the tests.
"""

import datetime as dt
import hashlib
import hmac
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lines import SCHEMA, app_request, marker_line, record
from tracelake.operators import sharing
from tracelake.operators.flows import field_catalog
from tracelake.operators.timeline import flow_timeline
from tracelake.plans import trace_jobs
from tracelake.plans.mirror import keyed_changes, row_versions
from tracelake.sources.records import ENVELOPE_SCHEMA
from tracelake.streaming import unanswered

START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
SECRET = b"made up for this test only"
flow = lambda n: f"{n:036x}"


def test_timeline_of_a_busy_flow(spark):
    rng = random.Random(3)
    rows = [record(f"12:00 [exec] {rng.choice(['INFO', 'ERROR'])} x flowNo={flow(7)}", n, partition=n % 3, seconds=rng.randrange(900))
            for n in range(700)]
    rows += [record(f"no level flowNo={flow(1)} flowNo={flow(8).upper()}tail", 1000), record("] flowNo=" + "g" * 36, 1001),
             record("flowNo=" + "0" * 35, 1002), record(None, 1003), record(f"flowNo={'0' * 35}\n", 1004),
             record(f"]  respFromMucfc DeString flowNo={flow(9)}", 1005)]
    found = flow_timeline(spark.createDataFrame(rows + rows[:50], SCHEMA), stretch_seconds=60).collect()
    busy = sorted((r for r in found if r.flow_no == flow(7)), key=lambda r: r.pos)
    want = sorted(rows[:700], key=lambda r: (r[3], r[0], r[1], r[2]))
    assert [(r.pos, r.partition, r.offset) for r in busy] == [(n + 1, r[1], r[2]) for n, r in enumerate(want)]
    gaps = [int((b[3] - a[3]).total_seconds() * 1000) for a, b in zip(want, want[1:])]
    assert [r.elapsed_ms for r in busy] == [None, *gaps]
    others = {r.offset: (r.kind, r.level) for r in found if r.flow_no != flow(7)}
    assert others == {1000: ("other", None), 1005: ("partner_response", "")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_of_all_flows(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    cells = trace_jobs._merge_cells(spark, base)
    times, fields, flows = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in cells.select("flow_no", "family", "qualifier", F.unix_micros("timestamp").alias("at")).collect():
        times[r.flow_no, r.family, r.qualifier].append(r.at)
    for r in trace_jobs._flows(spark, base).collect():
        flows[r.connector] += 1
        for family in ("app", "partner"):
            for name, value in r[family].items():
                fields[r.connector, family, name].append((value, times[r.flow_no, family, name]))
    want = {key: (len(uses), flows[key[0]], len({value for value, _ in uses}), min(min(at) for _, at in uses), max(max(at) for _, at in uses))
            for key, uses in fields.items()}
    found = field_catalog(cells).withColumns({c: F.unix_micros(c) for c in ("first_at", "last_at")}).collect()
    assert {tuple(r)[:3]: (r.flows, r.connector_flows, r.distinct_values, r.first_at, r.last_at) for r in found} == want
    assert len(found) == len(want)


def test_shared_copy_hides_personal_values(spark):
    cells = [("f1", "app", "req.mobile", "13800000000"), ("f2", "partner", "req.phone", "13800000000"), ("f1", "app", "req.os", "ios"),
             ("f1", "app", "req.OS", "ios"), ("f1", "app", "rep.new", ""), ("f1", "app", "rep.name", "李 "), ("f2", "app", "rep.name", "李")]
    rows = spark.createDataFrame(cells, "flow_no string, family string, qualifier string, value string")
    for secret in (SECRET, SECRET * 5):
        name = lambda value: hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()
        want = [(f, fam, q, v, None) if q == "req.os" else (f, fam, q, None, name(v)) for f, fam, q, v in cells]
        assert sorted(map(str, map(tuple, sharing.shareable_cells(rows, secret).collect()))) == sorted(map(str, want))
    with pytest.raises(ValueError):
        sharing.shareable_cells(rows, b"short")


def test_row_versions_equal_the_rows_at_every_time(spark):
    rng = random.Random(4)
    events = []
    for offset in range(600):
        key = "hot" if offset % 2 else str(rng.randrange(12))
        row = {"id": key, "n": rng.choice(["1", "2", None]), **rng.choice([{}, {"note": None}])}
        kind = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "ALTER"])
        events.append((key, rng.randrange(400), offset, kind, row))
    records = [("log", 0, offset, START + dt.timedelta(minutes=at), None, json.dumps({"database": "loan", "table": "t", "type": kind, "data": row}))
               for _, at, offset, kind, row in events]
    records += records[:40] + [("log", 1, 0, START, None, '{"type":'), ("log", 1, 1, START, None, '{"database":"loan","table":"t","type":"INSERT","data":{"n":"1"}}')]
    rng.shuffle(records)
    want = []
    for key in {event[0] for event in events}:
        held, since = None, None
        by_time = {at: (kind, row) for k, at, _, kind, row in sorted(events, key=lambda e: e[1:3]) if k == key and kind != "ALTER"}
        for at, (kind, row) in sorted(by_time.items()):
            now = None if kind == "DELETE" else row
            if now != held:
                want += [(key, since, at, held)] if held else []
                held, since = now, at
        want += [(key, since, None, held)] if held else []
    versions = row_versions(keyed_changes(spark.createDataFrame(records, ENVELOPE_SCHEMA)))
    minute = lambda c: ((F.unix_micros(c) - int(START.timestamp()) * 1_000_000) / 60_000_000).cast("int")
    found = versions.select("id", minute("valid_from"), minute("valid_to"), "fields").collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {v[:2]: v[2:] for v in want} and len(found) == len(want)


def test_unanswered_calls_over_late_records_and_a_restart(spark, scratch, monkeypatch):
    rng = random.Random(5)
    request = lambda n, key, at: record(marker_line("requestToMucfc", '{"method":"m%d"}' % (n % 3) if n % 4 else "{}", flow(key)), n, seconds=at)
    response = lambda n, key, at: record(marker_line("respFromMucfc", '{"code":"0"}', flow(key)), n, seconds=at)
    rows = [rng.choice([request, response])(n, rng.choice([0, rng.randrange(1, 40)]), rng.randrange(1500)) for n in range(240)]
    rows += [request(300, 90, 0), response(301, 90, 60), request(302, 91, 5), response(303, 91, 66), request(304, 92, 9), response(305, 92, 8),
             request(306, 93, 1539), request(307, 94, 1540), record("noise", 308, seconds=1600), record(app_request("{}"), 309),
             record(marker_line("requestToMucfc", "{broken", flow(95)), 310)]
    rng.shuffle(rows)
    batches = [rows[:90], rows[90:170] + rows[:20], rows[170:]]

    def expected(seen):
        sent = {r[2]: (r[5][-36:], r[3], r[5]) for r in seen if "requestTo" in (r[5] or "") and "broken" not in r[5]}
        answers = [(r[5][-36:], r[3]) for r in seen if "respFrom" in r[5]]
        newest, wait = max(r[3] for r in seen), dt.timedelta(seconds=60)
        return {n: (key, None if "{}" in line else f"m{n % 3}") for n, (key, at, line) in sent.items()
                if newest - at > wait and not any(k == key and at <= t <= at + wait for k, t in answers)}

    def run():
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/in")
        unanswered.unanswered_call_stream(stream, f"{scratch}/out", available_now=True).awaitTermination(120)

    assert unanswered.current_reports(spark, f"{scratch}/out").count() == 0
    seen, before = [], {}
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if number == 1:  # stopped between the merge and the report
            with monkeypatch.context() as patch:
                patch.setattr(unanswered, "report_changes", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(Exception, match="stopped"):
                    run()
        run()
        seen += batch
        now = expected(seen)
        found = unanswered.current_reports(spark, f"{scratch}/out").collect()
        assert {r.offset: (r.flow_no, r.method) for r in found} == now and len(found) == len(now)
        changes = spark.read.parquet(f"{scratch}/out/changes/batch_id={number}").collect()
        assert sorted((r.offset, r.action) for r in changes) == sorted(
            [(n, "report") for n in now.keys() - before.keys()] + [(n, "withdraw") for n in before.keys() - now.keys()])
        before = now
    assert 306 in now and 307 not in now and 90 not in {int(key, 16) for key, _ in now.values()}
