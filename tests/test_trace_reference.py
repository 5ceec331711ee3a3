"""Spark trace ingest against the plain Python rules, over whole test tables."""

import json
import os

import pytest

from trace_reference import same_value, trace
from tracelake.operators.cells import trace_cells
from tracelake.operators.logs import trace_rejects
from tracelake.plans.ingest import framed_items
from tracelake.plans.trace_jobs import records as landed


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_cells_and_rejects_match_python(spark, data_dir, scale):
    recs = landed(spark, os.path.join(data_dir, scale))
    rows = [(r.topic, r.partition, r.offset, r.value) for r in recs.select("topic", "partition", "offset",
                                                                           "value").collect()]
    want_cells, want_rejects = trace(rows)
    framed = framed_items(recs)
    got_rejects = {tuple(r) for r in trace_rejects(framed).drop("timestamp").collect()}
    assert got_rejects == want_rejects
    got = {tuple(r[:7]): r[7] for r in trace_cells(framed).select(
        "topic", "partition", "offset", "kind", "flow_no", "family", "qualifier", "value").collect()}
    want = {c[:7]: c[7] for c in want_cells}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in got if not same_value(got[k], want[k])]
    assert bad == []


def test_flows_match_python(spark, data_dir):
    from collections import Counter

    from trace_reference import KINDS
    from tracelake.operators import flows as fl
    from tracelake.plans.ingest import flows_of_cells

    recs = landed(spark, os.path.join(data_dir, "odd"))
    rows = recs.select("topic", "partition", "offset", "timestamp", "value").collect()
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in rows}
    cells, _ = trace([(r.topic, r.partition, r.offset, r.value) for r in rows])
    rank = {k[0]: k[2] for k in KINDS}
    latest = {}
    for topic, part, off, kind, flow, family, q, v in cells:
        order = (times[(topic, part, off)], topic, part, off, rank[kind])
        key = (flow, family, q)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, v)
    flows = {}
    for (flow, family, q), (_, v) in latest.items():
        flows.setdefault(flow, {"app": {}, "partner": {}})[family][q] = v

    got = {r.flow_no: r for r in flows_of_cells(trace_cells(framed_items(recs))).collect()}
    assert set(got) == set(flows)
    for flow, maps in flows.items():
        r = got[flow]
        assert (r.app, r.partner) == (maps["app"], maps["partner"])
        assert (r.connector, r.date_time) == (maps["app"].get("req.connector"), maps["app"].get("req.dateTime"))

    split = {r.flow_no: (r.args, r.resp) for r in fl.flow_split_maps(spark.createDataFrame(list(got.values()))).collect()}
    for flow, maps in flows.items():
        args = {k[4:]: v for k, v in maps["app"].items() if k.startswith("req.")}
        resp = {k: v for k, v in maps["app"].items() if not k.startswith("req.")}
        resp.update(maps["partner"])
        assert split[flow] == (args, resp)

    outcomes = Counter((m["app"].get("req.connector"), m["app"].get("rep.returnCode")) for m in flows.values())
    got_outcomes = {(r.connector, r.return_code): r.flows
                    for r in fl.connector_outcomes(spark.createDataFrame(list(got.values()))).collect()}
    assert got_outcomes == dict(outcomes)


def test_hot_flows_match_python(spark, data_dir):
    from collections import Counter

    from tracelake.operators.flows import hot_flows

    base = os.path.join(data_dir, "sf0.01")
    items = Counter(f[0] for c, _, kind, f, pairs in _framed_python(spark, base) if pairs is not None)
    want = sorted(items.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    readable = framed_items(landed(spark, base), dedupe=False).filter("reason IS NULL")
    got = [(r.flow_no, r["items"]) for r in hot_flows(readable).collect()]
    assert got == want


def _framed_python(spark, base):
    from trace_reference import KINDS, frame, loads_object
    recs = landed(spark, base).select("topic", "partition", "offset", "timestamp", "value").collect()
    seen, out = set(), []
    for r in recs:
        c = (r.topic, r.partition, r.offset)
        v = r.value
        if c in seen or not (any(k[1] in v for k in KINDS) and "flowNo" in v
                             and "facePhoto" not in v and "backPhoto" not in v):
            continue
        seen.add(c)
        for kind, marker, *_ in KINDS:
            if marker in v:
                f = frame(v, kind, marker)
                pairs = loads_object(f[1]) if f and "=" not in f[0] else None
                out.append((c, r.timestamp, kind, f, pairs))
    return out


def test_item_reports_match_python(spark, data_dir):
    import datetime as dt
    from collections import Counter

    from trace_reference import CHILDREN, _get, _liftable, epoch_text, text_of
    from tracelake.plans import trace_jobs as tj

    base = os.path.join(data_dir, "sf0.01")
    items = _framed_python(spark, base)
    ok = [(c, kind, pairs) for c, _, kind, f, pairs in items if pairs is not None]

    want_times = {c: epoch_text(_get(p, "timestamp")) for c, k, p in ok if k == "app_request"}
    got_times = {tuple(r[:3]): r.date_time for r in tj.format_epoch_millis(spark, base).collect()}
    assert got_times == want_times

    drop, lift = {}, {}
    for c, k, p in ok:
        resp = _get(p, "response")
        if k != "app_response" or not (isinstance(resp, list) and all(isinstance(x, tuple) for x in resp)):
            continue
        for name, v in resp:
            if name != "encryptedData":
                drop[c + (name,)] = text_of(v)
        entries = []
        for ch in CHILDREN:
            entries += list(_liftable(_get(resp, ch)) or [])
        entries += [(n, v) for n, v in resp if not (n in CHILDREN and _liftable(v) is not None)]
        for name, v in entries:
            if v is not None:
                lift[c + ("rep." + name,)] = text_of(v)
    assert {tuple(r[:4]): r.value for r in tj.drop_keys(spark, base).collect()} == drop
    assert {tuple(r[:4]): r.value for r in tj.lift_keys(spark, base).collect()} == lift

    reasons = Counter()
    for c, ts, kind, f, pairs in items:
        reason = "bad_frame" if f is None else "bad_key" if "=" in f[0] else "bad_json" if pairs is None else None
        if reason:
            reasons[(ts.astimezone(dt.timezone.utc).date(), kind, reason)] += 1
    got = {(r.day, r.kind, r.reason): r["items"] for r in tj.reject_counts(spark, base).collect()}
    assert got == dict(reasons)


def test_flagship_search_matches_python(spark, data_dir):
    from tracelake.plans import trace_jobs as tj
    from tracelake.plans.ingest import flows_of_cells

    base = os.path.join(data_dir, "sf0.01")
    flows = flows_of_cells(trace_cells(framed_items(landed(spark, base)))).collect()
    want = []
    for f in sorted(flows, key=lambda r: r.flow_no):
        if f.connector == "loanApply" and f.date_time is not None and \
                "2024-06-08 00:00:00" <= f.date_time <= "2024-06-14 23:59:59":
            args = {k[4:]: v for k, v in f.app.items() if k.startswith("req.")}
            resp = {k: v for k, v in f.app.items() if not k.startswith("req.")}
            resp.update(f.partner)
            want.append((f.flow_no, args, resp))
    got = [(r.flow_no, r.args, r.resp) for r in tj.trace_search(spark, base).collect()]
    assert got == want and len(got) > 0
    js = {r.flow_no: json.loads(r.json) for r in tj.result_to_json(spark, base).collect()}
    assert js == {f: {"flow_no": f, "args": a, "resp": r} for f, a, r in want}


def test_exchange_choices_match_python(spark, data_dir):
    from trace_reference import loads_object
    from tracelake.plans import doc_jobs

    base = os.path.join(data_dir, "sf0.01")
    want = set()
    loaded = set()
    for r in spark.read.parquet(os.path.join(base, "exchange_docs.parquet")).collect():
        if loads_object(r.doc) is None:
            continue
        loaded.add(r.exchange_id)
        d = json.loads(r.doc)
        body = (((d.get("response") or {}).get("message") or {}).get("body") or {})
        qs = (((body.get("paperList") or {}).get("paper") or {}).get("questionList") or {}).get("question")
        for q in ([qs] if isinstance(qs, dict) else qs or []):
            cs = (q.get("choiceList") or {}).get("choice")
            for ch in ([cs] if isinstance(cs, dict) else cs or []):
                want.add((r.exchange_id, body.get("surveyCode"), q.get("questionId"), q.get("type"), q.get("content"),
                          ch.get("choiceId"), ch.get("choiceValue")))
    assert {r["_id"] for r in doc_jobs.exchange_doc_load(spark, base).collect()} == loaded
    got = {tuple(r) for r in doc_jobs.exchange_choices(spark, base).collect()}
    assert got == want


def test_partner_outcomes_and_latency_match_python(spark, data_dir):
    import datetime as dt
    from collections import Counter, defaultdict

    from trace_reference import _get, text_of
    from tracelake.plans import trace_jobs as tj
    from tracelake.plans.ingest import flows_of_cells

    base = os.path.join(data_dir, "sf0.01")
    flows = flows_of_cells(trace_cells(framed_items(landed(spark, base)))).collect()
    want = Counter((f.partner.get("req.method"), f.partner.get("rep.code")) for f in flows)
    got = {(r.method, r.code): r.flows for r in tj.partner_outcomes(spark, base).collect()}
    assert got == dict(want)

    first = defaultdict(dict)
    for c, ts, kind, f, pairs in _framed_python(spark, base):
        if pairs is None or kind not in ("app_request", "app_response"):
            continue
        key = (ts,) + c
        slot = first[f[0]]
        if kind not in slot or key < slot[kind][0]:
            slot[kind] = (key, text_of(_get(pairs, "call")) if kind == "app_request" else None)
    groups = defaultdict(list)
    for slot in first.values():
        if "app_request" in slot and "app_response" in slot and slot["app_response"][0][0] >= slot["app_request"][0][0]:
            req_ts, rsp_ts = slot["app_request"][0][0], slot["app_response"][0][0]
            day = req_ts.astimezone(dt.timezone.utc).date()
            groups[(slot["app_request"][1], day)].append((rsp_ts - req_ts).total_seconds() * 1000)
    got = {(r.connector, r.day): (r.flows, round(r.max_ms, 3)) for r in tj.flow_latency(spark, base).collect()}
    assert got == {k: (len(v), round(max(v), 3)) for k, v in groups.items()}


def test_stage_coverage_matches_python(spark, data_dir):
    from collections import Counter

    from tracelake.plans import trace_jobs as tj
    from tracelake.plans.ingest import flows_of_cells

    base = os.path.join(data_dir, "odd")
    flows = flows_of_cells(trace_cells(framed_items(landed(spark, base)))).collect()

    def has(m, prefix):
        return any(k.startswith(prefix) for k in m)

    want = Counter((has(f.app, "req."), has(f.app, "rep."), has(f.partner, "req."), has(f.partner, "rep."))
                   for f in flows)
    got = {tuple(r[:4]): r.flows for r in tj.flow_stage_coverage(spark, base).collect()}
    assert got == dict(want) and sum(got.values()) == len(flows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_batch_search_matches_brute_force(spark, data_dir, scale):
    import datetime as dt

    from tracelake.plans import trace_jobs as tj
    from tracelake.plans.ingest import flows_of_cells

    base = os.path.join(data_dir, scale)
    flows = flows_of_cells(trace_cells(framed_items(landed(spark, base)))).collect()
    want = set()
    for q in spark.read.parquet(os.path.join(base, "trace_queries.parquet")).collect():
        lower = q.min_date or (q.asked_at.astimezone(dt.timezone.utc)
                               - dt.timedelta(minutes=5)).strftime("%Y-%m-%d %H:%M:%S")
        for f in flows:
            if f.date_time is None or f.date_time < lower or (q.max_date and f.date_time > q.max_date):
                continue
            if all(not v or getattr(f, c) == v for c, v in (("connector", q.connector), ("uuid", q.uuid),
                                                             ("mobile", q.mobile))):
                want.add((q.query_id, f.flow_no))
    got = {(r.query_id, r.flow_no) for r in tj.trace_search_batch(spark, base).collect()}
    assert got == want and len(got) > 0


def test_reject_samples_match_python(spark, data_dir):
    import datetime as dt
    from collections import defaultdict

    from tracelake.plans import trace_jobs as tj

    base = os.path.join(data_dir, "sf0.01")
    groups = defaultdict(list)
    for c, ts, kind, f, pairs in _framed_python(spark, base):
        reason = "bad_frame" if f is None else "bad_key" if "=" in f[0] else "bad_json" if pairs is None else None
        if reason:
            groups[(ts.astimezone(dt.timezone.utc).date(), kind, reason)].append(c)
    want = {(g, c, i + 1) for g, cs in groups.items() for i, c in enumerate(sorted(cs)[:20])}
    got = {((r.day, r.kind, r.reason), (r.topic, r.partition, r.offset), r.sample)
           for r in tj.reject_samples(spark, base).collect()}
    assert got == want
