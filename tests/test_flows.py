"""Flow assembly, filters, search maps and the batch search (against brute force)."""

import datetime as dt
import itertools
import random

from tracelake.operators import flows as fl

FLOW_SCHEMA = ("flow_no string, connector string, uuid string, mobile string, date_time string, "
               "app map<string,string>, partner map<string,string>")


def _flows(spark, rows):
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def _flow(no, connector=None, uuid=None, mobile=None, date_time=None, app=None, partner=None):
    return (no, connector, uuid, mobile, date_time, app or {}, partner or {})


def test_filter_equal_ignores_empty(spark):
    df = _flows(spark, [_flow("a", "q", "u", "m"), _flow("b", "q", "u", None), _flow("c", "Q", "u", "m")])
    got = sorted(r.flow_no for r in fl.flow_filter_equal(df, "q", "u", "").collect())
    assert got == ["a", "b"]


def test_filter_time_bounds(spark):
    df = _flows(spark, [_flow("a", date_time="2024-01-02 00:00:00"), _flow("b", date_time=""),
                        _flow("c", date_time=None)])
    both = fl.flow_filter_time(df, "2024-01-02 00:00:00", "2024-01-02 00:00:00").collect()
    bare = fl.flow_filter_time(df, "2024-01-02 00:00:00", "2024-01-02").collect()
    assert [r.flow_no for r in both] == ["a"] and bare == []


def test_filter_recent(spark):
    df = _flows(spark, [_flow("a", date_time="2024-06-15 11:55:00"), _flow("b", date_time="2024-06-15 11:54:59"),
                        _flow("c", date_time="2024-06-15 11:59:00")])
    got = [r.flow_no for r in fl.flow_filter_recent(df, "2024-06-15 12:00:00", "2024-06-15 11:58:00").collect()]
    assert got == ["a"]


def test_split_maps_partner_wins(spark):
    df = _flows(spark, [_flow("a", app={"req.x": "1", "rep.returnCode": "00"},
                              partner={"rep.returnCode": "99", "req.y": "2"}),
                        _flow("b", app={"rep.cost": "3"})])
    got = {r.flow_no: (r.args, r.resp) for r in fl.flow_split_maps(df).collect()}
    assert got["a"] == ({"x": "1"}, {"rep.returnCode": "99", "req.y": "2"})
    assert got["b"] == ({}, {"rep.cost": "3"})


def test_assembly_keeps_flows_without_request(spark):
    cells = spark.createDataFrame(
        [("f1", "app", "rep.cost", "1"), ("f1", "partner", "rep.code", "2"), ("f2", "app", "req.connector", "c")],
        "flow_no string, family string, qualifier string, value string")
    got = {r.flow_no: r for r in fl.assemble_flows(cells).collect()}
    assert got["f1"].connector is None and got["f1"].app == {"rep.cost": "1"}
    assert got["f2"].connector == "c" and got["f2"].partner == {}


def test_flow_order_positions(spark):
    rows = [_flow(f"{i:03d}") for i in random.Random(3).sample(range(200), 200)]
    got = {r.flow_no: r.pos for r in fl.flow_order(_flows(spark, rows)).collect()}
    assert got == {f"{i:03d}": i + 1 for i in range(200)}


def _brute_search(flows, queries):
    out = set()
    for q, f in itertools.product(queries, flows):
        qid, conn, uuid, mobile, lo, hi, asked = q
        if f[4] is None:
            continue
        if not lo:
            lo = (asked - dt.timedelta(minutes=5)).strftime("%Y-%m-%d %H:%M:%S")
        ok = all(not v or f[i] == v for i, v in ((1, conn), (2, uuid), (3, mobile)))
        ok = ok and f[4] >= lo and (not hi or f[4] <= hi)
        if ok:
            out.add((qid, f[0]))
    return out


def test_search_batch_equals_brute_force(spark):
    rnd = random.Random(7)
    times = ["2024-06-0%d %02d:%02d:00" % (d, h, m) for d in range(1, 6) for h in (0, 12, 23) for m in (0, 30)]
    odd = ["", "soon", "2024-13-01 00:00:00", "9999", None]
    flows = [_flow(f"f{i}", rnd.choice(["a", "b", " A", None]), rnd.choice(["u1", "u2", None]),
                   rnd.choice(["m1", "", None]), rnd.choice(times + odd)) for i in range(120)]
    asked = dt.datetime(2024, 6, 3, 12, 2, tzinfo=dt.timezone.utc)
    queries = [(i, rnd.choice(["a", "b", "", None]), rnd.choice(["u1", None, ""]), rnd.choice(["m1", None]),
                rnd.choice(["2024-06-02 00:00:00", "2024-06-03", "", None, "abc"]),
                rnd.choice(["2024-06-04", "2024-06-04 12:00:00", None, ""]), asked) for i in range(40)]
    qdf = spark.createDataFrame(queries, "query_id bigint, connector string, uuid string, mobile string, "
                                         "min_date string, max_date string, asked_at timestamp")
    got = {(r.query_id, r.flow_no) for r in fl.search_batch(_flows(spark, flows), qdf).collect()}
    assert got == _brute_search(flows, queries)
