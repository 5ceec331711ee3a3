"""Collection mutations, checked against a plain Python replay of the same changes."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tracelake.operators import documents as docs
from tracelake.operators.documents import FieldSpec

FIELDS = [FieldSpec("title", "title", "string"), FieldSpec("tags", "tags", "array<string>"),
          FieldSpec("stats.views", "stats_views", "bigint"), FieldSpec("flag", "flag", "bigint")]
COLL = "_id string, title string, tags array<string>, stats_views bigint, flag bigint"
CHANGES = "change_id bigint, doc_id string, op string, body string, path string, changed_at timestamp"
T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["title", "tags", "stats_views", "flag"]


def _python_replay(coll, changes):
    state = {d[0]: dict(zip(COLUMNS, d[1:])) for d in coll}
    for cid, doc, op, body, path, at in sorted(changes, key=lambda c: (c[5], c[0])):
        if doc is None:
            continue
        b = json.loads(body) if body else {}
        if op == "index":
            state[doc] = {"title": b.get("title"), "tags": b.get("tags"),
                          "stats_views": (b.get("stats") or {}).get("views"), "flag": b.get("flag")}
        elif op == "delete":
            state.pop(doc, None)
        elif doc in state:
            d = state[doc]
            if op == "update":
                for k in ("title", "tags", "flag"):
                    if k in b:
                        d[k] = b[k]
                if "stats" in b:
                    if b["stats"] is None:
                        d["stats_views"] = None
                    elif "views" in b["stats"]:
                        d["stats_views"] = b["stats"]["views"]
            elif op in ("set", "unset"):
                col = {"title": "title", "tags": "tags", "stats.views": "stats_views", "flag": "flag"}.get(path)
                if col:
                    d[col] = b.get("value") if op == "set" else None
    return {k: tuple(v[c] for c in COLUMNS) for k, v in state.items()}


def _random_changes(rnd, n):
    out = []
    for i in range(n):
        op = rnd.choice(["index", "update", "update", "set", "unset", "delete"])
        doc = rnd.choice(["1", "2", "3", "9", None])
        body, path = None, None
        if op == "index":
            body = json.dumps({"title": f"t{i}", "tags": ["a"]})
        elif op == "update":
            body = json.dumps(rnd.choice([{"title": f"u{i}"}, {"title": None}, {"stats": {"views": i}},
                                          {"tags": ["x", "y"]}, {}, {"stats": None}]))
        elif op == "set":
            path = rnd.choice(["title", "stats.views", "flag"])
            body = json.dumps({"value": f"s{i}" if path == "title" else i})
        elif op == "unset":
            path = rnd.choice(["title", "tags", "stats.views", "nosuch"])
        # Ties in change time are broken by change_id.
        out.append((i, doc, op, body, path, T0 + dt.timedelta(seconds=rnd.randrange(8))))
    return out


def test_apply_changes_equals_python_replay(spark):
    rnd = random.Random(11)
    coll = [("1", "a", ["p"], 5, None), ("2", "b", None, None, 1), ("3", None, [], 7, None)]
    for _ in range(6):
        changes = _random_changes(rnd, 25)
        got = docs.apply_changes(spark.createDataFrame(coll, COLL), spark.createDataFrame(changes, CHANGES), FIELDS)
        result = {r["_id"]: tuple(r[c] for c in COLUMNS) for r in got.collect()}
        assert result == _python_replay(coll, changes)


def test_upsert_replaces_whole_body(spark):
    coll = spark.createDataFrame([("1", "a", ["p"], 5, None)], COLL)
    ch = spark.createDataFrame([(1, "1", "index", '{"title":"t"}', None, T0)], CHANGES)
    got = docs.apply_changes(coll, ch, FIELDS).collect()
    assert [tuple(r) for r in got] == [("1", "t", None, None, None)]


def test_patch_null_and_unknown_id(spark):
    coll = spark.createDataFrame([("1", "a", ["p"], 5, None)], COLL)
    ch = spark.createDataFrame([(1, "1", "update", '{"title":null}', None, T0),
                                (2, "7", "update", '{"title":"x"}', None, T0)], CHANGES)
    got = docs.apply_changes(coll, ch, FIELDS, insert=False).collect()
    assert [tuple(r) for r in got] == [("1", None, ["p"], 5, None)]
    assert [r["_id"] for r in docs.unmatched_ids(coll, ch).collect()] == ["7"]


def test_delete_where_keeps_null(spark):
    coll = spark.createDataFrame([("1", 10), ("2", 11), ("3", None)], "_id string, age bigint")
    got = sorted(r["_id"] for r in docs.doc_delete_where(coll, F.col("age") < 11).collect())
    assert got == ["2", "3"]


def test_bulk_keyed_counts_and_latest(spark):
    from pyspark.sql import Observation
    rows = spark.createDataFrame([("1", "a", 1), ("1", "b", 2), (None, "c", 3)], "_id string, title string, seq long")
    obs = Observation("t")
    coll = spark.createDataFrame([], "_id string, title string")
    out = docs.doc_bulk_keyed(coll, rows, [FieldSpec("title", "title", "string")], ["seq"], obs).collect()
    assert [tuple(r) for r in out] == [("1", "b")]
    assert obs.get == {"loaded": 2, "rejected": 1}


def test_properties_upsert_idempotent_and_delete_partitions(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "4"]), st.one_of(st.none(), st.integers(-5, 50))),
                    min_size=1, max_size=8, unique_by=lambda t: t[0]),
           st.integers(-5, 50))
    def check(rows, bound):
        coll = spark.createDataFrame(rows, "_id string, age bigint")
        docs_df = spark.createDataFrame([("2", 7), ("9", 1)], "_id string, age bigint")
        once = docs.doc_upsert(coll, docs_df)
        twice = docs.doc_upsert(once, docs_df)
        assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
        kept = {r["_id"] for r in docs.doc_delete_where(coll, F.col("age") < bound).collect()}
        matched = {r["_id"] for r in coll.filter(F.col("age") < bound).collect()}
        assert kept.isdisjoint(matched) and kept | matched == {r[0] for r in rows}

    check()
