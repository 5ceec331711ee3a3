"""Document jobs over whole test tables, against a plain Python replay of the same rules."""

import json
import math
import os
import re

import pytest

from tracelake.plans import doc_jobs

COLS = ["document_id", "title", "content", "author", "tags", "stats_views", "flag"]
PATHS = {"title": "title", "tags": "tags", "stats.views": "stats_views", "flag": "flag", "author": "author",
         "content": "content", "document_id": "document_id"}


def _collection(spark, base):
    rows = spark.read.parquet(os.path.join(base, "articles.parquet")).collect()
    latest = {}
    for r in rows:
        if r["_id"] is not None and (r["_id"] not in latest or r.seq > latest[r["_id"]].seq):
            latest[r["_id"]] = r
    return {k: {"document_id": r.document_id, "title": r.title, "content": r.content, "author": r.author,
                "tags": list(r.tags) if r.tags is not None else None, "stats_views": None, "flag": None}
            for k, r in latest.items()}


def _changes(spark, base, ops):
    rows = spark.read.parquet(os.path.join(base, "doc_changes.parquet")).collect()
    return sorted((r for r in rows if r.op in ops and r.doc_id is not None), key=lambda r: (r.changed_at, r.change_id))


def _replay(state, changes):
    for c in changes:
        body = json.loads(c.body) if c.body else {}
        if c.op == "index":
            state[c.doc_id] = {k: None for k in COLS}
            for k in ("document_id", "title", "content"):
                state[c.doc_id][k] = body.get(k)
        elif c.op == "delete":
            state.pop(c.doc_id, None)
        elif c.doc_id in state:
            d = state[c.doc_id]
            if c.op == "update":
                for k, v in body.items():
                    if k == "stats":
                        if v is None:
                            d["stats_views"] = None
                        elif "views" in v:
                            d["stats_views"] = v["views"]
                    elif k in PATHS:
                        d[PATHS[k]] = v
            elif c.op == "set" and c.path in PATHS:
                d[PATHS[c.path]] = body.get("value")
            elif c.op == "unset" and c.path in PATHS:
                d[PATHS[c.path]] = None
    return state


def _rows(df, cols):
    return {r["_id"]: tuple(list(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in df.collect()}


def _want(state, cols):
    return {k: tuple(v[c] for c in cols) for k, v in state.items()}


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_change_replay(spark, base):
    want = _replay(_collection(spark, base), _changes(spark, base, {"index", "update", "set", "unset", "delete"}))
    assert _rows(doc_jobs.doc_change_replay(spark, base), COLS) == _want(want, COLS)


def test_patch_set_unset(spark, base):
    cols = COLS[:6]
    assert _rows(doc_jobs.doc_patch(spark, base), cols) == _want(
        _replay(_collection(spark, base), _changes(spark, base, {"update"})), cols)
    assert _rows(doc_jobs.doc_remove_field(spark, base), cols) == _want(
        _replay(_collection(spark, base), _changes(spark, base, {"unset"})), cols)
    set_cols = ["title", "stats_views", "flag"]
    assert _rows(doc_jobs.doc_set_field(spark, base), set_cols) == _want(
        _replay(_collection(spark, base), _changes(spark, base, {"set"})), set_cols)


def test_upsert(spark, base):
    cols = ["document_id", "title", "content"]
    assert _rows(doc_jobs.doc_upsert(spark, base), cols) == _want(
        _replay(_collection(spark, base), _changes(spark, base, {"index"})), cols)


def _tokens(text):
    return re.findall(r"[㐀-䶿一-鿿\U00020000-\U0003134f]|[^\W_㐀-䶿一-鿿"
                      r"\U00020000-\U0003134f]+", text.lower()) if text else []


def test_tokenize_term_match(spark, base):
    coll = _collection(spark, base)
    toks = {k: _tokens(v["title"]) for k, v in coll.items()}
    got = {r["_id"]: list(r.tokens) for r in doc_jobs.doc_tokenize(spark, base).collect()}
    assert got == toks
    assert {r["_id"] for r in doc_jobs.doc_term(spark, base).collect()} == {k for k, t in toks.items() if "hocea" in t}
    assert {r["_id"] for r in doc_jobs.doc_match(spark, base).collect()} == {
        k for k, t in toks.items() if {"hocea", "瑊"} & set(t)}


def _bm25(docs, terms):
    toks = {k: _tokens(t) for k, t in docs.items()}
    n_docs, avgdl = len(toks), sum(len(t) for t in toks.values()) / len(toks)
    scores = {}
    for t in terms:
        n = sum(1 for tk in toks.values() if t in tk)
        idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
        for k, tk in toks.items():
            tf = tk.count(t)
            if tf:
                scores[k] = scores.get(k, 0.0) + idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(tk) / avgdl))
    return scores


def test_search(spark, base):
    coll = _collection(spark, base)
    scores = _bm25({k: v["content"] for k, v in coll.items()}, ["hocea", "dea", "瑊", "紆"])
    want = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:10]
    got = doc_jobs.doc_search(spark, base).orderBy("rank").collect()
    assert [r["_id"] for r in got] == [k for k, _ in want]
    assert all(abs(r.score - s) < 1e-9 for r, (_, s) in zip(got, want))


def test_search_all(spark, base):
    coll = _collection(spark, base)
    news = spark.read.parquet(os.path.join(base, "news_items.parquet")).collect()
    hits = [("articles", coll[k]["title"], None, s)
            for k, s in _bm25({k: v["title"] for k, v in coll.items()}, ["hocea", "瑊"]).items()]
    hits += [("news", news[i].title, news[i].link, s)
             for i, s in _bm25({i: r.title for i, r in enumerate(news)}, ["hocea", "瑊"]).items()]
    want = sorted(hits, key=lambda h: (-round(h[3], 9), h[0], h[1] or "", h[2] or ""))[:10]
    got = doc_jobs.doc_search_all(spark, base).collect()
    assert [(r["_index"], r.title, round(r.score, 9)) for r in got] == [(h[0], h[1], round(h[3], 9)) for h in want]
