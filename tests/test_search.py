"""Term and match filters and BM25 ranking, checked against a plain Python BM25."""

import math
import random
import re

from tracelake.operators import search

WORDS = ["red", "fox", "dog", "hocea", "dea", "中", "文", "te"]


def _tokens(text):
    if not text:
        return []
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def _bm25(docs, terms, k1=1.2, b=0.75):
    toks = {i: _tokens(t) for i, t in docs}
    n_docs = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n_docs
    scores = {}
    for t in terms:
        n = sum(1 for tk in toks.values() if t in tk)
        idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
        for i, tk in toks.items():
            tf = tk.count(t)
            if tf:
                scores[i] = scores.get(i, 0.0) + idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(tk) / avgdl))
    return scores


def test_term_and_match(spark):
    coll = spark.createDataFrame([("1", "Red Fox"), ("2", "blue dog"), ("3", None)], "_id string, title string")
    assert search.doc_term(coll, "title", "Red").count() == 0
    assert [r["_id"] for r in search.doc_term(coll, "title", "red").collect()] == ["1"]
    terms = search.analyse(spark, "RED dog")
    assert sorted(r["_id"] for r in search.doc_match(coll, "title", terms).collect()) == ["1", "2"]


def test_bm25_equals_python(spark):
    rnd = random.Random(5)
    docs = [(f"{i:02d}", " ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(0, 12)))) for i in range(40)]
    docs.append(("99", None))
    coll = spark.createDataFrame(docs, "_id string, content string")
    terms = search.analyse(spark, "hocea dea 中 紆")
    expected = _bm25(docs, terms)
    got = {r["_id"]: r.score for r in search.bm25_scores(coll, "content", terms).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    top = search.doc_search(coll, "content", terms, size=10).collect()
    best = sorted(expected.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:10]
    assert [(r["_id"], r["rank"]) for r in top] == [(k, i + 1) for i, (k, _) in enumerate(best)]


def test_match_on_numbers_is_equality(spark):
    coll = spark.createDataFrame([("1", 30), ("2", 31), ("3", None)], "_id string, age bigint")
    assert [r["_id"] for r in search.doc_match(coll, "age", value=31).collect()] == ["2"]
