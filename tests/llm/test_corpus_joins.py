"""Set links, ranked search and hard negatives against plain Python versions.

All texts, items and vectors here are made up for the tests.
"""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm import hard_negatives, ranked_search, set_links

DOCUMENTS = "doc_id long, text string, item_id string, root long, block int, terms string"


def documents(spark, rows):
    """Documents with clashing and null extra columns."""
    return spark.createDataFrame([(i, text, "x", None, 7, "t") for i, text in rows], DOCUMENTS).repartition(3)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 2)] = rng.choices(["ny", "Über", "q1"], k=rng.randint(0, 2))
    return words


@pytest.fixture(scope="module")
def near_copies():
    """Families of texts with more and more edits, texts around one common passage, and odd texts."""
    rng = random.Random(3)
    some = lambda k: ["".join(rng.choices("abcdeé", k=3)) for _ in range(k)]
    texts = []
    for size, copies in ((4, 5), (9, 12), (60, 60), (400, 25)):
        source = some(size)
        texts += [" ".join(edited(rng, source, rng.randint(0, 1 + size // 25))) for _ in range(copies)]
    common = some(30)
    texts += [" ".join(some(rng.randint(5, 60)) + common + some(9)) for _ in range(60)]
    texts += [None, "", " \t", "one", "ONE", "one two", "one  two", "two one", texts[0], texts[30].upper().lower(), " ".join(some(6000))]
    rng.shuffle(texts)
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


def word_sets(rows, width=4):
    found = {}
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        found[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}
    return found


def test_links_equal_those_of_all_pairs(spark, near_copies, monkeypatch):
    sets = word_sets(near_copies)
    group = {i: {i} for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    want = {(i, len(sets[i]), min(group[i])) for i in sets}
    assert len({c for _, _, c in want}) < len(want) - 40
    found = lambda: {tuple(r) for r in set_links.linked_documents(documents(spark, near_copies)).collect()}
    assert found() == want
    monkeypatch.setattr(set_links, "PIECE_SHINGLES", 500)  # large groups are compared piece by piece
    assert found() == want


def test_set_links_of_an_empty_table(spark):
    assert set_links.linked_documents(documents(spark, [])).collect() == []
    assert [tuple(r) for r in set_links.linked_documents(documents(spark, [(3, None)])).collect()] == [(3, 0, 3)]


def ranked(rows, items, k=10):
    terms = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())
    counts = [(i, collections.Counter(terms(text))) for i, text in rows]
    df = collections.Counter(t for _, c in counts for t in c)
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    want = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, i)] if score else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return want


def test_best_documents_equal_a_full_ranking(spark, near_copies):
    rng = random.Random(5)
    words = [w for _, text in near_copies for w in (text or "").split()]
    items = [(f"i{n}", " ".join(rng.choices(words, k=rng.randint(1, 40)))) for n in range(30)]
    items += [("null", None), ("empty", ""), ("unknown", "zzzz yyyy"), ("signs", "one-two, ÜBER_ q1!"), ("copy", items[0][1])]
    table = spark.createDataFrame([(i, text, 5) for i, text in items], "item_id string, text string, doc_id int")
    found = ranked_search.best_documents(documents(spark, near_copies), table)
    assert sorted(tuple(r) for r in found.collect()) == sorted(ranked(near_copies, items))
    assert ranked_search.best_documents(documents(spark, []), table).count() == 0
    assert ranked_search.best_documents(documents(spark, near_copies), table.limit(0)).count() == 0


def negatives(rows, every, k=5, percent=80):
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
                  if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v))
    want = []
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for top, positive, _ in [s for s in scored if s[2] == label][:k]:
            hits = [(s, i) for s, i, other in scored if other != label and percent * -top <= 100 * -s <= 100 * -top][:k]
            want += [(a, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(hits, 1)]
    return want


def test_hard_negatives_equal_a_full_ranking(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=12) * rng.choice([0.1, 0.8])).tolist())
            for i in range(600)]
    rows += [(600 + i, i % 2, rows[0][2]) for i in range(40)]  # ties
    rows += [(700, None, rows[1][2]), (710, 1, None), (720, 1, [None] * 12), (730, 1, [float("nan")] * 12), (740, 2, [0.0] * 12),
             (750, 1, [float("inf")] * 12), (760, 99, rows[2][2]), (770, 1, rows[3][2][:5]), (780, 2, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank int, block string")
    exact = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(negatives(exact, 10))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
