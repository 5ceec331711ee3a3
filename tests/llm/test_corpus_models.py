"""Models that the corpus operators train: held-out accuracy, and sums against enumeration.

All texts and pages here are made up for the tests.
"""

import collections
import math
import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tracelake.llm import lattice, main_text, quality
from tracelake.llm.html_blocks import Block, page_blocks
from tracelake.llm.main_text import BlockLabeller
from tracelake.llm.tables import read_documents


def test_quality_on_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labels = read_documents(spark, base, "labels")
    scores = quality.quality_scores(read_documents(spark, base), labels)
    held = scores.filter(quality.held_out(F.col("doc_id"))).join(labels, "doc_id").select("score", "quality").collect()
    right = sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in held)
    assert len(held) > 50 and right >= 0.95 * len(held)


def test_quality_when_every_document_has_a_row_in_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs, labels = read_documents(spark, base), read_documents(spark, base, "labels").select("doc_id", "quality")
    unknown = docs.join(labels, "doc_id", "left_anti").select("doc_id", F.lit(None).cast("int").alias("quality"))
    for some, marks in ((docs, labels.unionByName(unknown)), (docs.join(labels, "doc_id", "left_semi"), labels)):
        held = (quality.quality_scores(some, marks).filter(quality.held_out(F.col("doc_id")))
                .join(labels, "doc_id").select("score", "quality").collect())
        right = sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in held)
        assert len(held) > 50 and right >= 0.95 * len(held)


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (None, "", 1.0), (1, "some words", None)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(r["score"] for r in quality.quality_scores(docs, none).collect()) == [1.0] * 3
    assert quality.good_documents(docs, none).columns == docs.columns and quality.good_documents(docs, none).count() == 3


def test_lattice_sums_all_segmentations():
    pieces = lattice.read_pieces(lattice.vocabulary_path())
    hashes = {int(k): w for k, w in zip(pieces.keys, pieces.weights[:, 0])}

    def total(word):
        data = np.frombuffer(b" " + word, np.uint8)
        reach = [1.0] + [0.0] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(end):
                weight = hashes.get(int(lattice.span_hashes(data, np.array([start]), np.array([end]))[0]))
                reach[end] += reach[start] * math.exp(weight) if weight is not None else 0
        return math.log(reach[-1])

    words = [b"the", b"ranking", b"x", "né".encode(), b"zq0", b"internationalisation"]
    assert np.allclose(lattice.word_scores(words, pieces)[:, 0], [total(w) for w in words])
    uses = lattice.expected_uses(words, pieces)
    assert len(words) <= uses.sum() <= sum(len(w) + 1 for w in words)


def test_lattice_of_a_very_long_word():
    """Text without spaces costs little more per byte than short words do."""
    pieces = lattice.read_pieces(lattice.vocabulary_path())
    long = np.random.default_rng(1).choice(np.frombuffer(b"etaoinshrdlu0123/", np.uint8), 20_000).tobytes()
    data = np.frombuffer(b" " + long, np.uint8)
    reach, weights = [0.0] + [-math.inf] * len(data), dict(zip(pieces.keys.tolist(), pieces.weights[:, 0].tolist()))
    places, spans = np.arange(len(data) + 1), lattice.span_hasher(data)
    found = [[]] + [spans(places[:-size], places[size:]).tolist() for size in range(1, pieces.longest + 1)]
    for end in range(1, len(data) + 1):
        ways = [reach[end - size] + weights[found[size][end - size]] for size in range(1, min(end, pieces.longest) + 1)
                if found[size][end - size] in weights]
        reach[end] = max(ways) + math.log(sum(math.exp(way - max(ways)) for way in ways))
    scores = lattice.word_scores([b"short", long, b"", b"words"], pieces)[:, 0]
    assert math.isclose(scores[1], reach[-1])
    assert np.allclose(scores[[0, 2, 3]], lattice.word_scores([b"short", b"", b"words"], pieces)[:, 0])


def test_text_likelihoods(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 2)
    texts = ["the cat The dog", "a cat", None, " ", "the the newword", "cat dog bird", "the end", "a dog"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    training = {r[0] for r in docs.filter(lattice.in_training(F.col("doc_id"))).select("doc_id").collect()}
    words = [(t or "").lower().split() + ["</end>"] for t in texts]
    counts = collections.Counter(w for i in training for w in words[i])
    total, types = sum(counts.values()), len(counts)
    for r in lattice.text_likelihoods(docs, lattice.vocabulary_path()).collect():
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert math.isclose(r["base_score"], base) and r["score"] < 0


def test_likelihood_of_held_out_texts(spark, data_dir):
    """The lattice predicts texts that it has not learnt from better than word frequencies do, language unseen."""
    docs = read_documents(spark, os.path.join(data_dir, "sf0.01"))
    found = lattice.text_likelihoods(docs, lattice.vocabulary_path()).join(docs.select("doc_id"), "doc_id")
    held = found.filter(~lattice.in_training(F.col("doc_id"))).agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert held[2] > 100 and held[0] > held[1]


def test_likelihood_does_not_read_the_language(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 3)
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat the dog", "en"), ("der hund", "de"), ("the dog", None)] * 9)]
    copies = spark.createDataFrame(rows + [(i, rows[i % 3][1], "xx") for i in range(100, 160)], "doc_id long, text string, lang string")
    copies = copies.filter((F.col("doc_id") < 100) | ~lattice.in_training(F.col("doc_id")))
    scores = collections.defaultdict(set)
    texts = {r["doc_id"]: r["text"] for r in copies.collect()}
    for r in lattice.text_likelihoods(copies, lattice.vocabulary_path()).collect():
        scores[texts[r["doc_id"]]].add(round(r["score"], 6))
    assert len(texts) > 30 and [len(s) for s in scores.values()] == [1, 1, 1]
    none = copies.filter("false")
    assert lattice.text_likelihoods(none, lattice.vocabulary_path()).count() == 0


def test_page_blocks():
    page = ("<!-- <p>no --><head><title>T</title></head><body class='x'><p>a&amp;b  <b>c</b>d<br>e<p><a href='>'>f</a>"
            "<script>if (a<b) {'</p>'}</script><ul><li>g<li>h</ul>tail &lt;")
    blocks = page_blocks(page)
    assert [b.text for b in blocks] == ["a&b cd e", "f", "g", "h", "tail <"]
    assert blocks[2].path == ("body", ".x", "p", "ul", "li") and blocks[1].linked == 1
    assert page_blocks("") == [] and [b.text for b in page_blocks("plain <broken")] == ["plain"]


def test_formulas_and_drawings_are_text():
    page = ("<p>If <math><mi>x</mi><mo>=</mo><msup><mn>2</mn><mn>3</mn></msup></math> then<p>see "
            "<svg><g><text>axis</text><text>label</text></g></svg> here<select><option>one<option>two</select>")
    assert [b.text for b in page_blocks(page)] == ["If x=23 then", "see axis label here", "one", "two"]


def test_head_ends_without_its_closing_tag():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>T</title><noscript><img src=a>no</noscript><link href=b>"
    for body in ("<article><p>a<p>b</article>", "\n<body><article><p>a<p>b</article>", "</head><body><article><p>a<p>b"):
        blocks = page_blocks(head + body)
        assert [b.text for b in blocks] == ["a", "b"] and "article" in blocks[0].path
    assert [b.text for b in page_blocks(head + "a <b>b</b>")] == ["a b"]


def test_marked_pages_are_found_among_many_others(spark):
    page = lambda i: f"<nav>menu {i}</nav><article><p>Long text, number {i}. It goes on.</article><footer>end</footer>"
    plain = "<nav>menu</nav><div><p>Some text.</div>"
    pages = lambda some: spark.createDataFrame([(i, None, page(i) if i in some else plain) for i in range(60)],
                                               "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(pages({7, 31}), sample_pages=2).collect()}
    assert [found[i] for i in (7, 31)] == [f"Long text, number {i}. It goes on." for i in (7, 31)]
    assert {r["text"] for r in main_text.main_texts(pages(())).collect()} == {"Some text."}


def test_main_text_of_new_layouts(spark, data_dir):
    pages = read_documents(spark, os.path.join(data_dir, "sf0.01"), "pages")
    known = [r["html"] for r in pages.orderBy("page_id").limit(160).collect()]
    model = main_text.fit_labeller(known[:100])
    rng = np.random.default_rng(0)
    spare = [b for p in known[:100] for b in page_blocks(p)]
    wrong = blocks = 0
    for page in map(page_blocks, known[100:]):
        labels = [main_text.marked_label(b.path) or 0 for b in page]
        for some, want in ((page, labels), main_text.relaid(page, labels, spare, rng)):
            wrong += int((model.is_main([some])[0] != np.array(want, bool)).sum())
            blocks += len(some)
    assert wrong <= 0.01 * blocks


def test_gradients_follow_the_loss():
    model = main_text.BlockLabeller(hidden=3)
    blocks = page_blocks("<nav>a b</nav><article><p>c d.<p>e</article><footer>f</footer>")
    inputs, lengths, labels = main_text.block_features(blocks), np.array([3, 1]), np.array([0, 1, 1, 0])

    def loss():
        z = model.logits(model.inputs(*inputs), lengths)
        return np.mean(np.logaddexp(0, z) - labels * z)

    found = model.gradients(*inputs, lengths, labels)
    for name, at in (("ahead", (0, 1)), ("back", (2, 5)), ("out", (1,)), ("tags", (int(inputs[0][0, 1]), 2))):
        model.weights[name][at] += 1e-5
        high = loss()
        model.weights[name][at] -= 2e-5
        low = loss()
        model.weights[name][at] += 1e-5
        assert math.isclose((high - low) / 2e-5, found[name][at], rel_tol=1e-3, abs_tol=1e-8)


def test_quotes_outside_values_stay_in_their_tag():
    texts = lambda page: [b.text for b in page_blocks(page)]
    assert texts('<p title="5" tall">Hello</p><a title=it\'s>there</a>') == ["Hello", "there"]
    assert texts('<p title="a > b">one</p><p data-x = \'c > d\' y>two</p><p title="open>three</p>') == ["one", "two", "three"]


def test_very_long_page_beside_short_ones():
    """A page of 50,000 blocks is read by itself, so its length does not multiply the memory of others."""
    page = [Block(("body", "p"), f"block {i}", 0) for i in range(50_000)]
    tracemalloc.start()
    labels = BlockLabeller().is_main([page, *([page[:3]] * 63), []])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(found) for found in labels] == [50_000, *[3] * 63, 0] and peak < 400e6
