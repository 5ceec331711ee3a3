"""Corpus operators against plain Python versions on small rows that the tests build.

All texts, tokens and keys here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tracelake.llm import decontaminate, exact_dedup, mixing, secrets, simhash, span_dedup, tokenfile

SCHEMA = "doc_id long, text string, lang string, source string, row string, matches int, key string"


def documents(spark, rows):
    """Documents with null and clashing extra columns."""
    return spark.createDataFrame([(i, t, None, s, "x", None, "k") for i, t, s in rows], SCHEMA).repartition(3)


def invented(seed, n, words=60):
    """Texts of invented words that share passages, with copies, odd characters, nulls and long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["ba", "né", "to", "ri", "ße", "lu"], k=rng.randint(1, 3))) for _ in range(90)]
    passage = lambda k: rng.choice([" ", "\n", "  "]).join(rng.choices(vocabulary, k=k))
    shared = [passage(25) for _ in range(4)]
    texts = [" ".join([passage(rng.randint(0, words)), rng.choice(shared), passage(rng.randint(0, 20))]) for _ in range(n)]
    texts += [None, "", " ", "\t\n", "word", shared[0], shared[0], texts[0], texts[0].replace(" ", "\n", 2), texts[1] + "x", passage(4000)]
    return [(i * 3 % 1000, text, rng.choice(["a", "b", None])) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented(1, 40)


def by_id(frame, *columns):
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.select("doc_id", *columns).collect()}
    return found


def without_repeats(rows):
    """n_bytes, n_removed, n_spans and kept_sha256 by doc_id, window by window."""
    seen, want = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        starts = [p for p in range(len(raw) - 49) if raw[p:p + 50] in seen]
        seen.update(raw[p:p + 50] for p in range(len(raw) - 49))
        gone = {b for p in starts for b in range(p, p + 50)}
        kept = bytes(c for b, c in enumerate(raw) if b not in gone)
        want[i] = (len(raw), len(gone), len([b for b in gone if b - 1 not in gone]), hashlib.sha256(kept).hexdigest())
    return want


def test_repeated_bytes_go_from_later_documents(spark, rows):
    want = without_repeats(rows)
    found = span_dedup.remove_repeats(documents(spark, rows))
    assert by_id(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert sum(w[1] for w in want.values()) > 1000


def test_common_phrase_in_many_surroundings(spark):
    """The texts around a common phrase do not all meet at one anchor, and repeats that hold the phrase are still found."""
    rng = random.Random(4)
    letters = lambda k: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k))
    texts = [f"{letters(35)} for the first time in the history of {letters(35)}" for _ in range(6000)]
    texts += [letters(9) + text[rng.randint(0, 20):rng.randint(80, 105)] + letters(9) for text in texts[::40]]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    docs = documents(spark, rows)
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    anchor, low, high = span_dedup.anchored_runs(data, offsets, 50, span_dedup.crowded_anchors(docs, 50))
    contexts = collections.Counter(a for a, _ in {(a, data[b:c + 49].tobytes()) for a, b, c in zip(anchor, low, high)})
    assert max(contexts.values()) < 4000
    want = without_repeats(rows)
    assert by_id(span_dedup.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert sum(w[1] > 0 for w in want.values()) >= 100


def test_repeats_with_missing_and_equal_ids(spark):
    passage = "".join(chr(97 + i % 23) for i in range(70))
    docs = documents(spark, [(1, passage, None), (1, passage + "!", None), (None, passage, None), (None, None, None)])
    found = sorted((r["n_bytes"], r["n_removed"]) for r in span_dedup.remove_repeats(docs).collect())
    assert found == [(0, 0), (70, 0), (70, 70), (71, 0)]


def test_fingerprints_and_groups(spark, rows):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash.near_duplicates(documents(spark, rows)), "fp", "component_id")
    assert {i: (fp % 2 ** 64, c) for i, (fp, c) in found.items()} == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)
    stays = simhash.one_of_each_group(documents(spark, [*rows, (rows[0][0], "again", None)]))
    assert sorted(r[0] for r in stays.select("doc_id").collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_bit_planes_link_what_is_near(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    fp = np.unique([c ^ sum(np.uint64(1) << np.uint64(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(20)])
    fp = fp.astype(np.uint64)
    root = simhash.linked_roots(fp, np.zeros(len(fp), int), distance)
    near = np.bitwise_count(fp[:, None] ^ fp) <= distance
    reach = np.linalg.matrix_power(near.astype(float), 1) > 0
    for _ in range(8):
        reach = (reach.astype(float) @ reach) > 0
    assert (root == reach.argmax(axis=1)).all()


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["a"] * 6 + ["b", "c", None, "d"])) for i in range(3000)]
    rows += [(5000, None, "empty"), (5001, "one two", "tiny"), (5001, "one two", "tiny")]
    found = mixing.mixing_plan(documents(spark, rows)).collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, target, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            target |= share
            break
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
    taken, variance = collections.Counter(), collections.Counter()
    for r in found:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
        fraction = target[r["source"]] / max(sizes[r["source"]], 1) % 1
        assert r["copies"] - target[r["source"]] // max(sizes[r["source"]], 1) in ((0, 1) if fraction else (0,))
        variance[r["source"]] += r["size"] ** 2 * fraction * (1 - fraction)
    for source in order:  # within four standard deviations of independent draws
        assert abs(taken[source] - target[source]) <= 4 * variance[source] ** 0.5
    key = lambda r: (r["doc_id"], r["copies"])
    assert sorted(map(key, found)) == sorted(map(key, mixing.mixing_plan(documents(spark, rows)).collect()))
    assert mixing.mixed(documents(spark, rows)).count() == sum(r["copies"] for r in found)


@pytest.mark.parametrize("item_bytes", [decontaminate.ITEM_BYTES, 60])
def test_benchmark_passages(spark, rows, item_bytes, monkeypatch):
    """One block of items, and several that pass over the documents one after the other."""
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", item_bytes)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(10, " ".join(words(rows[3][1])[2:20])), (9, "WORD!"), (8, " ".join(words(rows[5][1])[4:14])), (8, "..."), (7, None),
             (6, " ".join(words(rows[3][1])[5:17])), (5, "none such here"), (None, "word")]
    want = {}
    for i, text, _ in rows:
        doc, hit, names = words(text), set(), set()
        for item, passage in items:
            test = words(passage)
            n = min(len(test), 10)
            for a in range(len(test) - n + 1) if test and item is not None else []:
                for b in range(len(doc) - n + 1):
                    if doc[b:b + n] == test[a:a + n]:
                        hit.update(range(b, b + n))
                        names.add(str(item))
        want[i] = (len(doc), len(hit), sorted(names))
    found = decontaminate.benchmark_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    found = found.select("row.doc_id", "n_words", decontaminate.hit_words(F.col("matches")).alias("hit"),
                         F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).alias("items"))
    assert by_id(found, "n_words", "hit", "items") == want
    assert sum(w[1] > 0 for w in want.values()) >= 3


def test_token_files_hold_every_id(spark, rows, scratch):
    path = f"{scratch}/tokens"
    tokenfile.write_tokens(documents(spark, rows), path, tokenfile.tokenizer_path())
    tokenizer = tokenfile.Tokenizer.from_file(tokenfile.tokenizer_path())
    start, want = 0, {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert by_id(tokenfile.token_index(spark, path), "start", "n_tokens", "ids_crc32") == want


def test_grammar_gives_back_any_part():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile(rng.integers(0, 9, 30), 40), rng.integers(0, 50257, 500), np.zeros(301, int)])
    grammar = tokenfile.compress(ids, 50257)
    assert len(grammar.symbols) < len(ids) / 2 and (tokenfile.decode(grammar) == ids).all()
    for start, stop in [(0, 1), (17, 900), (1199, 1201), (len(ids) - 1, len(ids)), (5, 5)]:
        assert (tokenfile.decode(grammar, start, stop) == ids[start:stop]).all()
    assert not len(tokenfile.decode(tokenfile.compress(np.zeros(0, int), 50257)))


def test_secrets(spark):
    body = "abcdefghijklmnopqrstuvwxyz0123"  # an invented token with a right checksum, then one with a wrong one
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = secrets._BASE62[d] + digits
    texts = ['é Password = "hunter2hunter2" secret:short', "token=secret=abcdefgh1", "AKIAABCDEFGHIJKL AKIASHORT", "x" + "0a" * 16 + "g",
             f"ghp_{body}{digits} ghp_{body}000000", None, "", "ſecret=abcdefghijk"]
    found = by_id(secrets.secret_spans(documents(spark, [(i, t, None) for i, t in enumerate(texts)])), "spans")
    spans = {i: [tuple(s) for s in row[0]] for i, row in found.items()}
    assert spans == {0: [("assign", 2, 28)], 1: [("assign", 0, 22)], 2: [("access", 0, 16)], 3: [("hex", 1, 33)],
                     4: [("github", 0, 40)], 5: [], 6: [], 7: []}


@pytest.mark.parametrize("digest", [exact_dedup.sha256_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_groups_survive_equal_digests(spark, rows, scratch, digest):
    documents(spark, [*rows, (None, "word", None)]).write.parquet(f"{scratch}/documents.parquet")
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = collections.defaultdict(list)
    for i, text, _ in [*rows, (None, "word", None)]:
        groups[normal(text)].append(i)
    least = lambda ids: min(i for i in ids if i is not None)
    want = {i: (least(ids), len(ids), i == least(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    found = exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet", digest, files_per_batch=1)
    assert by_id(found, "keep_id", "group_size", "kept", "text_sha256") == want


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    assert span_dedup.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0 and mixing.mixing_plan(docs).count() == 0
    assert secrets.secret_spans(docs).count() == 0
    assert decontaminate.benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    tokenfile.write_tokens(docs, f"{scratch}/none", tokenfile.tokenizer_path())
    assert tokenfile.token_index(spark, f"{scratch}/none").count() == 0
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet").count() == 0


def test_exact_groups_beside_a_table_with_a_similar_name(spark, scratch):
    docs = documents(spark, [(1, "same text", None), (2, "same  text", None)])
    for name in ("documents.parquet", "documents.parquet.old"):
        docs.write.parquet(f"{scratch}/{name}")
    assert by_id(exact_dedup.exact_duplicates(spark, f"{scratch}/documents.parquet"), "keep_id", "group_size", "kept") == {
        1: (1, 2, True), 2: (1, 2, False)}
