"""Benchmark passages in training documents, found with suffix arrays over the training words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .tables import text_bytes, written
from .textblock import LOWER, byte_set, span_hashes, text_blocks, word_spans

#: Bytes that end a word: ASCII but for digits and lower-case letters. Other characters are word characters.
NO_WORD = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Benchmark bytes searched at a time; a block has fewer than 2**21 distinct words.
ITEM_BYTES = 2 << 20
_BITS = 21
_PREFIX = 3  # words packed into one number

MATCH = StructType([StructField("item_id", StringType()), StructField("doc_word", LongType()),
                    StructField("item_word", LongType()), StructField("n_words", LongType())])


@dataclass
class Windows:
    """Test windows of one length: packed words in sorted order, and where in which item each starts."""

    length: int
    keys: np.ndarray
    prefixes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    word: np.ndarray


@dataclass
class TestWords:
    """The words of a block of benchmark items and their windows, by window length."""

    vocabulary: np.ndarray
    items: list[str]
    windows: list[Windows]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words of the items, 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint64)


def _packed(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The `length` words from each start as big-endian numbers of three words each, in one byte string."""
    columns = []
    for low in range(0, length, _PREFIX):
        value = np.zeros(len(starts), np.uint64)
        for k in range(low, low + _PREFIX):
            value = value << np.uint64(_BITS) | (ids[starts + k] if k < length else np.uint64(0))
        columns.append(value.astype(">u8"))
    return np.stack(columns, axis=1).view(f"S{8 * len(columns)}").ravel()


def _prefix(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return _packed(ids, starts, min(length, _PREFIX)).view(">u8").astype(np.uint64)


def test_words(items: list[tuple[str, str]], window: int) -> TestWords:
    """Cuts items into windows of `window` consecutive words; a shorter item with words is one window."""
    batch = pa.record_batch([pa.array([text for _, text in items], pa.string())], ["text"])
    hashes, counts = [np.zeros(0, np.uint64)], []
    for _, data, offsets in text_blocks([batch]):
        starts, ends, words = word_spans(LOWER[data], offsets, NO_WORD)
        hashes.append(span_hashes(LOWER[data], starts, ends))
        counts.extend(words)
    hashes, counts = np.concatenate(hashes), np.array(counts, np.int64)
    test = TestWords(np.unique(hashes), [item for item, _ in items], [])
    ids, begin = test.ids(hashes), np.cumsum(counts) - counts
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        of = np.flatnonzero(counts >= window if length == window else counts == length)
        n = counts[of] - length + 1
        item = np.repeat(of, n)
        word = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        keys = _packed(ids, begin[item] + word, int(length))
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        test.windows.append(Windows(int(length), keys, np.unique(_prefix(ids, begin[item] + word, int(length))),
                                    np.r_[first, len(order)], item[order], word[order]))
    return test


def find_matches(ids: np.ndarray, counts: np.ndarray, test: TestWords) -> np.ndarray:
    """Rows (text, text word, item, item word, words) of the longest verbatim matches.

    For each window length it sorts the training suffixes that begin like some
    test window, searches every test window in that suffix array, and joins
    matches that continue each other.
    """
    begin = np.cumsum(counts) - counts
    room = np.repeat(begin + counts, counts) - np.arange(len(ids))
    found = []
    for windows in test.windows:
        starts = np.flatnonzero((ids > 0) & (room >= windows.length))
        prefix = _prefix(ids, starts, windows.length)
        at = np.minimum(np.searchsorted(windows.prefixes, prefix), len(windows.prefixes) - 1)
        starts = starts[windows.prefixes[at] == prefix]
        keys = _packed(ids, starts, windows.length)
        suffixes = np.argsort(keys, kind="stable")
        low = np.searchsorted(keys, windows.keys, "left", sorter=suffixes)
        high = np.searchsorted(keys, windows.keys, "right", sorter=suffixes)
        for window in np.flatnonzero(high > low):
            where = starts[suffixes[low[window]:high[window]]]
            uses = slice(windows.first[window], windows.first[window + 1])
            item, word = windows.item[uses], windows.word[uses]
            found.append(np.stack([np.repeat(where, len(item)), np.tile(item, len(where)), np.tile(word, len(where)),
                                   np.full(len(where) * len(item), windows.length)], axis=1))
    if not found:
        return np.zeros((0, 5), np.int64)
    start, item, word, length = np.concatenate(found).T
    order = np.lexsort((start, start - word, item))
    start, item, word, length = start[order], item[order], word[order], length[order]
    text = np.searchsorted(begin, start, "right") - 1
    joined = ((start[1:] == start[:-1] + 1) & (word[1:] == word[:-1] + 1) & (item[1:] == item[:-1])
              & (text[1:] == text[:-1]))
    first = np.flatnonzero(np.r_[True, ~joined])
    runs = np.diff(np.r_[first, len(start)])
    return np.stack([text[first], start[first] - begin[text[first]], item[first], word[first],
                     length[first] + runs - 1], axis=1)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(row, n_words, matches): each row of `docs` as a struct, its words, and its benchmark passages.

    Texts are compared by their lower-cased words. A match is a longest run of
    words that a document and an item share, of at least `window` words or of all
    words of a shorter item. Null and blank texts have no words and no matches.
    Items are collected and sent to the tasks in blocks of bounded size, one at a
    time; each passes over the documents once, without a shuffle, and what it
    found is written before the next, so memory does not grow with the number of
    blocks. Items with a null id
    or text are left out, as nothing could be reported for them.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    blocks = max(1, -(-text_bytes(items) // ITEM_BYTES))
    result = StructType([StructField("row", docs.schema), StructField("n_words", LongType()),
                         StructField("matches", ArrayType(MATCH))])
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(result["matches"].dataType).alias("matches"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        test = docs.sparkSession.sparkContext.broadcast(test_words([tuple(r) for r in part.collect()], window))
        found = found.mapInArrow(_add_matches(test), result)
        if block < blocks - 1:
            found = written(found, "benchmark-matches")
            test.destroy()
    return found


def _add_matches(test):
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(test.value.items, object)
        with_text = (pa.record_batch([*b.columns, b.column("row").field("text")], [*b.schema.names, "text"])
                     for b in batches)
        for rows, data, offsets in text_blocks(with_text):
            data = LOWER[data]
            starts, ends, counts = word_spans(data, offsets, NO_WORD)
            found = find_matches(test.value.ids(span_hashes(data, starts, ends)), counts, test.value)
            matches = rows.column("matches").to_pylist() if len(found) else None
            for text, doc_word, item, item_word, n in found.tolist():
                matches[text].append({"item_id": names[item], "doc_word": doc_word, "item_word": item_word, "n_words": n})
            kind = rows.schema.field("matches").type
            yield pa.record_batch([rows.column("row"), pa.array(counts, pa.int64()),
                                   rows.column("matches") if matches is None else pa.array(matches, kind)],
                                  ["row", "n_words", "matches"])

    return of_batches


def hit_words(matches: Column) -> Column:
    """Number of document words that lie in any match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("low"),
                                                                   (m["doc_word"] + m["n_words"]).alias("high"))))
    zero = F.lit(0).cast("long")
    step = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(zero, m["high"] - F.greatest(m["low"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], m["high"]).alias("end"))
    return F.aggregate(ordered, F.struct(zero.alias("n"), zero.alias("end")), step, lambda seen: seen["n"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs` that share no passage with the benchmark."""
    return benchmark_matches(docs, benchmark, window).filter(F.size("matches") == 0).select("row.*")
