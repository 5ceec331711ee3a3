"""Near-duplicate documents by SimHash fingerprints compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .components import connected_components
from .tables import whole_groups, written

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_COMPARISONS = 1 << 18
_HASHES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*shifted)))
    total, ones = len(shifted[-1]), np.zeros(64, np.int64)
    for low in range(0, total, _HASHES):
        some = np.fromiter(hashes, np.dtype(">u8"), min(_HASHES, total - low))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's whole text as a signed long; null counts as empty."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, "doc_id long, fp long")


def near_links(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints `fp` within `max_distance` bits of each other.

    The 64 bits are cut into max_distance + 2 blocks; two fingerprints that near
    agree in two blocks at least, so each pair of blocks makes a bucket key and
    no near pair is missed. A bucket is compared in bit planes. It returns links
    that connect what is near, one per member at most, not every near pair.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [((1 << int(high)) - 1) ^ ((1 << int(low)) - 1) for low, high in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = (fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                        .alias("blocks", "bits")))
    def of_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["blocks", "bits"]):
            fp = table["fp"].to_numpy().view(np.uint64)
            blocks, bits = table["blocks"].to_numpy(), table["bits"].to_numpy()
            new = np.ones(len(fp), bool)
            new[1:] = (blocks[1:] != blocks[:-1]) | (bits[1:] != bits[:-1])
            root = linked_roots(fp, np.cumsum(new) - 1, max_distance)
            linked = root != np.arange(len(fp))
            yield pa.record_batch([pa.array(fp[linked].view(np.int64)), pa.array(fp[root[linked]].view(np.int64))],
                                  ["a", "b"])

    return (keyed.repartition("blocks", "bits").sortWithinPartitions("blocks", "bits")
            .mapInArrow(of_buckets, "a long, b long").distinct())


def linked_roots(fp: np.ndarray, bucket: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the first row it is linked to within its bucket (buckets are consecutive rows).

    Bit b of 64 members of a bucket lies in one word of plane b. A member is
    compared with such a word at once: the differing bits are added to vertical
    counters by carry-save logic, and a comparison is abandoned once all 64
    counters have passed the radius.
    """
    n = len(fp)
    root, row = np.arange(n), np.arange(n)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[first, n])
    place = row - np.repeat(first, size)
    word_start = np.flatnonzero(place % 64 == 0)
    lane = (place % 64).astype(np.uint64)
    planes = [np.add.reduceat(((fp >> np.uint64(b)) & np.uint64(1)) << lane, word_start) for b in range(64)]
    members = np.diff(np.r_[word_start, n]).astype(np.uint64)
    absent = np.where(members == 64, np.uint64(0), _ALL << (members % np.uint64(64)))
    own_word = np.searchsorted(word_start, row, "right") - 1
    last_word = np.repeat(np.searchsorted(word_start, first + size - 1, "right") - 1, size)
    # A row meets its own word and the later words of its bucket.
    todo = np.where(np.repeat(size, size) > 1, last_word - own_word + 1, 0)
    reach = np.cumsum(todo)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(reach, (reach[low - 1] if low else 0) + _COMPARISONS, "right")))
        counts = todo[low:high]
        query = np.repeat(row[low:high], counts)
        word = np.repeat(own_word[low:high], counts) + np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
        left, right = _near(fp, planes, absent, word_start, query, word, max_distance)
        _join(root, left, right)
        low = high
    return root


def _near(fp, planes, absent, word_start, query, word, max_distance):
    """Row pairs within the radius among the given comparisons of a row with a word of 64 rows."""
    digits = max_distance.bit_length()
    start = (1 << digits) - 1 - max_distance  # the counters overflow at the first bit past the radius
    counters = [np.full(len(query), _ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    far = absent[word]
    for b in range(64):
        value = fp[query] >> np.uint64(b) & np.uint64(1)
        carry = planes[b][word] ^ (np.uint64(0) - value)
        for d, counter in enumerate(counters):
            counters[d], carry = counter ^ carry, counter & carry
        far |= carry
        if b % 8 == 7:
            alive = far != _ALL
            query, word, far = query[alive], word[alive], far[alive]
            counters = [counter[alive] for counter in counters]
    near = np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, lane = np.nonzero(near)
    return query[hit], word_start[word[hit]] + lane


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merges the trees that the pairs connect; every root is the first row of its tree."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            next_root = root[root]
            if (next_root == root).all():
                break
            root[:] = next_root


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fp, root, component_id) for every row of `docs`.

    Documents whose fingerprints differ in at most `max_distance` bits are linked;
    `root` names the connected group and `component_id` is its smallest doc_id
    (null if the group has none). Null and blank texts have fingerprint 0 and are
    linked like any other. Equal fingerprints are compared once, so a group of
    copies of any size costs one comparison.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fp"), max_distance))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.select("fp", "root").join(smallest, "root")
    return prints.join(groups, "fp").select("doc_id", "fp", "root", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of `docs` that stay when each group of near-duplicates keeps its smallest doc_id.

    Of rows that repeat this doc_id one stays. Rows without a doc_id all stay:
    nothing names them, so none can stand for a group.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    stays = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(stays, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.filter("doc_id IS NULL")))
