"""Documents linked by the share of word shingles they have in common, found without comparing all pairs.

Shingle sets are cut into so many parts that two similar ones agree in one part
at least; a first, loose grouping puts sets together that do. Within a group the overlaps of a
document with all others are counted from an index, and those of a document much
like it are derived from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .blocks import bitmap, in_bitmap
from .components import connected_components
from .tables import whole_groups, written
from .textblock import LOWER, WHITE_SPACE, mix64, span_hashes, text_blocks, word_spans

#: Shingles of one piece of a loose group; larger groups are compared piece by piece.
PIECE_SHINGLES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the distinct shingles of text i, in ascending order, are hashes[bounds[i]:bounds[i + 1]].

    A shingle is `width` words in a row; a text of fewer words is one shingle.
    """
    data = LOWER[data]
    starts, ends, n = word_spans(data, offsets, WHITE_SPACE)
    words = span_hashes(data, starts, ends)
    size = np.minimum(n, width)
    count = np.where(n > 0, n - size + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(text)) + np.repeat(np.cumsum(n) - n - np.cumsum(count) + count, count)
    codes = size[text].astype(np.uint64)
    for step in range(width):
        inside = step < size[text]
        codes[inside] = mix64(codes[inside] * _STEP + words[at[inside] + step])
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def set_digests(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix64(codes ^ _STEP))]
    return mix64(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first size, differences, parts) of each class of set sizes up to `largest` and the next class.

    Sets that share `percent` of their union are of one class or of neighbouring
    ones, and differ in at most `differences` shingles if the larger is of that
    class. Cut into `parts`, they agree in `parts` - `differences` at least.
    """
    starts = [0, 1]
    while starts[-2] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    last = np.array(starts[1:]) - 1
    differences = 2 * last * (100 - percent) // (100 + percent)
    return np.array(starts[:-1]), differences, differences + 1 + (differences + 2) // 3


def set_parts(codes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, lists): any two sets that share `percent` of their union have one of these keys in common.

    A key is a hash of all shingles of a set within one part of the hash space.
    Each set is cut for its own size class and for the next one. Parts with the
    fewest shingles say little and are left out, one less than two similar sets
    agree in: the largest part on which they agree is left out by neither.
    """
    n = np.diff(bounds)
    starts, differences, parts = size_classes(int(n.max(initial=0)), percent)
    sums, text = np.r_[np.uint64(0), np.cumsum(mix64(codes + _STEP))], np.repeat(np.arange(len(n)), n)
    found = []
    for later in (0, 1):
        kind = np.searchsorted(starts, n, "right") - 1 + later
        m = np.where(n > 0, parts[kind], 0)
        base = np.cumsum(m) - m
        part = (codes >> np.uint64(32)) * m[text].astype(np.uint64) >> np.uint64(32)
        edges = np.r_[0, np.cumsum(np.bincount(part.astype(np.int64) + base[text], minlength=m.sum()))]
        owner = np.repeat(np.arange(len(n)), m)
        place = np.arange(len(owner)) - base[owner]
        by_size = np.lexsort((np.diff(edges), owner))
        used = by_size[place >= (m - differences[kind] - 1)[owner]]
        keys = mix64(sums[edges[1:]] - sums[edges[:-1]] + mix64((kind[owner] << 32 | place).astype(np.uint64)))
        found.append((owner[used], keys[used]))
    owner, keys = (np.concatenate(both) for both in zip(*found))
    order = np.argsort(owner, kind="stable")
    return keys[order], np.searchsorted(owner[order], np.arange(len(n) + 1))


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, keys array<long>) of every row's whole text."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            codes, bounds = shingle_sets(data, offsets, width)
            keys, lists = set_parts(codes, bounds, percent)
            yield pa.record_batch([rows.column("doc_id"), np.diff(bounds), set_digests(codes, bounds),
                                   pa.ListArray.from_arrays(lists.astype(np.int32), keys.view(np.int64))],
                                  ["doc_id", "n_shingles", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        of_batches, f"doc_id {kind}, n_shingles long, digest long, keys array<long>")


def loose_groups(sets: DataFrame) -> DataFrame:
    """(digest, root) of the distinct sets that share a key with another set, directly or by a chain."""
    listed = sets.select("digest", F.explode("keys").alias("key"))
    shared = written(listed.groupBy("key").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
                     .filter("least < most").select("key", "least"), "shared-keys")
    known = bitmap(shared.select("key"))

    def with_partner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(known, batch.column("key").to_numpy())))

    links = listed.mapInArrow(with_partner, listed.schema).join(shared, "key")
    return connected_components(links.select(F.col("digest").alias("a"), F.col("least").alias("b"))
                                ).select(F.col("node").alias("digest"), "root")


def linked_labels(codes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set that is equal for sets joined by links.

    Sets are numbered by size, so the sets that can match one lie side by side,
    and the index list of a shingle is skipped outside that block. The overlaps
    of a set are counted once; for sets linked to it, only the lists of the
    shingles in which they differ are read.
    """
    n = np.diff(bounds)
    order = np.argsort(n, kind="stable")
    size, place = n[order], np.empty(len(n), np.int64)
    place[order] = np.arange(len(n))
    _, token, uses = np.unique(codes, return_inverse=True, return_counts=True)
    owner = np.repeat(place, n)
    common = uses[token] > 1
    entries = np.sort(token[common] * len(n) + owner[common])
    by_set = np.lexsort((token[common], owner[common]))
    tokens, cuts = token[common][by_set], np.searchsorted(owner[common][by_set], np.arange(len(n) + 1))
    of = lambda i: tokens[cuts[i]:cuts[i + 1]]
    label, done = np.arange(len(n)), np.zeros(len(n), bool)

    def overlaps(some: np.ndarray, low: int, high: int) -> np.ndarray:
        first, last = (np.searchsorted(entries, some * len(n) + edge) for edge in (low, high))
        count = last - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.bincount(entries[at] % len(n) - low, minlength=high - low)

    def link(i: int, shared: np.ndarray, low: int, high: int) -> np.ndarray:
        near = np.flatnonzero(100 * shared >= percent * (size[low:high] + size[i] - shared)) + low
        met = np.unique(label[near])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
        return near

    for i in range(len(n)):
        if done[i] or not len(of(i)):
            continue
        # Wide enough for the sets that can match i and for those that can match them.
        low = np.searchsorted(size, size[i] * percent ** 2 / 10_000 - 1)
        high = np.searchsorted(size, size[i] * 10_000 / percent ** 2 + 1, "right")
        shared = overlaps(of(i), low, high)
        for j in link(i, shared, low, high):
            if j == i or done[j] or (label[low:high] == label[j]).all():
                continue
            less, more = np.setdiff1d(of(i), of(j), True), np.setdiff1d(of(j), of(i), True)
            link(j, shared - overlaps(less, low, high) + overlaps(more, low, high), low, high)
            done[j] = True
        done[i] = True
    return label[place]


def set_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a long, b long) between digests that join every two sets of a loose group that are similar enough."""
    members = bitmap(groups.select("digest"))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            codes, bounds = shingle_sets(data, offsets, width)
            digests = set_digests(codes, bounds)
            kept, n = in_bitmap(members, digests), np.diff(bounds)
            lists = np.r_[0, np.cumsum(n[kept])].astype(np.int32)
            yield pa.record_batch([digests[kept], pa.ListArray.from_arrays(lists, codes[np.repeat(kept, n)].view(np.int64))],
                                  ["digest", "codes"])

    sets = (docs.select("text").mapInArrow(of_batches, "digest long, codes array<long>")
            .groupBy("digest").agg(F.any_value("codes").alias("codes")))
    sets = written(sets.join(groups, "digest"), "shingle-sets")
    pieces = sets.groupBy("root").agg(F.ceil(F.sum(F.size("codes")) / PIECE_SHINGLES).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("digest"), F.col("pieces")).cast("int")
    pairs = (sets.join(pieces, "root").withColumn("piece", piece)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select("root", F.least("piece", "other").alias("one"), F.greatest("piece", "other").alias("two"), "digest", "codes"))

    def of_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["root", "one", "two"]
        for table in whole_groups(batches, keys):
            table = table.combine_chunks()
            values = [table[key].to_numpy() for key in keys]
            new = np.any([v[1:] != v[:-1] for v in values], axis=0)
            digest, lists = table["digest"].to_numpy(), table["codes"].combine_chunks()
            for low, high in zip(cuts := np.r_[0, np.flatnonzero(new) + 1, len(digest)], cuts[1:]):
                some = lists.slice(low, high - low)
                bounds = np.r_[0, np.cumsum(some.value_lengths())]
                label = linked_labels(some.flatten().to_numpy(), bounds, percent)
                _, first, back = np.unique(label, return_index=True, return_inverse=True)
                yield pa.record_batch([digest[low:high], digest[low:high][first[back]]], ["a", "b"])

    return (pairs.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
            .mapInArrow(of_groups, "a long, b long").filter("a <> b"))


def linked_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles long, component_id) for every row of `docs`.

    Two documents are linked if they share `percent` of all their distinct
    shingles of `width` words (A-Z lower-cased, split at ASCII white space).
    component_id is the smallest doc_id that links reach, the document's own
    included. A text with fewer words is one shingle; null and blank texts have
    none and are linked with nothing. Equal sets are compared once.
    """
    sets = written(document_sets(docs, width, percent), "document-sets")
    groups = written(loose_groups(sets.filter("n_shingles > 0")), "loose-groups")
    roots = connected_components(set_links(docs, groups, width, percent))
    least = sets.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
    rooted = (least.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
              .select("digest", "least", F.coalesce("root", "digest").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(smallest, "root").select("digest", "component_id")
    linked = sets.filter("n_shingles > 0").join(found, "digest").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
