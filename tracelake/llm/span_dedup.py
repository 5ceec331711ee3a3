"""Removal of passages that repeat across documents, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .blocks import bitmap, in_bitmap
from .repeats import maximal_repeats, suffix_array
from .tables import text_bytes
from .textblock import span_hasher, span_hashes, text_blocks

#: Bytes whose hash picks the anchor of a window. Equal windows pick the same one.
_GRAM = 20
#: Text bytes per bucket of anchors or contexts, which bounds a group's memory.
BUCKET_BYTES = 12 << 20
_STEP = 1 << 21
_SUFFIXES = 1 << 17
#: One in this many contexts is counted, and an anchor with so many different counted ones is crowded. The suffixes
#: of an anchor that is not crowded number about _SUFFIXES at most.
_COUNTED, _CROWDED = 64, 32
_LAST = np.iinfo(np.int64).max


def anchored_runs(data: np.ndarray, offsets: np.ndarray, window: int,
                  crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, low, high): the windows that start at low to high - 1 share an anchor, the window's least gram.

    A window is `window` bytes of one text. Its anchor depends on its bytes alone. Where
    the least gram is in the bitmap `crowded`, each window is a run of its own and its anchor is the whole window.
    """
    n, grams = len(data), window - _GRAM + 1
    if n < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - _GRAM + 1)
    hash_of = span_hasher(data)
    hashes = hash_of(at, at + _GRAM)
    crossing = np.zeros(n + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - window + 1), 1)
    np.add.at(crossing, offsets[1:], -1)
    inside = np.cumsum(crossing)[:n - window + 1] == 0
    anchor = np.empty(n - window + 1, np.int64)
    for low in range(0, len(anchor), _STEP):
        some = hashes[low:low + _STEP + grams - 1]
        least = some >> np.uint64(22) << np.uint64(22) | np.arange(len(some), dtype=np.uint64)
        span = 1
        while span < grams:
            step = min(span, grams - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor[low:low + _STEP] = low + (least & np.uint64((1 << 22) - 1)).astype(np.int64)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]
    low = np.flatnonzero(new)
    high = np.r_[low[1:], len(anchor)]
    good = inside[low]
    anchor, low, high = hashes[anchor[low[good]]], low[good], high[good]
    if crowded is None or not (split := in_bitmap(crowded, anchor)).any():
        return anchor, low, high
    single = _ranges(low[split], (high - low)[split])
    return (np.r_[anchor[~split], hash_of(single, single + window)], np.r_[low[~split], single],
            np.r_[high[~split], single + 1])


def crowded_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """A bitmap of the anchors that stand in so many different contexts that these should not meet in one task.

    Contexts are counted by a sample of their hashes, so copies of one count once. The
    bitmap has a fixed size. An anchor that shares the bit of a crowded one is treated
    alike in all texts, which changes no result.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            anchor, low, high = anchored_runs(data, offsets, window)
            content = span_hashes(data, low, high + window - 1)
            some = content % np.uint64(_COUNTED) == 0
            yield pa.record_batch([pa.array(c[some].view(np.int64)) for c in (anchor, content)], ["anchor", "content"])

    counted = docs.select("text").mapInArrow(of_batches, "anchor long, content long").distinct().groupBy("anchor").count()
    return bitmap(counted.filter(F.col("count") >= _CROWDED).select("anchor"))


def _by_group(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): rows sorted by group, and where each group begins, with the end appended."""
    order = np.argsort(group, kind="stable")
    return order, np.r_[np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]), len(group)]


def _lists(values: np.ndarray, first: np.ndarray, kind) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _short(anchor: np.ndarray) -> np.ndarray:
    """Half of an anchor's bits. Two anchors that agree in them cost a context sent in vain, nothing else."""
    return (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)


#: The anchors of a block of texts for one bucket: `sizes` counts those of each text.
_ANCHORS = pa.schema({"block": pa.int64(), "keys": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "anchors": pa.list_(pa.int32())})


def _packed_anchors(group: np.ndarray, text: np.ndarray, keys: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, list]:
    """One row of keys, sizes and anchors per group, from anchors in any order; `keys` names the texts."""
    order = np.lexsort((text, group))
    group, text = group[order], text[order]
    lead = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (text[1:] != text[:-1])][:len(group)])
    first = np.flatnonzero(np.r_[True, np.diff(group[lead]) != 0][:len(lead)])
    cuts = np.r_[first, len(lead)]
    sizes = np.diff(np.r_[lead, len(group)])
    return group[lead[first]], [_lists(keys[text[lead]], cuts, pa.int64()), _lists(sizes, cuts, pa.int32()),
                                _lists(anchors[order], np.r_[lead, len(group)][cuts], pa.int32())]


def _ask(buckets: int, window: int, crowded: np.ndarray):
    """The distinct anchors of the texts of a block. Of texts in one block that share one, the first asks for it."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            anchor, low, _ = anchored_runs(data, offsets, window, crowded)
            text = np.searchsorted(offsets, low, "right") - 1
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][:len(anchor)]
            anchor, text = anchor[new], text[new]
            if not len(anchor):
                continue
            same = anchor[1:] == anchor[:-1]
            shared, later = np.r_[same, False] | np.r_[False, same], np.r_[False, same]
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            keys = rows.column("key").to_numpy()
            for known, some in ((False, ~later), (True, shared)):
                found, lists = _packed_anchors(bucket[some], text[some], keys, _short(anchor[some]))
                yield pa.record_batch([pa.array(found, pa.int32()), pa.array(np.full(len(found), known)),
                                       pa.array(np.full(len(found), keys[0])), *lists], ["bucket", "known", *_ANCHORS.names])
    return of_batches


def _shared_anchors(table: pa.Table) -> pa.Table:
    """The anchors of each text that another text has too, one row per row of anchors."""
    table = table.combine_chunks()
    known = table.filter(table["known"]).select(_ANCHORS.names).cast(_ANCHORS)
    asked = table.filter(pa.compute.invert(table["known"])).combine_chunks()
    if not len(asked):
        return known
    column = lambda name: asked[name].combine_chunks()
    anchor, keys = column("anchors").flatten().to_numpy(), column("keys").flatten().to_numpy()
    text = np.repeat(np.arange(len(keys)), column("sizes").flatten().to_numpy())
    row = np.repeat(np.arange(len(asked)), column("anchors").value_lengths().to_numpy())
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    chosen = order[np.r_[same, False] | np.r_[False, same]]
    if not len(chosen):
        return known
    found, lists = _packed_anchors(row[chosen], text[chosen], keys, anchor[chosen])
    return pa.concat_tables([known, pa.table([column("block").take(pa.array(found)), *lists], schema=_ANCHORS)])


def _anchors_of_texts(table: pa.Table) -> pa.Table:
    """(key, anchors) of each text of one block, joined from all buckets."""
    values = lambda name: table[name].combine_chunks().flatten().to_numpy()
    order, first = _by_group(np.repeat(values("keys"), values("sizes")))
    keys = np.repeat(values("keys"), values("sizes"))[order]
    return pa.table({"key": keys[first[:-1]], "anchors": _lists(values("anchors")[order], first, pa.int32())})


#: Contexts of a block of texts for one bucket. `block` names the block, `texts` counts those of each text; `bytes` is compressed.
_CONTEXT = ("bucket int, block long, known boolean, keys array<long>, places array<long>, texts array<int>, starts array<int>, "
            "sizes array<short>, anchors array<long>, bytes binary, n_bytes long")


_CONTEXT_NAMES = [column.split()[0] for column in _CONTEXT.split(", ")]
_CONTEXT_TYPES = [pa.int32(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                  pa.list_(pa.int16()), pa.list_(pa.int64()), pa.binary(), pa.int64()]


def _contexts(buckets: int, window: int, crowded: np.ndarray):
    """The text around each shared anchor. A text that repeats one of an earlier doc_id in its block is settled here."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            anchor, low, high = anchored_runs(data, offsets, window, crowded)
            text = np.searchsorted(offsets, low, "right") - 1
            lists = rows.column("anchors")
            wanted = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            keep = np.isin(text << 32 | _short(anchor).view(np.uint32), wanted << 32 | lists.flatten().to_numpy().view(np.uint32))
            anchor, low, end, text = anchor[keep], low[keep], high[keep] + window - 1, text[keep]
            if not len(low):
                continue
            place = rows.column("place").to_numpy()[text]
            content = span_hashes(data, low, end)
            order = np.lexsort((place, content))
            new = np.flatnonzero(np.r_[True, content[order][1:] != content[order][:-1]])
            least = np.empty(len(order), np.int64)
            least[order] = np.repeat(place[order][new], np.diff(np.r_[new, len(order)]))
            known = place > least
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((text, known, bucket))
            group = (bucket * 2 + known)[order]
            keys = rows.column("key").to_numpy()
            for part in np.split(order, np.flatnonzero(np.diff(group)) + 1):
                begin = np.flatnonzero(np.r_[True, np.diff(text[part]) != 0])
                lead, size, settled = part[begin], (end - low)[part], bool(known[part[0]])
                sent = b"" if settled else data[_ranges(low[part], size)].tobytes()
                values = [bucket[lead[0]], keys[0], settled, keys[text[lead]], place[lead], np.diff(np.r_[begin, len(part)]),
                          (low - offsets[text])[part], size, anchor[part].view(np.int64) if not settled else [],
                          pa.compress(sent, "zstd", asbytes=True), len(sent)]
                yield pa.record_batch([pa.array([v], kind) for v, kind in zip(values, _CONTEXT_TYPES)], _CONTEXT_NAMES)
    return of_batches


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each start and count, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def repeated_parts(content: np.ndarray, bounds: np.ndarray, anchor: np.ndarray, place: np.ndarray, window: int):
    """(context, start, end) of the parts of each context that also lie in a context of a smaller place.

    Contexts are distinct byte strings content[bounds[i]:bounds[i + 1]]. Only those that share
    an anchor can share a window, so the suffix array is built for some anchors at a time.
    """
    order = np.argsort(anchor, kind="stable")
    first = np.flatnonzero(np.r_[True, anchor[order][1:] != anchor[order][:-1]])
    count = np.diff(np.r_[first, len(order)])
    order = order[np.repeat(count > 1, count)]  # an anchor with one context has no partner
    ends = np.cumsum(count[count > 1])
    sizes = np.diff(bounds)
    found = [np.zeros((0, 3), np.int64)]
    windows = np.cumsum(sizes[order] - window + 1)
    low = 0
    while low < len(order):
        reach = int(np.searchsorted(windows, (windows[low - 1] if low else 0) + _SUFFIXES, "right"))
        at = int(np.searchsorted(ends, reach, "right")) - 1
        high = int(ends[at]) if at >= 0 and ends[at] > low else int(ends[np.searchsorted(ends, low, "right")])
        some = order[low:high]
        size = sizes[some]
        pieces = np.zeros((len(some), int(size.max())), np.uint8)
        pieces[np.arange(pieces.shape[1]) < size[:, None]] = content[_ranges(bounds[some], size)]
        starts = size - window + 1
        piece = np.repeat(np.arange(len(some)), starts)
        offset = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        before = np.where(offset > 0, pieces[piece, offset - 1].astype(np.int64), -1)
        groups = maximal_repeats(suffix_array(pieces, size, piece, offset), before, window)
        if len(groups.length):
            member, of = groups.members, np.repeat(np.arange(len(groups.length)), np.diff(groups.first))
            places = place[some[piece[member]]]
            later = places > np.minimum.reduceat(places, groups.first[:-1])[of]
            member, of = member[later], of[later]
            found.append(np.stack([some[piece[member]], offset[member], offset[member] + groups.length[of]], axis=1))
        low = high
    return np.concatenate(found)


def _settle(window: int):
    """Spans that repeat a text of a smaller doc_id, among the contexts of one bucket; one row per row of contexts."""
    def of_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("known").combine_chunks()  # open contexts first, as only they have anchors and bytes
        column = lambda name: pa.chunked_array(table[name]).combine_chunks()
        values = lambda name: column(name).flatten().to_numpy()
        starts, sizes = values("starts").astype(np.int64), values("sizes").astype(np.int64)
        keys, per_text = values("keys"), values("texts")
        row = np.repeat(np.arange(len(keys)), per_text)
        place, anchors = values("places")[row], values("anchors").view(np.uint64)
        known = np.arange(len(row)) >= len(anchors)
        open_ = np.arange(len(anchors))
        content = np.frombuffer(b"".join(pa.decompress(part, n, "zstd", asbytes=True) for part, n in
                                         zip(column("bytes").to_pylist(), column("n_bytes").to_pylist()) if n), np.uint8)
        bounds = np.r_[0, np.cumsum(sizes[open_])]
        spans = [(row[known], starts[known], starts[known] + sizes[known])]
        if len(open_):
            hashes = _hash_pieces(content, bounds)
            order = np.lexsort((place[open_], hashes))
            new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
            distinct = order[new]  # of equal contexts, one of the smallest place
            of = np.empty(len(order), np.int64)
            of[order] = np.cumsum(new) - 1
            least = place[open_][distinct]
            repeat = place[open_] > least[of]
            where = open_[repeat]
            spans.append((row[where], starts[where], starts[where] + sizes[where]))
            size = np.diff(bounds)[distinct]
            own_bounds = np.r_[0, np.cumsum(size)]
            own = content[_ranges(bounds[distinct], size)]
            del content
            context, start, end = repeated_parts(own, own_bounds, anchors[distinct], least, window).T
            # The parts hold for every occurrence in the texts of the smallest place.
            by_context = np.argsort(context, kind="stable")
            first_open = np.flatnonzero(~repeat)
            low = np.searchsorted(context[by_context], of[first_open], "left")
            count = np.searchsorted(context[by_context], of[first_open], "right") - low
            part = by_context[_ranges(low, count)]
            where = open_[np.repeat(first_open, count)]
            spans.append((row[where], starts[where] + start[part], starts[where] + end[part]))
        row, start, end = (np.concatenate(c) for c in zip(*spans))
        if not len(row):
            return pa.table([[], [], []], schema=_SPANS)
        packed = np.repeat(np.arange(len(table)), column("keys").value_lengths().to_numpy())
        order = np.argsort(row, kind="stable")
        row, spans = row[order], np.stack([start[order], end[order]], axis=1).ravel()
        first = np.flatnonzero(np.r_[True, np.diff(packed[row]) != 0])
        lists = np.r_[first, len(row)]
        return pa.table([column("block").take(pa.array(packed[row[first]])), _lists(keys[row], lists, pa.int64()),
                         _lists(spans, 2 * lists, pa.int32())], schema=_SPANS)
    return of_bucket


_SPANS = pa.schema({"block": pa.int64(), "keys": pa.list_(pa.int64()), "spans": pa.list_(pa.int32())})


def _spans_of_texts(table: pa.Table) -> pa.Table:
    """(key, spans) of each text of one block, merged from all buckets."""
    table = table.combine_chunks()
    keys = table["keys"].combine_chunks().flatten().to_numpy()
    spans = table["spans"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    order, first = _by_group(keys)
    merged = [_merged(spans[order[low:high]]) for low, high in zip(first, first[1:])]
    ends = np.cumsum([0, *(2 * len(m) for m in merged)])
    return pa.table({"key": keys[order[first[:-1]]], "spans": _lists(np.concatenate(merged).ravel(), ends, pa.int32())})


def _hash_pieces(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    found = [np.zeros(0, np.uint64)]
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + _STEP, "right")) - 1)
        part = bounds[low:high + 1] - bounds[low]
        found.append(span_hashes(content[bounds[low]:bounds[high]], part[:-1], part[1:]))
        low = high
    return np.concatenate(found)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sorted spans that neither overlap nor touch."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[new, 0], reach[np.r_[new[1:], True]]], axis=1)


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        columns = []
        for i, spans in enumerate(rows.column("spans")):
            text = data[offsets[i]:offsets[i + 1]]
            found = _merged(spans.values.to_numpy().reshape(-1, 2)) if spans.is_valid else np.zeros((0, 2), np.int64)
            cuts = [0, *found.ravel().tolist(), len(text)]
            kept = b"".join(text[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2]))
            columns.append((len(text), len(text) - len(kept), len(found), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*columns))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.record_batch([rows.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row of `docs`.

    A byte goes if any `window` bytes that cover it also start in a document with
    a smaller doc_id. Every window picks one anchor by its content. Texts first
    exchange anchors, to learn which occur in other texts, then the text around
    the shared ones; there a suffix array gives the maximal repeats with all their
    occurrences. An anchor with very many different surroundings, such as a common
    phrase, is replaced by the whole windows, so its contexts spread over the tasks and
    only windows that other texts have too are sent. Repeats within a block of texts are settled before each shuffle,
    so a passage that a third of all texts share does not meet in one task.
    Null is an empty text. Rows without a doc_id come after all others; rows with
    equal doc_ids do not remove each other's text. `kept` is binary, since a cut
    may fall inside a character.
    """
    place = F.coalesce("doc_id", F.lit(int(_LAST)))
    rows = docs.select("doc_id", "text", place.alias("place"), F.xxhash64("doc_id", "text").alias("key"))
    buckets = max(1, -(-text_bytes(docs) // BUCKET_BYTES))
    crowded = crowded_anchors(docs, window)
    anchors = "block long, keys array<long>, sizes array<int>, anchors array<int>"
    asked = rows.mapInArrow(_ask(buckets, window, crowded), f"bucket int, known boolean, {anchors}")
    shared = (asked.groupBy("bucket").applyInArrow(_shared_anchors, anchors)
              .groupBy("block").applyInArrow(_anchors_of_texts, "key long, anchors array<int>")
              .groupBy("key").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))
    contexts = rows.join(shared, "key").mapInArrow(_contexts(buckets, window, crowded), _CONTEXT)
    spans = (contexts.groupBy("bucket").applyInArrow(_settle(window), "block long, keys array<long>, spans array<int>")
             .groupBy("block").applyInArrow(_spans_of_texts, "key long, spans array<int>")
             .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return rows.join(spans, "key", "left").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
