"""The documents that match a text best, found in quadtrees over terms and documents.

Scores are whole numbers: a term weighs more the fewer documents hold it, and
counts less in a document that is long or repeats it often.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .blocks import against_blocks, bitmap, block_count, in_bitmap
from .tables import written
from .textblock import LOWER, byte_set, span_hashes, text_blocks, word_spans

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Cells of one quadtree, about 60 bytes each.
CELLS = 1_000_000
_RANGES = 512


def term_counts(docs: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, n long, terms array<long>, counts array<long>) of every row's whole text.

    n counts all terms with repeats; `terms` are hashes of the distinct ones, A-Z
    lower-cased, and with `wanted` only of those in that bitmap. Null has none.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            data = LOWER[data]
            starts, ends, n = word_spans(data, offsets, SEPARATORS)
            terms, text = span_hashes(data, starts, ends), np.repeat(np.arange(len(n)), n)
            if wanted is not None:
                known = in_bitmap(wanted, terms)
                terms, text = terms[known], text[known]
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])][:len(terms)])
            lists = np.searchsorted(text[first], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.record_batch([rows.column(key), pa.array(n.astype(np.int64)),
                                   pa.ListArray.from_arrays(lists, terms[first].view(np.int64)),
                                   pa.ListArray.from_arrays(lists, np.diff(np.r_[first, len(terms)]))],
                                  [key, "n", "terms", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(of_batches, f"{key} {kind}, n long, terms array<long>, counts array<long>")


class TermGrid:
    """A quadtree over a grid of terms (rows) and documents (columns).

    Each level keeps its non-empty cells only, with the greatest impact of a term
    on a document inside. A range of documents can thus be bounded for any set of
    terms without looking at its documents.
    """

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """`terms[i]` has `impacts[i]` on the document in column `documents[i]`."""
        self.terms, rows = np.unique(terms, return_inverse=True)
        code = _spread(rows) << np.uint64(1) | _spread(documents)
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        # The last cell of each level stands for an empty one.
        self.best, self.children = [np.r_[best, 0]], [None]
        while len(self.best) == 1 or code[-1]:
            parent, part = code >> np.uint64(2), (code & np.uint64(3)).astype(np.int64)
            first = np.r_[True, parent[1:] != parent[:-1]]
            children = np.full((first.sum() + 1, 4), -1, np.int32)
            children[np.cumsum(first) - 1, part] = np.arange(len(code))
            best = np.maximum.reduceat(best, np.flatnonzero(first))
            self.best.append(np.r_[best, 0])
            self.children.append(children)
            code = parent[first]

    def top(self, terms: np.ndarray, weights: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(names, scores) of the `k` columns with the highest score above 0, of equal ones those with the least names.

        The paths of all terms descend together, the most promising ranges of
        columns first, until no range left can reach the k-th score.
        """
        row = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(row, len(self.terms) - 1)] == terms
        row, weights = row[known], weights[known]
        found, scores = np.zeros(0, names.dtype), np.zeros(0, np.int64)
        if not len(row):
            return found, scores
        level = len(self.best) - 1
        open_, turn, least = [(0, 0, level, np.zeros(1, np.int64), np.zeros((1, len(row)), np.int32), np.ones(1))], 0, 1
        while open_:
            _, _, level, column, cells, bounds = heapq.heappop(open_)
            alive = bounds >= least if turn else bounds > 0
            column, cells = column[alive], cells[alive]
            level -= 1
            half = (row >> level & 1) * 2
            cells = np.concatenate([self.children[level + 1][cells, half + side] for side in (0, 1)])
            column = np.r_[column * 2, column * 2 + 1]
            bounds = self.best[level][cells] @ weights
            alive = bounds >= least
            column, cells, bounds = column[alive], cells[alive], bounds[alive]
            if not len(column):
                continue
            if not level:
                found, scores = np.r_[found, names[column]], np.r_[scores, bounds]
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
                least = scores[-1] if len(order) == k else 1
                continue
            order = np.argsort(-bounds)
            for low in range(0, len(order), _RANGES):
                some, turn = order[low:low + _RANGES], turn + 1
                heapq.heappush(open_, (-bounds[some[0]], turn, level, column[some], cells[some], bounds[some]))
        return found, scores


def _spread(values: np.ndarray) -> np.ndarray:
    """Puts a zero bit between the bits of 32-bit values."""
    x = values.astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        mask = ((1 << 64) - 1) // ((1 << shift) + 1)
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank int, doc_id, score long): the `k` documents that match each item's text best.

    With N documents that hold terms, L terms in all of them, n in this one, df
    documents that hold the term and tf uses here, a shared term adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m)), where
    m = 10 + 90nN div L. Scores above 0 count; equal ones rank by doc_id.

    Null and empty texts match nothing. Items that repeat an item_id are one item
    with the terms of all its rows; documents that repeat a doc_id stand for
    themselves. An item without a match gives no row.
    """
    asked = term_counts(items, "item_id").select("item_id", F.explode("terms").alias("term")).distinct()
    grid = written(term_counts(docs, "doc_id", bitmap(asked.select("term"))), "term-counts")
    size = grid.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    with_terms, all_terms, cells = map(int, size)
    df = grid.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * with_terms + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = (asked.join(df, "term").groupBy("item_id")
                .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
                .select("item_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")))
    length = F.expr(f"10 + (90L * n * {with_terms}L) div {max(all_terms, 1)}L")
    rows = grid.filter(F.size("terms") > 0).select("doc_id", length.alias("m"), "terms", "counts")

    def search(block: pa.Table, queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents of like length lie side by side, so that bounds of ranges are tight.
        block = block.sort_by("m").combine_chunks()
        m, names = block["m"].to_numpy(), block["doc_id"].to_numpy()
        column = np.repeat(np.arange(len(m)), block["terms"].combine_chunks().value_lengths())
        terms, counts = (block[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        tree = TermGrid(column, terms, 1_000_000_000 * counts // (1000 * counts + 8 * m[column]))
        for batch in queries:
            lists = batch.column("terms"), batch.column("weights")
            found = [tree.top(*(values[i].values.to_numpy() for values in lists), names, k) for i in range(len(batch))]
            sizes = [len(ids) for ids, _ in found]
            yield pa.record_batch([batch.column("item_id").take(pa.array(np.repeat(np.arange(len(batch)), sizes))),
                                   *(pa.array(np.concatenate(part)) for part in zip(*found))],
                                  ["item_id", "doc_id", "score"])

    kinds = [f"{c} {frame.schema[c].dataType.simpleString()}" for frame, c in ((items, "item_id"), (docs, "doc_id"))]
    found = against_blocks(rows, weighted, block_count(docs, cells, CELLS), search, f"{', '.join(kinds)}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
