"""Hard negatives of embedding vectors: other labels' vectors that score just below a true neighbour.

Both searches, for the neighbours and for the negatives, are joins above a
threshold that an index of suffix norms prunes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .blocks import against_blocks, block_count
from .tables import written

#: Vectors of one block, indexed by one task.
VECTORS = 200_000
_PAIRS = 1 << 22
_STEP = 8


class NormIndex:
    """Vectors as one list of values per dimension, with the norm of what follows each dimension."""

    def __init__(self, vectors: np.ndarray):
        # Dimensions with the most weight first, so that the norms left fall fast.
        self.order = np.argsort(-(vectors ** 2).sum(0), kind="stable")
        self.lists = np.ascontiguousarray(vectors[:, self.order].T)
        self.rest = _rest_norms(self.lists.T).T

    def reaching(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every pair whose inner product reaches the query's floor.

        Dimensions whose remaining norms cannot make up a floor are left out of
        the scan. They are read only for pairs that, by their partial score and
        the norms left, can still reach it.
        """
        queries = queries[:, self.order]
        rest, partial, at = _rest_norms(queries), np.zeros((len(queries), self.lists.shape[1])), 0
        while at < len(self.lists):
            until = min(at + _STEP, len(self.lists))
            partial += queries[:, at:until] @ self.lists[at:until]
            at = until
            if (rest[:, at] * self.rest[at].max(initial=0) < floors).all():
                break
        # One part in a billion covers the rounding of the norms.
        bound = partial + np.outer(rest[:, at], self.rest[at] * (1 + 1e-9))
        query, row = np.nonzero(bound >= floors[:, None])
        score = partial[query, row]
        while at < len(self.lists):
            until = min(at + _STEP, len(self.lists))
            score += np.einsum("ij,ji->i", queries[query, at:until], self.lists[at:until, row])
            at = until
            alive = score + rest[query, at] * self.rest[at, row] * (1 + 1e-9) >= floors[query]
            query, row, score = query[alive], row[alive], score[alive]
        return query, row, score


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Column d holds the norms of the vectors from dimension d on."""
    rest = np.zeros((len(vectors), vectors.shape[1] + 1))
    rest[:, :-1] = np.sqrt(np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1])
    return rest


class LabelledBlock:
    """One block of labelled vectors and the search for the best rows within windows of scores."""

    def __init__(self, block: pa.Table, width: int):
        self.names, self.labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        self.index = NormIndex(matrix(block["vector"].combine_chunks(), width))
        self.longest = self.index.rest[0].max(initial=0)

    def best(self, names, labels, vectors, owner, tops, percent: int | None, k: int):
        """(window, row, score) of the first `k` rows of each window.

        Window i belongs to the query owner[i]. With `percent` it holds other
        labels' rows that score between that share of tops[i] and tops[i],
        without it the other rows of the query's own label, whatever their score.
        Thresholds start high and fall until each window is full or its foot is
        reached; a query's windows share one scan.
        """
        norms = np.sqrt((vectors ** 2).sum(1))[owner] * self.longest
        feet = np.full(len(owner), -np.inf) if percent is None else np.ceil(tops * percent / 100)
        floors = np.maximum(norms / 2 if percent is None else tops * (300 + percent) / 400, feet)
        found, todo = [], np.flatnonzero(feet <= tops)
        while len(todo):
            asked, place = np.unique(owner[todo], return_inverse=True)
            least = np.full(len(asked), np.inf)
            np.minimum.at(least, place, floors[todo])
            query, row, score = self.index.reaching(vectors[asked], least)
            same = self.labels[row] == labels[asked[query]]
            fits = same & (self.names[row] != names[asked[query]]) if percent is None else ~same
            query, row, score = query[fits], row[fits], score[fits]
            first = np.searchsorted(query, place)
            size = np.searchsorted(query, place, "right") - first
            full = least[place] <= feet[todo]
            for low, high in _runs(size):
                mine = np.repeat(np.arange(low, high), size[low:high])
                pair = np.arange(len(mine)) + np.repeat(first[low:high] - np.cumsum(size[low:high]) + size[low:high], size[low:high])
                inside = (score[pair] <= tops[todo[mine]]) & (score[pair] >= feet[todo[mine]])
                mine, pair = mine[inside], pair[inside]
                full |= np.bincount(mine, minlength=len(todo)) >= k
                mine, pair = mine[full[mine]], pair[full[mine]]
                some = _first(mine, score[pair], self.names[row[pair]], k)
                found.append((todo[mine[some]], row[pair[some]], score[pair[some]]))
            todo = todo[~full]
            floors[todo] = np.where(floors[todo] > norms[todo] / 20, np.maximum(floors[todo] / 2, feet[todo]), feet[todo])
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return tuple(np.concatenate(part) for part in zip(nothing, *found))


def _first(group: np.ndarray, score: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the first `k` members of every group, highest score first, then smallest name."""
    order = np.lexsort((name, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < k]


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts consecutive windows into runs of a bounded number of pairs."""
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PAIRS, "right")))
        yield low, high
        low = high


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _best(vectors: DataFrame, queries: DataFrame, width: int, blocks: int, percent: int | None, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, vec_id, score): the first `k` rows of each query's windows.

    `queries` has vec_id, label and vector, and one window per entry of `positives`.
    """
    def search(block: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = LabelledBlock(block, width)
        step = max(1, _PAIRS // len(rows.names))
        for batch in (b.slice(low, step) for b in batches for low in range(0, b.num_rows, step)):
            names, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            windows = batch.column("positives")
            owner = np.repeat(np.arange(len(names)), windows.value_lengths())
            positive, top = (part.to_numpy() for part in windows.flatten().flatten())
            window, row, score = rows.best(names, labels, matrix(batch.column("vector"), width), owner, top, percent, k)
            yield pa.record_batch([names[owner[window]], positive[window], top[window], rows.names[row], score],
                                  ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = against_blocks(vectors, queries, blocks, search,
                           "anchor_id long, positive_id long, positive_score double, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank int, negative_id, positive_score long, negative_score long).

    `vectors` has vec_id, label and embedding; `is_anchor` picks the anchors. A
    score is the inner product of components floor(scale * x). An anchor's
    positives are its first `positives` other rows of the same label; for each,
    the first `negatives` rows of other labels that score between `percent` of
    the positive's score and that score are returned. Higher scores come first,
    equal ones by vec_id.

    Rows with a null in any of the three columns or in the vector, or with a
    component that is not finite, take no part. Shorter vectors count as padded
    with zeros. Scores are exact below 2^53.
    """
    values = F.col("embedding")
    usable = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    parts = F.transform(values, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = written(vectors.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                   .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks")), "vectors")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = block_count(rows, count, VECTORS)
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    window = "array<struct<positive_id: bigint, top: double>>"
    own = anchors.withColumn("positives", F.array(F.struct(F.lit(0), F.lit(float("inf")))).cast(window))
    near = (_best(rows, own, width, blocks, None, positives).groupBy("anchor_id")
            .agg(F.collect_list(F.struct("vec_id", "score")).cast(window).alias("positives")))
    asked = written(anchors.join(near, anchors["vec_id"] == near["anchor_id"]).drop("anchor_id"), "positives")
    return _best(rows, asked, width, blocks, percent, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
