"""Text quality learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .tables import written
from .textblock import LOWER, WHITE_SPACE, byte_set, span_hashes, text_blocks, word_spans

_NEWLINE = byte_set((0x0A, 0x0A))
_CLASSES = [byte_set((0x41, 0x5A)), byte_set((0x30, 0x39)), byte_set((0x80, 0xFF)),
            byte_set((0x2C, 0x2C), (0x2E, 0x2E)),
            byte_set((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))]
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures per whole text: length, character classes, word shapes and repetition."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
    starts, ends, words = word_spans(data, offsets, WHITE_SPACE)
    some = np.maximum(words, 1)
    text = np.repeat(np.arange(n), words)
    hashes = span_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    letters = np.r_[0, np.cumsum(_LETTERS[data])]
    wordless = letters[ends] == letters[starts]
    last_mark = ~_LETTERS[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    line_starts, line_ends, lines = word_spans(data, offsets, _NEWLINE)
    line_text = np.repeat(np.arange(n), lines)
    line_hashes = span_hashes(data, line_starts, line_ends)
    line_order = np.lexsort((line_hashes, line_text))
    new_line = np.ones(len(line_hashes), bool)
    new_line[1:] = ((line_hashes[line_order][1:] != line_hashes[line_order][:-1])
                    | (line_text[line_order][1:] != line_text[line_order][:-1]))
    share = lambda flags, index: np.bincount(index[flags], minlength=n)
    columns = [np.log1p(words), np.log1p(size / some), *[per_text(c[data]) / size for c in _CLASSES],
               share(again, text) / some, share(new, text[order]) / np.sqrt(some), share(wordless, text) / some,
               share(last_mark, text) / some, share(new_line, line_text[line_order]) / np.maximum(lines, 1)]
    return np.stack(columns, axis=1).astype(np.float64)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised measures; it may lack layers when nothing was learnt."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.ones(len(features))
        return 1 / (1 + np.exp(-np.clip(self._forward(features)[1], -30, 30)))

    def _forward(self, features):
        w, b, v, c = self.layers
        hidden = np.tanh(np.clip((features - self.mean) / self.scale, -8, 8) @ w + b)
        return hidden, hidden @ v + c


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512,
                hidden: int = 12, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Minimises the non-negative unbiased risk of positive-unlabelled learning with the logistic loss.

    The risk of calling unlabelled text bad, less the share of it that is due to
    good text (the class prior), estimates the risk on bad text. Where it falls
    below zero the network has begun to memorise, and the step goes the other way.
    """
    every = np.concatenate([positive, unlabelled]) if len(positive) else unlabelled
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(1), np.ones(1), [])
    rng = np.random.default_rng(seed)
    model = QualityModel(every.mean(0), every.std(0) + 1e-6,
                         [rng.normal(0, 0.3, (every.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)])
    first, second = [np.zeros_like(p) for p in model.layers], [np.zeros_like(p) for p in model.layers]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = positive[rng.integers(len(positive), size=batch)], unlabelled[rng.integers(len(unlabelled), size=batch)]
        x = np.concatenate([p, u])
        hidden_out, z = model._forward(x)
        zp, zu = z[:batch], z[batch:]
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if bad_risk >= 0:
            slope = np.r_[-prior * sigmoid(-zp) - prior * sigmoid(zp), sigmoid(zu)] / batch
        else:
            slope = np.r_[prior * sigmoid(zp), -sigmoid(zu)] / batch
        w, b, v, c = model.layers
        back = np.outer(slope, v) * (1 - hidden_out ** 2)
        scaled = np.clip((x - model.mean) / model.scale, -8, 8)
        gradients = [scaled.T @ back + 1e-4 * w, back.sum(0), hidden_out.T @ slope + 1e-4 * v, np.array([slope.sum()])]
        for k, gradient in enumerate(gradients):
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
            model.layers[k] = model.layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id):
    """Whether a document's label is kept from learning: one in five by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every whole text; null counts as empty."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.record_batch([rows.column("doc_id"), pa.array(list(text_features(data, offsets)), pa.list_(pa.float64()))],
                                  ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, "doc_id long, features array<double>")


def train_quality(features: DataFrame, labels: DataFrame, sample_rows: int = 20000) -> QualityModel:
    """Learns from labels outside the held-out fold.

    Trusted positives are documents labelled 1. The class prior is the share of
    label 1 among all labels used. A document whose quality is null is unlabelled;
    where every document has a label, those used stand in for unlabelled ones. At most `sample_rows` positives and as many
    unlabelled documents, chosen by a hash of the id, are sent to the driver to
    fit the small network. Without positive labels every text scores 1.
    """
    known = labels.select("doc_id", "quality").dropna().filter(~held_out(F.col("doc_id"))).distinct()
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    sampled = lambda rows: np.array([r[0] for r in rows.orderBy(F.xxhash64(F.lit(11), "doc_id")).limit(sample_rows)
                                     .select("features").collect()], float)
    positive = sampled(features.join(known.filter("quality = 1"), "doc_id", "left_semi"))
    unlabelled = sampled(features.join(labels.filter("quality IS NOT NULL"), "doc_id", "left_anti"))
    if not len(unlabelled):
        unlabelled = sampled(features.join(known, "doc_id", "left_semi"))
    return fit_quality(positive, unlabelled, prior or 0.0)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of `docs`, scored on its whole text alone; repeated rows score alike."""
    features = written(measured(docs), "quality-features")
    model = train_quality(features, labels)

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack(batch.column("features").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, 1))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return features.mapInArrow(of_batches, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` that score at least `threshold`; a model learnt from `docs` reads each text once more."""
    model = train_quality(written(measured(docs), "quality-features"), labels)
    result = StructType([StructField("row", docs.schema), StructField("score", DoubleType())])

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (pa.record_batch([b.column("row"), b.column("row").field("text")], ["row", "text"]) for b in batches)
        for rows, data, offsets in text_blocks(with_text):
            yield pa.record_batch([rows.column("row"), pa.array(model.score(text_features(data, offsets)))], ["row", "score"])

    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).mapInArrow(of_batches, result)
            .filter(F.col("score") >= threshold).select("row.*"))
