"""Main text of web pages: a bidirectional LSTM labels every block in the context of its page."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .html_blocks import Block, page_blocks
from .textblock import LOWER, WHITE_SPACE, span_hashes, text_blocks, word_spans

_TAGS, _WORDS, _WIDTH = 1024, 4096, 16
_MEASURES = 4

#: Containers of main text and of everything else, as tags or words of a class or id.
MAIN = ["article", "main", ".article", ".content", ".post", ".entry", ".story", ".body", ".text"]
OTHER = {
    "menu": ["nav", ".nav", ".menu", ".navigation", ".navbar", ".breadcrumb", ".links", ".toc"],
    "header": ["header", ".header", ".masthead", ".topbar", ".banner", ".branding"],
    "footer": ["footer", ".footer", ".copyright", ".legal", ".colophon", ".bottom"],
    "sidebar": ["aside", ".sidebar", ".related", ".widget", ".recommended", ".trending", ".share", ".social"],
    "notice": [".cookie", ".notice", ".consent", ".alert", ".popup", ".modal", ".gdpr", "dialog"],
    "advert": [".ad", ".ads", ".advert", ".sponsored", ".promo", ".promotion", ".advertisement"],
    "form": ["form", ".form", ".login", ".subscribe", ".newsletter", ".search", ".signup"],
    "comments": [".comments", ".comment", ".commentlist", ".reply", ".replies", ".discussion", ".disqus"],
}
_OTHER_NAMES = frozenset(name for names in OTHER.values() for name in names)


def marked_label(path: tuple[str, ...]) -> int | None:
    """1 inside an element that is marked as main text, 0 inside one marked as something else, None if unmarked."""
    if _OTHER_NAMES.intersection(path):
        return 0
    return 1 if {"article", "main"}.intersection(path) else None


def _tag_numbers(path: tuple[str, ...]) -> list[int]:
    return [zlib.crc32(name.encode()) % _TAGS for name in path] or [0]


def block_features(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """(tag counts as (block, tag) pairs, dense part): mean hashed-word vectors of whole blocks and a few measures."""
    pairs = np.array([(i, tag) for i, block in enumerate(blocks) for tag in _tag_numbers(block.path)], np.int64)
    texts = pa.record_batch([pa.array([b.text for b in blocks], pa.string())], ["text"])
    vectors = np.random.default_rng(3).normal(0, 1, (_WORDS, _WIDTH))
    means = []
    for _, data, offsets in text_blocks([texts]):
        starts, ends, counts = word_spans(LOWER[data], offsets, WHITE_SPACE)
        bucket = (span_hashes(LOWER[data], starts, ends) % np.uint64(_WORDS)).astype(np.int64)
        first = np.cumsum(counts) - counts
        means.append(np.add.reduceat(vectors[bucket], first) / counts[:, None])  # no block is empty
    size = np.array([len(b.text) for b in blocks], float)
    linked = np.array([b.linked for b in blocks], float)
    stops = np.array([b.text.count(".") + b.text.count(",") for b in blocks], float)
    measures = np.stack([np.log1p(size) / 4, linked / size, np.minimum(stops / size * 20, 3), np.ones(len(size))], axis=1)
    return pairs, np.concatenate([np.concatenate(means), measures], axis=1)


class BlockLabeller:
    """Tag embeddings and block vectors read by one LSTM in each direction; a logistic unit labels each block."""

    def __init__(self, hidden: int = 16, seed: int = 9):
        rng = np.random.default_rng(seed)
        wide = _WIDTH + _WIDTH + _MEASURES
        self.hidden = hidden
        self.weights = {"tags": rng.normal(0, 0.3, (_TAGS, _WIDTH)), "out": rng.normal(0, 0.2, 2 * hidden + wide), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.weights[way] = rng.normal(0, 0.15, (wide + hidden + 1, 4 * hidden))
            self.weights[way][-1, hidden:2 * hidden] = 1  # remember at first

    def inputs(self, pairs: np.ndarray, dense: np.ndarray) -> np.ndarray:
        total = np.zeros((len(dense), _WIDTH))
        np.add.at(total, pairs[:, 0], self.weights["tags"][pairs[:, 1]])
        return np.concatenate([total / np.bincount(pairs[:, 0])[:, None] ** 0.5, dense], axis=1)

    def _read(self, x: np.ndarray, weights: np.ndarray, keep: bool):
        """x: step, page, feature. Returns the hidden states and, with `keep`, what the gradient needs."""
        steps, pages, h = len(x), x.shape[1], self.hidden
        state, cell, out, kept = np.zeros((pages, h)), np.zeros((pages, h)), [], []
        for t in range(steps):
            joined = np.concatenate([x[t], state, np.ones((pages, 1))], axis=1)
            z = joined @ weights
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * h], -30, 30)))
            new = np.tanh(z[:, 3 * h:])
            before = cell
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h:] * squashed
            out.append(state)
            if keep:
                kept.append((joined, gates, new, before, squashed))
        return np.stack(out), kept

    def _unread(self, slope: np.ndarray, kept, weights: np.ndarray):
        """Gradients for the inputs and the weights, from those for the hidden states."""
        h, wide = self.hidden, weights.shape[0] - self.hidden - 1
        d_weights, d_x = np.zeros_like(weights), np.zeros((*slope.shape[:2], wide))
        d_state, d_cell = np.zeros(slope.shape[1:]), np.zeros(slope.shape[1:])
        for t in range(len(slope) - 1, -1, -1):
            joined, gates, new, before, squashed = kept[t]
            take, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_state = d_state + slope[t]
            d_cell = d_cell + d_state * show * (1 - squashed ** 2)
            d_z = np.concatenate([d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep),
                                  d_state * squashed * show * (1 - show), d_cell * take * (1 - new ** 2)], axis=1)
            d_weights += joined.T @ d_z
            d_joined = d_z @ weights.T
            d_x[t], d_state, d_cell = d_joined[:, :wide], d_joined[:, wide:-1], d_cell * keep
        return d_x, d_weights

    @staticmethod
    def _layout(lengths: np.ndarray):
        """Places (step, page) of all blocks in reading order and in reverse."""
        page = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return page, step, np.repeat(lengths, lengths) - 1 - step

    def logits(self, x: np.ndarray, lengths: np.ndarray, keep: bool = False):
        page, step, back = self._layout(lengths)
        shape = (int(lengths.max()), len(lengths), x.shape[1])
        out, kept = [], []
        for way, at in (("ahead", step), ("back", back)):
            padded = np.zeros(shape)
            padded[at, page] = x
            states, some = self._read(padded, self.weights[way], keep)
            out.append(states[at, page])
            kept.append(some)
        joined = np.concatenate([*out, x], axis=1)
        z = joined @ self.weights["out"] + self.weights["bias"]
        return (z, joined, kept, page, (step, back), shape) if keep else z

    def gradients(self, pairs, dense, lengths, labels) -> dict[str, np.ndarray]:
        x = self.inputs(pairs, dense)
        z, joined, kept, page, ways, shape = self.logits(x, lengths, keep=True)
        slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)
        d_joined = np.outer(slope, self.weights["out"])
        found = {"out": joined.T @ slope, "bias": np.array([slope.sum()])}
        h, d_x = self.hidden, d_joined[:, 2 * self.hidden:].copy()
        for k, (way, at) in enumerate(zip(("ahead", "back"), ways)):
            padded = np.zeros((*shape[:2], h))
            padded[at, page] = d_joined[:, k * h:(k + 1) * h]
            d_padded, found[way] = self._unread(padded, kept[k], self.weights[way])
            d_x += d_padded[at, page]
        found["tags"] = np.zeros_like(self.weights["tags"])
        share = np.bincount(pairs[:, 0]) ** 0.5
        np.add.at(found["tags"], pairs[:, 1], (d_x[:, :_WIDTH] / share[:, None])[pairs[:, 0]])
        return found

    def is_main(self, pages: list[list[Block]], together: int = 64, steps: int = 20_000) -> list[np.ndarray]:
        """Whether each block is main text, for pages of any length.

        Up to `together` pages of similar length are read at once, fewer if they would
        take over `steps` blocks when filled up to the longest.
        """
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            fitting = max(1, min(together, steps // len(pages[order[-1]])))
            some, order = order[-fitting:], order[:-fitting]
            lengths = np.array([len(pages[i]) for i in some])
            z = self.logits(self.inputs(*block_features([b for i in some for b in pages[i]])), lengths)
            for i, part in zip(some, np.split(z > 0, np.cumsum(lengths)[:-1])):
                labels[i] = part
        return labels


class NameLabeller:
    """Goes by names alone, where no page marks its main text: all text counts but that of elements named as something else."""

    def is_main(self, pages: list[list[Block]]) -> list[np.ndarray]:
        return [np.array([marked_label(b.path) != 0 for b in page], bool) for page in pages]


def relaid(blocks: list[Block], labels: list[int], spare: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The same page in another layout: other names for its containers, and more parts that are not main text.

    The added parts borrow text of other pages, so the network must go by their place and names.
    """
    pick = lambda names: names[rng.integers(len(names))]
    main, outer = pick(MAIN), [("body",), ("body", "div"), ("body", "div", ".page"), ("body", "section")][rng.integers(4)]
    main = (main,) if main[0] != "." else ("div", main)
    names: dict[str, tuple[str, ...]] = {}

    def other(kind: str, leaf: str) -> tuple[str, ...]:
        name = names.setdefault(kind, (pick(OTHER[kind]),))
        return (*(("div",) if name[0][0] == "." else ()), *name, leaf)

    def extra(kind: str, inside: bool) -> list[tuple[Block, int]]:
        chosen = [spare[i] for i in rng.integers(len(spare), size=rng.integers(1, 5))]
        return [(Block((*outer, *(main if inside else ()), *other(kind, pick(["p", "div", "li"]))), b.text, b.linked), 0) for b in chosen]

    kinds = {"nav": "menu", ".ad": "advert", "footer": "footer"}
    laid = []
    for block, label in zip(blocks, labels):
        if label:
            laid.append((Block((*outer, *main, block.path[-1] if block.path[-1] in ("h1", "h2", "p", "li", "td") else "p"), block.text, block.linked), 1))
        else:
            kind = next((kinds[name] for name in block.path if name in kinds), "sidebar")
            laid.append((Block((*outer, *other(kind, block.path[-1])), block.text, block.linked), 0))
    first = next((i for i, (_, label) in enumerate(laid) if label), 0)
    last = max((i for i, (_, label) in enumerate(laid) if label), default=-1) + 1
    for kind, where in (("comments", last), ("sidebar", last), ("form", last), ("advert", (first + last) // 2), ("notice", first), ("header", 0)):
        if rng.random() < 0.5:
            laid[where:where] = extra(kind, kind in ("comments", "form", "advert") and rng.random() < 0.5)
    return [b for b, _ in laid], [label for _, label in laid]


def fit_labeller(pages: list[str], steps: int = 250, together: int = 24, rate: float = 0.01,
                 seed: int = 9) -> BlockLabeller | NameLabeller:
    """Learns from pages that mark their main text; in half of the steps' pages the layout is changed."""
    rng, model = np.random.default_rng(seed), BlockLabeller(seed=seed)
    known = []
    for blocks in map(page_blocks, pages):
        labels = [marked_label(b.path) for b in blocks]
        if 1 in labels:
            known.append((blocks, [label or 0 for label in labels]))
    if not known:
        return NameLabeller()
    spare = [block for blocks, _ in known for block in blocks]
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = [known[i] for i in rng.integers(len(known), size=together)]
        chosen = [relaid(*c, spare, rng) if i % 2 else c for i, c in enumerate(chosen)]
        found = model.gradients(*block_features([b for blocks, _ in chosen for b in blocks]),
                                np.array([len(blocks) for blocks, _ in chosen]), np.array([x for _, labels in chosen for x in labels]))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, gradient in found.items():
            first[k] = 0.9 * first[k] + 0.1 * gradient
            second[k] = 0.99 * second[k] + 0.01 * gradient ** 2
            model.weights[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: DataFrame, sample_pages: int = 400) -> DataFrame:
    """(page_id, url, text) for every row of `pages`.

    A page is cut into blocks at its tags. The labeller is fitted to at most
    `sample_pages` pages, chosen by a hash of the id, that mark their main text
    with an element; it then labels every block of every page. If none does, all
    text is main text but that of elements named as something else. Character
    references are decoded and white space inside a block is one space; blocks
    of main text are joined by newlines. Null and empty pages have empty text.
    """
    marked = pages.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    sample = (marked.orderBy(F.xxhash64(F.lit(13), "page_id"), "page_id").limit(sample_pages)
              .select("html").collect())
    model = fit_labeller([r[0] for r in sample])

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                some = batch.slice(low, 512)
                blocks = [page_blocks(page.as_py() or "") for page in some.column("html")]
                texts = ["\n".join(b.text for b, main in zip(page, labels) if main)
                         for page, labels in zip(blocks, model.is_main(blocks))]
                yield pa.record_batch([some.column("page_id"), some.column("url"), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(of_batches, "page_id long, url string, text string")
