"""Maximal repeated substrings within a bounded text, from an enhanced suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Repeats(NamedTuple):
    """Groups of equal substrings: group g has length[g] bytes and occurs at members[first[g]:first[g + 1]]."""

    length: np.ndarray
    first: np.ndarray
    members: np.ndarray


class SuffixArray(NamedTuple):
    """Suffixes (by number) in lexicographic order, each with the prefix it shares with the one before."""

    order: np.ndarray
    shared: np.ndarray


def suffix_array(pieces: np.ndarray, sizes: np.ndarray, piece: np.ndarray, offset: np.ndarray) -> SuffixArray:
    """Sorts the suffixes pieces[piece, offset:size]; `pieces` holds one piece per row, followed by zeros."""
    width = pieces.shape[1]
    padded = np.zeros((len(pieces), 2 * width), np.uint8)
    padded[:, :width] = pieces
    size = sizes[piece] - offset
    text = np.lib.stride_tricks.sliding_window_view(padded.ravel(), width)[piece * 2 * width + offset]
    order = np.argsort(text.view(f"S{width}").ravel(), kind="stable")
    text, size = text[order], size[order]
    differs = text[1:] != text[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return SuffixArray(order, np.r_[0, np.minimum(shared, np.minimum(size[1:], size[:-1]))])


def maximal_repeats(array: SuffixArray, before: np.ndarray, least: int) -> Repeats:
    """All groups of at least `least` equal bytes that no common byte extends to either side.

    A scan with a stack visits the intervals of the common-prefix tree: each is a
    substring that cannot be extended to the right, with all its occurrences. It
    is kept if the bytes before them (`before`, -1 where a piece begins) differ.
    """
    n, shared = len(array.order), array.shared
    left = before[array.order]
    varied = np.r_[0, np.cumsum(np.r_[False, left[1:] != left[:-1]] | (left < 0))]
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # (prefix length, first suffix) of the open intervals
    linked = np.flatnonzero((shared >= least) | np.r_[shared[1:] >= least, False])
    depth = np.where(shared >= least, shared, 0)
    for i, now in zip(linked.tolist() + [n], depth[linked].tolist() + [0]):
        start = i - 1
        while stack and stack[-1][0] > now:
            length, start = stack.pop()
            end = i if now else last + 1
            if varied[end] > varied[start + 1] or left[start] < 0:
                found.append((length, start, end))
        if now and (not stack or stack[-1][0] < now):
            stack.append((now, start))
        last = i
    if not found:
        return Repeats(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    length, start, end = np.array(found).T
    count = end - start
    first = np.r_[0, np.cumsum(count)]
    return Repeats(length, first, array.order[np.arange(first[-1]) + np.repeat(start - first[:-1], count)])
