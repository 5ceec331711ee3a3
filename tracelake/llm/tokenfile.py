"""Token ids in shards compressed by pair replacement, with random access."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from .textblock import BLOCK_BYTES, WHITE_SPACE, byte_set, span_hashes, text_blocks

SHARD_BYTES = 8 << 20
END_ID = 0
#: A worker forgets the pieces it has encoded once they have more ids than this.
_KEPT_IDS = 4 << 20
#: Symbols fit 16 bits, so a shard has this many ids and rules together at most.
SYMBOLS = 1 << 16
#: First bytes of characters that may be white space outside ASCII.
_MAYBE_SPACE = byte_set((0xC2, 0xC2), (0xE1, 0xE3)) | WHITE_SPACE
_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = byte_set((0x21, 0x7E)) & ~_WORD


class PieceIds:
    """Ids of pieces encoded before, by the hash of the piece; a Python worker keeps them from shard to shard."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._clear()

    def _clear(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the pieces data[start:end] with these distinct, ascending hashes stand; new ones are encoded first."""
        if len(self.ids) > _KEPT_IDS:
            self._clear()
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != hashes[at < len(self.keys)]
        raw = data.tobytes()
        pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        codes = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        length = np.fromiter(map(len, codes), np.int64, len(codes))
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(code.ids for code in codes), np.uint32)])
        self.keys = np.insert(self.keys, at[new], hashes[new])
        self.begin, self.length = np.insert(self.begin, at[new], begin), np.insert(self.length, at[new], length)
        return at + np.cumsum(new) - new


@lru_cache(maxsize=1)
def piece_ids(tokenizer_file: str) -> PieceIds:
    """Strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return PieceIds(tokenizer)


def encode_texts(known: PieceIds, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ids per text) of whole texts by a byte-level tokenizer.

    Such a tokenizer never joins a white space character that precedes a word to
    what stands before it, nor punctuation to a letter or digit before it, so
    texts are cut there and each distinct piece is encoded once.
    """
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
    cut = np.zeros(len(data), bool)
    cut[:-1] = WHITE_SPACE.take(data[:-1]) & ~_MAYBE_SPACE.take(data[1:])
    # The last character of a text may not look at the next text.
    cut[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
    cut[1:] |= _WORD.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.r_[starts[1:], len(data)]
    distinct = pa.array(_piece_hashes(data, starts, ends)).dictionary_encode()
    hashes, which = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
    one = np.empty(len(hashes), np.int64)
    one[which] = np.arange(len(which))
    order = np.argsort(hashes)
    at = np.empty(len(hashes), np.int64)
    at[order] = known.places(data, hashes[order], starts[one[order]], ends[one[order]])
    at = at.take(which)
    counts = known.length.take(at)
    before = np.r_[0, np.cumsum(counts)]
    return known.ids.take(_ranges(known.begin.take(at), counts)), np.diff(before[np.searchsorted(starts, offsets)])


def _piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per piece; consecutive pieces of about BLOCK_BYTES are hashed at a time, to bound memory."""
    blocks = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(data), BLOCK_BYTES)), len(starts)])
    return np.concatenate([span_hashes(data[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
                           for a, b in zip(blocks, blocks[1:])])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each start and count, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


@dataclass
class Grammar:
    """A sequence over ids and rules; symbol base + k stands for the pair rules[k], whose ids number lengths[k]."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, base: int, rounds: int = 6, least_uses: int = 16) -> Grammar:
    """Repeatedly replaces frequent pairs of symbols by new symbols.

    Each round takes the most frequent pairs together. Where two of them overlap,
    the more frequent one is replaced, then the left one.
    """
    symbols = ids.astype(np.uint16)
    rules, lengths = np.zeros((0, 2), np.uint16), np.zeros(0, np.uint32)
    for left in range(rounds, 0, -1):
        free = SYMBOLS - base - len(rules)
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
        uses = np.diff(np.r_[first, len(ordered)])
        often = np.flatnonzero(uses >= least_uses)
        often = often[np.argsort(-uses[often], kind="stable")][:-(-free // left)]
        if not len(often):
            break
        chosen = ordered[first[often]]
        rank = _ranks(symbols, chosen)
        take = rank < len(chosen)
        take[1:] &= rank[1:] < rank[:-1]
        take[:-1] &= rank[:-1] <= rank[1:]
        where = np.flatnonzero(take)
        symbols = symbols.copy()
        symbols[where] = base + len(rules) + rank[where]
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols = symbols[keep]
        new = np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1).astype(np.uint16)
        size = np.r_[np.ones(base, np.uint32), lengths]
        rules, lengths = np.concatenate([rules, new]), np.r_[lengths, size[new].sum(1, dtype=np.uint32)]
    return Grammar(base, rules, lengths, symbols)


def _ranks(symbols: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each pair of neighbours its place in `chosen`, or len(chosen)."""
    rows, columns = np.zeros(SYMBOLS, np.int32), np.zeros(SYMBOLS, np.int32)
    left, right = chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)
    for places, values in ((rows, left), (columns, right)):
        distinct = np.unique(values)
        places[distinct] = np.arange(1, len(distinct) + 1)
    table = np.full((rows.max() + 1, columns.max() + 1), len(chosen), np.int32)
    table[rows[left], columns[right]] = np.arange(len(chosen))
    return table.take(rows.take(symbols[:-1]) * np.int32(table.shape[1]) + columns.take(symbols[1:]))


def decode(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids start to stop of the sequence; only the symbols that hold them are expanded."""
    size = np.r_[np.ones(grammar.base, np.int64), grammar.lengths]
    ends = np.cumsum(size[grammar.symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if stop <= start:
        return np.zeros(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    symbols = grammar.symbols[low:high]
    used = np.zeros(len(size), bool)
    used[symbols] = True
    ids = np.flatnonzero(used)
    begin = np.cumsum(used * size) - size
    while (pair := ids >= grammar.base).any():
        wide = np.repeat(ids, 1 + pair)
        left = (np.cumsum(1 + pair) - 1 - pair)[pair]
        wide[left], wide[left + 1] = grammar.rules[ids[pair] - grammar.base].T
        ids = wide
    ids = ids.astype(np.uint32)[_ranges(begin[symbols], size[symbols])]
    return ids[start - skipped:stop - skipped]


_SHARD = ("part int, shard int, doc_ids array<long>, n_tokens array<long>, base int, "
          "rules binary, lengths binary, symbols binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Writes the ids of every text of `docs`, each followed by END_ID, in ascending doc_id order.

    One row of the Parquet table is one shard: its doc_ids and their numbers of
    ids, the grammar's rules (two 16-bit symbols each) with the lengths of their
    expansions (32 bits), and the 16-bit symbols, all little-endian. Shards are
    ordered by (part, shard). Null and empty texts have the end id alone. Repeated
    doc_ids stand side by side; rows without one come last.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    placed = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_ids(tokenizer_file)
        base = max(known.tokenizer.get_vocab_size(), END_ID + 1)
        for shard, (rows, data, offsets) in enumerate(text_blocks(batches, block_bytes=SHARD_BYTES)):
            ids, counts = encode_texts(known, data, offsets)
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            grammar = compress(ids, base)
            columns = [rows.column("doc_id").to_pylist(), (counts + 1).tolist(), base, grammar.rules.astype("<u2").tobytes(),
                       grammar.lengths.astype("<u4").tobytes(), grammar.symbols.astype("<u2").tobytes()]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array([shard], pa.int32()), *[pa.array([c], k) for c, k in zip(columns, kinds)]],
                                  ["shard", "doc_ids", "n_tokens", "base", "rules", "lengths", "symbols"])

    shards = placed.mapInArrow(of_batches, _SHARD.removeprefix("part int, "))
    shards.select(F.spark_partition_id().alias("part"), "*").write.parquet(path)


def read_grammar(row: dict) -> Grammar:
    return Grammar(row["base"], np.frombuffer(row["rules"], "<u2").reshape(-1, 2), np.frombuffer(row["lengths"], "<u4"),
                   np.frombuffer(row["symbols"], "<u2"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, decoded from the files at `path`.

    `start` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian 32-bit numbers.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = sizes.select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode(read_grammar(row)).astype("<u4")
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends.tolist(), counts.tolist())]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts),
                                       pa.array(counts), pa.array(sums, pa.int64()),
                                       pa.array([row["part"]] * len(sums), pa.int32()),
                                       pa.array([row["shard"]] * len(sums), pa.int32())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32", "part", "shard"])

    found = shards.mapInArrow(of_batches, "doc_id long, start long, n_tokens long, ids_crc32 long, part int, shard int")
    return (found.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
