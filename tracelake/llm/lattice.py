"""Marginal likelihood of texts over all segmentations into the pieces of an existing vocabulary and whole words.

A word is spelled by any sequence of vocabulary pieces, or taken whole if the corpus
has it. Each language has its own weights; a text's language is summed over too.
Texts repeat their own words, so the probability of a word grows with its earlier uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from .tables import written
from .textblock import LOWER, WHITE_SPACE, span_hashes, span_hasher, text_blocks, word_spans

#: Bytes of text whose distinct words are scored together.
BLOCK_BYTES = 8 << 20
#: Words per call of the recursion, which bounds its memory.
_WORDS = 1 << 15
#: The most frequent words, whose counts are sent to all tasks.
FREQUENT_WORDS = 1 << 17
#: How many words the corpus counts for against the words a text has used so far.
CORPUS_WEIGHT = 4000.0
_FILTER_BITS = 22


@dataclass
class Pieces:
    """Pieces as sorted hashes of their bytes, a leading space marking a word start.

    `weights` holds natural log weights, one row per piece and one column per language.
    """

    keys: np.ndarray
    weights: np.ndarray
    longest: int

    def __post_init__(self):
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._short(self.keys)] = True

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in `hashes`, piece numbers) of the hashes that are pieces."""
        maybe = np.flatnonzero(self.seen[self._short(hashes)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        good = self.keys[at] == hashes[maybe]
        return maybe[good], at[good]


def read_pieces(model_file: str) -> Pieces:
    """The vocabulary's lower-case pieces within one word, and every single byte.

    The file orders pieces by score; a piece starts with a weight that falls with its place.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and " " not in piece[1:]:
            raw = piece.encode()
            if raw == raw.lower():
                scores[raw] = -np.log(10.0 - model.get_score(i))
    rarest = min(scores.values(), default=0.0) - 3
    for byte in range(256):
        scores.setdefault(bytes([byte]), rarest)
    names = list(scores)
    ends = np.cumsum([len(n) for n in names])
    keys = span_hashes(np.frombuffer(b"".join(names), np.uint8), np.r_[0, ends[:-1]], ends)
    order = np.argsort(keys)
    weights = np.array(list(scores.values()))[order]
    return Pieces(keys[order], (weights - np.log(np.exp(weights).sum()))[:, None], max(map(len, names)))


def _links(words: list[bytes], pieces: Pieces) -> tuple[list, np.ndarray, np.ndarray]:
    """The lattice of each word: lists of (from, to, piece) in the order of the recursion, first and last nodes."""
    data = np.frombuffer(b" " + b" ".join(words), np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(-length, kind="stable")
    start = (np.cumsum(length) - length)[order]
    node = start + order  # a word of n bytes has n + 1 nodes
    length = length[order]
    hashes = span_hasher(data)
    links, low, longest = [], 1, int(length[0]) if len(words) else 0
    while low <= longest:
        # As few words are this long, more of their ends are looked up at once.
        active = int(np.searchsorted(-length, -low, "right"))
        ends = np.arange(low, min(low + max(1, _WORDS // active), longest + 1))
        row, word = np.nonzero(length[:active] >= ends[:, None])
        to, shift = start[word] + ends[row], node[word] + ends[row]
        of_end = [[] for _ in ends]
        for size in range(1, min(int(ends[-1]), pieces.longest) + 1):
            skip = int(np.searchsorted(row, size - low)) if size > low else 0  # ends before the piece's own length
            which, piece = pieces.find(hashes(to[skip:] - size, to[skip:]))
            if len(which):
                which += skip
                until, found = shift[which], row[which]
                cuts = [0, *(np.flatnonzero(np.diff(found)) + 1).tolist(), len(found)]
                for a, b, end in zip(cuts, cuts[1:], found[cuts[:-1]].tolist()):
                    of_end[end].append((until[a:b] - size, until[a:b], piece[a:b]))
        links += [link for of_one in of_end for link in of_one]
        low += len(ends)
    first, last = np.empty_like(node), np.empty_like(node)
    first[order], last[order] = node, node + length
    return links, first, last


def _forward(links, first, last, weights) -> np.ndarray:
    reach = np.full(int(last.max()) + 1, -np.inf)
    reach[first] = 0
    for begin, to, piece in links:
        reach[to] = np.logaddexp(reach[to], reach[begin] + weights[piece])
    return reach


def word_scores(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations; one column per language."""
    scores = [np.zeros((0, pieces.weights.shape[1]))]
    for low in range(0, len(words), _WORDS):
        links, first, last = _links(words[low:low + _WORDS], pieces)
        scores.append(np.stack([_forward(links, first, last, w)[last] for w in pieces.weights.T], axis=1))
    return np.concatenate(scores)


def expected_uses(words: list[bytes], pieces: Pieces, language: int = 0) -> np.ndarray:
    """How often each piece is used when every given word is spelled once, expected over all segmentations."""
    uses, weights = np.zeros(len(pieces.keys)), pieces.weights[:, language]
    for low in range(0, len(words), _WORDS):
        links, first, last = _links(words[low:low + _WORDS], pieces)
        ahead = _forward(links, first, last, weights)
        behind = np.full(len(ahead), -np.inf)
        behind[last] = -ahead[last]
        for begin, to, piece in reversed(links):
            used = behind[to] + weights[piece]
            np.add.at(uses, piece, np.exp(ahead[begin] + used))
            behind[begin] = np.logaddexp(behind[begin], used)
    return uses


def in_training(doc_id):
    """Whether a document is learnt from: all but one in five by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 1, F.lit(True))


def _distinct_words(data, starts, ends):
    """(hashes, words, word number of each span) of the distinct words."""
    hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    return hashes, [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], which


def word_counts(docs: DataFrame, languages: int = 1) -> DataFrame:
    """(hash, word, ns): how often each lower-cased word occurs in the texts of each language.

    `docs` has text and language, a number below `languages`. Words are counted per block before the shuffle.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, block_bytes=BLOCK_BYTES):
            data = LOWER[data]
            starts, ends, n = word_spans(data, offsets, WHITE_SPACE)
            hashes, words, which = _distinct_words(data, starts, ends)
            pairs, counts = np.unique(which * languages + np.repeat(rows.column("language").to_numpy(), n), return_counts=True)
            word = pairs // languages
            yield pa.record_batch([pa.array(hashes[word].view(np.int64)), pa.array(words, pa.binary()).take(pa.array(word)),
                                   pa.array(pairs % languages, pa.int32()), pa.array(counts, pa.int64())],
                                  ["hash", "word", "language", "n"])

    of_language = lambda k: F.coalesce(F.sum(F.when(F.col("language") == k, F.col("n"))), F.lit(0))
    return (docs.select("text", "language").mapInArrow(of_batches, "hash long, word binary, language int, n long")
            .groupBy("hash", "word").agg(F.array(*map(of_language, range(languages))).alias("ns")))


def _lists(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_pieces(counts: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Fits each language's piece weights to its distinct words by expectation-maximisation.

    Pieces spell the words that the corpus lacks, which are like its rare words, so
    every distinct word counts once. Each round sums the expected uses over all words
    of the corpus; only one number per piece and language reaches the driver. Every
    piece keeps a little weight.
    """
    for _ in range(rounds):
        def of_batches(batches: Iterable[pa.RecordBatch], pieces=pieces) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(pieces.weights.shape)
            for batch in batches:
                if batch.num_rows:
                    for k, ns in enumerate(_lists(batch.column("ns")).T):
                        uses[:, k] += expected_uses(batch.column("word").filter(pa.array(ns > 0)).to_pylist(), pieces, k)
            piece, language = np.nonzero(uses)
            yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(uses[piece, language])],
                                  ["piece", "language", "uses"])

        uses = np.full(pieces.weights.shape, 1e-4)
        for piece, language, used in (counts.select("word", "ns").mapInArrow(of_batches, "piece long, language long, uses double")
                                      .groupBy("piece", "language").agg(F.sum("uses")).collect()):
            uses[piece, language] += used
        pieces = replace(pieces, weights=np.log(uses / uses.sum(0)))
    return pieces


@dataclass
class WordModel:
    """Per language: the share of texts, the chance that a text ends, and how word tokens divide.

    A known word gives up `discount` of its count; what all give up, and one more
    token, is the count of `spelled` words. `total` counts all word tokens.
    """

    share: np.ndarray
    end: np.ndarray
    discount: np.ndarray
    spelled: np.ndarray
    total: np.ndarray

    def logs(self, ns: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Natural log probabilities of words by their counts and the log probabilities of their spelling."""
        known = np.where(ns > 0, np.log(np.where(ns > 0, ns - self.discount, 1)), -np.inf)
        return np.logaddexp(known, spelling + np.log(self.spelled)) - np.log(self.total)

    def log_column(self, k: int):
        """The same for language k as a column over `ns` and `spelling`."""
        spelled = F.col("spelling")[k] + float(np.log(self.spelled[k]))
        known = F.log(F.col("ns")[k] - float(self.discount[k]) + F.exp(spelled))
        return F.when(F.col("ns")[k] > 0, known).otherwise(spelled) - float(np.log(self.total[k]))


def fit_words(counts: DataFrame, n_texts: np.ndarray) -> WordModel:
    """Counts of counts set the discount: words seen once against words seen twice."""
    languages = range(len(n_texts))
    of = lambda test: [F.coalesce(F.sum(test(F.col("ns")[k]).cast("long")), F.lit(0)) for k in languages]
    row = counts.agg(*of(lambda n: n), *of(lambda n: n > 0), *of(lambda n: n == 1), *of(lambda n: n == 2)).first()
    words, types, once, twice = np.array(row, float).reshape(4, -1)
    discount = np.minimum(once / np.maximum(once + 2 * twice, 1), 0.95)
    return WordModel(n_texts / n_texts.sum() if n_texts.sum() else np.ones(1), (n_texts + 1) / (words + n_texts + 2),
                     discount, discount * types + 1, words + 1)


def text_likelihoods(docs: DataFrame, model_file: str, language: str = "lang") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of `docs`.

    Scores are log10 probabilities of whole texts, as lower-cased words and an end.
    `score` sums over all segmentations into the vocabulary's pieces and the corpus's
    words, and over all languages: the column `language` says which texts each
    language's weights are learnt from, and is no input of a score. Null is a
    language of its own; without the column there is one. A word is drawn from the
    language or from the words before it in the text, CORPUS_WEIGHT to their number.
    The base is the smoothed relative frequency of whole words. Null and blank texts
    are an end alone.

    The most frequent words are sent to all tasks with their probabilities; other
    words are joined with their counts, so neither a very common word nor a
    vocabulary that grows with the corpus ends up in one place. A later use of such
    a word in a text counts as drawn from the text alone, since its share in the
    corpus is negligible beside that.
    """
    named = F.coalesce(docs[language].cast("string"), F.lit("")) if language in docs.columns else F.lit("")
    training = docs.select("text", named.alias("name")).filter(in_training(docs["doc_id"]))
    found = sorted(tuple(r) for r in training.groupBy("name").count().collect()) or [("", 0)]
    names, n_texts = [name for name, _ in found], np.array([n for _, n in found])
    number = F.array_position(F.array(*map(F.lit, names)), F.col("name")).cast("int") - 1
    counts = written(word_counts(training.select("text", number.alias("language")), len(names)), "word-counts")
    model = fit_words(counts, n_texts)
    pieces = read_pieces(model_file)
    pieces = fit_pieces(counts, replace(pieces, weights=np.repeat(pieces.weights, len(names), axis=1)))
    all_n = F.aggregate("ns", F.lit(0).cast("long"), lambda a, n: a + n)
    n_words, distinct = counts.agg(F.coalesce(F.sum(all_n), F.lit(0)), F.count("*")).first()
    all_texts = int(n_texts.sum())
    train_tokens, types = n_words + all_texts, distinct + (all_texts > 0)
    shared = docs.sparkSession.sparkContext.broadcast((*_frequent_words(counts.withColumn("n", all_n), model, pieces), pieces))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, known_logs, pieces = shared.value
        for rows, data, offsets in text_blocks(batches, block_bytes=BLOCK_BYTES):
            data = LOWER[data]
            starts, ends, n = word_spans(data, offsets, WHITE_SPACE)
            hashes, words, which = _distinct_words(data, starts, ends)
            before = np.r_[0, np.cumsum(n)]
            per_text = lambda values: np.diff(np.r_[0, np.cumsum(values)][before])
            at = np.searchsorted(known[:-1], hashes)  # the last entry stands for words that are not frequent
            at[known[at] != hashes] = len(known) - 1
            frequent = at < len(known) - 1
            # The words of each text in the order of their numbers, so that equal words are neighbours.
            pairs = np.sort(np.repeat(np.arange(len(n)), n) * max(len(hashes), 1) + which)
            which = pairs % max(len(hashes), 1)
            first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
            times = np.diff(np.r_[first, len(pairs)])
            with np.errstate(divide="ignore"):
                used = np.log(np.arange(len(pairs)) - np.repeat(first, times))
            common = frequent[which]
            drawn = np.log(CORPUS_WEIGHT + np.arange(len(pairs)) - np.repeat(before[:-1], n))
            later = np.where(common | np.isneginf(used), 0.0, used)
            logs = [per_text(np.where(common, np.logaddexp(column[at][which] + np.log(CORPUS_WEIGHT), used), later) - drawn)
                    for column in known_logs.T]
            other = np.flatnonzero(~frequent)
            spelling = word_scores([words[i] for i in other.tolist()], pieces).astype(np.float32)
            rare_first = ~common[first]
            first, times = first[rare_first], times[rare_first]
            spelled = spelling[np.searchsorted(other, which[first])]
            spelled = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * spelling.shape[1], pa.int32()),
                                               pa.array(spelled.ravel(), pa.float32()))
            rare = pa.StructArray.from_arrays([pa.array(hashes[which[first]].view(np.int64)), pa.array(times, pa.int64()), spelled],
                                              ["hash", "times", "spelling"])
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(n + 1, pa.int64()), pa.array(per_text(common), pa.int64()),
                 pa.array(per_text(np.where(common, np.log10(known_n[at] + 0.5)[which], 0))), pa.array(list(np.stack(logs, axis=1))),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(first, before), pa.int32()), rare)],
                ["doc_id", "n_tokens", "n_known", "base_logs", "logs", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(
        of_batches, "doc_id long, n_tokens long, n_known long, base_logs double, logs array<double>, "
                    "rare array<struct<hash: long, times: long, spelling: array<float>>>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).select("row", "word.*")
            .join(counts.select("hash", "ns"), "hash", "left"))
    times, zero = F.col("times"), F.lit(0)
    n = F.coalesce(all_n, zero)
    sums = rare.groupBy("row").agg(
        F.sum(times * F.log10(n + 0.5)).alias("rare_base"), F.sum(F.when(n > 0, times).otherwise(0)).alias("rare_known"),
        F.array(*[F.sum(model.log_column(k) + float(np.log(CORPUS_WEIGHT))) for k in range(len(names))]).alias("rare_logs"))
    fixed, goes_on = np.log(model.share) + np.log(model.end), np.log1p(-model.end)
    by_language = F.array(*[F.col("logs")[k] + F.coalesce(F.col("rare_logs")[k], zero)
                            + (F.col("n_tokens") - 1) * float(goes_on[k]) + float(fixed[k]) for k in range(len(names))])
    most = F.array_max("by_language")
    summed = F.aggregate("by_language", F.lit(0.0), lambda a, x: a + F.exp(x - most))
    return scored.drop("rare").join(sums, "row", "left").withColumn("by_language", by_language).select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero) + int(all_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_logs") + F.coalesce("rare_base", zero) + float(np.log10(all_texts + 0.5))
         - F.col("n_tokens") * float(np.log10(train_tokens + 0.5 * (types + 1)))).alias("base_score"),
        ((most + F.log(summed)) / float(np.log(10))).alias("score"))


def _frequent_words(counts: DataFrame, model: WordModel, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, counts, log probabilities per language) of the FREQUENT_WORDS most frequent words, by hash.

    One more entry at the end, all zero, stands for every other word.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logs = model.logs(_lists(batch.column("ns")), word_scores(batch.column("word").to_pylist(), pieces))
                yield pa.record_batch([batch.column("hash"), batch.column("n"), pa.array(list(logs))], ["hash", "n", "logs"])

    top = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).select("hash", "n", "word", "ns")
    table = top.mapInArrow(of_batches, "hash long, n long, logs array<double>").toArrow().combine_chunks()
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    logs = np.array(table["logs"].to_pylist(), float).reshape(-1, pieces.weights.shape[1])
    return (np.r_[hashes[order], np.uint64(0)], np.r_[table["n"].to_numpy()[order], 0],
            np.r_[logs[order], np.zeros((1, logs.shape[1]))])


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
