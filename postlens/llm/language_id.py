"""Language identification by unigram pieces over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass computes without listing them.
A text's language is the one under which its words are likeliest.  The piece
probabilities are fitted by expectation maximisation over the same sums.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.workers import ensure_importable

VOCABULARY = "piece_bpe_32k.model"
#: Documents of each language that the piece probabilities are fitted on.
SAMPLE = 120
ROUNDS = 3
SMOOTHING = 0.1
UNKNOWN = "und"
#: Longest piece, and longest stretch of letters scored at once; a longer
#: stretch is scored in parts.
LONGEST, STRETCH = 12, 24
#: Words whose scores a worker remembers.
REMEMBERED = 1_000_000

_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-cased stretches of letters."""
    return _LETTERS.findall(text.lower()) if text else []


def stretches_of(text: str | None) -> list[str]:
    """The words of a text, long ones cut into parts of up to ``STRETCH`` letters."""
    words = words_of(text)
    if words and len(max(words, key=len)) > STRETCH:
        return [w[i : i + STRETCH] for w in words for i in range(0, len(w), STRETCH)]
    return words


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece file; a leading mark stands
    for the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.lstrip(_START).isalpha() and p.rfind(_START) < 1 and len(p) <= LONGEST)


def _hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hash of the 1, 2, ... characters that end at each column."""
    value = np.zeros(codes.shape, dtype=np.uint64)
    for size in range(1, longest + 1):
        fresh = np.zeros_like(value)
        fresh[:, size - 1 :] = codes[:, : codes.shape[1] - size + 1]
        value = value + (fresh + np.uint64(1)) * (_MULTIPLIER ** np.uint64(size))
        yield value ^ (value >> np.uint64(29))


class Pieces:
    """The vocabulary as a hash table, and the pieces inside words."""

    BITS = 20

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1  # the last one stands for unknown characters
        self.table = np.full(1 << self.BITS, -1, dtype=np.int32)
        self.keys = np.zeros(self.size, dtype=np.uint64)
        for length in range(1, LONGEST + 1):
            own = [i for i, p in enumerate(pieces) if len(p) == length]
            if own:
                codes = self.codes([pieces[i] for i in own])
                *_, last = _hashes(codes, length)
                self.keys[own] = last[:, -1]
        for i, slot in enumerate(self._slots(self.keys[:-1])):
            while self.table[slot] >= 0:
                slot = (slot + 1) & ((1 << self.BITS) - 1)
            self.table[slot] = i

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Code points, one row per word, padded with zeros."""
        return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece of each hash, -1 for none."""
        found = np.full(keys.size, -1, dtype=np.int32)
        keys = keys.ravel()
        slots, left = self._slots(keys), np.arange(keys.size)
        while len(left):
            at = self.table[slots]
            hit = (at >= 0) & (self.keys[at] == keys)
            found[left[hit]] = at[hit]
            on = np.flatnonzero((at >= 0) & ~hit)
            keys, slots, left = keys[on], (slots[on] + 1) & ((1 << self.BITS) - 1), left[on]
        return found

    def inside(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(pieces, sizes): pieces[length - 1, :, j] is the piece of that
        length ending at character j of each word, -1 for none; single
        characters that are no piece are unknown ones."""
        codes = self.codes(words)
        longest = min(LONGEST, codes.shape[1])
        found = np.full((longest, *codes.shape), -1, dtype=np.int32)
        for size, hashes in enumerate(_hashes(codes, longest)):
            found[size, :, size:] = self.find(hashes[:, size:]).reshape(len(codes), -1)
        found[0][found[0] < 0] = self.size - 1
        return found, (codes > 0).sum(axis=1)


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Summed probability of every prefix, (position, word, language).
    ``chances`` is (piece, language) with a last row of zeros for no piece."""
    longest, words, width = found.shape
    total = np.zeros((width + 1, words, chances.shape[1]))
    total[0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(longest, end) + 1):
            total[end] += total[end - size] * chances[found[size - 1, :, end - 1]]
    return total


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word (up to ``STRETCH`` letters) by language."""
    found, sizes = pieces.inside([_START + w for w in words])
    return np.log(forward(found, chances)[sizes, np.arange(len(words))])


def fit_chances(counts: pd.DataFrame, languages: list[str], pieces: Pieces) -> np.ndarray:
    """Piece probabilities by language from (lang, word, n) rows."""
    chances = np.zeros((pieces.size + 1, len(languages)))
    chances[:-1] = 1 / pieces.size
    for at, language in enumerate(languages):
        own = counts[counts["lang"] == language].sort_values("word", key=lambda w: w.str.len())
        words, n = own["word"].tolist(), own["n"].to_numpy(float)
        one = chances[:, at : at + 1]
        for _ in range(ROUNDS):
            seen = np.full(pieces.size + 1, SMOOTHING)
            for begin in range(0, len(words), 20_000):
                part = slice(begin, begin + 20_000)
                found, sizes = pieces.inside([_START + w for w in words[part]])
                seen += expected(found, sizes, n[part], one)
            one[:-1, 0] = seen[:-1] / seen[:-1].sum()
    return chances


def expected(found: np.ndarray, sizes: np.ndarray, n: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of the words."""
    ahead = forward(found, chances)[:, :, 0]
    longest, words, width = found.shape
    behind = np.zeros((width + 1, words))
    behind[sizes, np.arange(words)] = n / ahead[sizes, np.arange(words)]
    seen = np.zeros(len(chances))
    for end in range(width, 0, -1):
        for size in range(1, min(longest, end) + 1):
            piece = found[size - 1, :, end - 1]
            flow = chances[piece, 0] * behind[end]
            behind[end - size] += flow
            seen += np.bincount(piece % len(seen), weights=flow * ahead[end - size], minlength=len(seen))
    return seen


class Scorer:
    """Scores texts, remembering the scores of words."""

    def __init__(self, path: str, chances: np.ndarray):
        self.pieces, self.chances = Pieces(vocabulary(path)), chances
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, chances.shape[1]))

    def learn(self, words: set[str]) -> None:
        new = sorted((w for w in words if w not in self.known), key=len)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.scores, new = {}, self.scores[:0], sorted(words, key=len)
        parts = [self.scores]
        for begin in range(0, len(new), 20_000):
            some = new[begin : begin + 20_000]
            parts.append(word_scores(some, self.pieces, self.chances))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate(parts)

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability by language, and whether the text has a letter."""
        lists = [stretches_of(text) for text in texts]
        self.learn(set().union(*lists))
        total = np.zeros((len(texts), self.chances.shape[1]))
        for i, words in enumerate(lists):
            if words:
                rows = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
                total[i] = self.scores[rows].sum(axis=0)
        lettered = [any(w.isalpha() or any(map(str.isalpha, w)) for w in words) for words in lists]
        return total, np.array(lettered, dtype=bool)


def training_sample(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """(lang, text) of up to ``sample`` usable documents of each language,
    chosen by a hash of the id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(usable & F.col("lang").isNotNull()).select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample).select("doc_id").distinct()
    )
    return docs.where(usable).select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")


def word_counts(sample: DataFrame) -> pd.DataFrame:
    """(lang, word, n) of a training sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                n = Counter(w for t in texts for w in stretches_of(t))
                yield pd.DataFrame({"lang": language, "word": list(n), "n": list(n.values())})

    counted = sample.mapInPandas(run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()


def identify(docs: DataFrame, vocabulary_file: str, usable: Column | None = None) -> DataFrame:
    """One row per document: doc_id, ``lang_pred`` and ``score``, the
    probability of that language among those learnt.

    Learns from ``text`` and non-null ``lang`` of the documents for which
    ``usable`` holds (default: all), ``SAMPLE`` per language.  Texts that are
    null or have no letter get ``und`` with score 0, as do all texts if no
    language could be learnt.  Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    spark.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)
    counts = word_counts(training_sample(docs, F.lit(True) if usable is None else usable))
    languages = sorted(counts["lang"].unique())
    chances = fit_chances(counts, languages, Pieces(vocabulary(vocabulary_file)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(SparkFiles.get(name), chances) if languages else None
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0})
            for begin in range(0, len(batch) if scorer else 0, 500):
                rows = slice(begin, begin + 500)
                total, lettered = scorer.totals(batch["text"].iloc[rows].tolist())
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best = np.array(languages, dtype=object)[odds.argmax(axis=1)]
                out.iloc[rows, 1] = np.where(lettered, best, UNKNOWN)
                out.iloc[rows, 2] = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            yield out

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, lang_pred string, score double")
