"""Collocations: phrases whose words occur together more than apart.

Phrases of one to four words are counted length by length.  A phrase can only
be frequent if the phrases inside it are, so each pass over the texts counts
just those whose parts may be frequent; a bitmap of bounded size, built from the
counts so far, says which.  The bitmap can only let a rare phrase through, never
hold a frequent one back, so all counts are exact.

The counts of each length form a stream.  Sorted by phrase, a stream runs in
step with the one of the next length sorted by its phrases without their last
word (prefix order); sorted so, it also meets the phrases without their first
word (suffix order).  Merge joins of these sorted streams give every phrase the
counts of all its beginnings and ends, and every beginning and end the most
frequent phrase that extends it by a word.  No table of counts is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.tables import stored
from postlens.workers import ensure_importable

LONGEST = 4
LEAST = 30
TOP = 2000
# A phrase goes if a longer one makes up this percentage of its occurrences.
ABSORBED = 80
# Words counted, and phrases handed on, at a time in a task.
CHUNK = 250_000
HANDED_ON = 50_000
# The largest bitmap, in bits (16 MB), and its bits for each frequent phrase.
MOST_BITS = 1 << 27
BITS_EACH = 16

BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
COUNTS = "lang string, length int, phrase string, a long"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words in order, with ``BREAK`` between pieces."""
    return text.lower().translate(_BREAKS).replace(BREAK, b" . ").split()


class Bitmap:
    """Phrases that may be frequent, by one bit of their hash."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        start = lang.encode() + b"\n"
        places = np.fromiter((xxhash.xxh64_intdigest(start + p, 42) for p in phrases), "u8", len(phrases))
        places &= np.uint64(8 * len(self.bits) - 1)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1")) & 1 == 1


def bitmap(counts: DataFrame) -> Bitmap:
    """The bitmap of the phrases in ``counts``; Spark sets the bits."""
    size = 1 << 15
    wanted = BITS_EACH * counts.count()
    while size < min(wanted, MOST_BITS):
        size *= 2
    place = F.xxhash64(F.concat("lang", F.lit("\n"), "phrase")).bitwiseAND(F.lit(size - 1))
    pieces = (
        counts.select(place.alias("place"))
        .groupBy(F.expr("place div 32768").alias("piece"))
        .agg(F.expr("bitmap_construct_agg(place % 32768)").alias("bits"))
    )
    bits = np.zeros((size // 32768, 4096), "u1")
    for row in pieces.toLocalIterator():
        bits[row.piece] = np.frombuffer(row.bits, "u1")
    return Bitmap(bits.ravel())


def _numbered(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal keys get equal numbers: (first place, count) of each number, and
    the number at each place of ``at``'s range, -1 elsewhere."""
    _, first, number, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    numbers = np.full(at[-1] + 1 if len(at) else 0, -1, np.int64)
    numbers[at] = number
    return at[first], count, numbers


def count_phrases(
    words: list[bytes], lang: str, lengths: tuple[int, ...], frequent: Bitmap | None
) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """(length, phrases, counts) of the phrases of ``lengths`` whose parts of
    length ``lengths[0] - 1`` are all in ``frequent``."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names = coded.dictionary.to_pylist()
    ids = coded.indices.to_numpy().astype(np.int64)
    usable = np.array([n != BREAK for n in names], bool)
    if lengths[0] == 1:
        kept = np.flatnonzero(usable)
        yield 1, [names[i] for i in kept], np.bincount(ids, minlength=len(names))[kept]
        return
    if lengths[0] == 2:
        usable &= frequent.holds(lang, names)
    # ``numbers[i]`` is the number of the phrase that starts at i, -1 if none.
    numbers = np.where(usable[ids], ids, -1)
    for length in range(2, lengths[-1] + 1):
        near = min(len(numbers) - 1, len(ids) - length + 1)
        at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))[:max(near, 0)]
        first, count, numbers = _numbered(numbers[at] * len(names) + ids[at + length - 1], at)
        if not len(at):
            return
        spelled = lambda some: [b" ".join(words[i:i + length]) for i in some.tolist()]
        parts = range(0, len(first), HANDED_ON)
        if length >= lengths[0]:
            for i in parts:
                yield length, spelled(first[i:i + HANDED_ON]), count[i:i + HANDED_ON]
        elif length == lengths[0] - 1:
            known = [frequent.holds(lang, spelled(first[i:i + HANDED_ON])) for i in parts]
            numbers[~np.concatenate([*known, [False]])[numbers]] = -1


def _counted(docs: DataFrame, lengths: tuple[int, ...], frequent: Bitmap | None, least: int) -> DataFrame:
    """Phrases of ``lengths`` that occur ``least`` times in a language.  The
    empty phrase counts all words, if single words are counted."""
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(frequent)

    def counts(lang: str, texts: list[bytes]) -> Iterator[pd.DataFrame]:
        words = words_of(BREAK.join(texts))
        for length, phrases, count in count_phrases(words, lang, lengths, shared.value) if words else ():
            if length == 1:
                phrases, count = [b"", *phrases], np.append(count.sum(), count)
            yield pd.DataFrame({"lang": lang, "length": length, "phrase": [p.decode() for p in phrases], "a": count})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                waiting.setdefault(lang, []).append(text)
                held[lang] = held.get(lang, 0) + len(text)
                if held[lang] > 6 * CHUNK:
                    yield from counts(lang, waiting.pop(lang))
                    held[lang] = 0
        yield from chain.from_iterable(counts(lang, texts) for lang, texts in waiting.items())

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    found = texts.mapInPandas(run, COUNTS).groupBy("lang", "length", "phrase").agg(F.sum("a").alias("a"))
    return stored(found.where((F.col("a") >= least) | (F.col("phrase") == "")), "phrase-counts")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, length, phrase, a): every phrase of one to ``LONGEST`` words that
    occurs at least ``least`` times in a language, and its words under the
    empty phrase."""
    single = _counted(docs, (1,), None, least)
    pairs = _counted(docs, (2,), bitmap(single.where("phrase <> ''")), least)
    longer = _counted(docs, tuple(range(3, LONGEST + 1)), bitmap(pairs), least)
    return single.unionByName(pairs).unionByName(longer)


def _split_score() -> Column:
    """The weakest cut: least score, then least number of words before it."""
    def cut(left: Column, k: Column) -> Column:
        right = F.element_at("rights", (k + 1).cast("int"))
        wide = "decimal(20,0)"
        together = F.lit(2_000_000).cast(wide) * F.col("a").cast("decimal(18,0)")
        apart = left.cast(wide) + right.cast(wide)
        return F.struct(F.call_function("div", together, apart).alias("score"), k.alias("k"),
                        left.alias("l"), right.alias("r"))

    return F.array_min(F.transform("lefts", cut))


def with_part_counts(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``lefts`` and ``rights``, the counts
    of their beginnings and ends at each cut, and ``extended``, the count of the
    most frequent phrase that is one word longer (null if none is frequent)."""
    head, tail = F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", "")
    none = F.array().cast("array<long>")
    shorter = counts.where("length = 1 and phrase <> ''").withColumns({"lefts": none, "rights": none})
    levels = []
    for length in range(2, LONGEST + 1):
        before = shorter.select("lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("a")).alias("lefts"))
        after = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("a"), "rights").alias("rights"))
        shorter = stored(
            counts.where(F.col("length") == length).withColumns({"head": head, "tail": tail})
            .join(before.hint("merge"), ["lang", "head"]).join(after.hint("merge"), ["lang", "tail"]),
            "phrase-parts",
        )
        levels.append(shorter)
    extended = None
    whole = []
    for level in reversed(levels):
        if extended is None:
            whole.append(level.withColumn("extended", F.lit(None).cast("long")))
        else:
            whole.append(level.join(extended.hint("merge"), ["lang", "phrase"], "left"))
        ends = level.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
        extended = ends.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    columns = ["lang", "phrase", "a", "lefts", "rights", "extended"]
    result = whole[0].select(columns)
    for level in whole[1:]:
        result = result.unionByName(level.select(columns))
    return result


def mine(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, best first:
    lang, rank, phrase, a (its count), l and r (the counts of its parts at the
    weakest cut), n (all words of the language) and score,
    floor(2000000 a / (l + r)).

    A phrase inside a longer one that makes up 80 % of its occurrences is left
    out.  Looking one word further is enough, as a phrase two words longer lies
    in one that is one word longer and at least as frequent.

    Documents without a language count as ``und``; null texts have no words.
    Repeated documents count each time.  An empty table gives no rows.
    """
    counts = phrase_counts(docs, least)
    wide = "decimal(20,0)"
    absorbed = F.col("extended").cast(wide) * 100 >= F.col("a").cast(wide) * ABSORBED
    scored = (
        with_part_counts(counts)
        .where(~F.coalesce(absorbed, F.lit(False)))
        .withColumn("cut", _split_score())
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row for each language.
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
