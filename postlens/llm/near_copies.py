"""Near copies by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits.  Cut into two halves, fingerprints that differ in
three bits or fewer have one half that differs in one bit at most.  So each
half is indexed 32 times, each time with another bit wiped out: two such
fingerprints share at least one of these signatures.  An equality join on
signatures finds the candidates, and comparing whole fingerprints confirms
them.

Equal fingerprints are merged before indexing, so a text with any number of
exact copies is indexed once.  A signature shared by more than ``CROWD``
fingerprints is refined by the same rule on the other half, which fixes 46 of
the 64 bits and so bounds every group.  A group returns a chain of links that
connects what it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.tables import stored
from postlens.workers import ensure_importable

SHINGLE = 3
DISTANCE = 3
SEED = 42
HALF = 32
CROWD = 512


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of the text's lower-cased ``size``-word shingles, as a signed
    64-bit integer.  A bit is set if more than half of the shingles' hashes
    have it.  Shorter texts are one shingle; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < size:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) for every document, from its whole text."""
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "fp": np.array([fingerprint(t, size) for t in batch["text"]], "i8")}
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, fp long")


def _wiped(value: Column, width: int) -> Column:
    """``value`` once per bit of ``width`` with that bit cleared, each with
    the bit's number above it so that only like variants are equal."""
    return F.array(
        *(value.bitwiseAND(F.lit(~(1 << i) & ((1 << width) - 1))) + F.lit(i << width) for i in range(width))
    )


def signatures(prints: DataFrame) -> DataFrame:
    """(sig, side, fp): the one-wildcard variants of both halves."""
    low = F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fp", HALF)
    return prints.select("fp", F.lit(0).alias("side"), F.explode(_wiped(low, HALF)).alias("sig")).union(
        prints.select("fp", F.lit(1).alias("side"), F.explode(_wiped(high, HALF)).alias("sig"))
    )


def _refined() -> Column:
    """Variants of the other half's quarters, for crowded signatures."""
    other = F.when(F.col("side") == 0, F.shiftrightunsigned("fp", HALF)).otherwise(
        F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1))
    )
    quarter = HALF // 2
    low = _wiped(other.bitwiseAND(F.lit((1 << quarter) - 1)), quarter)
    high = F.transform(_wiped(F.shiftrightunsigned(other, quarter), quarter), lambda x: -x - 1)
    return F.concat(low, high)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def chain(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` bits of one
    another, directly or through others: at most one per fingerprint."""
    left, right = [], []
    waiting = prints
    while len(waiting):
        front, waiting = waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            near = differing_bits(waiting, front[0]) <= distance
            found = waiting[near]
            left.append(np.full(len(found), front[0]))
            right.append(found)
            front, waiting = np.concatenate([front[1:], found]), waiting[~near]
    empty = np.zeros(0, dtype=prints.dtype)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def links(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """(u, v) pairs of distinct fingerprints ``fp`` within ``distance`` bits,
    enough of them to connect every pair that is that close."""
    if distance > 3:
        raise ValueError("halves with one wiped bit find distances up to 3")
    index = signatures(prints)
    shared = index.groupBy("side", "sig").agg(F.count("*").alias("n")).where("n > 1")
    # The index has 64 rows per fingerprint, which Spark's size estimate leaves out:
    # without the hint it would be broadcast.
    groups = (
        index.hint("merge").join(shared, ["side", "sig"])
        .withColumn("more", F.when(F.col("n") > crowd, _refined()).otherwise(F.array(F.lit(0).cast("long"))))
        .select("side", "sig", "fp", F.explode("more").alias("more"))
        .groupBy("side", "sig", "more")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["fps"].map(len).to_numpy()
            pairs = np.array(batch["fps"][sizes == 2].tolist(), dtype=np.int64).reshape(-1, 2)
            near = pairs[differing_bits(pairs[:, 0], pairs[:, 1]) <= distance]
            found = [chain(np.asarray(x, dtype=np.int64), distance) for x in batch["fps"][sizes > 2]]
            u = np.concatenate([near[:, 0], *(a for a, _ in found)])
            v = np.concatenate([near[:, 1], *(b for _, b in found)])
            yield pd.DataFrame({"u": u, "v": v}).drop_duplicates()

    return groups.mapInPandas(verify, "u long, v long")


def group_near_copies(docs: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``distance`` differing bits.

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other.  Repeated rows stay repeated; an empty table gives
    an empty result.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = components(links(distinct.select("fp"), distance))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root")
    )
    least = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = named.join(least, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
