"""Long strings that occur more than once, by a distributed suffix array.

A byte is removed if some string of ``length`` bytes that covers it starts
anywhere else too.  Comparing every suffix would move the text many times
over, so suffixes are chosen by their content: each window of ``length`` bytes
is represented by the lowest-ranked run of ``length * 3 // 5`` bytes inside
it.  Equal windows choose equal runs, so only suffixes that begin with a shared
run need comparing.

1. Suffixes are compared by tokens, which are fingerprints of byte strings:
   the chosen run, then all windows it represents.  Sampled splitters
   range-partition the suffixes by leading token; each bucket sorts its share
   by multikey quicksort.  Suffixes equal in both tokens are repeated as a
   whole.  Those that share only the first go on with their bytes.
2. These are dealt to buckets in the same way, and the windows inside them
   compared.
3. A leading token may be so common that it spans buckets.  What the first and
   the last token of a bucket leave open is compared across boundaries: by
   blocks of neighbouring windows under longer leading tokens, which common
   text alone does not fill, and at last window by window.

No step needs all suffixes of one token in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import stored
from postlens.workers import ensure_importable

LENGTH = 400
#: Neighbouring windows that are compared across buckets together.
BLOCK = 16
#: Bytes handled at a time; a longer text is read in overlapping parts.
PART = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = np.random.default_rng(42).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * PART + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Fingerprints:
    """Fingerprints of any substring of ``data``, the same wherever it stands."""

    up = down = np.zeros(0, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if not len(Fingerprints.up):
            Fingerprints.up, Fingerprints.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * self.down[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.up[begin])

    def all(self, size: int) -> np.ndarray:
        """Of every substring of ``size`` bytes."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.up[:n])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span, out = 1, values
    while span * 2 <= size:
        out, span = np.minimum(out[:-span], out[span:]), span * 2
    return np.minimum(out[: len(values) - size + 1], out[size - span :][: len(values) - size + 1])


def parts_of(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Texts joined into runs of about ``PART`` bytes, with (row, offset in the
    row's text, bytes) of each piece; long texts overlap by ``length`` - 1."""
    joined, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), PART):
            piece = text[at : at + PART + length - 1]
            if size and size + len(piece) > PART:
                yield np.frombuffer(b"".join(joined), dtype=np.uint8), pieces
                joined, pieces, size = [], [], 0
            joined.append(piece)
            pieces.append((row, at, len(piece)))
            size += len(piece)
    if pieces:
        yield np.frombuffer(b"".join(joined), dtype=np.uint8), pieces


def choose_suffixes(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Chosen runs and the windows they stand for, in the pieces of ``data``:
    (piece, first window, last window, place of the run, leading token, token
    of the windows)."""
    run = max(1, length * 3 // 5)
    prints = Fingerprints(data)
    own = prints.all(run)
    place = np.uint64((1 << 22) - 1)
    ranked = (own & ~place) | np.arange(len(own), dtype=np.uint64)
    chosen = (sliding_min(ranked, length - run + 1) & place).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(sizes)), sizes)[: len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= (starts + sizes)[piece])
    runs, piece = chosen[inside], piece[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (piece[1:] != piece[:-1])
    at = np.flatnonzero(new)
    first, last = inside[at], inside[np.append(at[1:], len(inside)) - 1]
    shape = ((runs[at] - first) * length + last - first).astype(np.uint64)
    windows = mix(prints.of(first, last + length) + shape)
    begin = starts[piece[at]]
    return piece[at], first - begin, last - begin, runs[at] - begin, own[runs[at]], windows


def multikey_sort(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order by the first token; only suffixes that tie are sorted on by the
    second."""
    order = np.argsort(first, kind="quicksort")
    tied = first[order]
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = tied[1:] == tied[:-1]
    ties = np.flatnonzero(same[:-1] | same[1:])
    group = np.cumsum(~same[:-1])[ties]
    order[ties] = order[ties][np.lexsort((second[order[ties]], group))]
    return order


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each sorted row is in."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _joined(frames: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [f for f in frames if len(f)]
    return pd.concat(parts, ignore_index=True) if parts else None


def _encoded(column: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in column]


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys)


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(lead, windows, doc, first, last, run) of the chosen suffixes of (doc, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc"].to_numpy()
            for data, pieces in parts_of(_encoded(batch["text"]), length):
                row, at, size = np.array(pieces).T
                piece, first, last, place, lead, windows = choose_suffixes(data, size, length)
                yield pd.DataFrame(
                    {
                        "lead": lead.view(np.int64),
                        "windows": windows.view(np.int64),
                        "doc": ids[row[piece]],
                        "first": first + at[piece],
                        "last": last + at[piece],
                        "run": place + at[piece],
                    }
                )

    return docs.mapInPandas(run, "lead long, windows long, doc long, first int, last int, run int")


def compare_tokens(found: DataFrame) -> DataFrame:
    """Suffixes that share a token: ``whole`` if both, else to be compared."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (rows := _joined(batches)) is None:
            return
        rows = rows.iloc[multikey_sort(rows["lead"].to_numpy(), rows["windows"].to_numpy())]
        lead, windows = rows["lead"].to_numpy(), rows["windows"].to_numpy()
        group, kind = _runs(lead), _runs(lead, windows)
        alike = np.bincount(kind)[kind] > 1
        fresh = np.append(True, kind[1:] != kind[:-1])
        mixed = (np.bincount(group, weights=fresh) > 1)[group] | (group == 0) | (group == group[-1])
        rows = rows.drop(columns="windows")
        yield rows[alike].assign(whole=True)
        yield rows[fresh & mixed].assign(whole=False)

    dealt = _dealt(found, "lead", "windows", "doc", "first")
    return dealt.mapInPandas(run, "lead long, doc long, first int, last int, run int, whole boolean")


def contexts(docs: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """(lead, doc, first, run, bytes) of the suffixes still to be compared; the
    run's place is counted from the first byte."""
    wanted = open_.groupBy("doc").agg(F.collect_list(F.struct("lead", "first", "last", "run")).alias("open"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, places in zip(batch["doc"], _encoded(batch["text"]), batch["open"]):
                yield pd.DataFrame(
                    [
                        (p["lead"], doc, p["first"], p["run"] - p["first"], text[p["first"] : p["last"] + length])
                        for p in places
                    ],
                    columns=["lead", "doc", "first", "run", "bytes"],
                )

    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for frame in run(frames):
            waiting.append(frame)
            rows += len(frame)
            if rows >= 5000:
                yield pd.concat(waiting, ignore_index=True)
                waiting, rows = [], 0
        if waiting:
            yield pd.concat(waiting, ignore_index=True)

    return docs.join(wanted, "doc").mapInPandas(together, "lead long, doc long, first int, run int, bytes binary")


def window_prints(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, fingerprint) of every window of the texts."""
    found = []
    for data, pieces in parts_of(texts, length):
        row, at, size = np.array(pieces).T
        starts = np.cumsum(size) - size
        piece = np.repeat(np.arange(len(size)), size - length + 1)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(size - length + 1) - (size - length + 1), size - length + 1)
        prints = Fingerprints(data).all(length)[starts[piece] + inner]
        found.append((row[piece], inner + at[piece], prints))
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks_of(rows: pd.DataFrame, row: np.ndarray, start: np.ndarray, length: int) -> pd.DataFrame:
    """The windows at ``start`` of the ``row``-th texts in blocks, each led by
    the bytes that all windows of a full block share."""
    runs = rows["run"].to_numpy()
    found = []
    for at, block in sorted(set(zip(row.tolist(), ((runs[row] - start) // BLOCK).tolist()))):
        doc, first, text = rows["doc"].iat[at], rows["first"].iat[at], rows["bytes"].iat[at]
        last = runs[at] - block * BLOCK
        begin, end = max(0, last - BLOCK + 1), min(last, len(text) - length) + length
        shared = xxhash.xxh64_intdigest(text[last : last - BLOCK + 1 + length], block & 0xFFFFFFFF)
        found.append((doc, first + begin, first + end, shared - (1 << 63), None, text[begin:end]))
    return pd.DataFrame(found, columns=["doc", "begin", "end", "lead", "print", "bytes"])


def compare_windows(found: DataFrame, length: int, blocks: bool) -> DataFrame:
    """(doc, begin, end): strings whose windows are repeated.  Rows with a lead
    are what another bucket may hold too: ``blocks`` with their bytes, or
    single windows with a fingerprint."""
    shape = "doc long, begin int, end int, lead long, print long, bytes binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (rows := _joined(batches)) is None:
            return
        row, start, prints = window_prints(rows["bytes"].tolist(), length)
        leads = rows["lead"].to_numpy()
        lead = leads[row]
        order = multikey_sort(lead, prints)
        kind = _runs(lead[order], prints[order])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = np.bincount(kind)[kind] > 1
        doc, begin = rows["doc"].to_numpy()[row], rows["first"].to_numpy()[row] + start

        at = np.flatnonzero(repeated)
        new = np.append(True, (row[at][1:] != row[at][:-1]) | (at[1:] != at[:-1] + 1))[: len(at)]
        first = at[new]
        last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
        ranges = pd.DataFrame({"doc": doc[first], "begin": begin[first], "end": begin[last] + length})
        yield ranges.assign(lead=None, print=None, bytes=None)

        edge = (lead == leads.min()) | (lead == leads.max())
        one = order[np.append(True, kind[1:] != kind[:-1])]
        one = one[edge[one]]
        if blocks:
            yield blocks_of(rows, row[one], start[one], length)
        else:
            single = pd.DataFrame({"doc": doc[one], "begin": begin[one], "end": begin[one] + length, "lead": lead[one]})
            yield single.assign(print=prints[one].view(np.int64), bytes=None)

    return _dealt(found, "lead", "doc", "first").mapInPandas(run, shape)


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, begin, end) byte ranges of (doc, text) rows that strings of
    ``length`` bytes found elsewhere cover; ranges may overlap."""
    tokens = stored(compare_tokens(suffixes(docs, length)), "span-tokens")
    whole = tokens.where("whole").select("doc", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))
    open_ = contexts(docs, tokens.where(~F.col("whole")), length)
    inside = stored(compare_windows(open_, length, blocks=True), "span-windows")
    open_ = inside.where("lead is not null").select("lead", "doc", F.col("begin").alias("first"), F.lit(0).alias("run"), "bytes")
    border = stored(compare_windows(open_, length, blocks=False), "span-borders")
    single = border.where("lead is not null")
    twice = single.groupBy("lead", "print").agg(F.count("*").alias("n")).where("n > 1").select("lead", "print")
    ranges = [inside.where("lead is null"), border.where("lead is null"), single.join(twice, ["lead", "print"])]
    for some in ranges:
        whole = whole.union(some.select("doc", "begin", "end"))
    return whole


def merge_ranges(ranges: list) -> list[tuple[int, int]]:
    """Sorted ranges without overlap; those that touch become one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((r["begin"], r["end"]) for r in ranges):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the ``carry`` columns, n_bytes, n_removed,
    n_spans (maximal removed runs), the remaining ``text`` and ``kept_sha256``
    of its bytes.  A character that loses some of its bytes is left out of
    ``text``.

    Matches may lie in the same document but never cross documents.  Null text
    is empty.  Of repeated rows, each repeats the other.  An empty table gives
    an empty result.
    """
    ensure_importable(docs.sparkSession)
    keyed = docs.select("doc_id", *carry, F.xxhash64("doc_id", "text").alias("doc"), "text")
    found = repeated_strings(keyed.select("doc", "text"), length)
    # Repeated rows share a number and find the same ranges.
    ranges = found.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, ranges in zip(_encoded(batch.pop("text")), batch.pop("ranges")):
                gone = merge_ranges(ranges) if ranges is not None else []
                edges = [0, *(x for r in gone for x in r), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((len(text), len(text) - len(kept), len(gone), kept.decode("utf-8", "ignore"), digest))
            batch[["n_bytes", "n_removed", "n_spans", "text", "kept_sha256"]] = pd.DataFrame(rows, index=batch.index)
            yield batch

    shape = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *carry))
    joined = keyed.join(ranges, "doc", "left").select("doc_id", *carry, "text", "ranges")
    return joined.mapInPandas(run, f"{shape}, n_bytes long, n_removed long, n_spans long, text string, kept_sha256 string")
