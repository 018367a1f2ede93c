"""Token counts by compiled finite-state transducers.

A byte-level BPE tokenizer is compiled into two deterministic transducers
whose transitions carry counts instead of tokens:

* The splitter reads characters and marks where a piece of text starts, as the
  tokenizer's split pattern does.  It has ten states, so a chunk of text is a
  map from start state to end state.  All chunks of a batch are mapped at once
  and a parallel prefix scan composes the maps, which gives each chunk its
  start state however long the texts are.
* The counter reads the bytes of a piece; each transition says by how much the
  number of tokens changes.  A state holds, for every place where the last
  token may still begin, the token before that place.  States are compiled
  when first reached and kept for the worker's lifetime.

The counts equal the tokenizer's own for every text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.workers import ensure_importable

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
CHUNK = 512
#: States after which a worker compiles afresh, which bounds its memory.
MOST_STATES = 250_000
#: Characters handled at a time; longer batches of texts are cut between texts.
BATCH_CHARS = 1_000_000

# Classes of characters.
MARK, LETTER, DIGIT, SPACE, BLANK, QUOTE, SHORT, R, V, L, E, END = range(12)
# States of the splitter: what the characters since the last start were.
(FRESH, WORD, NUMBER, MARKS, ONE_SPACE, BLANKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L) = range(10)
# What a transition marks as the start of a piece: this character, the last one.
HERE, BEFORE = 1, 2


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110001, MARK, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            kinds[code] = LETTER
        elif kind == "N":
            kinds[code] = DIGIT
        elif kind == "Z":
            kinds[code] = BLANK
    kinds[[9, 10, 11, 12, 13, 0x85]] = BLANK
    kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
    kinds[[ord(c) for c in "stmd"]] = SHORT
    for c, kind in (("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[ord(c)] = kind
    kinds[0x110000] = END
    return kinds


def _open(kind: int) -> int:
    """The state after a piece began with a character of ``kind``."""
    return {MARK: MARKS, DIGIT: NUMBER, SPACE: ONE_SPACE, BLANK: BLANKS, QUOTE: QUOTED, END: FRESH}.get(kind, WORD)


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks of one transition of the splitter."""
    white, letter = kind in (SPACE, BLANK), kind in (LETTER, SHORT, R, V, L, E)
    if kind == END:
        return FRESH, HERE | (BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0)
    if state in (ONE_SPACE, BLANKS):
        if white:
            return _open(kind), 0
        if state == BLANKS:
            return _open(kind), HERE | BEFORE
        return (MARKS if kind == QUOTE else _open(kind)), BEFORE
    if state == QUOTED:
        if kind == SHORT:
            return FRESH, 0
        if kind in (R, V, L):
            return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
        return (MARKS, 0) if kind in (MARK, QUOTE) else (_open(kind), HERE)
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if kind == (L if state == QUOTED_L else E):
            return FRESH, 0
        after, marks = _step(WORD, kind)
        return after, marks | BEFORE
    goes_on = {WORD: letter, NUMBER: kind == DIGIT, MARKS: kind in (MARK, QUOTE)}.get(state, False)
    return (state, 0) if goes_on else (_open(kind), HERE)


@lru_cache(1)
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks, by (class, state)."""
    table = np.array([[_step(s, k) for s in range(10)] for k in range(12)], dtype=np.uint8)
    return table[:, :, 0].copy(), table[:, :, 1].copy()


def compose_scan(maps: np.ndarray) -> np.ndarray:
    """For chunk maps (chunk, start state) -> end state, the map of all chunks
    up to each one, in a logarithmic number of parallel steps."""
    total, reach = maps.copy(), 1
    while reach < len(total):
        total[reach:] = np.take_along_axis(total[reach:], total[:-reach], axis=1)
        reach *= 2
    return total


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Which of the code points begin a piece.  Texts end with an END code."""
    step, marks = splitter()
    kinds = character_classes()[codes]
    rows = -(-len(kinds) // CHUNK)
    lanes = np.full((rows, CHUNK), END, dtype=np.uint8)
    lanes.reshape(-1)[: len(kinds)] = kinds
    columns = np.ascontiguousarray(lanes.T)
    maps = np.tile(np.arange(10, dtype=np.uint8), (rows, 1))
    same = False
    for at, column in enumerate(columns):
        if same:
            ends = step[column, ends]
            continue
        maps = step[column[:, None], maps]
        if at % 16 == 15 and (maps == maps[:, :1]).all():
            same, ends = True, maps[:, 0]
    if same:
        maps = np.repeat(ends[:, None], 10, axis=1)
    state = np.concatenate([[FRESH], compose_scan(maps)[:-1, FRESH]]).astype(np.uint8)
    found = np.empty_like(columns)
    for column, out in zip(columns, found):
        out[:] = marks[column, state]
        state = step[column, state]
    found = np.ascontiguousarray(found.T).reshape(-1)[: len(kinds)]
    starts = found & HERE > 0
    starts[:-1] |= found[1:] & BEFORE > 0
    return starts


class Counter:
    """The counting transducer of one tokenizer file, compiled as needed."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or spec["normalizer"] or split["add_prefix_space"]:
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in spec["added_tokens"]]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        raw = lambda text: bytes(byte[c] for c in text)
        self.rank = {}
        for place, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[raw(a), raw(b)] = place
        self.tokens = {raw(t) for t in model["vocab"] if t not in self.special}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states."""
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.place_ids: dict[tuple[bytes, bytes, int], int] = {}
        self.places: list[tuple[bytes, bytes, int]] = []
        self.ids: dict[tuple[int, ...], int] = {}
        self.states: list[tuple[int, ...]] = []
        # By (byte, state), so that bytes that never occur take no memory.
        # Zero stands for a transition that is not compiled yet.
        self.next = np.zeros((256, MOST_STATES), dtype=np.int32)
        self.gain = np.zeros((256, MOST_STATES), dtype=np.int8)
        self._id([])
        self.start = self._id([(b"", b"", 0)])

    def _id(self, places: list[tuple[bytes, bytes, int]]) -> int:
        """The state that holds these (begun token, token before it, tokens
        before it less tokens so far)."""
        known = []
        for place in places:
            if (at := self.place_ids.get(place)) is None:
                at = self.place_ids[place] = len(self.places)
                self.places.append(place)
            known.append(at)
        state = tuple(sorted(known))
        if (at := self.ids.get(state)) is None:
            at = self.ids[state] = len(self.states)
            self.states.append(state)
            if at == self.next.shape[1]:
                self.next = np.hstack([self.next, np.zeros_like(self.next)])
                self.gain = np.hstack([self.gain, np.zeros_like(self.gain)])
        return at

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by applying the merges in order."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` can follow ``last`` in the tokens of a piece."""
        if (known := self.fits.get((last, token))) is None:
            known = self.fits[last, token] = self.merge(last + token) == ([last, token] if last else [token])
        return known

    def compile(self, state: int, byte: int) -> None:
        """Add the transition from ``state`` by ``byte``."""
        more = bytes([byte])
        places = [(part + more, last, count) for part, last, count in map(self.places.__getitem__, self.states[state])]
        token, gain = next((p, c + 1) for p, last, c in places if p in self.tokens and self._fit(last, p))
        after = {(p, last, c - gain) for p, last, c in places if p in self.prefixes} | {(b"", token, 0)}
        to = self._id(list(after))
        self.next[byte, state], self.gain[byte, state] = to, gain

    def count_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each piece of ``data``, all pieces read side by side."""
        order = np.argsort(-sizes, kind="stable")
        begin, size = starts[order], sizes[order]
        state = np.full(len(order), self.start, dtype=np.int32)
        count = np.zeros(len(order), dtype=np.int32)
        live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for at, n in enumerate(live):
            byte = data[begin[:n] + at]
            to = self.next[byte, state[:n]]
            if (missing := to == 0).any():
                for key in np.unique(state[:n][missing].astype(np.int64) * 256 + byte[missing]):
                    self.compile(*divmod(int(key), 256))
                to = self.next[byte, state[:n]]
            count[:n] += self.gain[byte, state[:n]]
            state[:n] = to
        out = np.empty_like(count)
        out[order] = count
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special strings inside texts count as one."""
        if len(self.states) > MOST_STATES * 0.8:
            self.reset()
        parts, owner, extra = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            pieces = [text]
            for special in self.special:
                pieces = [p for x in pieces for p in x.split(special)]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        ends = np.cumsum(sizes + 1) - 1
        joined = "\0".join(parts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").copy()
        codes[ends] = 0x110000
        starts = np.flatnonzero(piece_starts(codes))
        width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        width[ends] = 1
        offset = np.concatenate([[0], np.cumsum(width)])
        after = np.append(starts[1:], len(codes))
        real = codes[starts] != 0x110000
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        found = self.count_pieces(data, offset[starts[real]], offset[after[real]] - offset[starts[real]])
        text = np.asarray(owner, dtype=np.int64)[np.searchsorted(ends, starts[real])]
        return extra + np.bincount(text, weights=found, minlength=len(texts)).astype(np.int64)


@lru_cache(4)
def counter(path: str) -> Counter:
    return Counter(path)


def in_batches(texts: list[str], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """One row per document: doc_id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a byte-level BPE file; Spark sends it to every executor.
    Null and empty texts have no bytes and no tokens; repeated rows are
    counted alike; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from postlens.llm import token_counts

        counting = token_counts.counter(SparkFiles.get(name))
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            counts = [counting.count(part) for part in in_batches(texts)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts],
                    "n_tokens": np.concatenate([np.zeros(0, dtype=np.int64), *counts]),
                }
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
