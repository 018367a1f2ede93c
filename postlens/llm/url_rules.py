"""URL rules by a sorted digest array.

A rule is a host and the start of a path, such as ``example.com/en/``.  The
list is kept as a sorted array of 64-bit digests beside the rules' full text.
Spark sends the file to every executor, where it is memory-mapped, so a list
of any length costs a worker only the pages it touches.  Every ending of a
URL's host, joined with every start of its path that is as long as some rule's
path, is looked up by binary search; equal digests count only if the full
text agrees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from postlens.workers import ensure_importable
from postlens.workspace import scratch_path

ALLOW, BLOCK = "allow", "block"
_CAPITALS = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (lower-cased A-Z) and path; both empty without ``://``."""
    if not url or (at := url.find("://")) < 0:
        return "", ""
    rest = url[at + 3 :]
    end = min((i for c in "?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_CAPITALS), slash + path


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """The list as bytes: number of rules, number of path lengths, the path
    lengths, sorted digests, end of each text, and the texts.  Of repeated
    rules the last verdict holds."""
    chosen = {rule.encode(): verdict for rule, verdict in rules}
    keyed = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in chosen)
    texts = [(b"+" if chosen[rule] == ALLOW else b"-") + rule for _, rule in keyed]
    lengths = sorted({len(rule.decode().partition("/")[2]) + 1 for rule in chosen})
    head = np.array([len(keyed), len(lengths), *lengths], dtype="<i8")
    digests = np.array([k for k, _ in keyed], dtype="<u8")
    ends = np.cumsum([len(t) for t in texts], dtype="<i8")
    return b"".join([head.tobytes(), digests.tobytes(), ends.tobytes(), *texts])


class DigestArray:
    """The memory-mapped list."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count, lengths = (int(x) for x in data[:16].view("<i8"))
        at = 16 + 8 * lengths
        self.lengths = data[16:at].view("<i8").tolist()
        self.digests = data[at : at + 8 * count].view("<u8")
        self.ends = data[at + 8 * count : at + 16 * count].view("<i8")
        self.texts = data[at + 16 * count :]

    def text(self, i: int) -> bytes:
        return self.texts[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes()

    def verdicts(self, keys: list[str]) -> list[str | None]:
        """The verdict listed under each key, or None."""
        raw = [k.encode("utf-8", "surrogatepass") for k in keys]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, raw), dtype=np.uint64, count=len(raw))
        found: list[str | None] = [None] * len(raw)
        first = np.searchsorted(self.digests, wanted)
        for k in np.flatnonzero(first < np.searchsorted(self.digests, wanted, side="right")):
            at = int(first[k])
            while at < len(self.digests) and self.digests[at] == wanted[k]:
                text = self.text(at)
                if text[1:] == raw[k]:
                    found[k] = ALLOW if text[:1] == b"+" else BLOCK
                at += 1
        return found


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that would fit this host and path, longest first."""
    if not path:
        return []
    parts = host.split(".")
    ends = [".".join(parts[i:]) for i in range(len(parts))]
    fits = [end + path[:n] for end in ends if end for n in lengths if n <= len(path)]
    return sorted(fits, key=len, reverse=True)


def _send(spark: SparkSession, content: bytes) -> str:
    """Write ``content`` to the shared folder, whatever store holds it, and
    have Spark copy it to every executor; returns the file's name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(path)
    try:
        for at in range(0, len(content), 1 << 24):
            out.write(bytearray(content[at : at + (1 << 24)]))
    finally:
        out.close()
    spark.sparkContext.addFile(store.makeQualified(path).toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW) -> DataFrame:
    """One row per page: page_id, host, path, the rule that decides (the
    longest that fits; null if none) and the verdict.

    ``rules`` are (text, "allow" or "block") pairs.  A rule fits its host and
    all subdomains if the path starts with the rule's.  Null URLs and URLs
    without ``://`` have an empty host and path and get ``default``; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    name = _send(spark, digest_file(rules))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = DigestArray(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch["url"]]
            fits = [candidates(host, path, listed.lengths) for host, path in parts]
            keys = list({k for some in fits for k in some})
            known = dict(zip(keys, listed.verdicts(keys)))
            rule = [next((k for k in some if known[k]), None) for some in fits]
            yield pd.DataFrame(
                {
                    "page_id": batch["page_id"],
                    "host": [host for host, _ in parts],
                    "path": [path for _, path in parts],
                    "rule": rule,
                    "verdict": [known[r] if r else default for r in rule],
                }
            )

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInPandas(
        run, f"page_id {key}, host string, path string, rule string, verdict string"
    )
