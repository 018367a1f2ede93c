"""Feed readers: archive-layout activities and envelope-layout live lines.

Archive files hold one activity JSON object per line, usually gzip
compressed (``.json.gz``, ``.gson.gz``, any case).  Live files hold one
envelope ``{"tweets": [{"message": {...}}, ...]}`` per line.  Both are parsed
with declared schemas; lines that cannot be used are set aside with a reason
instead of failing the batch.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import ArrowInvalid, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timefmt import parse_post_time
from postlens.workers import ensure_importable
from postlens.sources.schemas import (
    ACTIVITY_SCHEMA,
    MESSAGE_SCHEMA,
)

# File-name globs of each feed; character classes make the suffix match
# ignore case.  Half-copied files (``._COPYING_``, ``.tmp``) never match.
ARCHIVE_GLOB = "*.{[jJ][sS][oO][nN],[gG][sS][oO][nN]}.[gG][zZ]"
LIVE_GLOB = "*.[tT][xX][tT]"


def suffix_glob(suffixes: tuple[str, ...]) -> str:
    """A file-name glob for names that end in one of ``suffixes``, any case."""
    folded = ["".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in s) for s in suffixes]
    return "*{" + ",".join(folded) + "}"


KEPT_VERBS = ("post", "share")

# DuckDB statements of the archive checks, over the raw tables as views.
ARCHIVE_REJECTS_SQL = """
SELECT source_file, line_no, any_value(id) AS id, any_value(reason) AS reason
FROM (
  SELECT source_file, line_no, id,
         CASE WHEN body IS NULL THEN 'missing_text'
              WHEN postedTime IS NULL
                OR NOT regexp_full_match(postedTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
                OR try_strptime(postedTime, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'bad_time'
         END AS reason
  FROM activities WHERE verb IN ('post', 'share')
) WHERE reason IS NOT NULL
GROUP BY source_file, line_no
"""

FLATTEN_POSTS_SQL = """
SELECT id AS post_id, body AS text, postedTime AS posted_time, actor.languages AS languages,
       actor.followersCount AS followers, actor.id AS user_id, actor.displayName AS user_name,
       actor.preferredUsername AS user_handle, actor.image AS user_image_url, actor.summary AS bio
FROM activities WHERE verb IN ('post', 'share')
"""
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


# Lines and characters handed on at a time, so that no file is held as a whole.
LINES_AT_ONCE = 10_000
CHARACTERS_AT_ONCE = 8_000_000


def lines_of(file: BinaryIO) -> Iterator[str | None]:
    """The lines of a file, unzipped as they are read if it is gzip.  A file
    that breaks off ends with None after its last readable line."""
    raw = io.BufferedReader(file)
    stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
    try:
        for line in stream:
            yield line.decode("utf-8", errors="replace").removesuffix("\n").removesuffix("\r")
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield None


def pieces_of(lines: Iterator[str | None]) -> Iterator[list[tuple[int, str | None]]]:
    """The lines, numbered from 1, in lists of bounded size."""
    piece, characters = [], 0
    for number, line in enumerate(lines, 1):
        piece.append((number, line))
        characters += len(line or "")
        if len(piece) >= LINES_AT_ONCE or characters >= CHARACTERS_AT_ONCE:
            yield piece
            piece, characters = [], 0
    if piece:
        yield piece


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path in that store."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def opens_in_tasks(spark: SparkSession, root: str) -> bool:
    """Whether Python can open the files under ``root`` itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        found, path = _located(store.makeQualified(folder).toString())
        return found.get_file_info(path).type == fs.FileType.Directory
    except (ArrowInvalid, OSError):
        return False


def _numbered_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(path, received_at, line_no, line) of the files' lines.  A feed may have many
    files of a few lines each, so the lines of several files are handed on together."""
    columns = ["path", "received_at", "line_no", "line"]
    rows, characters = [], 0
    for path, modified, piece in _pieces_of_files(batches):
        rows += [(path, modified, number, line) for number, line in piece]
        characters += sum(len(line or "") for _, line in piece)
        if len(rows) >= LINES_AT_ONCE or characters >= CHARACTERS_AT_ONCE:
            yield pd.DataFrame(rows, columns=columns)
            rows, characters = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _pieces_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.itertuples():
            if hasattr(row, "content"):
                file = io.BytesIO(row.content or b"")
            else:
                store, path = _located(row.path)
                file = store.open_input_file(path)
            with file:
                for piece in pieces_of(lines_of(file)):
                    yield row.path, row.modificationTime, piece


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """(path, received_at, line_no, line) from a ``binaryFile`` DataFrame of the
    folder ``root``: one row per line, numbered from 1, with the file's
    modification time as its arrival time.  A null line stands for the lost rest
    of a broken file.

    Tasks read the files piece by piece, whatever their size.  Only in stores
    that Python cannot open does Spark read them, each as one value."""
    ensure_importable(files.sparkSession)
    content = [] if opens_in_tasks(files.sparkSession, root) else ["content"]
    return files.select("path", "modificationTime", *content).mapInPandas(
        _numbered_lines, "path string, received_at timestamp, line_no bigint, line string"
    )


def relative_name(path: Column, root: str) -> Column:
    """``path`` relative to the folder ``root`` (scheme ignored)."""
    root = root.rstrip("/") + "/"
    bare = root.split(":", 1)[1] if root.startswith("file:") else root
    return F.regexp_replace(path, "^(file:)?/*" + _quote(bare.lstrip("/")), "")


def _quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Archive activities from every feed file under ``root`` (recursively):
    one row per line, with ``source_file`` relative to ``root``, ``line_no``
    and ``received_at``.  An empty folder gives no rows."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", ARCHIVE_GLOB)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return parse_archive_lines(file_lines(files, root), root)


def parse_archive_lines(lines: DataFrame, root: str) -> DataFrame:
    """Activities of the lines, with a ``problem`` where a line is none."""
    parsed = F.from_json("line", MESSAGE_SCHEMA)
    return lines.select(
        parsed.alias("m"),
        _line_problem(F.col("line")).alias("problem"),
        relative_name(F.col("path"), root).alias("source_file"),
        "line_no",
        "received_at",
    ).select("m.*", "source_file", "line_no", "received_at", "problem")


def _line_problem(line: Column) -> Column:
    """``truncated`` for the lost rest of a file, ``malformed`` for a line that
    is not exactly one JSON object, whatever types its fields have; else null."""
    # Read as the only item of an array, so that nothing may follow the object.
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>")
    ends = line.rlike("}\\s*$")
    one = F.coalesce(ends & (F.size(items) == 1) & items[0].isNotNull(), F.lit(False))
    return F.when(line.isNull(), "truncated").when(~one, "malformed")


def read_archive(activities: DataFrame) -> DataFrame:
    """Activities coerced to the declared archive schema (plus
    ``received_at`` when present): one row per line, nothing dropped."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields]
    if "received_at" in activities.columns:
        cols.append(F.col("received_at"))
    return activities.select(*cols)


def complete_live_lines(lines: DataFrame) -> DataFrame:
    """Lines of live files whose name ends in ``.txt`` (any case): the files
    a stream reads.  Half-copied ``._COPYING_`` and ``.tmp`` files are
    left out."""
    return lines.where(F.lower(F.col("file_name")).endswith(".txt"))


def read_live_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_no, received_at, line) for every live-feed file
    under ``root`` whose name ends in ``.txt`` (any case)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", LIVE_GLOB)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return file_lines(files, root).select(
        relative_name(F.col("path"), root).alias("file_name"), "line_no", "received_at", "line"
    )


def _parse_envelope(lines: DataFrame) -> DataFrame:
    """Adds ``_problem`` and the JSON text of each message.  Messages are parsed
    one by one later, so a mistyped field costs no other message."""
    messages = F.from_json("line", "tweets array<struct<message:string>>")["tweets"]["message"]
    return lines.withColumn("_problem", _line_problem(F.col("line"))).withColumn("_messages", messages)


def _messages(lines: DataFrame, *columns: str) -> DataFrame:
    """(file_name, line_no, ``columns``, position, message) of usable lines."""
    texts = _parse_envelope(lines).where(F.col("_problem").isNull()).select(
        "file_name", "line_no", *columns, F.posexplode("_messages").alias("position", "_text")
    )
    return texts.withColumn("message", F.from_json("_text", MESSAGE_SCHEMA)).drop("_text")


def read_envelopes(lines: DataFrame) -> DataFrame:
    """One row per message of each line's ``tweets`` array, numbered by
    ``position`` from 0.  Empty or null arrays and malformed lines give no
    row; a field absent from a message is null.  Arrival columns of the
    input (``received_at``) are carried along."""
    extra = [c for c in ("received_at",) if c in lines.columns]
    exploded = _messages(lines, *extra)
    return exploded.select(
        "file_name",
        "line_no",
        F.col("position").cast("int").alias("position"),
        *[F.col("message." + c).alias(c) for c in MESSAGE_COLUMNS],
        *extra,
    )


def split_rejects(lines: DataFrame) -> DataFrame:
    """Rejected live items with a reason: ``malformed`` lines and the lost rest
    of ``truncated`` files (null position), and post or share messages with ``missing_text`` (null body)
    or ``bad_time`` (time null or not ``yyyy-MM-ddTHH:mm:ss.SSSZ``)."""
    unusable = _parse_envelope(lines).where(F.col("_problem").isNotNull()).select(
        "file_name",
        "line_no",
        F.lit(None).cast("int").alias("position"),
        F.col("_problem").alias("reason"),
        "line",
    )
    messages = _messages(lines, "line")
    bad = message_reject_reason(F.col("message.verb"), F.col("message.body"), F.col("message.postedTime"))
    rejected = messages.select(
        "file_name", "line_no", F.col("position").cast("int").alias("position"), bad.alias("reason"), "line"
    ).where(F.col("reason").isNotNull())
    return unusable.unionByName(rejected)


def message_reject_reason(verb: Column, body: Column, posted_time: Column) -> Column:
    """Why a kept activity cannot be stored, or null when it can.  Other
    verbs are never rejected (they are dropped)."""
    kept = verb.isin(*KEPT_VERBS)
    return (
        F.when(~kept | verb.isNull(), None)
        .when(body.isNull(), "missing_text")
        .when(parse_post_time(posted_time).isNull(), "bad_time")
    )


def archive_rejects(activities: DataFrame) -> DataFrame:
    """(source_file, line_no, id, reason) for every kept archive activity
    without text or with an unparseable time, and for lines read from files
    that are malformed or cut off.  A file delivered twice reports each line
    once."""
    reason = message_reject_reason(F.col("verb"), F.col("body"), F.col("postedTime"))
    if "problem" in activities.columns:
        reason = F.coalesce("problem", reason)
    return (
        activities.select("source_file", "line_no", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["source_file", "line_no"])
    )
