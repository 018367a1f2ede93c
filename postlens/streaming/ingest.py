"""Structured Streaming ingest and running views.

Feed folders are read with the file source: new files whose names end in
the feed's suffix (any case) are picked up, files present before the first
start included, and the checkpoint records which files were read, so a
restart neither skips nor repeats a file.  Each micro-batch goes through the
same transform as a batch ingest and is upserted into the day-partitioned
table.  The upsert is idempotent, so a micro-batch replayed after a failure
leaves the table as one run would.

Running views count a redelivered post once, under its last version, and late
posts in their own day.  The per-day sentiment of a search is a running count:
each batch adds its posts and takes back the versions that they replace.  Live
top words are counted anew from the window's days after each batch.  Request-log sessions keep one open
session of state per user and are upserted by (user, start).
"""

from __future__ import annotations

import functools
import os
import uuid

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.facets import _sentiment_counts
from postlens.operators.search import Search
from postlens.plans.ingest import DEFAULT_LIVE_STOP_WORDS, archive_post_rows, envelope_post_rows, live_post_rows
from postlens.sources.feeds import (
    ARCHIVE_GLOB,
    LIVE_GLOB,
    archive_rejects,
    file_lines,
    parse_archive_lines,
    relative_name,
    split_rejects,
    suffix_glob,
)
from postlens.sources.lookups import Lookups, ResolvedLookups, stop_word_list
from postlens.functions.timefmt import day_bucket
from postlens.sources.sinks import (
    folder_exists,
    read_posts,
    remove_own,
    table_exists,
    upsert_partitions,
    upsert_posts,
)
from postlens.operators import facets

# Files are never ignored for being old: arrival order, not age, decides.
MAX_FILE_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Setting: the most tasks that Spark uses to look up the files of a batch.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _most_tasks(spark: SparkSession) -> int:
    """Tasks that are enough to keep every core busy with small files."""
    return 4 * spark.sparkContext.defaultParallelism


def list_in_few_tasks(spark: SparkSession) -> None:
    """Has the session look up many files in each task.  By default Spark starts one
    task per file of a batch, up to 10,000, which takes longer than reading small
    feed files and sends the results of all these tasks to the driver.  A lower
    setting of the session stays."""
    most = _most_tasks(spark)
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, most)


def stream_files(
    spark: SparkSession, root: str, glob: str, max_files_per_trigger: int | None = None, **options: str
) -> DataFrame:
    """Streaming ``binaryFile`` rows of new files under ``root`` matching
    ``glob``.  Spark gives a task 32 small files at most, and each step of a batch
    would repeat all these tasks, so they are merged into a few for each core."""
    list_in_few_tasks(spark)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .options(**options)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).coalesce(_most_tasks(spark))


def stream_activities(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive activities of arriving ``.json.gz``/``.gson.gz`` files."""
    lines = file_lines(stream_files(spark, root, ARCHIVE_GLOB, max_files_per_trigger), root)
    return parse_archive_lines(lines, root)


def stream_live_lines(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, glob: str = LIVE_GLOB, **options: str
) -> DataFrame:
    """(file_name, line_no, received_at, line) of arriving live ``.txt``
    files, or those of another ``glob``; half-copied ``._COPYING_`` and
    ``.tmp`` files are never read."""
    files = stream_files(spark, root, glob, max_files_per_trigger, **options)
    return file_lines(files, root).select(
        relative_name(F.col("path"), root).alias("file_name"), "line_no", "received_at", "line"
    )


def _write_batch_side_table(df: DataFrame, path: str, batch_id: int) -> None:
    # One folder per batch, overwritten on replay, so rejects never double.
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def store_batch(
    batch: DataFrame, batch_id: int, rejects: DataFrame, quarantine_path: str,
    posts: DataFrame, table_path: str, live: bool = False, on_change=None,
) -> list | None:
    """Quarantines the rejects of a micro-batch and upserts its posts.  Returns
    the days written, or None for a batch without lines."""
    batch.persist()
    try:
        if batch.isEmpty():
            return None
        _write_batch_side_table(rejects, quarantine_path, batch_id)
        return upsert_posts(batch.sparkSession, table_path, posts, live=live, unique=True, on_change=on_change)
    finally:
        batch.unpersist()


def _run(query_writer, trigger: dict) -> StreamingQuery:
    q = query_writer.trigger(**trigger).start()
    return q


def _await(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_stream(
    spark: SparkSession,
    src: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    lookups: Lookups | ResolvedLookups,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_change=None,
) -> StreamingQuery:
    """Streams archive files from ``src`` into the posts table.  Each
    non-empty micro-batch quarantines its rejects and upserts its posts.
    ``trigger`` defaults to a 60-second processing-time trigger.

    ``on_change`` is called before a batch is stored, with the batch's number and
    the old and new versions of its posts.  A batch that is replayed after a
    failure may find part of its posts stored already, so the first complete call
    for a number counts."""
    resolved = lookups.collect() if isinstance(lookups, Lookups) else lookups

    def process(batch: DataFrame, batch_id: int) -> None:
        posts = archive_post_rows(batch, resolved, keep_arrival=True)
        changed = functools.partial(on_change, batch_id) if on_change else None
        store_batch(batch, batch_id, archive_rejects(batch), quarantine_path, posts, table_path, on_change=changed)

    writer = (
        stream_activities(spark, src, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or {"processingTime": "60 seconds"})


def ingest_envelope_stream(
    spark: SparkSession,
    src: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    lookups: Lookups | ResolvedLookups,
    suffixes: tuple[str, ...] = (".txt",),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams the sampled feed in its envelope layout into the posts table,
    fully enriched like archive files.  Files whose name ends in one of
    ``suffixes`` (any case) are read."""
    resolved = lookups.collect() if isinstance(lookups, Lookups) else lookups

    def process(batch: DataFrame, batch_id: int) -> None:
        posts = envelope_post_rows(batch, resolved, keep_arrival=True)
        store_batch(batch, batch_id, split_rejects(batch), quarantine_path, posts, table_path)

    lines = stream_live_lines(spark, src, max_files_per_trigger, suffix_glob(suffixes))
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger or {"processingTime": "60 seconds"})


def ingest_live_stream(
    spark: SparkSession,
    src: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    stop_words: DataFrame | list[str] = DEFAULT_LIVE_STOP_WORDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    clean_source: str | None = None,
    archive_dir: str | None = None,
    on_batch=None,
) -> StreamingQuery:
    """Streams live envelope files from ``src`` into the live posts table.
    ``stop_words`` are a list or a table of ``load_stop_words``, read once.

    With ``clean_source`` set to ``delete`` or ``archive`` (then into
    ``archive_dir``), each file is removed or moved once the micro-batch
    that read it has committed; files of a failed batch stay and are read
    again on restart, and files the stream never reads are left alone."""
    stop_words = stop_word_list(stop_words)

    def process(batch: DataFrame, batch_id: int) -> None:
        posts = live_post_rows(batch, stop_words, keep_arrival=True)
        days = store_batch(batch, batch_id, split_rejects(batch), quarantine_path, posts, table_path, live=True)
        if on_batch is not None and days is not None:
            on_batch(days)

    cleaning = {"cleanSource": clean_source} if clean_source else {}
    if clean_source == "archive":
        cleaning["sourceArchiveDir"] = archive_dir
    lines = stream_live_lines(spark, src, max_files_per_trigger, **cleaning)
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger or {"processingTime": "60 seconds"})


def ingest_and_clean(
    spark: SparkSession,
    src: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    clean_source: str,
    archive_dir: str | None = None,
    **options,
) -> None:
    """Reads all waiting live files from ``src`` into the live posts table, then
    deletes them or moves them to ``archive_dir``, the last ones included.

    Spark cleans up a batch's files when a later batch begins.  So once all is
    written, an empty file starts one more batch; it is the only file that is
    deleted here.  Files of a failed batch stay and are read again."""

    def run() -> None:
        run_available(ingest_live_stream(
            spark, src, table_path, quarantine_path, checkpoint, trigger={"availableNow": True},
            clean_source=clean_source, archive_dir=archive_dir, **options,
        ))

    run()
    last = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(src, f"last-{uuid.uuid4().hex}.txt")
    files = last.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(last).close()
    try:
        run()
    finally:
        files.delete(last, False)


def backfill_then_stream(
    spark: SparkSession,
    history: DataFrame | None,
    src: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    lookups: Lookups | ResolvedLookups,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Loads ``history`` activities in one batch (when given), then streams
    ``src`` into the same table through the same transform; the upsert
    resolves any overlap between the two."""
    resolved = lookups.collect() if isinstance(lookups, Lookups) else lookups
    if history is not None:
        archive_rejects(history).write.mode("overwrite").parquet(os.path.join(quarantine_path, "history"))
        upsert_posts(spark, table_path, archive_post_rows(history, resolved, keep_arrival=True), unique=True)
    return ingest_stream(spark, src, table_path, quarantine_path, checkpoint, resolved, trigger)


def run_available(query: StreamingQuery) -> None:
    """Waits for a query started with ``availableNow`` to finish."""
    _await(query)


# --- running views ----------------------------------------------------------

VIEW_SCHEMA = "bucket date, positive bigint, negative bigint, neutral bigint, batch bigint"
COUNTS = ("positive", "negative", "neutral")


def _latest_counts(spark: SparkSession, view_path: str, before: int | None = None) -> DataFrame:
    """The counts after the last batch, or the last one with a number under
    ``before``.  Each batch keeps its own, in a small file."""
    if not folder_exists(spark, view_path):
        return spark.createDataFrame([], VIEW_SCHEMA).drop("batch")
    counts = spark.read.schema(VIEW_SCHEMA).parquet(view_path)
    if before is not None:
        counts = counts.where(F.col("batch") < before)
    last = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == F.lit(last)).drop("batch")


def count_changes(
    spark: SparkSession, view_path: str, q: Search, batch_id: int, old: DataFrame, new: DataFrame
) -> str | None:
    """Brings the per-day sentiment counts of ``q`` up to date with a batch: the
    ``new`` versions of its posts are added, the ``old`` ones taken back.  No
    other post is read.  Returns the folder written; None if the batch had been
    counted before."""
    path = os.path.join(view_path, f"batch={batch_id}")
    if folder_exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    taken_back = _sentiment_counts(q.apply(old), "day").select("bucket", *((-F.col(c)).alias(c) for c in COUNTS))
    changed = _latest_counts(spark, view_path, batch_id).union(_sentiment_counts(q.apply(new), "day")).union(taken_back)
    # Days whose last match has gone stay, so that no batch is without rows.
    totals = changed.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in COUNTS))
    totals.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_sentiment_view(spark: SparkSession, view_path: str) -> DataFrame:
    return _latest_counts(spark, view_path).where(sum(F.col(c) for c in COUNTS) > 0)


def stream_sentiment_timeline(
    spark: SparkSession,
    src: str,
    work: str,
    lookups: Lookups | ResolvedLookups,
    q: Search,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams archive files into ``work``/posts and keeps ``work``/view
    (running per-day sentiment counts of ``q``) current with every batch.  The
    counts of the last two batches are kept."""
    posts_path = os.path.join(work, "posts")
    view_path = os.path.join(work, "view")

    written = []

    def count(batch_id: int, old: DataFrame, new: DataFrame) -> None:
        if path := count_changes(new.sparkSession, view_path, q, batch_id, old, new):
            written.append(path)
        if len(written) > 2:
            remove_own(spark, written.pop(0))

    return ingest_stream(
        spark, src, posts_path, os.path.join(work, "rejects"), os.path.join(work, "checkpoint"),
        lookups, trigger, max_files_per_trigger, on_change=count,
    )


def stream_live_top_words(
    spark: SparkSession,
    src: str,
    work: str,
    q: Search,
    n: int = 20,
    stop_words: list[str] = DEFAULT_LIVE_STOP_WORDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams live files into ``work``/live and, after every batch,
    rewrites ``work``/view with the top ``n`` words of ``q``'s window over
    the live table (only the window's days are read)."""
    live_path = os.path.join(work, "live")
    view_path = os.path.join(work, "view")

    def refresh(days: list) -> None:
        live = read_posts(spark, live_path, live=True)
        facets.top_words(live, q, n).write.mode("overwrite").parquet(view_path)

    return ingest_live_stream(
        spark, src, live_path, os.path.join(work, "rejects"), os.path.join(work, "checkpoint"),
        stop_words, trigger, max_files_per_trigger, on_batch=refresh,
    )


SESSION_SCHEMA = "user string, start timestamp, end timestamp, requests bigint"
SESSION_STATE = "start timestamp, end timestamp, requests bigint"


def _session_step(gap_seconds: int):
    gap = pd.Timedelta(seconds=gap_seconds)

    def step(key, batches, state):
        (user,) = key
        if state.hasTimedOut:
            # The open session was already written; idle long enough to close.
            state.remove()
            return
        start = end = None
        count = 0
        if state.exists:
            start, end, count = state.get
            start, end = pd.Timestamp(start), pd.Timestamp(end)
        times = pd.concat([b["ts"] for b in batches], ignore_index=True).sort_values()
        closed = []
        for ts in times:
            if end is not None and ts - end > gap:
                closed.append((user, start, end, count))
                start, count = None, 0
            if start is None:
                start = ts
            end = ts
            count += 1
        if start is None:
            return
        closed.append((user, start, end, count))
        state.update((start.to_pydatetime(), end.to_pydatetime(), count))
        state.setTimeoutTimestamp(int((end + gap).timestamp() * 1000) + 1)
        yield pd.DataFrame(closed, columns=["user", "start", "end", "requests"])

    return step


def stream_user_sessions(
    spark: SparkSession,
    requests: DataFrame,
    view_path: str,
    checkpoint: str,
    gap_seconds: int = 120,
    watermark: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Sessions by idle time over a streaming request log: per lower-cased
    user, a session is a run of requests with gaps of at most
    ``gap_seconds``.  A stateful step keeps each user's open session (one
    small row of state), closes it when a longer gap arrives or the
    watermark passes its idle timeout, and emits every new or extended
    session, which is upserted by (user, start) into the view table.  Input
    is expected in time order; a micro-batch's rows of one user are
    ordered before they are applied."""
    keyed = requests.withWatermark("ts", watermark).select(F.lower("user").alias("user"), "ts")
    sessions = keyed.groupBy("user").applyInPandasWithState(
        _session_step(gap_seconds), SESSION_SCHEMA, SESSION_STATE, "update", "EventTimeTimeout"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).withColumn(
            "day", day_bucket(F.col("start"))
        )
        upsert_partitions(spark, view_path, rows, ["user", "start"], ["_batch", "requests"], "day")

    writer = (
        sessions.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or {"processingTime": "60 seconds"})


def read_user_sessions_view(spark: SparkSession, view_path: str) -> DataFrame:
    if not table_exists(spark, view_path):
        return spark.createDataFrame([], "user string, start timestamp, end timestamp, requests bigint")
    return spark.read.parquet(view_path).select("user", "start", "end", "requests")
