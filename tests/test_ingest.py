import functools
import glob
import gzip
import os
import tempfile
import uuid

import pandas as pd
from pyspark.sql import functions as F

from postlens.operators import facets
from postlens.operators.search import Search
from postlens.plans import ingest, jobs
from postlens.sources import feeds, sinks
from postlens.sources.lookups import Lookups
from postlens.streaming import ingest as streaming
from postlens.workspace import scratch_path


def _rows(df):
    return sorted(tuple(r) for r in df.select("post_id", "text", "followers", "day").collect())


def test_ingest_is_idempotent_and_upsert_equals_batch(spark, small):
    acts = spark.read.parquet(small + "/activities.parquet")
    lk = Lookups.from_tables(spark, small).collect()
    run = scratch_path(spark, "t-" + uuid.uuid4().hex)
    first = _rows(ingest.ingest_archive(spark, acts, lk, run + "/p", run + "/r"))
    again = _rows(ingest.ingest_archive(spark, acts, lk, run + "/p", run + "/r"))
    assert first == again
    split = _rows(jobs.upsert_posts(spark, small))
    assert split == first
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_latest_delivery_wins(spark):
    df = spark.createDataFrame(
        [("a", "old", 1, "f1", 1), ("a", "new", 2, "f1", 2), ("b", "x", 1, "f2", 1), ("b", "x", 1, "f2", 1)],
        "post_id string, text string, _received_at int, _source string, _line_no int",
    )
    got = sorted((r.post_id, r.text) for r in sinks.latest_by(df, "post_id", ["_received_at", "_source", "_line_no"]).collect())
    assert got == [("a", "new"), ("b", "x")]


def test_write_posts_appends(spark, small):
    rows = jobs.enrich_posts_rows(spark, small)
    path = scratch_path(spark, "w-" + uuid.uuid4().hex)
    sinks.write_posts(rows, path)
    n = sinks.read_posts(spark, path).count()
    sinks.write_posts(rows, path)
    assert sinks.read_posts(spark, path).count() == 2 * n


def test_rejects(spark, odd):
    rej = jobs.archive_rejects(spark, odd).collect()
    assert {r.reason for r in rej} <= {"missing_text", "bad_time"}
    keys = [(r.source_file, r.line_no) for r in rej]
    assert len(keys) == len(set(keys))
    live = jobs.split_rejects(spark, odd).collect()
    assert {r.reason for r in live} <= {"malformed", "missing_text", "bad_time"}


def test_envelopes(spark):
    # Made-up envelope lines: good, empty array, null array, cut-off, blank.
    lines = spark.createDataFrame([
        ("f.txt", 1, '{"tweets":[{"message":{"id":"1","verb":"post","body":"caf\\u00e9","postedTime":"2024-03-01T00:00:00.000Z"}},{"message":{"id":"2"}}]}'),
        ("f.txt", 2, '{"tweets":[]}'), ("f.txt", 3, '{"tweets":null}'), ("f.txt", 4, '{"tweets":[{"mess'), ("f.txt", 5, ""),
        ("f.txt", 6, "{}"), ("f.txt", 7, '{"tweets":[{"message":{"id":"7"}}]}<html>'), ("f.txt", 8, "{}{}"),
        ("f.txt", 9, "{},{}"), ("f.txt", 10, "null"), ("f.txt", 11, "{}]"), ("f.txt", 12, " {} "),
    ], "file_name string, line_no long, line string")
    msgs = feeds.read_envelopes(lines).collect()
    assert [(m.line_no, m.position, m.id, m.body) for m in msgs] == [(1, 0, "1", "café"), (1, 1, "2", None)]
    rej = sorted((r.line_no, r.reason) for r in feeds.split_rejects(lines).collect())
    assert rej == [(n, "malformed") for n in (4, 5, 7, 8, 9, 10, 11)]


def _post(post_id, text, day, arrival):
    # A made-up activity posted on a day of March 2024.
    actor = ("id:1", "A", "a", "nurse", None, 3, ["en"])
    return (post_id, "post", text, f"2024-03-{day:02}T10:00:00.000Z", actor, "f.json.gz", arrival, f"2024-04-01 00:00:0{arrival}")


def _activities(spark, *posts):
    actor = "struct<id:string,displayName:string,preferredUsername:string,summary:string,image:string,followersCount:bigint,languages:array<string>>"
    shape = f"id string, verb string, body string, postedTime string, actor {actor}, source_file string, line_no long, at string"
    rows = spark.createDataFrame([_post(*p) for p in posts], shape)
    return rows.withColumn("received_at", F.to_timestamp("at")).drop("at")


def test_a_post_delivered_again_for_another_day_moves_there(spark, small):
    lk = Lookups.from_tables(spark, small).collect()
    run = scratch_path(spark, "m-" + uuid.uuid4().hex)
    batches = [[("1", "old", 1, 1), ("2", "other", 3, 2)], [("1", "new", 2, 3)], [("1", "stale", 1, 0)]]
    for batch in batches:
        got = ingest.ingest_archive(spark, _activities(spark, *batch), lk, run + "/p", run + "/r")
    assert sorted((r.post_id, r.text, r.day.day) for r in got.collect()) == [("1", "new", 2), ("2", "other", 3)]


def test_posts_without_an_id_count_as_one_across_batches(spark, small):
    lk = Lookups.from_tables(spark, small).collect()
    run = scratch_path(spark, "n-" + uuid.uuid4().hex)
    for batch in ([(None, "first", 1, 1)], [(None, "second", 2, 2), ("1", "other", 3, 3)]):
        got = ingest.ingest_archive(spark, _activities(spark, *batch), lk, run + "/p", run + "/r")
    assert sorted(r.text for r in got.collect()) == ["other", "second"]


def test_an_upsert_reads_only_the_days_and_buckets_it_touches(spark, small):
    """Broken files in all other days and id buckets do no harm."""
    lk = Lookups.from_tables(spark, small).collect()
    run = tempfile.mkdtemp(prefix="run-")
    stored = [(str(n), "old", 1 + n % 5, 1) for n in range(40)]
    ingest.ingest_archive(spark, _activities(spark, *stored), lk, run + "/p", run + "/r")
    # Id 7 is stored on the 3rd and moves to the 9th.
    ingest.ingest_archive(spark, _activities(spark, ("40", "x", 8, 2)), lk, run + "/p", run + "/r")
    bucket = spark.read.parquet(run + "/p-ids").where("post_id = '7'").first().bucket
    untouched = [f for f in glob.glob(run + "/p/day=*/*.parquet") if "day=2024-03-03" not in f]
    untouched += [f for f in glob.glob(run + "/p-ids/bucket=*/*.parquet") if f"bucket={bucket}/" not in f]
    kept = {f: open(f, "rb").read() for f in untouched}
    for f in untouched:
        with open(f, "wb") as file:
            file.write(b"made-up damage")
        if os.path.exists(crc := os.path.join(os.path.dirname(f), f".{os.path.basename(f)}.crc")):
            os.remove(crc)
    activities = _activities(spark, ("7", "new", 9, 5))
    days = sinks.upsert_posts(spark, run + "/p", ingest.archive_post_rows(activities, lk, keep_arrival=True))
    assert sorted(d.day for d in days) == [3, 9]
    for f, content in kept.items():
        with open(f, "wb") as file:
            file.write(content)
    got = {r.post_id: (r.text, r.day.day) for r in sinks.read_posts(spark, run + "/p").collect()}
    assert len(got) == 41 and got["7"] == ("new", 9)


def test_an_empty_ingest_leaves_a_readable_table(spark):
    lines = spark.createDataFrame([("f.txt", 1, "2024-03-01", "{}")], "file_name string, line_no long, at string, line string")
    run = scratch_path(spark, "e-" + uuid.uuid4().hex)
    live = ingest.ingest_live(spark, lines.select("file_name", "line_no", F.to_timestamp("at").alias("received_at"), "line"), run + "/p", run + "/r")
    assert live.count() == 0


def test_a_mistyped_field_costs_no_other_message(spark):
    line = '{"tweets":[{"message":{"id":"1","verb":"post","actor":{"followersCount":"many"}}},{"message":{"id":"2","verb":"post"}}]}'
    lines = spark.createDataFrame([("f.txt", 1, line)], "file_name string, line_no long, line string")
    assert [m.id for m in feeds.read_envelopes(lines).orderBy("position").collect()][1] == "2"
    assert {r.reason for r in feeds.split_rejects(lines).collect()} == {"missing_text"}


def test_broken_files_and_lines_are_rejected_with_a_reason(spark, tmp_path):
    good = '{"id":"%d","verb":"post","body":"b","postedTime":"2024-03-01T00:00:00.000Z"}\n'
    text = "".join(good % i for i in range(2000)) + "<html>\n" + good % 9
    packed = gzip.compress(text.encode(), mtime=0)
    (tmp_path / "whole.JSON.GZ").write_bytes(packed)
    (tmp_path / "cut.json.gz").write_bytes(packed[:-9])
    rows = feeds.read_archive_files(spark, str(tmp_path))
    counts = {r.source_file: r["count"] for r in rows.where("id is not null").groupBy("source_file").count().collect()}
    assert counts["whole.JSON.GZ"] == 2001 and counts["cut.json.gz"] > 0
    reasons = {(r.source_file, r.reason) for r in feeds.archive_rejects(rows).collect()}
    assert {("whole.JSON.GZ", "malformed"), ("cut.json.gz", "truncated")} <= reasons


def test_purged_posts_leave_the_stored_table(spark, small):
    lk = Lookups.from_tables(spark, small).collect()
    run = scratch_path(spark, "p-" + uuid.uuid4().hex)
    stored = [("1", "a", 1, 1), ("2", "b", 1, 2), ("3", "c", 2, 3), (None, "d", 2, 4), ("5", "e", 3, 5)]
    ingest.ingest_archive(spark, _activities(spark, *stored), lk, run + "/p", run + "/r")
    removed = spark.createDataFrame([("1",), ("1",), ("5",), (None,), ("absent",)], "post_id string")
    assert len(sinks.purge_posts(spark, run + "/p", removed)) == 2
    left = sinks.read_posts(spark, run + "/p").collect()
    assert sorted((r.text, r.post_id, r.day.day) for r in left) == [("b", "2", 1), ("c", "3", 2), ("d", None, 2)]
    assert sinks.purge_posts(spark, run + "/p", removed) == []


def test_the_feed_layout_does_not_change_posts(spark, small, tmp_path):
    """Activities written as envelope files and streamed in give the posts of
    the archive; a restart changes nothing."""
    lk = Lookups.from_tables(spark, small).collect()
    acts = spark.read.parquet(small + "/activities.parquet").dropDuplicates(["id"])
    message = F.struct(F.struct("id", "verb", "body", "postedTime", "actor").alias("message"))
    lines = acts.select(F.to_json(F.struct(F.array(message).alias("tweets"))).alias("line")).collect()
    src = tmp_path / "in"
    src.mkdir()
    (src / "feed.TXT").write_text("\n".join(r.line for r in lines) + '\n{"tweets":[', encoding="utf-8")
    (src / "feed.txt._COPYING_").write_text(lines[0].line, encoding="utf-8")
    want = {str(r) for r in ingest.archive_post_rows(acts, lk).collect()}
    for _ in range(2):
        folders = [str(tmp_path / name) for name in ("posts", "rejects", "checkpoint")]
        streaming.run_available(streaming.ingest_envelope_stream(spark, str(src), *folders, lk, trigger={"availableNow": True}))
        assert {str(r) for r in sinks.read_posts(spark, folders[0]).collect()} == want
    reasons = {r.reason for r in spark.read.parquet(folders[1]).collect()}
    assert "malformed" in reasons


def test_all_files_that_were_read_are_cleaned_up(spark, tmp_path):
    """Also those of the last batch; unread files stay."""
    message = '{"tweets":[{"message":{"id":"%d","verb":"post","body":"b","postedTime":"2024-03-01T00:00:00.000Z"}}]}'
    src = tmp_path / "in"
    src.mkdir()
    names = ["a.txt", "b.TXT", "c.txt", "d.txt.tmp"]
    folders = [str(tmp_path / name) for name in ("live", "rejects", "checkpoint")]
    for first in (0, 10):
        for n, name in enumerate(names):
            (src / name.replace(".", f"{first}.", 1)).write_text(message % (first + n))
        streaming.ingest_and_clean(spark, str(src), *folders, "delete", max_files_per_trigger=2)
    assert sorted(f.name for f in src.iterdir() if not f.name.startswith(".")) == ["d0.txt.tmp", "d10.txt.tmp"]
    ids = sorted(int(r.post_id) for r in sinks.read_posts(spark, folders[0], live=True).collect())
    assert ids == [0, 1, 2, 10, 11, 12]


def test_feed_files_are_read_in_pieces(spark, tmp_path, monkeypatch):
    """Lines keep their numbers across pieces; Spark never holds a file's bytes."""
    monkeypatch.setattr(feeds, "LINES_AT_ONCE", 3)
    monkeypatch.setattr(feeds, "CHARACTERS_AT_ONCE", 10)
    pieces = list(feeds.pieces_of(iter(["a", "b", "c", "d", "long enough alone", "e", None])))
    assert [[n for n, _ in p] for p in pieces] == [[1, 2, 3], [4, 5], [6, 7]]
    (tmp_path / "a folder").mkdir()
    (tmp_path / "a folder" / "50% é.txt").write_bytes(b"one\r\ntwo\n\nlast")
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "packed.txt").write_bytes(gzip.compress(b"x\n") + gzip.compress(b"y\n"))
    lines = feeds.read_live_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("a folder/50% é.txt", n, t) for n, t in enumerate(["one", "two", "", "last"], 1)] + [
        ("packed.txt", 1, "x"), ("packed.txt", 2, "y")
    ]
    assert "content" not in lines._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_files_that_python_cannot_open_are_read_by_spark(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.feeds.link./in", f"file://{tmp_path}")
    assert not feeds.opens_in_tasks(spark, "viewfs://feeds/in")
    assert sorted(r.line for r in feeds.read_live_files(spark, "viewfs://feeds/in").collect()) == ["one", "two"]


def test_running_counts_take_back_replaced_versions(spark, small, tmp_path):
    """A post that changes its text, its day or both is counted once; a replayed
    batch is not counted again."""
    lk = Lookups.from_tables(spark, small).collect()
    table, view, q = str(tmp_path / "posts"), str(tmp_path / "view"), Search(include="rain")
    batches = [
        [("1", "rain", 1, 1), ("2", "rain good", 1, 2), ("3", "sun", 2, 3), (None, "rain", 2, 4)],
        [("1", "rain", 3, 5), ("2", "sun", 1, 6), ("3", "rain", 2, 7), (None, "rain", 4, 8)],
        [("1", "sun", 3, 0), ("4", "rain", 1, 9)],
    ]
    for number, batch in enumerate(batches):
        posts = ingest.archive_post_rows(_activities(spark, *batch), lk, keep_arrival=True)
        count = functools.partial(streaming.count_changes, spark, view, q, number)
        for _ in range(2):
            sinks.upsert_posts(spark, table, posts, unique=True, on_change=count)
        want = facets.sentiment_timeline(sinks.read_posts(spark, table), q)
        assert sorted(streaming.read_sentiment_view(spark, view).collect()) == sorted(want.collect())
    assert sorted(r.bucket.day for r in want.collect()) == [1, 2, 3, 4]


def test_a_stream_lists_many_files_in_few_tasks(spark, tmp_path):
    usual = spark.conf.get(streaming.LISTING_TASKS)
    try:
        spark.conf.set(streaming.LISTING_TASKS, 10_000)
        streaming.stream_live_lines(spark, str(tmp_path))
        assert int(spark.conf.get(streaming.LISTING_TASKS)) == 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(streaming.LISTING_TASKS, 1)
        streaming.stream_live_lines(spark, str(tmp_path))
        assert spark.conf.get(streaming.LISTING_TASKS) == "1"
    finally:
        spark.conf.set(streaming.LISTING_TASKS, usual)


def test_small_files_are_read_together(spark, tmp_path):
    """A stream reads many small files in a few tasks, and a task hands their lines
    on together."""
    for n in range(300):
        (tmp_path / f"{n}.txt").write_text("one\ntwo\n")
    files = pd.DataFrame({"path": [f"file:{tmp_path}/{n}.txt" for n in range(300)], "modificationTime": pd.Timestamp(0)})
    (frame,) = feeds._numbered_lines(iter([files]))
    assert frame["line"].tolist() == ["one", "two"] * 300 and frame["line_no"].tolist() == [1, 2] * 300
    most = 4 * spark.sparkContext.defaultParallelism
    stream = streaming.stream_files(spark, str(tmp_path), "*.txt")
    assert f"Repartition {most}, false" in stream._jdf.queryExecution().analyzed().toString()


def test_latest_posts_are_compared_after_they_are_spread(spark):
    """Whole posts are sorted once, by all tasks; posts without an id count as one."""
    posts = spark.createDataFrame(
        [("a", "old", 1), ("a", "new", 2), ("b", "x", 1), (None, "old", 1), (None, "new", 3), (None, "old", 2)],
        "post_id string, text string, _received_at int",
    ).withColumns({"_source": F.lit("f"), "_line_no": F.lit(1), "_position": F.lit(0)})
    latest = sinks.latest_posts(posts)
    assert {(r.post_id, r.text) for r in latest.collect()} == {("a", "new"), ("b", "x"), (None, "new")}
    assert latest.count() == 3
    named = latest.where("post_id is not null")
    assert named.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_appended_posts_are_enriched_by_all_tasks(spark, small):
    assert jobs.enrich_posts_rows(spark, small).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
