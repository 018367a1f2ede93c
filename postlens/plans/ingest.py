"""Ingest jobs: activities to the enriched, day-partitioned posts tables.

Plan of a batch ingest (sampled feed):

1. keep post and share activities, flatten, parse the time;
2. set aside rejects (no text, bad time) with their file, line and reason;
3. keep the latest valid delivery of each post id -- before enrichment, so
   duplicate deliveries are never tokenized or tagged;
4. enrich (one narrow stage) and upsert into the table.

Step 3 moves raw posts once, in groups that are tiny (a post is delivered a
handful of times at most), so a hot author or a hot day cannot skew it.  The
write moves enriched posts once, to a few tasks per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.enrich import (
    add_time_buckets,
    drop_stop_terms,
    enrich_flat,
    enrich_live_flat,
    flatten_posts,
    index_terms,
    keep_posts,
    valid_post_rows,
)
from postlens.sources.feeds import (
    KEPT_VERBS,
    archive_rejects,
    complete_live_lines,
    message_reject_reason,
    read_envelopes,
    split_rejects,
)
from postlens.sources.lookups import Lookups, ResolvedLookups, stop_word_list
from postlens.sources.schemas import LIVE_POST_COLUMNS, POST_COLUMNS
from postlens.sources.sinks import (
    ARRIVAL,
    latest_by,
    latest_posts,
    read_posts,
    replace_posts,
    upsert_partitions,
    upsert_posts,
    with_arrival,
)

# Stop words removed from live terms unless a list is given.
DEFAULT_LIVE_STOP_WORDS = ["a", "and", "at", "from", "in", "it", "more", "this", "&"]


def _resolve(lookups: Lookups | ResolvedLookups) -> ResolvedLookups:
    return lookups.collect() if isinstance(lookups, Lookups) else lookups


def archive_post_rows(activities: DataFrame, lookups: Lookups | ResolvedLookups, keep_arrival: bool = False) -> DataFrame:
    """Enriched posts of archive activities, one row per post id: the valid
    delivery that arrived last by (received_at, source_file, line_no)."""
    flat = valid_post_rows(add_time_buckets(flatten_posts(keep_posts(activities))))
    flat = with_arrival(flat, "received_at", "source_file", "line_no", None)
    enriched = enrich_flat(latest_posts(flat), _resolve(lookups))
    return enriched.select(*POST_COLUMNS, *(ARRIVAL if keep_arrival else []))


def envelope_post_rows(lines: DataFrame, lookups: Lookups | ResolvedLookups, keep_arrival: bool = False) -> DataFrame:
    """Enriched posts of the sampled feed in its envelope layout, one row per
    post id: the last valid arrival by (received_at, file_name, line_no,
    position in the array).  The layout does not change a post's row."""
    flat = valid_post_rows(add_time_buckets(flatten_posts(keep_posts(read_envelopes(lines)))))
    flat = with_arrival(flat, "received_at", "file_name", "line_no", "position")
    enriched = enrich_flat(latest_by(flat, "post_id", ARRIVAL), _resolve(lookups))
    return enriched.select(*POST_COLUMNS, *(ARRIVAL if keep_arrival else []))


def live_post_rows(lines: DataFrame, stop_words: list[str] = DEFAULT_LIVE_STOP_WORDS, keep_arrival: bool = False) -> DataFrame:
    """Live posts of the complete (``.txt``) files' envelope lines, one row
    per post id: the last arrival by (received_at, file_name, line_no,
    position in the array)."""
    messages = read_envelopes(complete_live_lines(lines))
    flat = valid_post_rows(add_time_buckets(flatten_posts(keep_posts(messages))))
    flat = with_arrival(flat, "received_at", "file_name", "line_no", "position")
    latest = latest_by(flat, "post_id", ARRIVAL)
    enriched = enrich_live_flat(latest, stop_words)
    return enriched.select(*LIVE_POST_COLUMNS, *(ARRIVAL if keep_arrival else []))


OUTCOMES = ["dropped", "missing_text", "bad_time", "superseded", "stored"]

# DuckDB statement of the audit, over the raw table as a view.
AUDIT_ARCHIVE_SQL = """
WITH lines AS (
  SELECT source_file, line_no, any_value(id) AS id, any_value(verb) AS verb, any_value(body) AS body,
         any_value(postedTime) AS posted, max(received_at) AS received_at
  FROM activities GROUP BY source_file, line_no
), judged AS (
  SELECT *, CASE WHEN verb IS NULL OR verb NOT IN ('post', 'share') THEN 'dropped'
                 WHEN body IS NULL THEN 'missing_text'
                 WHEN posted IS NULL
                   OR NOT regexp_full_match(posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
                   OR try_strptime(posted, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'bad_time'
                 ELSE 'accepted' END AS verdict
  FROM lines
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY verdict, id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS place
  FROM judged
)
SELECT source_file, count(*) AS lines,
       count_if(verdict = 'dropped') AS dropped,
       count_if(verdict = 'missing_text') AS missing_text,
       count_if(verdict = 'bad_time') AS bad_time,
       count_if(verdict = 'accepted' AND place > 1) AS superseded,
       count_if(verdict = 'accepted' AND place = 1) AS stored
FROM placed GROUP BY source_file
"""


def audit_archive(activities: DataFrame) -> DataFrame:
    """(source_file, lines, and how many of them had each of ``OUTCOMES``): what
    an ingest makes of every line of every file.  A file delivered twice counts
    its lines once.  Fails if a line has no outcome or several."""
    reason = message_reject_reason(F.col("verb"), F.col("body"), F.col("postedTime"))
    refused = F.when(F.col("verb").isin(*KEPT_VERBS), reason).otherwise("dropped")
    lines = (
        activities.select("source_file", "line_no", "id", "received_at", refused.alias("refused"))
        .groupBy("source_file", "line_no")
        .agg(F.max(F.struct("received_at", "id", "refused")).alias("l"))
        .select("source_file", "line_no", "l.*")
    )
    # The latest line per id is aggregated, not ranked: ids may be null en masse.
    last = F.max(F.struct("received_at", "source_file", "line_no")).alias("last")
    stored = lines.where(F.col("refused").isNull()).groupBy("id").agg(last).select(
        "last.source_file", "last.line_no", F.lit("stored").alias("stored")
    )
    outcome = F.coalesce("refused", "stored", F.lit("superseded"))
    counts = (
        lines.join(stored, ["source_file", "line_no"], "left")
        .withColumn("outcome", outcome)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    )
    whole = F.col("lines") == sum((F.col(o) for o in OUTCOMES), F.lit(0))
    problem = F.raise_error(F.concat(F.lit("lines without one outcome in "), "source_file"))
    return counts.withColumn("lines", F.when(whole, F.col("lines")).otherwise(problem.cast("bigint")))


# Rejects are spread over this many hash buckets of their file name.
QUARANTINE_BUCKETS = 16


def quarantine(spark: SparkSession, rejects: DataFrame, path: str, key: list[str]) -> None:
    """Upserts rejected items into the quarantine table by ``key``, so that
    re-running a batch does not repeat them."""
    bucketed = rejects.withColumn("bucket", F.pmod(F.xxhash64(key[0]), F.lit(QUARANTINE_BUCKETS)))
    upsert_partitions(spark, path, bucketed, key, ["reason"], "bucket")


def ingest_archive(
    spark: SparkSession,
    activities: DataFrame,
    lookups: Lookups | ResolvedLookups,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Batch ingest: quarantine rejects, upsert the latest valid delivery of
    each post into the day-partitioned table, and return the table.
    Rerunning on the same input leaves the table unchanged."""
    quarantine(spark, archive_rejects(activities), quarantine_path, ["source_file", "line_no"])
    upsert_posts(spark, table_path, archive_post_rows(activities, lookups, keep_arrival=True), unique=True)
    return read_posts(spark, table_path)


def ingest_live(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    stop_words: list[str] = DEFAULT_LIVE_STOP_WORDS,
) -> DataFrame:
    """Batch ingest of live envelope lines into the live posts table."""
    rejects = split_rejects(lines).withColumn("position", F.coalesce("position", F.lit(-1)))
    quarantine(spark, rejects, quarantine_path, ["file_name", "line_no", "position"])
    upsert_posts(spark, table_path, live_post_rows(lines, stop_words, keep_arrival=True), live=True, unique=True)
    return read_posts(spark, table_path, live=True)


def apply_stop_words(spark: SparkSession, table_path: str, stop_words: DataFrame | list[str]) -> DataFrame:
    """Puts a new stop-word table into force for the live posts stored at
    ``table_path`` and returns them.  Terms are derived anew from the stored
    tokens, so words that only an earlier list held can be searched again."""
    posts = read_posts(spark, table_path, live=True, with_arrival_cols=True)
    replace_posts(spark, table_path, drop_stop_terms(index_terms(posts), stop_word_list(stop_words)))
    return read_posts(spark, table_path, live=True)
