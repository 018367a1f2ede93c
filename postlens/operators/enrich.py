"""Enrichment: from raw activities to post rows with tokens, terms,
sentiment, country, professions and time buckets.

Every transform is per row (no shuffle), so the same code serves a stored
table, a batch of new files and each micro-batch of a stream.  Lookups are
embedded as expressions after a bounded collect, which keeps the whole chain
in one narrow stage; only the place search crosses to Python, as an Arrow
batch UDF over the text column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.places import US_STATE_CODES, place_country
from postlens.functions.timefmt import day_bucket, hour_bucket, parse_post_time
from postlens.sources.lookups import Lookups, ResolvedLookups
from postlens.sources.schemas import LIVE_POST_COLUMNS, POST_COLUMNS, PROFESSIONS_TYPE

KEPT_VERBS = ("post", "share")


def keep_posts(activities: DataFrame) -> DataFrame:
    """Post and share activities only (verb compared exactly).  Delete
    notices are dropped and delete nothing."""
    return activities.where(F.col("verb").isin(*KEPT_VERBS))


def flatten_posts(activities: DataFrame) -> DataFrame:
    """Post rows with renamed post and author fields; the author's bio is
    kept for profession tagging.  Other columns of the input (such as
    arrival order) are carried along after them."""
    renamed = [
        F.col("id").alias("post_id"),
        F.col("body").alias("text"),
        F.col("postedTime").alias("posted_time"),
        F.col("actor.languages").alias("languages"),
        F.col("actor.followersCount").alias("followers"),
        F.col("actor.id").alias("user_id"),
        F.col("actor.displayName").alias("user_name"),
        F.col("actor.preferredUsername").alias("user_handle"),
        F.col("actor.image").alias("user_image_url"),
        F.col("actor.summary").alias("bio"),
    ]
    consumed = {"id", "verb", "body", "postedTime", "actor"}
    rest = [c for c in activities.columns if c not in consumed]
    return activities.select(*renamed, *rest)


def add_time_buckets(posts: DataFrame, time_col: str = "posted_time") -> DataFrame:
    """Adds ``created_at`` (the parsed UTC instant, null when invalid),
    ``hour`` and ``day``."""
    return (
        posts.withColumn("created_at", parse_post_time(F.col(time_col)))
        .withColumn("hour", hour_bucket(F.col("created_at")))
        .withColumn("day", day_bucket(F.col("created_at")))
    )


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Adds ``tokens``: the social-media tokens of ``text``."""
    return tx.add_tokens(posts, "text", "tokens")


def index_terms(posts: DataFrame) -> DataFrame:
    """Adds ``terms``: the searchable term set derived from ``tokens``."""
    return posts.withColumn("terms", tx.index_terms(F.col("tokens")))


def drop_stop_terms(posts: DataFrame, stop_words: list[str]) -> DataFrame:
    """Removes listed words from ``terms`` so they can be neither counted
    nor searched."""
    if not stop_words:
        return posts
    # As in _count_in, a long list costs no more per term than a short one.
    return posts.withColumn("terms", F.filter("terms", lambda term: ~term.isin(*stop_words)))


def _count_in(words: Column, vocabulary: tuple[str, ...]) -> Column:
    if not vocabulary:
        return F.lit(0)
    # A literal IN list becomes a hash-set lookup, so each word costs O(1).
    return F.size(F.filter(words, lambda w: w.isin(*vocabulary)))


def sentiment_expr(text: Column, positive: tuple[str, ...], negative: tuple[str, ...]) -> Column:
    """Sign of (distinct positive words - distinct negative words)."""
    # Few words are on either list; only those are told apart and counted.
    words = F.array_distinct(F.filter(tx.sentiment_words(text), lambda w: w.isin(*positive, *negative)))
    return F.signum(_count_in(words, positive) - _count_in(words, negative)).cast("int")


def score_sentiment(posts: DataFrame, lexicon: DataFrame | ResolvedLookups) -> DataFrame:
    """Adds ``sentiment`` (-1, 0 or 1) from the lexicon's (word, polarity)."""
    if isinstance(lexicon, ResolvedLookups):
        pos, neg = lexicon.positive, lexicon.negative
    else:
        rows = lexicon.collect() if lexicon.count() < 2_000_000 else None
        if rows is None:
            raise ValueError("sentiment lexicon is too large to embed")
        pos = tuple(sorted(r.word for r in rows if r.polarity == 1))
        neg = tuple(sorted(r.word for r in rows if r.polarity == -1))
    return posts.withColumn("sentiment", sentiment_expr(F.col("text"), pos, neg))


def tag_country(
    posts: DataFrame,
    aliases: list[tuple[str, str]],
    cities: list[tuple[str, str]],
    whole_words: bool = False,
) -> DataFrame:
    """Adds ``country``: alias, else city, else US state code found in the
    text; "" when none."""
    return posts.withColumn(
        "country", place_country(F.col("text"), list(aliases), list(cities), US_STATE_CODES, whole_words)
    )


# Rules searched for together before any of them is searched for alone.
RULES_AT_ONCE = 7
# What can't be joined with other patterns: numbered or named groups.
_REFERS_TO_GROUPS = re.compile(r"\\[1-9k]|\(\?<[A-Za-z]")


def professions_expr(bio: Column, rules: tuple[tuple[int, str, str, bool], ...]) -> Column:
    """Array of (profession, first match lower-cased) for every rule that
    matches ``bio`` between word boundaries, in rule order.

    Most bios match few rules, so several rules are first searched for in one
    pass, and one by one only where that finds something."""
    empty = F.array().cast(PROFESSIONS_TYPE)
    if not rules:
        return empty
    found = []
    for start in range(0, len(rules), RULES_AT_ONCE):
        some = rules[start:start + RULES_AT_ONCE]
        hits = F.array_compact(F.array(*_profession_hits(bio, some))).cast(PROFESSIONS_TYPE)
        if not any(_REFERS_TO_GROUPS.search(keyword) for _, keyword, _, _ in some):
            any_of = "|".join(("(?:" if exact else "(?i:") + keyword + ")" for _, keyword, _, exact in some)
            hits = F.when(bio.rlike("\\b(?:" + any_of + ")\\b"), hits).otherwise(empty)
        found.append(hits)
    blank = bio.isNull() | bio.rlike("^[\\x00-\\x20]*$")
    return F.when(blank, empty).otherwise(F.flatten(F.array(*found))).cast(PROFESSIONS_TYPE)


def _profession_hits(bio: Column, rules: tuple[tuple[int, str, str, bool], ...]) -> list[Column]:
    """For each rule, the profession and its first match, or null."""
    hits = []
    for _, keyword, profession, case_sensitive in rules:
        pattern = ("" if case_sensitive else "(?i)") + "\\b(?:" + keyword + ")\\b"
        hits.append(
            F.when(
                bio.rlike(pattern),
                F.struct(
                    F.lit(profession).alias("profession"),
                    F.lower(F.regexp_extract(bio, pattern, 0)).alias("keyword"),
                ),
            )
        )
    return hits


def tag_professions(posts: DataFrame, rules: tuple[tuple[int, str, str, bool], ...], bio_col: str = "bio") -> DataFrame:
    """Adds ``professions`` from the author bio."""
    return posts.withColumn("professions", professions_expr(F.col(bio_col), rules))


def valid_post_rows(flat: DataFrame) -> DataFrame:
    """Rows with text and a valid time; the rest are rejects."""
    return flat.where(F.col("text").isNotNull() & F.col("created_at").isNotNull())


def enrich_flat(flat: DataFrame, lookups: ResolvedLookups, whole_words: bool = False) -> DataFrame:
    """Adds every derived column to flattened, timed, valid post rows."""
    df = tokenize_posts(flat)
    df = index_terms(df)
    df = df.withColumn("sentiment", sentiment_expr(F.col("text"), lookups.positive, lookups.negative))
    df = tag_country(df, lookups.aliases, lookups.cities, whole_words)
    df = tag_professions(df, lookups.rules)
    return df


def enrich_posts(
    activities: DataFrame, lookups: Lookups | ResolvedLookups, partitions: int | None = None
) -> DataFrame:
    """Sampled-feed activities to enriched post rows, one per kept valid
    activity, repeats and redeliveries kept.  With ``partitions``, raw posts
    are first dealt out to so many tasks: enrichment costs far more per row
    than moving it, and feeds may come in a few files that can't be split."""
    resolved = lookups.collect() if isinstance(lookups, Lookups) else lookups
    flat = valid_post_rows(add_time_buckets(flatten_posts(keep_posts(activities))))
    flat = flat.repartition(partitions) if partitions else flat
    return enrich_flat(flat, resolved).select(*POST_COLUMNS)


def enrich_live_flat(flat: DataFrame, stop_words: list[str]) -> DataFrame:
    df = index_terms(tokenize_posts(flat))
    return drop_stop_terms(df, stop_words)


def enrich_live_posts(messages: DataFrame, stop_words: list[str], partitions: int | None = None) -> DataFrame:
    """Live-feed messages to live post rows: filter, flatten, tokenize,
    index and drop stop words; no sentiment, places or professions.
    ``partitions`` as in ``enrich_posts``."""
    flat = valid_post_rows(add_time_buckets(flatten_posts(keep_posts(messages))))
    flat = flat.repartition(partitions) if partitions else flat
    return enrich_live_flat(flat, stop_words).select(*LIVE_POST_COLUMNS)
