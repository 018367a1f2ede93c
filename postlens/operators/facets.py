"""Facets of a search: counts, timelines, breakdowns and top words.

Each facet is one aggregate over the matching posts.  All are partial-then-
final hash aggregates, so a hot key (one author, one day, one common word)
is combined map-side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.terms import has_any
from postlens.operators.search import DEFAULT_END, DEFAULT_START, Search, in_time_range


def total_posts(posts: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """(total): posts created in [start, end], whatever their terms."""
    return in_time_range(posts, start, end).agg(F.count(F.lit(1)).alias("total"))


def matched_posts(posts: DataFrame, q: Search, mode: str = "all") -> DataFrame:
    """(matched): number of posts matching ``q``."""
    return q.apply(posts, mode).agg(F.count(F.lit(1)).alias("matched"))


def distinct_users(posts: DataFrame, q: Search, exact: bool = True, rsd: float = 0.01, mode: str = "all") -> DataFrame:
    """(users): distinct non-null authors of matching posts, exact by
    default; ``exact=False`` gives a HyperLogLog++ estimate (double)."""
    matches = q.apply(posts, mode)
    if exact:
        return matches.agg(F.count_distinct("user_id").alias("users"))
    return matches.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def _sentiment_counts(df: DataFrame, bucket: str) -> DataFrame:
    s = F.coalesce(F.col("sentiment"), F.lit(0))
    return (
        df.groupBy(F.col(bucket).alias("bucket"))
        .agg(
            F.count_if(s == 1).alias("positive"),
            F.count_if(s == -1).alias("negative"),
            F.count_if(s == 0).alias("neutral"),
        )
    )


def sentiment_timeline(posts: DataFrame, q: Search, grain: str = "day") -> DataFrame:
    """(bucket, positive, negative, neutral) per day or hour with a match;
    a null sentiment counts as neutral."""
    bucket = "day" if grain == "day" else "hour"
    return _sentiment_counts(q.apply(posts), bucket)


def country_timeline(posts: DataFrame, q: Search, grain: str = "day") -> DataFrame:
    """(bucket, country, posts) per day or hour and country; posts without
    a country are left out."""
    bucket = "day" if grain == "day" else "hour"
    return (
        q.apply(posts)
        .where(F.col("country").isNotNull() & (F.col("country") != ""))
        .groupBy(F.col(bucket).alias("bucket"), "country")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def profession_breakdown(posts: DataFrame, q: Search) -> DataFrame:
    """(profession, keyword, mentions): profession tags over matching posts,
    counted once per array entry."""
    return (
        q.apply(posts)
        .select(F.inline("professions"))
        .groupBy("profession", "keyword")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def retweet_count(posts: DataFrame, q: Search) -> DataFrame:
    """(retweets): any-term matches whose terms hold ``rt``."""
    return q.apply(posts, "any").agg(F.count_if(F.array_contains("terms", "rt")).alias("retweets"))


def top_words(posts: DataFrame, q: Search, n: int = 20, mode: str = "any") -> DataFrame:
    """(word, posts): the ``n`` terms found in the most matching posts (once
    per post), ties to the alphabetically first word."""
    counts = (
        q.apply(posts, mode)
        .select(F.explode("terms").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return counts.orderBy(F.desc("posts"), F.asc("word")).limit(n)


def profession_users(posts: DataFrame, q: Search) -> DataFrame:
    """(profession, keyword, users): distinct authors of matching posts behind
    each profession tag; an author counts once per pair."""
    tagged = q.apply(posts).where(F.col("user_id").isNotNull()).select("user_id", F.inline("professions"))
    return tagged.groupBy("profession", "keyword").agg(F.count_distinct("user_id").alias("users"))


def trending_terms(posts: DataFrame, n: int = 10) -> DataFrame:
    """(day, rank, term, posts, previous, score): per day, the ``n`` terms
    whose number of posts rose most over the calendar day before.  The rise is
    divided by the square root of the earlier count plus one, so that a burst
    outranks the ordinary swing of common words.  The first day has no rank."""
    daily = posts.select("day", F.explode("terms").alias("term")).groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("posts")
    )
    before = daily.select(F.date_add("day", 1).alias("day"), "term", F.col("posts").alias("previous"))
    first = posts.agg(F.min("day").alias("first_day"))
    score = F.round((F.col("posts") - F.col("previous")) / F.sqrt(F.col("previous") + 1), 6)
    rising = (
        daily.join(before, ["day", "term"], "left").fillna(0, ["previous"])
        .withColumn("score", score).where("score > 0")
        .join(F.broadcast(first), F.col("day") > F.col("first_day"))
    )
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "term"))
    return rising.withColumn("rank", place).where(F.col("rank") <= n).select(
        "day", "rank", "term", "posts", "previous", "score"
    )


def term_comparison(posts: DataFrame, q: Search, aliases: list[tuple[str, str]] = ()) -> DataFrame:
    """(term, posts, users, retweets) per distinct include term of ``q``: the
    posts in its time range that hold the term or one of its ``aliases``
    (term, alias), their distinct authors, and those that hold ``rt``.
    Terms without posts have zeros; aliases are not widened further."""
    wider = {term: [term] for term in q.include_terms if term}
    for term, alias in aliases:
        wider.get(term.lower().strip(), []).append(alias.lower().strip())
    tracked = posts.sparkSession.createDataFrame([(term,) for term in wider], "term string")
    if not wider:
        return tracked.selectExpr("term", "0L AS posts", "0L AS users", "0L AS retweets")
    held = F.array_compact(F.array(*[F.when(has_any(words), F.lit(term)) for term, words in wider.items()]))
    counts = (
        posts.where(q.time_predicate())
        .select("user_id", F.array_contains("terms", "rt").alias("retweet"), F.explode(held).alias("term"))
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("retweet").alias("retweets"),
        )
    )
    return tracked.join(counts, "term", "left").fillna(0)


def term_posts(posts: DataFrame, words: DataFrame) -> DataFrame:
    """(word, posts): how many posts have each word among their terms."""
    counts = posts.select(F.explode("terms").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    return words.join(counts, "word", "left").fillna(0, ["posts"])
