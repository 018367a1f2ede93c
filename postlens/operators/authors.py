"""Questions about authors: how much they write, how far others pass it on, how
many of them a term reaches, and what sets the authors of a profession apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.enrich import add_time_buckets, flatten_posts, keep_posts, valid_post_rows
from postlens.sources.sinks import ARRIVAL, latest_by, with_arrival
from postlens.workspace import stored

AUTHOR_ACTIVITY_SQL = """
WITH kept AS (
  SELECT id, verb, actor.id AS user_id, received_at, source_file, line_no,
         try_strptime(postedTime, '%Y-%m-%dT%H:%M:%S.%gZ') AS posted
  FROM activities
  WHERE verb IN ('post', 'share') AND body IS NOT NULL
    AND regexp_full_match(postedTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
), latest AS (
  SELECT * FROM kept WHERE posted IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT user_id, CAST(posted AS DATE) AS day, count_if(verb = 'post') AS posts, count_if(verb = 'share') AS shares
FROM latest WHERE user_id IS NOT NULL GROUP BY ALL
"""

# Size of the summaries of authors: estimates are off by 0.8 % on average.
SKETCH_BITS = 14
WEEK = 7


def author_activity(activities: DataFrame) -> DataFrame:
    """(user_id, day, posts, shares): how many posts each author wrote and how
    many of others they shared, by the UTC day of posting.  A post sent again
    counts once, as it arrived last; posts without an author are left out."""
    marked = keep_posts(activities).withColumn("shared", F.col("verb") == "share")
    flat = valid_post_rows(add_time_buckets(flatten_posts(marked)))
    narrow = with_arrival(flat, "received_at", "source_file", "line_no", None).select(
        "post_id", "user_id", "day", "shared", *ARRIVAL
    )
    return (
        latest_by(narrow, "post_id", ARRIVAL).where(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count_if(~F.col("shared")).alias("posts"), F.count_if("shared").alias("shares"))
    )


def daily_authors(posts: DataFrame) -> DataFrame:
    """(day, term, authors): a small summary of the distinct authors who used
    each term on each day.  Summaries of several days can be united.  A day
    whose posts have no terms has a row without a term."""
    used = posts.where(F.col("user_id").isNotNull()).select("day", "user_id", F.explode_outer("terms").alias("term"))
    return used.groupBy("day", "term").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"))


def term_reach(summaries: DataFrame, days: int = WEEK) -> DataFrame:
    """(day, term, authors): about how many different authors used each term on
    a day or the ``days`` - 1 days before it, for days that have posts.  Only the
    summaries of ``daily_authors`` are read."""
    spans = F.sequence(F.col("day"), F.date_add("day", days - 1))
    spread = summaries.where(F.col("term").isNotNull()).select(F.explode(spans).alias("day"), "term", "authors")
    reach = F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double")
    known = summaries.select("day").distinct()
    return spread.join(known, "day", "left_semi").groupBy("day", "term").agg(reach.alias("authors"))


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)


def profession_interests(posts: DataFrame, n: int = 20) -> DataFrame:
    """(profession, rank, term, authors, score): the ``n`` terms that most set a
    profession's authors apart from all others, by the log-likelihood ratio of
    authors who use the term; ``authors`` are those of the profession.

    Posts are brought together by author once; from there on only counts move."""
    known = posts.where(F.col("user_id").isNotNull())
    named = F.filter("professions.profession", lambda p: p.isNotNull())
    works = stored(
        known.select("user_id", F.explode_outer(named).alias("profession")).distinct()
        .groupBy("user_id").agg(F.collect_list("profession").alias("works")),
        "author-professions",
    )
    # Null stands for all authors, whatever their profession.
    groups = F.explode(F.concat(F.array(F.lit(None).cast("string")), "works")).alias("profession")
    members = works.select(groups).groupBy("profession").agg(F.count(F.lit(1)).alias("c"))
    everyone = members.where("profession IS NULL").select(F.col("c").alias("everyone"))
    uses = known.select("user_id", "terms").repartition("user_id").select("user_id", F.explode("terms").alias("term"))
    counts = (
        uses.where("term IS NOT NULL").distinct().join(works, "user_id").select("term", groups)
        .groupBy("term", "profession").agg(F.count(F.lit(1)).alias("a"))
    )
    # A term has at most one count for each profession.
    inside = F.collect_list(F.when(F.col("profession").isNotNull(), F.struct("profession", "a")))
    by_term = counts.groupBy("term").agg(
        F.max(F.when(F.col("profession").isNull(), F.col("a"))).alias("term_users"), inside.alias("inside")
    )
    a, b, c = F.col("a"), F.col("term_users") - F.col("a"), F.col("c")
    d = F.col("everyone") - c
    share = F.col("term_users") / F.col("everyone")
    score = F.round(2 * (_surprise(a, c * share) + _surprise(b, d * share)), 6)
    best = Window.partitionBy("profession").orderBy(F.desc("score"), "term")
    return (
        by_term.select("term", "term_users", F.inline("inside"))
        .join(F.broadcast(members.crossJoin(everyone)), "profession")
        .where(a.cast("double") * d > b.cast("double") * c)
        .select("profession", "term", a.alias("authors"), score.alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        .select("profession", "rank", "term", "authors", "score")
    )


# Share of an author's score that others' shares decide, and the largest change
# of a score, relative to it, at which scores count as settled.
PASSED_ON = 0.85
SETTLED = 1e-5


def author_influence(posts: DataFrame) -> DataFrame:
    """(handle, shares, score): how often others share each author's posts, and
    a score in which shares by influential authors weigh more.

    An author passes ``PASSED_ON`` of their score on to those whose posts they
    share, in proportion; authors who share nobody pass it on to all alike.
    Scores sum to 1.  A share is a text that starts with ``RT @handle:``.

    Weights are found first: scores relative to that of an author whom nobody shares.
    Those authors all weigh 1, so only shared authors and the links between them
    take part in the rounds."""
    written = posts.where(F.col("user_handle").isNotNull()).select(
        F.lower("user_handle").alias("by"), F.lower(F.regexp_extract("text", "(?i)^RT @([^:\\s]+):", 1)).alias("handle")
    )
    names = stored(
        written.select(F.explode(F.array("by", "handle")).alias("handle")).where("handle <> ''").distinct(), "handles"
    )
    links = written.where("handle <> '' AND by <> handle").groupBy("by", "handle").agg(F.count(F.lit(1)).alias("n"))
    given = links.groupBy("by").agg(F.sum("n").alias("given"))
    links = stored(
        links.join(given, "by").select("by", "handle", "n", (F.col("n") / F.col("given")).alias("part")), "shares"
    )
    shared = links.select(F.col("handle").alias("by")).distinct()
    # Authors without a handle have no score to pass on.
    from_unshared = links.where("by <> ''").join(shared, "by", "left_anti").groupBy("handle").agg(F.sum("part").alias("w"))
    between = stored(links.join(shared, "by", "left_semi").select("by", "handle", "part"), "shares-between")
    start = 1 + PASSED_ON * F.coalesce("w", F.lit(0.0))
    weights = stored(
        links.groupBy("handle").agg(F.sum("n").alias("shares")).join(from_unshared, "handle", "left")
        .select("handle", "shares", start.alias("start"), start.alias("weight"), F.lit(1.0).alias("change")),
        "author-weights",
    )
    while (weights.agg(F.max("change")).first()[0] or 0.0) > SETTLED:
        passed = between.join(weights.select(F.col("handle").alias("by"), "weight"), "by").groupBy("handle").agg(
            F.sum(F.col("part") * F.col("weight")).alias("passed")
        )
        weight = F.col("start") + PASSED_ON * F.coalesce("passed", F.lit(0.0))
        weights = stored(
            weights.join(passed, "handle", "left")
            .select("handle", "shares", "start", weight.alias("weight"), (1 - F.col("weight") / weight).alias("change")),
            "author-weights",
        )
    total = names.count() + (weights.agg(F.sum(F.col("weight") - 1)).first()[0] or 0.0)
    return names.join(weights, "handle", "left").select(
        "handle", F.coalesce("shares", F.lit(0)).alias("shares"),
        (F.coalesce("weight", F.lit(1.0)) / F.lit(float(max(total, 1)))).alias("score"),
    )
