"""Answers for every search that users have asked, from the request log.

Searching the posts once per logged request would scan them as often as there
are searches.  Instead each search is looked up by its rarest term only, in one
join over the posts' terms, and its other terms are checked on the posts found.
A common term so never brings its posts together for a search that also has a
rare one.

The distinct searches are stored first.  They are far fewer than the requests, and
only a stored table tells Spark so: by the size of the whole log it would move each
post once for each of its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.terms import term_set
from postlens.workspace import stored


def distinct_searches(requests: DataFrame) -> DataFrame:
    """(pieces, terms, requests): each set of terms searched for, as an array
    and as text, and how often it was asked.  Case, padding, order and repeated
    terms don't matter."""
    asked = requests.where(F.col("action") == "search").groupBy(term_set(F.col("terms")).alias("pieces"))
    return asked.agg(F.count(F.lit(1)).alias("requests")).withColumn("terms", F.array_join("pieces", ","))


def answer_searches(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """(terms, requests, matched, authors): per distinct search, the posts that
    hold all its terms and their distinct known authors; zeros when none do."""
    searches = stored(distinct_searches(requests), "searches")
    pieces = searches.select("terms", "pieces", F.explode("pieces").alias("piece"))
    held = posts.select("user_id", F.col("terms").alias("held"), F.explode("terms").alias("piece"))
    frequency = (
        held.join(pieces.select("piece").distinct(), "piece", "left_semi")
        .groupBy("piece").agg(F.count(F.lit(1)).alias("posts"))
    )
    rarest = stored(
        pieces.join(frequency, "piece", "left")
        .groupBy("terms", "pieces")
        .agg(F.min(F.struct(F.coalesce("posts", F.lit(0)).alias("posts"), "piece")).alias("rarest"))
        .select("terms", "pieces", "rarest.piece"),
        "rarest-terms",
    )
    matches = held.join(rarest, "piece").where(F.size(F.array_except("pieces", "held")) == 0)
    answers = matches.groupBy("terms").agg(
        F.count(F.lit(1)).alias("matched"), F.count_distinct("user_id").alias("authors")
    )
    return searches.select("terms", "requests").join(answers, "terms", "left").fillna(0, ["matched", "authors"])
