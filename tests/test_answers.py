"""Searches, facets and rankings on a few made-up posts with answers by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.operators import facets, logged_searches, search, words
from postlens.operators.search import Search
from postlens.sources import lookups
from postlens.sources.schemas import POSTS_SCHEMA

UTC = dt.timezone.utc


def post(post_id, day, hour, terms, user, followers=1, sentiment=0, country="", professions=(), languages=("en",)):
    at = dt.datetime(2024, 3, day, hour, 30, tzinfo=UTC)
    start = at.replace(minute=0)
    text = " ".join(terms)
    return (
        post_id, at, list(languages), text, followers, user, f"name {user}", user, None, sentiment, country,
        list(professions), start, list(terms), list(dict.fromkeys(terms)), at.date(),
    )


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        post("1", 1, 8, ["coffee", "good"], "ann", 50, 1, "France", [("medical", "nurse")]),
        post("2", 1, 9, ["coffee", "rt"], "ann", 50, -1, "France", [("medical", "nurse"), ("media", "editor")]),
        post("3", 2, 9, ["coffee", "rain"], "bob", 90, 1, "Spain"),
        post("4", 2, 9, ["coffee", "tea", "tea"], "bob", 90, 0, "", [("medical", "nurse")], ["fr"]),
        post("5", 2, 10, ["tea"], None, 7, 1, "Spain"),
        post("6", 3, 10, ["tea", "milk"], "cat", 8),
    ]
    return spark.createDataFrame(rows, POSTS_SCHEMA).cache()


COFFEE = Search(include="coffee", exclude="rain")


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def ids(df):
    return sorted(r.post_id for r in df.collect())


def test_filters(posts):
    assert ids(search.in_time_range(posts, "2024-03-02T09:30:00.000Z", "2024-03-02T10:30:00.000Z")) == ["3", "4", "5"]
    assert ids(search.match_all_terms(posts, "coffee, TEA")) == ["4"]
    assert ids(search.match_any_term(posts, "rain,milk")) == ["3", "6"]
    assert ids(search.exclude_terms(posts, "coffee")) == ["5", "6"]
    assert ids(search.in_language(posts, "fr")) == ["4"]
    assert ids(search.with_sentiment(posts, -1)) == ["2"]
    assert ids(COFFEE.apply(posts)) == ["1", "2", "4"]


def test_counts(posts):
    assert facets.total_posts(posts).first().total == 6
    assert facets.matched_posts(posts, COFFEE).first().matched == 3
    assert facets.distinct_users(posts, COFFEE).first().users == 2
    assert facets.distinct_users(posts, COFFEE, exact=False).first().users == 2
    assert facets.matched_posts(posts, Search(include="", exclude="")).first().matched == 0


def test_timelines_and_breakdowns(posts):
    day = dt.date(2024, 3, 1)
    assert rows(facets.sentiment_timeline(posts, COFFEE), "*") == [(day, 1, 1, 0), (dt.date(2024, 3, 2), 0, 0, 1)]
    assert rows(facets.country_timeline(posts, COFFEE), "*") == [(day, "France", 2)]
    assert facets.country_timeline(posts, COFFEE, "hour").count() == 2
    assert rows(facets.profession_breakdown(posts, COFFEE), "keyword", "mentions") == [("editor", 1), ("nurse", 3)]
    assert rows(facets.profession_users(posts, COFFEE), "keyword", "users") == [("editor", 1), ("nurse", 2)]


def test_trending_terms(posts):
    got = [(r.day.day, r["rank"], r.term, r.posts, r.previous) for r in facets.trending_terms(posts, 2).orderBy("day", "rank").collect()]
    assert got == [(2, 1, "tea", 2, 0), (2, 2, "rain", 1, 0), (3, 1, "milk", 1, 0)]


def test_stop_words(spark, posts):
    lines = spark.createDataFrame([(" Tea\t",), ("tea",), ("",), ("absent",)], "word string")
    listed = lookups.load_stop_words(lines)
    assert rows(facets.term_posts(posts.where("post_id in ('5', '6')"), listed), "word", "posts") == [("absent", 0), ("tea", 2)]


def test_logged_searches(spark, posts):
    # Made-up requests: repeats in another order or case, an empty search, an unknown term.
    asked = ["Coffee", " coffee ,coffee", "tea,coffee", "coffee,tea", None, "", "coffee,absent", "tea"]
    log = spark.createDataFrame([("search", t) for t in asked] + [("login", "milk")], "action string, terms string")
    got = rows(logged_searches.answer_searches(posts, log), "terms", "requests", "matched", "authors")
    assert got == [("", 2, 0, 0), ("absent,coffee", 1, 0, 0), ("coffee", 2, 4, 2), ("coffee,tea", 2, 1, 1), ("tea", 1, 3, 2)]


def test_term_comparison(posts):
    q = Search(include="Coffee, tea,absent,,coffee", start="2024-03-01T09:00:00.000Z", end="2024-03-02T23:00:00.000Z")
    got = rows(facets.term_comparison(posts, q, [("TEA", "rain"), ("milk", "coffee")]), "*")
    assert got == [("absent", 0, 0, 0), ("coffee", 3, 2, 1), ("tea", 3, 1, 0)]
    assert rows(facets.term_comparison(posts, Search(include=" ,")), "*") == []


def test_word_frequencies(posts):
    assert dict(rows(words.word_frequencies(posts), "word", "freq"))["tea"] == 4


def test_trained_words_can_be_searched(spark, posts):
    many = posts.crossJoin(spark.range(12)).drop("id")
    model = words.build_word_model(many, k=2, size=4, min_count=1).cache()
    assert {r.word for r in model.collect()} == {"coffee", "good", "rt", "rain", "tea", "milk"}
    related = words.related_word_clusters(model, "coffee", "rain").collect()
    assert {r.word for r in related} == {"good", "rt", "tea", "milk"}
    assert all(-1.000001 <= r.similarity <= 1.000001 for r in related)


def test_a_long_request_log_does_not_move_each_post_by_term(spark):
    # Made-up requests and posts.
    asked = F.when(F.col("id") % 2 == 0, "tea").otherwise("Milk, tea")
    log = spark.range(2_000_000).select(F.lit("search").alias("action"), asked.alias("terms"))
    posts = spark.range(2_000_000).select(
        F.col("id").cast("string").alias("user_id"), F.when(F.col("id") < 3, F.array(F.lit("tea"))).otherwise(F.array()).alias("terms")
    )
    answers = logged_searches.answer_searches(posts, log)
    assert "hashpartitioning(piece" not in answers._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, answers.collect())) == [("milk,tea", 1_000_000, 0, 0), ("tea", 1_000_000, 3, 3)]
