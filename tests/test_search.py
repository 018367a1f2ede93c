from collections import Counter

from pyspark.sql import functions as F

from postlens.operators import facets, search
from postlens.operators.search import Search
from postlens.plans import jobs


def test_term_parsing():
    from postlens.functions.terms import parse_terms
    assert parse_terms(" Coffee, #Tea ,") == ["coffee", "#tea", ""]
    assert parse_terms("") == [""]


def test_facet_laws(spark, small):
    posts = jobs.archive_posts(spark, small).cache()
    q = Search("election", "rain")
    matched = facets.matched_posts(posts, q).first().matched
    daily = facets.sentiment_timeline(posts, q).collect()
    assert sum(r.positive + r.negative + r.neutral for r in daily) == matched
    hourly = facets.sentiment_timeline(posts, q, "hour").collect()
    by_day = Counter()
    for r in hourly:
        by_day[r.bucket.date()] += r.positive + r.negative + r.neutral
    assert by_day == Counter({r.bucket: r.positive + r.negative + r.neutral for r in daily})
    assert sum(r.posts for r in facets.country_timeline(posts, q).collect()) <= matched
    all_ids = {r.post_id for r in search.match_all_terms(posts, "coffee,tea").collect()}
    any_ids = {r.post_id for r in search.match_any_term(posts, "coffee,tea").collect()}
    assert all_ids <= any_ids
    assert facets.matched_posts(posts, Search("", "")).first().matched == 0
    assert facets.matched_posts(posts, Search("election", "election")).first().matched == 0


def test_top_words_brute_force(spark, small):
    live = jobs.live_posts(spark, small)
    q = jobs._live_window()
    rows = live.where(q.predicate("any")).select("terms").collect()
    counts = Counter(t for r in rows for t in set(r.terms))
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.word, r.posts) for r in facets.top_words(live, q, 20).collect()]
    assert got == expect


def test_day_partition_filter_in_plan(spark, small):
    posts = jobs.archive_posts(spark, small)
    plan = search.in_time_range(posts, "2024-03-10T00:00:00.000Z", "2024-03-12T23:59:59.999Z")._jdf.queryExecution().optimizedPlan().toString()
    assert "day" in plan
