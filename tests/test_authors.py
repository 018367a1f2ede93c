"""Authors, suggested searches, word neighbours, topic scores and stop-word
files against answers computed the plain way."""

import datetime as dt
import math
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import plain_python
import pytest

from postlens.operators import authors, sessions, words
from postlens.plans import ingest, jobs
from postlens.workspace import scratch_path


@pytest.fixture(scope="module")
def posts(spark, small):
    return jobs.archive_posts(spark, small).cache()


def test_reach_of_a_week_is_close_to_an_exact_count(posts):
    used, days = defaultdict(set), set()
    for r in posts.where("user_id is not null").select("day", "user_id", "terms").collect():
        days.add(r.day)
        for term in r.terms:
            used[r.day, term].add(r.user_id)
    exact = defaultdict(set)
    for (day, term), users in used.items():
        for later in range(7):
            exact[day + dt.timedelta(later), term] |= users
    got = {(r.day, r.term): r.authors for r in authors.term_reach(authors.daily_authors(posts)).collect()}
    assert got.keys() == {k for k in exact if k[0] in days}
    assert all(abs(n - len(exact[k])) <= 0.05 * len(exact[k]) for k, n in got.items())


def test_interests_of_professions(posts):
    terms, works = defaultdict(set), defaultdict(set)
    for r in posts.where("user_id is not null").select("user_id", "terms", "professions").collect():
        terms[r.user_id].update(r.terms)
        works[r.user_id].update(p.profession for p in r.professions)
    n, total = len(terms), Counter(t for ts in terms.values() for t in ts)
    want = []
    for profession in {p for ps in works.values() for p in ps}:
        mine = [u for u in terms if profession in works[u]]
        scored = []
        for term, a in Counter(t for u in mine for t in terms[u]).items():
            b, c, d = total[term] - a, len(mine), n - len(mine)
            part = lambda seen, whole: seen * math.log(seen * n / (whole * (a + b))) if seen else 0
            if a * d > b * c:
                scored.append((-round(2 * (part(a, c) + part(b, d)), 6), term, a))
        want += [(profession, i, t, a) for i, (_, t, a) in enumerate(sorted(scored)[:20], 1)]
    got = authors.profession_interests(posts).collect()
    assert sorted((r.profession, r.rank, r.term, r.authors) for r in got) == sorted(want)


def test_interests_move_posts_by_author_only(posts):
    plan = authors.profession_interests(posts)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+, term", plan)


def test_influence(spark):
    # Made-up posts: b and c share a, c shares b, d only writes.
    texts = [("a", "hello"), ("B", "RT @A: hello"), ("c", "rt @a: hello"), ("c", "RT @b: hm"), ("c", "RT @b: so"),
             ("d", "RT @ a: no share"), ("d", "RT @d: myself"), (None, "RT @a: nobody"), ("e", None)]
    got = {r.handle: r for r in authors.author_influence(spark.createDataFrame(texts, "user_handle string, text string")).collect()}
    names = ["a", "b", "c", "d", "e"]
    passed = np.array([[0.2] * 5, [1, 0, 0, 0, 0], [1 / 3, 2 / 3, 0, 0, 0], [0.2] * 5, [0.2] * 5])
    exact = np.linalg.solve(np.eye(5) - 0.85 * passed.T, np.full(5, 0.15 / 5))
    assert [got[n].shares for n in names] == [2, 2, 0, 0, 0] and len(got) == 5
    assert np.allclose([got[n].score for n in names], exact, rtol=1e-3)
    assert authors.author_influence(spark.createDataFrame([], "user_handle string, text string")).count() == 0


def test_influence_is_exact_where_no_one_shares_in_circles(spark):
    # Made-up posts: each author shares the one before.
    texts = [(f"u{i}", f"RT @u{i - 1}: hello" if i else "hello") for i in range(4)]
    scores = authors.author_influence(spark.createDataFrame(texts, "user_handle string, text string")).collect()
    weights = [1 + 0.85 + 0.85**2 + 0.85**3, 1 + 0.85 + 0.85**2, 1.85, 1]
    assert [r.score for r in sorted(scores)] == pytest.approx([w / sum(weights) for w in weights])


def test_suggested_searches(spark):
    at = lambda minute, second=0: dt.datetime(2024, 3, 1, 10, minute, second)
    log = [
        ("Ann", at(0), "search", "tea"), ("ann", at(1), "search", "Milk, tea"), ("ann", at(2), "search", "tea "),
        ("ann", at(30), "search", "rain"), ("bob", at(0), "search", "tea,tea"), ("bob", at(0), "search", "rain"),
        ("bob", at(1), "wordcount", "fog"), ("bob", at(1), "search", "tea,milk"), ("bob", at(2), "signout", None),
        ("bob", at(2, 30), "search", "snow"), ("cat", at(0), "search", None), ("cat", at(1), "search", "tea"),
    ]
    got = sessions.suggest_searches(spark.createDataFrame(log, "user string, ts timestamp, action string, terms string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("milk,tea", "tea", 1, 1), ("rain", "milk,tea", 1, 1), ("tea", "milk,tea", 2, 2),
    ]


def test_neighbours_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(words, "NEIGHBOUR_BLOCK", 40)
    chance = np.random.default_rng(3)
    rows = [(f"w{i}", chance.normal(size=5).tolist(), i or None) for i in range(100)]
    rows += [("zero", [0.0] * 5, 1), ("twin", rows[5][1], 2), ("Twin", rows[5][1], 2)]
    got = defaultdict(list)
    for r in words.word_neighbours(spark.createDataFrame(rows, "word string, vector array<double>, freq long"), 4).collect():
        got[r.word].append((-round(r.similarity, 9), r.neighbour, r.freq))
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v, _ in rows if any(v)}
    freq = {w: f for w, _, f in rows}
    for w, v in unit.items():
        near = sorted((-round(float(v @ u), 9), o, freq[o]) for o, u in unit.items() if o != w)
        assert sorted(got[w], key=lambda x: x[:2]) == near[:4]
    assert len(got) == len(unit)


def test_a_new_stop_word_file_covers_stored_posts(spark, small):
    lines = spark.read.parquet(small + "/live_lines.parquet")
    stop = spark.createDataFrame([("coffee",), ("love",)], "word string")
    run = scratch_path(spark, "s-" + uuid.uuid4().hex)
    ingest.ingest_live(spark, lines, run + "/a", run + "/ra")
    want = ingest.ingest_live(spark, lines, run + "/b", run + "/rb", ["coffee", "love"])
    key = lambda df: sorted((r.post_id, r.text, r.day, sorted(r.terms)) for r in df.collect())
    for _ in range(2):
        assert key(ingest.apply_stop_words(spark, run + "/a", stop)) == key(want)


def test_live_countries_cover_a_week(spark, small):
    """As many posts as the matches of a week that mention a place."""
    found = jobs.live_country_timeline(spark, small).collect()
    q = jobs._live_window("coffee", "rain", 7 * 24 * 60)
    lookups = jobs._lookups(spark, small)
    texts = [r.text for r in q.apply(jobs.live_posts(spark, small), "all").collect()]
    places = Counter(plain_python.country(t, lookups.aliases, lookups.cities) for t in texts)
    assert sum(r.posts for r in found) == len(texts) - places[""] > 0
    assert {r.country for r in found} == set(places) - {""}
