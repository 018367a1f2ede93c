from pyspark.sql import functions as F

from postlens.operators import enrich
from postlens.plans import jobs
from postlens.sources.lookups import Lookups
from plain_python import country as country_slow
from plain_python import sentiment as sentiment_slow


def _texts(spark, d):
    return spark.read.parquet(d + "/activities.parquet").where(F.col("body").isNotNull()).select(
        F.col("id").alias("post_id"), F.col("body").alias("text")
    ).distinct()


def test_country_matches_brute_force(spark, small, odd):
    for d in (small, odd):
        lk = Lookups.from_tables(spark, d).collect()
        for whole in (False, True):
            rows = enrich.tag_country(_texts(spark, d), lk.aliases, lk.cities, whole).collect()
            bad = [r for r in rows if r.country != country_slow(r.text, lk.aliases, lk.cities, whole)]
            assert not bad[:3], bad[:3]


def test_country_examples(spark):
    aliases = [("oman", "Oman"), ("georgia", "United States")]
    cities = [("paris", "France"), ("par", "Nowhere")]
    df = spark.createDataFrame([("a woman",), ("LOOK",), ("look",), ("paris or oman",), ("austin, TX",), ("woman in oman",)], "text string")
    sub = [r.country for r in enrich.tag_country(df, aliases, cities).collect()]
    assert sub == ["Oman", "United States", "", "Oman", "United States", "Oman"]
    whole = [r.country for r in enrich.tag_country(df, aliases, cities, True).collect()]
    assert whole == ["", "", "", "Oman", "United States", "Oman"]


def test_sentiment_matches_brute_force(spark, small, odd):
    for d in (small, odd):
        lk = Lookups.from_tables(spark, d).collect()
        pos, neg = set(lk.positive), set(lk.negative)
        rows = enrich.score_sentiment(_texts(spark, d), lk).collect()
        bad = [r for r in rows if r.sentiment != sentiment_slow(r.text, pos, neg)]
        assert not bad[:3], bad[:3]


def test_professions_rules(spark):
    rules = ((1, "chief \\w+ officer", "Executive", False), (2, "ceo", "Executive", False), (3, "MD", "Medical", True))
    df = spark.createDataFrame([("Chief Data Officer and CEO",), ("md of ceos",), ("  ",), (None,), ("MD",)], "bio string")
    got = [r.professions for r in enrich.tag_professions(df, rules).collect()]
    assert [[(p.profession, p.keyword) for p in g] for g in got] == [
        [("Executive", "chief data officer"), ("Executive", "ceo")], [], [], [], [("Medical", "md")],
    ]


def test_many_profession_rules(spark):
    """Rules are found in their order, also when they overlap, share a pass with
    others or refer to their own groups."""
    rules = tuple((n, f"job{n}", f"P{n}", n % 2 == 0) for n in range(20))
    rules += ((20, "(a)\\1", "Twice", False), (21, "job3 at sea", "Sailor", False), (22, "(?<x>b)\\k<x>", "Named", False))
    df = spark.createDataFrame([("JOB3 at sea, job12, job1",), ("AA bb JOB12 job20",), ("job",)], "bio string")
    tagged = enrich.tag_professions(df, rules)
    got = [[(p.profession, p.keyword) for p in r.professions] for r in tagged.collect()]
    assert got == [
        [("P1", "job1"), ("P3", "job3"), ("P12", "job12"), ("Sailor", "job3 at sea")], [("Twice", "aa"), ("Named", "bb")], [],
    ]
    # Rules that can share a pass do.
    assert "(?i:job1)|(?:job2)" in tagged._jdf.queryExecution().analyzed().toString()


def test_time_buckets_ignore_session_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = jobs.add_time_buckets(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows[:200]:
        assert r.hour.minute == 0
    utc = {(r.post_id, r.created_at): (r.hour, r.day) for r in jobs.add_time_buckets(spark, small).collect()}
    assert len(utc) == len(rows)


def test_bad_times_rejected(spark):
    df = spark.createDataFrame(
        [("2024-03-01T06:07:00.690Z",), ("2024-02-30T06:07:00.690Z",), ("2024-03-01 06:07:00.690Z",), (None,), ("2024-03-01T06:07:00Z",)],
        "posted_time string",
    )
    got = [r.created_at is not None for r in enrich.add_time_buckets(df).collect()]
    assert got == [True, False, False, False, False]
