from pyspark.sql import functions as F

from postlens.functions import text as tx
from plain_python import tokenize as tokenize_slow


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r.t for r in df.select(tx.tokenize(F.col("text")).alias("t")).collect()]


def test_hand_cases(spark):
    got = _tokens(spark, [
        "I love!  this",
        "don't stop",
        "see http://t.co/abc... now",
        "x&amp;y",
        ":o) :-D ;p",
        "Mr. Smith of the U.S.A. at 12:30 with 1,000 and 3.14",
        "'quoted' (bracket)",
        "a -- b ♫♫",
        "rock'n'roll it's",
    ])
    assert got[0] == ["i", "love!", "this"]
    assert got[1] == ["do", "n't", "stop"]
    assert got[2] == ["see", "http://t.co/abc", "...", "now"]
    assert got[3] == ["x", "&amp;", "y"]
    assert got[4] == [":o", ")", ":-d", ";p"]
    assert got[5] == ["mr.", "smith", "of", "the", "u.s.a.", "at", "12:30", "with", "1,000", "and", "3.14"]
    assert got[6] == ["'", "quoted", "'", "(", "bracket", ")"]
    assert got[7] == ["a", "--", "b", "♫♫"]
    assert got[8] == ["rock'n'roll", "it", "'s"]


def test_odd_texts(spark):
    # Made-up edge inputs: blank, tabs and newlines, control characters,
    # a long unbroken run and nulls.
    texts = [None, "", "   ", "\tTabs\tand\nnew lines ", "a\x01b \x02c", "x" * 5000 + "'s", "'" * 50 + "a"]
    got = _tokens(spark, texts)
    assert got == [tokenize_slow(t) for t in texts]


def test_plain_words_are_passed_over_together(spark):
    text = "plain words, #in a row :) mr. end"
    found = F.regexp_extract_all(F.lit(text), F.lit(tx.PROTECTED), 0)
    assert spark.range(1).select(found).first()[0] == ["plain words, #in a row ", ":)", "mr.", "end"]
    # Many words are no deeper search than a few.
    assert _tokens(spark, ["so many words, " * 100_000]) == [["so", "many", "words,"] * 100_000]


def test_matches_plain_python_on_tables(spark, small, odd):
    for d in (small, odd):
        acts = spark.read.parquet(d + "/activities.parquet").where(F.col("body").isNotNull()).select("body").distinct()
        rows = acts.select("body", tx.tokenize(F.col("body")).alias("t")).collect()
        bad = [(r.body, r.t, tokenize_slow(r.body)) for r in rows if r.t != tokenize_slow(r.body)]
        assert not bad[:3], bad[:3]


def test_index_terms(spark):
    df = spark.createDataFrame([(["x", "&amp;", "y", "<b>hi</b>", "&lt;3", "Y"],)], "tokens array<string>")
    terms = df.select(tx.index_terms(F.col("tokens")).alias("t")).first().t
    assert sorted(terms) == sorted(["x", "&", "y", "hi", "<3"])


def test_topic_words(spark):
    df = spark.createDataFrame([("Hello 12abc a :) x #tag 8ball 99",)], "text string")
    got = df.select(tx.topic_words(F.col("text")).alias("w")).first().w
    assert got == ["hello", "abc", ":)", "#tag", "8ball"]
