"""Phrases mined from documents against a count of every phrase."""

import random
import re
from collections import Counter

from postlens.llm import collocations

LEAST = 3


def every_phrase(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in held.items():
            inside = any(
                len(q) > len(phrase) and 100 * b >= 80 * a
                and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                for q, b in held.items()
            )
            if not inside:
                cuts = [(2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def mined(spark, rows, top=2000):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string")
    return sorted(tuple(r) for r in collocations.mine(docs, LEAST, top).collect())


def test_phrases_equal_a_count_of_every_phrase(spark):
    chance = random.Random(5)
    words = ["a", "B", "b", "É", "a b", "x\x01", "über", "42", "d'or"]
    text = lambda: "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r"])
                           for _ in range(chance.randrange(60)))
    rows = [(chance.choice(["en", "de", None, "und"]), text()) for _ in range(60)]
    rows += [("en", None), ("en", ""), (None, " . , "), ("fr", "one two")] + [("en", "Same old song")] * 5
    assert mined(spark, rows) == every_phrase(rows, LEAST, 2000)
    assert mined(spark, rows, top=3) == every_phrase(rows, LEAST, 3)


def test_long_text_and_repeated_word(spark):
    rows = [("en", "very " * 50_000 + "long text. " * 4)]
    assert mined(spark, rows) == every_phrase(rows, LEAST, 2000)


def test_no_documents_and_no_frequent_phrase(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", "all words differ here"), ("de", "")]) == []


def test_parts_are_looked_up_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 2)
    rows = [("en", "red green blue"), ("en", "green blue red green")] * 4
    assert mined(spark, rows) == every_phrase(rows, LEAST, 2000)
