import datetime as dt

import numpy as np

from postlens.operators import sessions, words
from postlens.plans import jobs


def test_related_words_brute_force(spark, small):
    model = jobs.word_model(spark, small)
    rows = model.collect()
    vec = {r.word: np.array(r.vector) for r in rows}
    q = vec["election"] if "election" in vec else None
    got = words.related_words(model, "election", "rain").collect()
    if q is None:
        assert got == []
        return
    sims = []
    for w, v in vec.items():
        n = np.linalg.norm(v)
        if n > 0:
            sims.append((-(v @ q) / (n * np.linalg.norm(q)), w))
    top = [w for _, w in sorted(sims)[:21] if w not in ("election", "rain")]
    assert [r.word for r in got] == top


def test_query_vector_repeats(spark, small):
    model = jobs.word_model(spark, small)
    vec = {r.word: np.array(r.vector) for r in model.collect()}
    got = words.query_vector(model, "coffee, #citydesk,coffee,zzunknown").collect()
    expect = 2 * vec["coffee"] + vec["#citydesk"]
    assert np.allclose(got[0].vector, expect)
    assert words.query_vector(model, "zzunknown").collect() == []


def _slow_sessions(rows, gap=120, signout_ends=True):
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user.lower(), []).append((r.ts, signout_ends and r.action == "signout"))
    out = []
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for ts, out_ in evs:
            if cur is None or cur["closed"] or (ts - cur["end"]).total_seconds() > gap:
                if cur is not None:
                    out.append((u, cur["start"], cur["end"], cur["n"]))
                cur = {"start": ts, "end": ts, "n": 0, "closed": False}
            cur["end"] = ts
            cur["n"] += 1
            cur["closed"] = out_
        out.append((u, cur["start"], cur["end"], cur["n"]))
    return sorted(out)


def test_user_sessions_brute_force(spark, small, odd):
    for d in (small, odd):
        log = spark.read.parquet(d + "/request_log.parquet")
        rows = log.collect()
        for signout in (True, False):
            got = sorted(tuple(r) for r in sessions.user_sessions(log, signout_ends=signout, chunk_seconds=600).collect())
            assert got == _slow_sessions(rows, signout_ends=signout)


def test_hot_user_split_across_chunks(spark):
    t0 = dt.datetime(2024, 3, 1)
    # Made-up requests: one user every 100 s for a day, then a gap, then one more.
    rows = [("bot", "1.1.1.1", t0 + dt.timedelta(seconds=100 * i), "search", "x") for i in range(900)]
    rows.append(("Bot", "1.1.1.1", t0 + dt.timedelta(days=2), "search", "x"))
    df = spark.createDataFrame(rows, "user string, ip string, ts timestamp, action string, terms string")
    got = sorted(tuple(r) for r in sessions.user_sessions(df, chunk_seconds=3600).collect())
    assert [(u, n) for u, _, _, n in got] == [("bot", 900), ("bot", 1)]


def test_reconcile(spark, small):
    rows = jobs.reconcile_allow_list(spark, small).collect()
    assert {r.change for r in rows} <= {"kept", "added", "removed"}
    assert all(r.last_seen is None for r in rows if r.change == "added")
