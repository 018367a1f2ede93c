"""Text operators against plain-Python versions, on small made-up documents."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import (
    language_id,
    main_text,
    mixing,
    near_copies,
    outliers,
    phrase_index,
    quality,
    repeated_spans,
    text_stats,
    token_counts,
    url_rules,
)
from postlens.llm.components import components

SHAPE = "doc_id long, text string, lang string, source string, score string, n_words string"
ODD = [None, "", " \n\t", "a", "Wort für Wort", "x" * 5000, "same words here " * 40]


def documents(spark, texts):
    """Made-up documents; the last two columns clash with result names."""
    rows = [(i, t, (None, "en", "fr")[i % 3], (None, "b", "a")[i % 3], "?", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE)


def made_up_texts(seed=7, n=150):
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(["red", "blue", "vert", "Öl", "x1", "tree."]) for _ in range(14)) for _ in range(8)]
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.3 else " ".join(word() for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 5))]
        texts.append("\n".join(parts))
    return texts + texts[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, made_up_texts()).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("length", [20, 61])
def test_repeated_strings_equal_brute_force(docs, length):
    rows = docs.collect()
    texts = {r.doc_id: (r.text or "").encode() for r in rows}
    seen = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    got = by_id(repeated_spans.remove_repeats(docs, length))
    assert len(got) == len(rows)
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        r = got[key]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_long_texts_are_cut_into_overlapping_parts(monkeypatch):
    monkeypatch.setattr(repeated_spans, "PART", 50)
    text = bytes(range(97, 123)) * 9
    windows = [(at + i) for _, pieces in repeated_spans.parts_of([text], 20) for _, at, n in pieces for i in range(n - 19)]
    assert sorted(windows) == list(range(len(text) - 19))


def test_near_copies_equal_brute_force(spark, docs):
    got = near_copies.group_near_copies(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert prints[len(prints) - 7] == 0  # null text
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    assert {r.doc_id: r.component_id for r in got} == root


def test_crowded_signatures_lose_no_link(spark):
    rng = random.Random(1)
    base = rng.getrandbits(63)
    values = sorted({base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(60)} | {rng.getrandbits(63) for _ in range(60)})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    groups = [
        {(r.node, r.root) for r in components(near_copies.links(prints, crowd=crowd)).collect()} for crowd in (1, 10_000)
    ]
    assert groups[0] == groups[1] and len(groups[0]) > 30


def test_signatures_of_a_small_table_are_not_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    plan = near_copies.links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (100, 101)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages_equal_brute_force(spark, docs):
    low = {i: i + 32 for i in range(65, 91)}
    words = lambda t: WORD.findall((t or "").translate(low))
    long = docs.where("length(text) > 120").limit(6).collect()
    items = [(str(i), " ".join(r.text.split()[3:20]).upper()) for i, r in enumerate(long)]
    items += [("short", "same words"), ("none", None), ("blank", " .. "), ("absent", "never seen words " * 5)]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    got = by_id(phrase_index.find_passages(docs, table, within=14))
    only_near = 0
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        g = got[r.doc_id]
        assert (g.n_words, g.n_hit, g.n_items, g.contaminated) == (len(w), len(hit), len(found), bool(hit)), r.text
        assert g.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        stretches = [set(w[i : i + 14]) for i in range(max(1, len(w) - 13))]
        near = {item for k, own in windows.items() if any(set(k) <= s for s in stretches) for item in own}
        assert g.near_items == sorted(near), r.text
        only_near += len(near - found)
    assert only_near


def test_words_of_an_item_near_each_other(spark):
    docs = documents(spark, ["and so a lion saw the quiet old zebra", "the zebra " + "and " * 30 + "lion", "lion only"])
    items = spark.createDataFrame([("a", "the zebra and lion"), ("b", "lion lion")], "item_id string, text string")
    got = by_id(phrase_index.find_passages(docs, items, within=9))
    assert [got[i].near_items for i in range(3)] == [["a", "b"], ["b"], ["b"]]
    assert not any(r.contaminated for r in got.values())


def test_base_counts():
    text = "a b c d e\na b c d e\n#x $\n\n \n"
    assert text_stats.base_counts(text) == (12, 13, 2, 1, 10)
    assert text_stats.base_counts(None) == (0, 0, 0, 0, 0)
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 14))]
        grams = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        hit = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert text_stats.repeated_words(words) == len(hit)


def test_outliers_are_rejected_and_plain_texts_kept(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    plain = [" ".join(word() for _ in range(rng.randint(40, 160))) for _ in range(120)]
    odd = [" ".join(word() + "###$$$" for _ in range(80)) for _ in range(6)]
    rows = [(i, t, "en", "a") for i, t in enumerate(plain + odd + [None, "few words"])]
    got = by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(got[i].kept for i in range(120))
    assert not any(got[i].kept or got[i].base_failed for i in range(120, 126))
    assert got[126].base_failed and got[127].base_failed


def test_small_groups_are_judged_by_larger_ones(spark):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 140)))
    rows = [(i, text(), "en" if i % 20 else "fr", f"s{i % 12}") for i in range(240)]
    rows += [(300, text() + " #$%" * 40, "en", "s1"), (301, text() + " #$%" * 40, None, None), (302, "few", "de", None)]
    got = by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(r.distance is not None for r in got.values()) and len(got) == len(rows)
    assert sum(got[i].kept for i in range(240)) >= 238
    assert not (got[300].kept or got[301].kept or got[302].kept)


def test_one_unusual_statistic_is_enough(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    plain = [[word() for _ in range(rng.randint(80, 120))] for _ in range(400)]
    symbols = [w + "#" * (i % 5 == 0) for i, w in enumerate(plain[0])]
    phrase = plain[1][:90] + plain[1][:9]
    texts = [" ".join(t) for t in [*plain, symbols, phrase]] + [" ".join(plain[2]) + "\nab" * 21]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    got = by_id(outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert sum(got[i].kept for i in range(400)) >= 398
    assert not any(got[i].kept or got[i].base_failed for i in (400, 401))
    assert not got[402].kept


def test_the_core_has_the_smallest_determinant(spark):
    """Compared with concentration steps from many random starts."""
    draw = np.random.default_rng(4)
    mixing_matrix = draw.normal(size=(5, 5)) * 0.3
    points = np.vstack([draw.normal(size=(320, 5)) @ mixing_matrix, draw.normal(3, 0.1, size=(80, 5))])
    held = lambda cov: np.linalg.det(cov * outliers.CONSISTENCY + np.diag(outliers.FLOOR**2))
    least = np.inf
    for _ in range(50):
        core = points[draw.choice(len(points), 6, replace=False)]
        for _ in range(30):
            off = points - core.mean(axis=0)
            near = np.linalg.inv(np.cov(core.T, bias=True) + np.diag(outliers.FLOOR**2))
            d2 = np.einsum("ni,ij,nj->n", off, near, off)
            core = points[np.argsort(d2)[:300]]
        least = min(least, held(np.cov(core.T, bias=True)))
    rows = [("p", *map(float, x)) for x in points]
    got = outliers.robust_pools(spark.createDataFrame(rows, "pool string, " + ", ".join(f"v{i} double" for i in range(5)))).first()
    assert 295 <= got.n <= 305
    spread = np.array(got.spread).reshape(5, 5) / outliers.CONSISTENCY
    assert held(spread) <= 1.1 * least
    assert np.abs(got.center).max() < 0.2


def test_estimates_move_from_the_wider_to_the_own_as_a_source_grows():
    level = lambda n, at, spread: np.concatenate([[n], np.full(5, at), (np.eye(5) * spread).ravel()])
    centers, spreads = zip(*(outliers.blend([level(1e6, 0.0, 1.0), level(n, 1.0, 0.1)]) for n in range(0, 3000)))
    at = np.array(centers)[:, 0]
    assert at[0] == 0 and at[-1] > 0.98 and 0 < np.diff(at).max() < 0.04 and np.diff(at).min() > 0
    assert np.abs(np.diff(np.array(spreads)[:, 0, 0])).max() < 0.05
    assert outliers.blend([]) is None


def test_chi_square_and_consistency():
    assert abs(outliers.chi_square_quantile(0.975, 5) - 12.8325) < 1e-3
    normal = np.random.default_rng(1).normal(size=(200_000, 5))
    d2 = (normal**2).sum(axis=1)
    core = normal[d2 <= np.quantile(d2, outliers.CORE_SHARE)]
    assert np.allclose(core.var(axis=0) * outliers.CONSISTENCY, 1, atol=0.02)


def test_mix_meets_targets(docs):
    got = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    taken, target = collections.Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(got) == sorted(mixing.mix_sources(docs).collect())


def test_shares_over_the_limit_go_to_the_others():
    assert mixing.share_out([10, 90], [1, 1]) == [30, 70]
    assert mixing.share_out([0, 5], [1, 2]) == [0, 5]
    assert mixing.share_out([], []) == []


def test_empty_texts_beside_texts_larger_than_the_budget():
    assert mixing.fit_counts(np.array([0, 100_000]), np.array([1, 1]), 50_000).tolist() == [0, 0]
    assert mixing.fit_counts(np.array([0, 10_000, 100_000]), np.array([3, 2, 1]), 50_000).tolist() == [0, 2, 0]


def test_knapsack_finds_the_best_sum():
    rng = random.Random(4)
    for _ in range(100):
        sizes = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randint(0, 3) for _ in sizes])
        sums = {0}
        for size, count in zip(sizes.tolist(), counts.tolist()):
            sums = {s + size * k for s in sums for k in range(count + 1)}
        budget = rng.randint(0, 80)
        chosen = mixing.knapsack(sizes, counts, budget)
        assert (chosen <= counts).all() and (chosen * sizes).sum() == max(s for s in sums if s <= budget)


def test_quality_is_learnt(spark):
    rng = random.Random(5)
    good = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(60))
    bad = lambda: " | ".join(rng.choice(["BUY", "NOW", "$$$"]) for _ in range(60))
    rows = [(i, good() if i % 2 else bad()) for i in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)] + [(5, None)], "doc_id long, quality int")
    got = by_id(quality.score_documents(docs, labels))
    held = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert len(held) > 40 and all(r.predicted == r.doc_id % 2 for r in held)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == got[901].score
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, token_counts.TOKENIZER)
    library, own = Tokenizer.from_file(path), token_counts.counter(path)
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab s'tredlvm1 2\n\t .,!é中  ") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["it's 'll'ves 're", "x<|endoftext|>'s <|endoftext|>", "   a　\x1c", "a" * 3000, "👍🏽 日本語", "'", "\n\n b", "'l", "'r"]
    assert own.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    got = by_id(token_counts.count_tokens(docs, path, limit=50))
    for r in docs.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (n, n > 50)
        assert got[r.doc_id].n_bytes == len((r.text or "").encode())


def test_forward_sums_all_segmentations(tokenizers):
    pieces = ["a", "ab", "b", "ba", "▁", "▁a"]
    table = language_id.Pieces(pieces)
    chance = dict(zip(pieces, [0.2, 0.1, 0.3, 0.15, 0.05, 0.1]))
    values = np.array([[*(chance[p] for p in pieces), 0.01, 0.0]]).T

    def brute(text):
        if not text:
            return 1.0
        known = sum(chance[p] * brute(text[len(p) :]) for p in pieces if text.startswith(p))
        return known + (0.01 * brute(text[1:]) if text[0] not in chance else 0)

    words = ["abba", "a", "bab", "ac"]
    assert np.allclose(np.exp(language_id.word_scores(words, table, values))[:, 0], [brute("▁" + w) for w in words])


def test_languages_are_told_apart(spark, tokenizers):
    lines = {
        "en": "the house and the garden were quiet when they came back from the long walk in the hills",
        "de": "das Haus und der Garten waren still als sie von dem langen Weg über die Berge zurück kamen",
    }
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(text.split(), k=12)), lang) for i, (lang, text) in enumerate(list(lines.items()) * 20)]
    rows += [(100, None, "en"), (101, "12 34 !", None), (102, "Garten und Haus", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = os.path.join(tokenizers, language_id.VOCABULARY)
    got = by_id(language_id.identify(docs, path, F.col("doc_id") < 30))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:40])
    assert [(got[i].lang_pred, got[i].score) for i in (100, 101)] == [("und", 0.0)] * 2
    assert got[102].lang_pred == "de"


def test_all_of_a_long_stretch_is_learnt_from(spark):
    size = language_id.STRETCH
    text = "我" * size + "你" * size + "他"
    got = language_id.word_counts(spark.createDataFrame([("zh", text + " 我")], "lang string, text string"))
    assert dict(zip(got["word"], got["n"])) == {"我" * size: 1, "你" * size: 1, "他": 1, "我": 1}


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><div id="cookie-notice">We use cookies</div>
<header><h1>Site</h1><a href=x>Home</a></header><div class="sidebar"><p>Side text that runs on for quite a few words here</p></div>
<article><h1>Title &amp; more</h1><p>First <a href=y>link</a> here<p class="ad">Buy!<p>Second&nbsp;one<br>line
<script>var t = "</p>";</script><form><label>Email</label><input></form><p>End.</p>
<section class="comments"><article><p>Nice post, I like the long text here</p></article></section></article><footer>(c)"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE)]
    got = main_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = "Title & more First link here Second one line End."
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]


def test_main_text_of_unmarked_pages():
    long = "This paragraph of running text has many more words than any menu and so it is kept by the tree."
    menu = "<ul><li><a href=1>Home</a><li><a href=2>News</a><li><a href=3>About</a></ul>"
    assert main_text.main_text(f"<body>{menu}<div>{long}</div><div>{long}</div>{menu}") == f"{long} {long}"


def test_main_text_after_elements_left_open():
    text = "This paragraph of running text has many more words than any menu and so it is kept by the tree."
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    for page in (
        f"{head}<body><p>{text}</body>",
        f"{head}<noscript><style>p{{}}</style><body><p>{text}",
        f"{head}<p>{text}",
        f"{head}{text}",
        f"<body><div><svg class=icon /><p>{text}</p></div>",
        f"<body><p hidden><b>Unseen<p>{text}",
    ):
        assert main_text.main_text(page) == text, page


def test_names_outweigh_neither_long_text_nor_links():
    line = "Words of running text that say nothing. "
    long, short, menu = (line * 12).strip(), line.strip(), "<ul><li><a>Home</a><li><a>News</a><li><a>About</a></ul>"
    pages = {
        f'<article><div class="elementor-widget-text-editor"><p>{long}<p>{short}</div></article>': f"{long} {short}",
        f'{menu}<div class="content has-sidebar"><p>{long}<p>{long}<div class="sidebar"><p>Side text</div></div>': f"{long} {long}",
        f'<article><p>{long}<div class="promo">{long}</div><div class="promo">{short}</div><p>{long}</article>': f"{long} {long} {long}",
        f'<div class="post comments-open"><p>{long}</div><div class="comments"><p>{long}</div>': long,
        f"<article><p>{long}</p>{menu}<p><a>{short}</a></p><p>{short}</article>": f"{long} {short}",
        f"<form><div><p>{long}</div></form>": long,
    }
    for page, text in pages.items():
        assert main_text.main_text(page) == text, page


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    cases = {
        "http://a.EXAMPLE.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com/english": ("example.com", "/english", "com/", "allow"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "x.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want


def test_digest_collisions_are_settled_by_text(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda x: len(x))
    path = tmp_path / "rules"
    path.write_bytes(url_rules.digest_file([("ab/", "block"), ("cd/", "allow")]))
    assert url_rules.DigestArray(str(path)).verdicts(["ab/", "cd/", "ef/", "a/"]) == ["block", "allow", None, None]


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tables = [
        repeated_spans.remove_repeats(none),
        near_copies.group_near_copies(none),
        phrase_index.find_passages(none, items),
        outliers.judge_documents(none),
        mixing.mix_sources(none),
        quality.score_documents(none, labels),
        token_counts.count_tokens(none, os.path.join(tokenizers, token_counts.TOKENIZER)),
        language_id.identify(none, os.path.join(tokenizers, language_id.VOCABULARY)),
    ]
    assert [t.count() for t in tables] == [0] * 8
