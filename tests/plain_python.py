"""Plain-Python versions of the per-row rules, written the slow obvious way,
used to check the Spark expressions row by row."""

from __future__ import annotations

import re

from postlens.functions.places import UNITED_STATES, US_STATE_CODES


MARKS = set("'\"\u201c\u201d\u2018\u2019<>\u00ab\u00bb{}()[]")
LETTERS = set("abcdefghijklmnopqrstuvwxyz0123456789")
CONTROLS = "".join(map(chr, range(33)))
ENTITIES = ["&amp;", "&lt;", "&gt;", "&quot;"]
HOST = re.compile(r"[a-z0-9.\-]+?\.(com|co\.uk|org|net|info|ca|ly)(?=\W)", re.ASCII)
NUMBERS = [re.compile(x) for x in (r"[0-9]+:[0-9]+", r"[0-9]+\.[0-9]+", r"([0-9]+,)+?[0-9]{3}(?=[^,]|$)")]
SUFFIXED = re.compile(r"(\w+)(n't|'ve|'ll|'d|'re|'s|'m)", re.ASCII)


def _emoticon(s: str, i: int) -> int:
    if s[i] in ":=;":
        for nose in ("", "o", "-"):
            mouth = i + 1 + len(nose)
            if s.startswith(nose, i + 1) and s[mouth : mouth + 1] and s[mouth] in "pdo/\\()[]":
                return mouth + 1
    return 0


def _link(s: str, i: int) -> int:
    word = lambda c: c.isascii() and (c.isalnum() or c == "_")
    if i and word(s[i - 1]) == word(s[i]) or not i and not word(s[i]):
        return 0
    start = next((len(x) for x in ("https://", "http://", "www.") if s.startswith(x, i)), 0)
    host = None if start else HOST.match(s, i)
    if not start and not host:
        return 0
    end = i + start if start else host.end()
    while True:
        after = end
        while after < len(s) and not s.startswith("..", after):
            step = next((len(e) for e in ENTITIES if s.startswith(e, after)), s[after] in "'\u201c\".?!,:;")
            if not step:
                break
            after += step
        if after == len(s) or s.startswith("..", after) or s[after] in "<> ":
            return end
        end += 1


def _initials(s: str, i: int) -> int:
    closes = lambda j: j == len(s) or s[j] in ' \u201c"?!,:;' or any(s.startswith(e, j) for e in ENTITIES)
    ends, j = [], i
    while s[j : j + 1].isascii() and s[j : j + 1].isalpha() and s[j + 1 : j + 2] == ".":
        j += 2
        ends.append(j)
    if found := [j for j in ends[1:] if closes(j)]:
        return found[-1]
    if s[i].isascii() and s[i].isalpha():
        return 0
    ends, j = [], i + 1
    while s[j : j + 1].isascii() and s[j : j + 1].isalpha() and s[j + 1 : j + 2] == ".":
        j += 2
        if s[j : j + 1].isascii() and s[j : j + 1].isalpha() and closes(j + 1):
            ends.append(j + 1)
    return ends[-1] if ends else 0


def _other(s: str, i: int) -> int:
    if not i or not (s[i - 1].isascii() and (s[i - 1].isalnum() or s[i - 1] == "_")):
        for title in ("mr.", "mrs.", "ms.", "dr.", "sr.", "jr.", "rep.", "sen.", "st."):
            if s.startswith(title, i):
                return i + len(title)
    for mark, least in (("-", 2), ("\u2015", 1), ("\u266b", 1)):
        run = len(s) - i - len(s[i:].lstrip(mark))
        if run >= least:
            return i + (1 if mark == "\u2015" else run)
    run = re.compile("[^ .,]*").match(s, i).end()
    return run if "'" in s[i + 1 : run - 1] else 0


def _whole(s: str, i: int) -> int:
    """End of the span that stays whole from ``i``, or 0."""
    number = lambda s, i: next((m.end() for n in NUMBERS if (m := n.match(s, i))), 0)
    entity = lambda s, i: next((i + len(e) for e in ENTITIES if s.startswith(e, i)), 0)
    return next((end for f in (_emoticon, _link, entity, number, _initials, _other) if (end := f(s, i))), 0)


def _detached(word: str) -> list[str]:
    left = len(word) - len(word.lstrip("".join(MARKS)))
    if left and word[left : left + 1] in LETTERS and word[left:]:
        return [word[:left], *_detached(word[left:])]
    right = len(word.rstrip("".join(MARKS)))
    if right < len(word) and right and word[right - 1] in LETTERS:
        return [word[:right], word[right:]]
    return [word]


def tokenize(text: str | None):
    """Reads the text from left to right, span by span."""
    if text is None:
        return None
    s = re.sub(r"\s+", " ", text.lower(), flags=re.ASCII).strip(CONTROLS)
    s = " ".join(piece for word in s.split(" ") for piece in _detached(word))
    pieces, begin, i = [], 0, 0
    while i < len(s):
        if end := _whole(s, i):
            pieces += [*s[begin:i].split(" "), s[i:end]]
            begin = i = end
        else:
            i += 1
    pieces += s[begin:].split(" ")
    split = lambda p: m.groups() if (m := SUFFIXED.fullmatch(p)) else [p]
    parts = [x for p in pieces for x in split(p)]
    return [t for x in parts if (t := x.strip(CONTROLS))]


def sentiment(text: str, positive: set, negative: set) -> int:
    words = set(text.lower().split(" "))
    p, n = len(words & positive), len(words & negative)
    return (p > n) - (p < n)


def _boundary(s: str, i: int) -> bool:
    return i < 0 or i >= len(s) or not s[i].isalnum()


def _best(s: str, pairs, whole_words: bool):
    found = []
    for key, value in pairs:
        if not key:
            continue
        i = s.find(key)
        while i >= 0:
            if not whole_words or (_boundary(s, i - 1) and _boundary(s, i + len(key))):
                found.append((-len(key), key, value))
                break
            i = s.find(key, i + 1)
    return min(found)[2] if found else None


def country(text: str, aliases, cities, whole_words: bool = False) -> str:
    low = text.lower()
    for pairs, s in ((aliases, low), (cities, low), ([(c, UNITED_STATES) for c in US_STATE_CODES], text)):
        hit = _best(s, pairs, whole_words)
        if hit is not None:
            return hit
    return ""
