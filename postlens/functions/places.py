"""Place matching: find a country named in post text.

Three tiers, the first with any hit deciding: country aliases and then city
names, both searched in the lower-cased text, then upper-case US state codes
in the original text.  Within a tier the longest key wins, then the
alphabetically first.

The search is a multi-pattern substring search over a bounded lookup (a few
thousand keys).  A nested-loop join would cost posts x keys comparisons, so
instead each Python worker builds one Aho-Corasick automaton per tier and
scans every text once, in Arrow batches through a scalar pandas UDF.  Only
the text column crosses to Python; all other columns stay in the JVM.
"""

from __future__ import annotations

import hashlib
import pickle

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.workers import ensure_importable

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# Two-letter postal codes of the fifty US states and DC, matched case kept.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS "
    "MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV "
    "WI WY DC"
).split()
UNITED_STATES = "United States"

# Lookups larger than this are refused rather than shipped to every task.
MAX_PLACE_KEYS = 2_000_000

_MATCHERS: dict[str, "PlaceMatcher"] = {}


def _is_boundary(s: str, i: int) -> bool:
    return i < 0 or i >= len(s) or not s[i].isalnum()


class _Tier:
    """One tier of keys with a fast all-occurrences search."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.pairs = {k: v for k, v in pairs if k}
        if ahocorasick is not None and self.pairs:
            self.auto = ahocorasick.Automaton()
            for key, value in self.pairs.items():
                self.auto.add_word(key, (key, value))
            self.auto.make_automaton()
        else:
            self.auto = None

    def occurrences(self, s: str):
        """(start, end_exclusive, key, value) for every occurrence."""
        if not self.pairs:
            return
        if self.auto is not None:
            for end, (key, value) in self.auto.iter(s):
                yield end - len(key) + 1, end + 1, key, value
        else:
            for key, value in self.pairs.items():
                start = s.find(key)
                while start >= 0:
                    yield start, start + len(key), key, value
                    start = s.find(key, start + 1)

    def best(self, s: str, whole_words: bool):
        best_key = None
        best_value = None
        for start, end, key, value in self.occurrences(s):
            if whole_words and not (_is_boundary(s, start - 1) and _is_boundary(s, end)):
                continue
            if (
                best_key is None
                or len(key) > len(best_key)
                or (len(key) == len(best_key) and key < best_key)
            ):
                best_key, best_value = key, value
        return best_value


class PlaceMatcher:
    def __init__(self, aliases, cities, states, whole_words):
        self.aliases = _Tier(aliases)
        self.cities = _Tier(cities)
        self.states = _Tier([(code, UNITED_STATES) for code in states])
        self.whole_words = whole_words

    def __call__(self, text):
        if text is None:
            return None
        lowered = text.lower()
        for tier, s in ((self.aliases, lowered), (self.cities, lowered), (self.states, text)):
            found = tier.best(s, self.whole_words)
            if found is not None:
                return found
        return ""


def place_country(
    text: Column,
    aliases: list[tuple[str, str]],
    cities: list[tuple[str, str]],
    states: list[str] = US_STATE_CODES,
    whole_words: bool = False,
) -> Column:
    """Country named in ``text`` ("" when none, null for a null text).

    ``aliases`` and ``cities`` are (lower-case key, country) pairs, already
    collected from bounded lookup tables.  With ``whole_words`` a key counts
    only where it is not preceded or followed by a letter or digit.
    """
    if len(aliases) + len(cities) > MAX_PLACE_KEYS:
        raise ValueError(
            f"place lookup has {len(aliases) + len(cities)} keys; at most {MAX_PLACE_KEYS} are supported"
        )
    payload = pickle.dumps((sorted(aliases), sorted(cities), sorted(states), whole_words))
    digest = hashlib.sha1(payload).hexdigest()

    ensure_importable()

    @F.pandas_udf("string")
    def tag(texts: pd.Series) -> pd.Series:
        matcher = _MATCHERS.get(digest)
        if matcher is None:
            a, c, s, w = pickle.loads(payload)
            matcher = _MATCHERS[digest] = PlaceMatcher(a, c, s, w)
        return texts.map(matcher, na_action="ignore")

    return tag(text)
