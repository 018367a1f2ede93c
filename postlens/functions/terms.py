"""Search terms: parsing the comma-separated lists a request carries and
turning them into predicates on a post's ``terms`` array.

A term must equal a whole search term: no phrases, prefixes or stemming.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_terms(terms: str | None) -> list[str]:
    """Lower-case, split on commas and trim each piece.  Empty pieces are
    kept: an empty include piece is a term no post has."""
    if terms is None:
        return []
    return [piece.strip() for piece in terms.lower().split(",")]


def term_set(terms: Column) -> Column:
    """The distinct pieces of a column of comma-separated lists, parsed as
    ``parse_terms`` does, in ascending order.  Null is the empty list's text."""
    pieces = F.split(F.lower(F.coalesce(terms, F.lit(""))), ",")
    return F.array_sort(F.array_distinct(F.transform(pieces, lambda p: F.regexp_replace(p, "(?U)^\\s+|\\s+$", ""))))


def has_all(include: list[str], col: str = "terms") -> Column:
    """Every include term is in ``col``.  An empty list matches nothing."""
    if not include or any(t == "" for t in include):
        return F.lit(False)
    return reduce(lambda a, b: a & b, [F.array_contains(col, t) for t in dict.fromkeys(include)])


def has_any(include: list[str], col: str = "terms") -> Column:
    """At least one include term is in ``col``."""
    wanted = [t for t in dict.fromkeys(include) if t != ""]
    if not wanted:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.array_contains(col, t) for t in wanted])


def has_none(exclude: list[str], col: str = "terms") -> Column:
    """No exclude term is in ``col``; empty pieces remove nothing."""
    unwanted = [t for t in dict.fromkeys(exclude) if t != ""]
    if not unwanted:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [F.array_contains(col, t) for t in unwanted])
