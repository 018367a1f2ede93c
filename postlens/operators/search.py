"""Search filters over post tables.

A ``Search`` is a frozen request: include and exclude term lists and a
closed time range.  It yields one ``Column`` predicate, so every facet of a
report filters the table the same way, and it adds bounds on the ``day``
partition column so a stored table only reads the days in range.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.terms import has_all, has_any, has_none, parse_terms
from postlens.functions.timefmt import utc_instant

DEFAULT_START = "1900-01-01T00:00:00.000Z"
DEFAULT_END = "2050-12-31T23:59:59.999Z"


def _parse_instant(value: str) -> datetime:
    return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Search:
    """A keyword search: all (or any) include terms, no exclude term, and
    ``created_at`` within [start, end]."""

    include: str = ""
    exclude: str = ""
    start: str = DEFAULT_START
    end: str = DEFAULT_END

    @property
    def include_terms(self) -> list[str]:
        return parse_terms(self.include)

    @property
    def exclude_terms(self) -> list[str]:
        return parse_terms(self.exclude)

    def time_predicate(self) -> Column:
        return time_range_predicate(self.start, self.end)

    def predicate(self, mode: str = "all") -> Column:
        """Term and time predicate; ``mode`` is ``all`` or ``any``."""
        match = has_all(self.include_terms) if mode == "all" else has_any(self.include_terms)
        return self.time_predicate() & match & has_none(self.exclude_terms)

    def apply(self, posts: DataFrame, mode: str = "all") -> DataFrame:
        return posts.where(self.predicate(mode))


def time_range_predicate(start: str, end: str) -> Column:
    """``created_at`` in [start, end], plus the same bounds on ``day`` so a
    day-partitioned scan prunes partitions."""
    lo, hi = _parse_instant(start), _parse_instant(end)
    by_time = F.col("created_at").between(utc_instant(start), utc_instant(end))
    by_day = F.col("day").between(F.lit(lo.date()), F.lit(hi.date()))
    return by_day & by_time


def in_time_range(posts: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Posts created within [start, end], both ends inclusive."""
    return posts.where(time_range_predicate(start, end))


def match_all_terms(posts: DataFrame, include: str) -> DataFrame:
    """Posts whose terms hold every include term."""
    return posts.where(has_all(parse_terms(include)))


def match_any_term(posts: DataFrame, include: str) -> DataFrame:
    """Posts whose terms hold at least one include term."""
    return posts.where(has_any(parse_terms(include)))


def exclude_terms(posts: DataFrame, exclude: str) -> DataFrame:
    """Posts whose terms hold none of the exclude terms."""
    return posts.where(has_none(parse_terms(exclude)))


def in_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose author lists ``lang``; null or empty lists never match."""
    return posts.where(F.coalesce(F.array_contains("languages", lang), F.lit(False)))


def with_sentiment(posts: DataFrame, value: int) -> DataFrame:
    """Posts whose stored sentiment equals ``value``."""
    return posts.where(F.col("sentiment") == value)


def last_minutes_range(minutes: int, as_of: str) -> tuple[str, str]:
    """(start, end) text of the window of ``minutes`` ending at ``as_of``."""
    end = _parse_instant(as_of)
    start = end - timedelta(minutes=minutes)
    return _format_instant(start), _format_instant(end)


def _format_instant(d: datetime) -> str:
    return d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}Z"


def in_last_minutes(posts: DataFrame, minutes: int, as_of: str) -> DataFrame:
    """Posts created from ``as_of - minutes`` to ``as_of``, inclusive."""
    start, end = last_minutes_range(minutes, as_of)
    return in_time_range(posts, start, end)


def alias_terms(include: str, aliases: DataFrame) -> list[str]:
    """The include terms plus every alias of an included term.  ``aliases``
    holds (term, alias) pairs; only those of included terms are read, so the
    collected list is bounded by the request."""
    terms = [t for t in parse_terms(include) if t != ""]
    if not terms:
        return []
    extra = (
        aliases.where(F.lower(F.trim("term")).isin(*terms))
        .select(F.lower(F.trim("alias")).alias("alias"))
        .distinct()
        .collect()
    )
    return list(dict.fromkeys(terms + [r.alias for r in extra if r.alias]))


def match_with_aliases(posts: DataFrame, include: str, aliases: DataFrame) -> DataFrame:
    """Posts holding any include term or any alias of one."""
    return posts.where(has_any(alias_terms(include, aliases)))
