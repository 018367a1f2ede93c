"""Lookup tables the enrichment reads: sentiment lexicon, profession rules,
country aliases and the city gazetteer, plus the word model.

Each loader turns a raw table (one row per line of the source file) into a
clean lookup DataFrame.  ``Lookups.collect`` then brings the bounded lookups
to the driver once, after checking their size, so that enrichment can embed
them in column expressions instead of joining every post against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# A lookup bigger than this is not a lookup; refuse to embed it in a plan.
MAX_LOOKUP_ROWS = 2_000_000
# Cities at or below this population are left out of the gazetteer.
MIN_CITY_POPULATION = 100_000


def load_lexicon(sentiment_words: DataFrame) -> DataFrame:
    """(word, polarity): words trimmed of surrounding white space and
    lower-cased, blank lines dropped, repeats collapsed.  A word on both
    lists appears once per polarity."""
    word = F.lower(F.regexp_replace("word", "^\\s+|\\s+$", ""))
    return (
        sentiment_words.select(word.alias("word"), F.col("polarity").cast("int").alias("polarity"))
        .where(F.col("word") != "")
        .distinct()
    )


def load_stop_words(lines: DataFrame, column: str = "word") -> DataFrame:
    """(word): the distinct lower-cased lines of a stop-word file without
    surrounding white space; blank lines give nothing."""
    word = F.lower(F.regexp_replace(column, "^\\s+|\\s+$", ""))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def load_profession_rules(profession_rules: DataFrame) -> DataFrame:
    """(rule_no, keyword, profession, case_sensitive) for every line with a
    keyword, in file order.  The keyword is a regular expression matched
    between word boundaries, ignoring case unless ``case_sensitive``."""
    return (
        profession_rules.where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        .select(
            "rule_no",
            "keyword",
            "profession",
            F.coalesce(F.col("case_flag") == "1", F.lit(False)).alias("case_sensitive"),
        )
    )


def load_country_aliases(place_aliases: DataFrame) -> DataFrame:
    """(alias, country): aliases lower-cased but not trimmed; when an alias
    occurs on several lines the last line wins."""
    return place_aliases.groupBy(F.lower("alias").alias("alias")).agg(
        F.max_by("country", "line_no").alias("country")
    )


def build_city_gazetteer(cities: DataFrame, country_codes: DataFrame) -> DataFrame:
    """(city, country, population): cities of more than 100,000 people, one
    row per name, the most populous namesake winning (ties to the
    alphabetically first country).  A code with no country name stays as
    written."""
    codes = country_codes.select(
        F.lower("code").alias("_code"), F.col("country").alias("_name")
    )
    big = cities.where(F.col("population") > MIN_CITY_POPULATION)
    named = big.join(
        F.broadcast(codes), F.lower(big["country_code"]) == codes["_code"], "left"
    ).select(
        "city",
        F.coalesce("_name", "country_code").alias("country"),
        "population",
    )
    best = F.min_by(
        F.struct("country", "population"),
        F.struct((-F.col("population")).alias("p"), F.col("country").alias("c")),
    )
    return named.groupBy("city").agg(best.alias("b")).select("city", "b.country", "b.population")


def assemble_word_model(word_vectors: DataFrame, word_freqs: DataFrame) -> DataFrame:
    """(word, vector, freq, cluster): one row per model word, with its
    frequency when known."""
    return word_vectors.join(word_freqs.select("word", "freq"), "word", "left").select(
        "word", "vector", F.col("freq").cast("bigint").alias("freq"), F.col("cluster").cast("int").alias("cluster")
    )


# DuckDB statements of the loaders above, over the raw tables as views.
LEXICON_SQL = """
SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, CAST(polarity AS INTEGER) AS polarity
FROM sentiment_words
WHERE lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) <> ''
"""

PROFESSION_RULES_SQL = """
SELECT rule_no, keyword, profession, coalesce(case_flag = '1', false) AS case_sensitive
FROM profession_rules
WHERE keyword IS NOT NULL AND keyword <> ''
"""

COUNTRY_ALIASES_SQL = """
SELECT lower(alias) AS alias, arg_max(country, line_no) AS country
FROM place_aliases
GROUP BY lower(alias)
"""

CITY_GAZETTEER_SQL = """
WITH named AS (
  SELECT c.city, coalesce(k.country, c.country_code) AS country, c.population
  FROM cities c LEFT JOIN country_codes k ON lower(c.country_code) = lower(k.code)
  WHERE c.population > 100000
)
SELECT city, arg_min(country, (-population, country)) AS country, max(population) AS population
FROM named GROUP BY city
"""

WORD_MODEL_SQL = """
SELECT v.word, v.vector, CAST(f.freq AS BIGINT) AS freq, CAST(v.cluster AS INTEGER) AS cluster
FROM word_vectors v LEFT JOIN word_freqs f ON v.word = f.word
"""


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"{what} has more than {MAX_LOOKUP_ROWS} rows; it is not a lookup")
    return rows


def stop_word_list(words: DataFrame | list[str]) -> list[str]:
    """The words of a stop-word table (see ``load_stop_words``), or the list
    itself."""
    return words if isinstance(words, list) else sorted(r.word for r in _bounded_collect(words, "stop-word table"))


@dataclass(frozen=True)
class ResolvedLookups:
    """Lookups as plain Python values, small enough to embed in a plan."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    rules: tuple[tuple[int, str, str, bool], ...]
    aliases: tuple[tuple[str, str], ...]
    cities: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Lookups:
    """The cleaned lookup DataFrames enrichment needs."""

    lexicon: DataFrame
    rules: DataFrame
    aliases: DataFrame
    gazetteer: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Lookups":
        def t(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name)

        return cls(
            lexicon=load_lexicon(t("sentiment_words")),
            rules=load_profession_rules(t("profession_rules")),
            aliases=load_country_aliases(t("place_aliases")),
            gazetteer=build_city_gazetteer(t("cities"), t("country_codes")),
        )

    def collect(self) -> ResolvedLookups:
        lex = _bounded_collect(self.lexicon, "sentiment lexicon")
        rules = _bounded_collect(self.rules.orderBy("rule_no"), "profession rules")
        aliases = _bounded_collect(self.aliases, "country aliases")
        cities = _bounded_collect(self.gazetteer.select("city", "country"), "city gazetteer")
        return ResolvedLookups(
            positive=tuple(sorted(r.word for r in lex if r.polarity == 1)),
            negative=tuple(sorted(r.word for r in lex if r.polarity == -1)),
            rules=tuple((r.rule_no, r.keyword, r.profession, r.case_sensitive) for r in rules),
            aliases=tuple(sorted((r.alias, r.country) for r in aliases)),
            cities=tuple(sorted((r.city, r.country) for r in cities)),
        )
