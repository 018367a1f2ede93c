"""Benchmark passages in documents, by a positional inverted index.

A posting says at which word of a document a term stands.  To find where ten
consecutive words of a benchmark item occur, only the postings of the rarest
terms of each such window are stored.  Less the term's place in the item, the
postings of one occurrence agree on where the item would begin; documents
where the rare terms agree are candidates, and comparing the words themselves
settles which windows occur.  Where two rare terms of an item merely stand close to
each other, its words may be there in another order, or with others in between.

All of it is DataFrame expressions.  Terms are joined by broadcast only while
their number is under ``MOST_BROADCAST``; beyond that the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.tables import stored

WINDOW = 10
#: Consecutive words of a document that hold all words of a window in a proximity match.
WITHIN = 2 * WINDOW
#: Rarest places of each window that are looked up.
RARE = 2
MOST_BROADCAST = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased: runs of ASCII letters, digits and
    all characters beyond ASCII.  Null has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _GAPS), "")


def _small(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it has few rows."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else df


def item_words(items: DataFrame) -> DataFrame:
    """(no, item_id as text, item: its words, size: its window's length) of the
    items that have a word.  The numbers ``no`` hold once the table is stored."""
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("item"))
        .where(F.size("item") > 0).distinct()
        .withColumn("size", F.least(F.size("item"), F.lit(WINDOW)))
        .withColumn("no", F.monotonically_increasing_id())
    )


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the ``terms`` occurs in all documents."""
    return (
        docs.select(F.explode(words_of(F.col("text"))).alias("term"))
        .join(_small(terms), "term").groupBy("term").agg(F.count("*").alias("n"))
    )


def rare_places(items: DataFrame, counts: DataFrame, rare: int = RARE) -> DataFrame:
    """(no, size, place, term, alone): the ``rare`` rarest places of every window.
    ``alone`` says that the rare places of some window hold this term only.
    Windows with a term that no document has are left out."""
    places = items.select("no", "size", F.size("item").alias("words"), F.posexplode("item").alias("place", "term"))
    counted = places.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    first = F.greatest(F.lit(0), F.col("place") - F.col("size") + 1)
    last = F.least(F.col("place"), F.col("words") - F.col("size"))
    windows = counted.withColumn("window", F.explode(F.sequence(first, last)))
    own = Window.partitionBy("no", "window")
    return (
        windows.withColumns(
            {"rank": F.row_number().over(own.orderBy("n", "place")), "least": F.min("n").over(own)}
        )
        .where((F.col("rank") <= rare) & (F.col("least") > 0))
        .withColumn("alone", F.min("term").over(own) == F.max("term").over(own))
        .groupBy("no", "size", "place", "term").agg(F.max("alone").alias("alone"))
    )


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``terms``: (term, doc, at), with ``doc`` a hash
    of the document's id and ``at`` the place of the word."""
    placed = docs.select(
        F.xxhash64("doc_id").alias("doc"), F.posexplode(words_of(F.col("text"))).alias("at", "term")
    )
    return placed.join(_small(terms), "term").select("term", "doc", "at")


def alignments(index: DataFrame, places: DataFrame, rare: int = RARE) -> DataFrame:
    """(doc, no, begin): where an item would begin in a document, by the
    agreement of its rare terms' postings."""
    met = index.join(_small(places), "term").withColumn("begin", F.col("at") - F.col("place"))
    agreed = met.groupBy("doc", "no", "size", "begin").agg(F.count("*").alias("agree"))
    return agreed.where(F.col("agree") >= F.least(F.col("size"), F.lit(rare))).select("doc", "no", "begin")


def _found(words: Column, found: Column) -> Column:
    """Which windows of aligned items occur: (item_id, places of the hit
    words), items without any left out."""

    def check(c: Column) -> Column:
        first = F.greatest(F.lit(0), -c["begin"])
        last = F.least(F.size(c["item"]), F.size(words) - c["begin"]) - c["size"]
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(
            starts, lambda s: F.slice(c["item"], s + 1, c["size"]) == F.slice(words, c["begin"] + s + 1, c["size"])
        )
        hit = F.flatten(F.transform(same, lambda s: F.sequence(c["begin"] + s, c["begin"] + s + c["size"] - 1)))
        return F.struct(c["item_id"].alias("item_id"), F.array_distinct(hit).alias("hit"))

    return F.filter(F.transform(found, check), lambda x: F.size(x["hit"]) > 0)


def search_index(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored index of the items' rare terms, their places and the items."""
    items = stored(item_words(items), "phrase-items")
    terms = stored(items.select(F.explode("item").alias("term")).distinct(), "phrase-terms")
    counts = stored(term_counts(docs, terms), "phrase-counts")
    places = stored(rare_places(items, counts), "phrase-places")
    return stored(postings(docs, stored(places.select("term").distinct(), "phrase-rare")), "postings"), places, items


def close_terms(index: DataFrame, places: DataFrame, within: int = WITHIN) -> DataFrame:
    """(doc, no, at): where two rare terms of an item stand within ``within`` words of
    a document, in any order, or one that is the only rare term of a window."""
    terms = places.groupBy("no", "term").agg(F.max("alone").alias("alone"))
    ahead = Window.partitionBy("doc", "no").orderBy("at")
    following = index.join(_small(terms), "term").withColumns(
        {"next": F.lead("term").over(ahead), "gap": F.lead("at").over(ahead) - F.col("at")}
    )
    close = (F.col("next") != F.col("term")) & (F.col("gap") < within)
    return following.where(F.col("alone") | close).select("doc", "no", "at")


def _near(words: Column, close: Column, within: int) -> Column:
    """The ids of items that have a window whose words all stand within ``within``
    consecutive words around a place."""

    def all_in(window: Column, start: Column, length: int) -> Column:
        return F.size(F.array_except(window, F.slice(words, start + 1, length))) == 0

    def check(c: Column) -> Column:
        first = F.greatest(F.lit(0), c["at"] - within + 1)
        windows = F.transform(
            F.sequence(F.lit(0), F.size(c["item"]) - c["size"]), lambda w: F.slice(c["item"], w + 1, c["size"])
        )
        # Most windows are ruled out by the wider surroundings.
        around = F.filter(windows, lambda w: all_in(w, first, 2 * within - 1))
        return F.exists(around, lambda w: F.exists(F.sequence(first, c["at"]), lambda s: all_in(w, s, within)))

    return F.array_distinct(F.transform(F.filter(close, check), lambda c: c["item_id"]))


def find_passages(docs: DataFrame, items: DataFrame, within: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, ``n_hit`` (words inside any
    occurrence of ``WINDOW`` consecutive item words), n_items, items_sha256
    (of the sorted item ids, comma-joined) and ``contaminated``.

    With ``within`` set, ``near_items`` lists the ids of proximity matches as well:
    items of which ``WINDOW`` consecutive words all stand within that many words of the
    document, in any order.  Exact matches are among them if ``within`` is no smaller
    than ``WINDOW``.

    Items of fewer words are one window; null and wordless items match
    nothing.  Null texts have no words.  Repeated documents are judged alike;
    without items no document is hit; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    index, places, items = search_index(docs, items)
    met = alignments(index, places).withColumn("at", F.lit(None).cast("int"))
    if within:
        met = met.unionByName(close_terms(index, places, within), allowMissingColumns=True)
    found = met.join(_small(items), "no").groupBy("doc").agg(
        F.collect_set(F.struct("item_id", "item", "size", "begin", "at")).alias("found")
    )
    joined = docs.withColumn("doc", F.xxhash64("doc_id")).join(found, "doc", "left")

    aligned = F.filter("found", lambda c: c["begin"].isNotNull())
    close = F.filter("found", lambda c: c["at"].isNotNull())

    def judge(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(F.col("found").isNotNull(), _found(words, aligned)).alias("hits"),
            *([F.when(F.col("found").isNotNull(), _near(words, close, within)).alias("near")] if within else []),
        )

    # The one-element array makes Spark split each text once.
    judged = joined.select("doc_id", F.transform(F.array(words_of(F.col("text"))), judge)[0].alias("r"))
    none = F.array().cast("array<string>")
    ids = F.coalesce(F.array_sort(F.array_distinct(F.col("r.hits.item_id"))), none)
    hit = F.coalesce(F.size(F.array_distinct(F.flatten(F.col("r.hits.hit")))), F.lit(0))
    near = {"near_items": F.array_sort(F.coalesce(F.col("r.near"), none))} if within else {}
    counted = judged.select(
        "doc_id", "r.n_words", F.greatest(hit, F.lit(0)).cast("long").alias("n_hit"), ids.alias("ids"),
        *(c.alias(name) for name, c in near.items()),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        *near,
    )
