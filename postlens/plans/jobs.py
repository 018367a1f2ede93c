"""Table-driven jobs: each takes a session and a folder of Parquet tables
(``activities``, ``live_lines``, lookups, word model, request log, ...) and
returns the DataFrame of one question.

Parameters default to a representative request (for example include
``election`` and exclude ``rain`` for searches, a day-long live window
ending 2024-03-31 for the live view); callers pass their own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timefmt import hour_bucket
from postlens.operators import authors, enrich, facets, logged_searches, ranking, search, sessions, topics, words
from postlens.operators.search import Search
from postlens.plans import ingest, reports
from postlens.sources import feeds, lookups, sinks
from postlens.sources.tables import read_table, table_path
from postlens.workspace import scratch_path

SEARCH_INCLUDE = "election"
SEARCH_EXCLUDE = "rain"
LIVE_INCLUDE = "coffee,#launchday"
LIVE_EXCLUDE = "rain"
LIVE_AS_OF = "2024-03-31T00:00:00.000Z"
LIVE_MINUTES = 1440
LIVE_ALIASES = [("#launchday", "launch"), ("traffic", "gridlock")]


# --- shared inputs ----------------------------------------------------------

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _lookups(spark: SparkSession, d: str) -> lookups.ResolvedLookups:
    return lookups.Lookups.from_tables(spark, d).collect()


ARCHIVE_INPUTS = ["activities", "sentiment_words", "profession_rules", "place_aliases", "cities", "country_codes"]


def _fingerprint(spark: SparkSession, d: str, names: list[str], extra: str = "") -> str:
    """Hash of the input tables' files (path, size, modification time)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(extra.encode())
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(d, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            h.update(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def _stored(spark: SparkSession, key: str, build) -> str:
    """Path of a table built once per input fingerprint in the shared
    folder; ``build(path)`` writes it, and a marker is written after."""
    base = scratch_path(spark, "tables/" + key)
    ready = base + "/_ready"
    if not sinks.table_exists(spark, ready):
        table = base + "/table-" + uuid.uuid4().hex
        build(table)
        spark.createDataFrame([(table,)], "path string").write.mode("overwrite").parquet(ready)
    return spark.read.parquet(ready).first().path


def archive_posts(spark: SparkSession, d: str) -> DataFrame:
    """The stored posts table of the archive activities, one row per post
    id, ingested once per input and then read like the service's table."""
    def build(path: str) -> None:
        ingest.ingest_archive(spark, _t(spark, d, "activities"), _lookups(spark, d), path + "/posts", path + "/rejects")

    path = _stored(spark, "posts-" + _fingerprint(spark, d, ARCHIVE_INPUTS), build)
    return sinks.read_posts(spark, path + "/posts")


def live_posts(spark: SparkSession, d: str, stop_words: list[str] = ingest.DEFAULT_LIVE_STOP_WORDS) -> DataFrame:
    """The stored live posts table, one row per post id, ingested once per
    input and stop list."""
    def build(path: str) -> None:
        ingest.ingest_live(spark, _t(spark, d, "live_lines"), path + "/live", path + "/rejects", stop_words)

    key = "live-" + _fingerprint(spark, d, ["live_lines"], "|".join(stop_words))
    return sinks.read_posts(spark, _stored(spark, key, build) + "/live", live=True)


def word_model(spark: SparkSession, d: str) -> DataFrame:
    return lookups.assemble_word_model(_t(spark, d, "word_vectors"), _t(spark, d, "word_freqs"))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _search(include: str = SEARCH_INCLUDE, exclude: str = SEARCH_EXCLUDE) -> Search:
    return Search(include=include, exclude=exclude)


def _live_window(include: str = LIVE_INCLUDE, exclude: str = LIVE_EXCLUDE,
                 minutes: int = LIVE_MINUTES, as_of: str = LIVE_AS_OF) -> Search:
    start, end = search.last_minutes_range(minutes, as_of)
    return Search(include=include, exclude=exclude, start=start, end=end)


def _distinct_texts(spark: SparkSession, d: str) -> DataFrame:
    acts = _t(spark, d, "activities")
    return acts.where(F.col("body").isNotNull()).select(
        F.col("id").alias("post_id"), F.col("body").alias("text")
    ).distinct()


# --- ingest -----------------------------------------------------------------

def ingest_archive(spark: SparkSession, d: str) -> DataFrame:
    """Batch ingest of the archive activities into a fresh posts table."""
    run = scratch_path(spark, "ingest-" + uuid.uuid4().hex)
    return ingest.ingest_archive(
        spark, _t(spark, d, "activities"), _lookups(spark, d), run + "/posts", run + "/rejects"
    )


def write_posts(spark: SparkSession, d: str) -> DataFrame:
    """Appends the enriched rows of all activities to a fresh table and
    reads it back."""
    path = scratch_path(spark, "write-" + uuid.uuid4().hex)
    rows = enrich_posts_rows(spark, d)
    sinks.write_posts(rows, path)
    return sinks.read_posts(spark, path)


def enrich_posts_rows(spark: SparkSession, d: str) -> DataFrame:
    """Enriched rows with their arrival columns (for appends)."""
    acts = _t(spark, d, "activities")
    flat = enrich.valid_post_rows(enrich.add_time_buckets(enrich.flatten_posts(enrich.keep_posts(acts))))
    flat = sinks.with_arrival(flat, "received_at", "source_file", "line_no", None)
    return enrich.enrich_flat(flat.repartition(_partitions(spark)), _lookups(spark, d))


def upsert_posts(spark: SparkSession, d: str, boundary: str = "2024-03-15T00:00:00.000Z") -> DataFrame:
    """Ingests activities received before ``boundary``, then upserts the
    enriched rows of the later ones into the same table."""
    acts = _t(spark, d, "activities")
    cut = F.col("received_at") < F.to_timestamp(F.lit(boundary))
    path = scratch_path(spark, "upsert-" + uuid.uuid4().hex)
    lk = _lookups(spark, d)
    ingest.ingest_archive(spark, acts.where(cut), lk, path + "/posts", path + "/rejects")
    later = acts.where(~cut)
    flat = enrich.valid_post_rows(enrich.add_time_buckets(enrich.flatten_posts(enrich.keep_posts(later))))
    flat = sinks.with_arrival(flat, "received_at", "source_file", "line_no", None)
    sinks.upsert_posts(spark, path + "/posts", enrich.enrich_flat(flat.repartition(_partitions(spark)), lk))
    return sinks.read_posts(spark, path + "/posts")


def apply_stop_word_file(spark: SparkSession, d: str) -> DataFrame:
    """Stores the live posts with the usual stop words, then puts a stop-word
    file (the lexicon's words) into force in their place."""
    path = scratch_path(spark, "stop-words-" + uuid.uuid4().hex)
    ingest.ingest_live(spark, _t(spark, d, "live_lines"), path + "/live", path + "/rejects")
    return ingest.apply_stop_words(spark, path + "/live", lookups.load_stop_words(_t(spark, d, "sentiment_words")))


def audit_archive_ingest(spark: SparkSession, d: str) -> DataFrame:
    """What became of every line of every archive file."""
    return ingest.audit_archive(_t(spark, d, "activities"))


def purge_removed_posts(spark: SparkSession, d: str) -> DataFrame:
    """Ingests the activities into a fresh posts table, then takes out the posts
    that their author deleted or the compliance list blocks."""
    path = scratch_path(spark, "purge-table-" + uuid.uuid4().hex)
    acts = _t(spark, d, "activities")
    ingest.ingest_archive(spark, acts, _lookups(spark, d), path + "/posts", path + "/rejects")
    deleted = acts.where(F.col("verb") == "delete").select(F.col("id").alias("post_id"))
    sinks.purge_posts(spark, path + "/posts", deleted.union(_t(spark, d, "blocked_posts").select("post_id")))
    return sinks.read_posts(spark, path + "/posts")


def read_archive(spark: SparkSession, d: str) -> DataFrame:
    return feeds.read_archive(_t(spark, d, "activities")).drop("received_at")


def read_envelopes(spark: SparkSession, d: str) -> DataFrame:
    return feeds.read_envelopes(_t(spark, d, "live_lines")).drop("received_at")


def split_rejects(spark: SparkSession, d: str) -> DataFrame:
    return feeds.split_rejects(_t(spark, d, "live_lines"))


def archive_rejects(spark: SparkSession, d: str) -> DataFrame:
    return feeds.archive_rejects(_t(spark, d, "activities"))


# --- lookups ----------------------------------------------------------------

def load_lexicon(spark: SparkSession, d: str) -> DataFrame:
    return lookups.load_lexicon(_t(spark, d, "sentiment_words"))


def load_profession_rules(spark: SparkSession, d: str) -> DataFrame:
    return lookups.load_profession_rules(_t(spark, d, "profession_rules"))


def load_country_aliases(spark: SparkSession, d: str) -> DataFrame:
    return lookups.load_country_aliases(_t(spark, d, "place_aliases"))


def build_city_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    return lookups.build_city_gazetteer(_t(spark, d, "cities"), _t(spark, d, "country_codes"))


def assemble_word_model(spark: SparkSession, d: str) -> DataFrame:
    return word_model(spark, d)


# --- enrichment -------------------------------------------------------------

def keep_posts(spark: SparkSession, d: str) -> DataFrame:
    return enrich.keep_posts(_t(spark, d, "activities"))


def flatten_posts(spark: SparkSession, d: str) -> DataFrame:
    flat = enrich.flatten_posts(enrich.keep_posts(_t(spark, d, "activities")))
    return flat.select(
        "post_id", "text", "posted_time", "languages", "followers", "user_id", "user_name",
        "user_handle", "user_image_url", "bio",
    )


def tokenize_posts(spark: SparkSession, d: str) -> DataFrame:
    return enrich.tokenize_posts(_distinct_texts(spark, d))


def index_terms(spark: SparkSession, d: str) -> DataFrame:
    return enrich.index_terms(enrich.tokenize_posts(_distinct_texts(spark, d))).select("post_id", "text", "terms")


def drop_stop_terms(spark: SparkSession, d: str) -> DataFrame:
    return live_posts(spark, d).select("post_id", "terms")


def score_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return enrich.score_sentiment(_distinct_texts(spark, d), _lookups(spark, d))


def tag_country(spark: SparkSession, d: str, whole_words: bool = False) -> DataFrame:
    lk = _lookups(spark, d)
    return enrich.tag_country(_distinct_texts(spark, d), lk.aliases, lk.cities, whole_words)


def tag_country_whole_words(spark: SparkSession, d: str) -> DataFrame:
    return tag_country(spark, d, whole_words=True)


def tag_professions(spark: SparkSession, d: str) -> DataFrame:
    acts = _t(spark, d, "activities").where(F.col("actor").isNotNull())
    bios = acts.select(F.col("actor.id").alias("user_id"), F.col("actor.summary").alias("bio")).distinct()
    return enrich.tag_professions(bios, _lookups(spark, d).rules)


def add_time_buckets(spark: SparkSession, d: str) -> DataFrame:
    acts = _t(spark, d, "activities").select(F.col("id").alias("post_id"), F.col("postedTime").alias("posted_time"))
    timed = enrich.add_time_buckets(acts.distinct()).where(F.col("created_at").isNotNull())
    return timed.select("post_id", "created_at", "hour", "day")


def enrich_posts(spark: SparkSession, d: str) -> DataFrame:
    return enrich.enrich_posts(_t(spark, d, "activities"), _lookups(spark, d), _partitions(spark))


def enrich_live_posts(spark: SparkSession, d: str) -> DataFrame:
    messages = feeds.read_envelopes(_t(spark, d, "live_lines"))
    return enrich.enrich_live_posts(messages, ingest.DEFAULT_LIVE_STOP_WORDS, _partitions(spark))


# --- filters ----------------------------------------------------------------

def in_time_range(spark: SparkSession, d: str, start: str = "2024-03-10T00:00:00.000Z",
                  end: str = "2024-03-12T23:59:59.999Z") -> DataFrame:
    return search.in_time_range(archive_posts(spark, d), start, end).select("post_id", "created_at")


def match_all_terms(spark: SparkSession, d: str, include: str = "coffee,tea") -> DataFrame:
    return search.match_all_terms(archive_posts(spark, d), include).select("post_id")


def match_any_term(spark: SparkSession, d: str, include: str = "coffee,tea") -> DataFrame:
    return search.match_any_term(archive_posts(spark, d), include).select("post_id")


def exclude_terms(spark: SparkSession, d: str, exclude: str = "rain,#stormwatch") -> DataFrame:
    return search.exclude_terms(archive_posts(spark, d), exclude).select("post_id")


def in_language(spark: SparkSession, d: str, lang: str = "en") -> DataFrame:
    return search.in_language(archive_posts(spark, d), lang).select("post_id")


def with_sentiment(spark: SparkSession, d: str, value: int = -1) -> DataFrame:
    return search.with_sentiment(archive_posts(spark, d), value).select("post_id")


def in_last_minutes(spark: SparkSession, d: str, minutes: int = LIVE_MINUTES, as_of: str = LIVE_AS_OF) -> DataFrame:
    return search.in_last_minutes(live_posts(spark, d), minutes, as_of).select("post_id", "created_at")


def match_with_aliases(spark: SparkSession, d: str, include: str = LIVE_INCLUDE,
                       aliases: list[tuple[str, str]] = LIVE_ALIASES) -> DataFrame:
    pairs = spark.createDataFrame(aliases, "term string, alias string")
    return search.match_with_aliases(live_posts(spark, d), include, pairs).select("post_id")


# --- facets -----------------------------------------------------------------

def total_posts(spark: SparkSession, d: str) -> DataFrame:
    return facets.total_posts(archive_posts(spark, d))


def matched_posts(spark: SparkSession, d: str) -> DataFrame:
    return facets.matched_posts(archive_posts(spark, d), _search())


def distinct_users(spark: SparkSession, d: str) -> DataFrame:
    return facets.distinct_users(archive_posts(spark, d), _search())


def approx_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    return facets.distinct_users(archive_posts(spark, d), _search(), exact=False)


def sentiment_timeline(spark: SparkSession, d: str) -> DataFrame:
    return facets.sentiment_timeline(archive_posts(spark, d), _search(), "day")


def sentiment_timeline_hourly(spark: SparkSession, d: str) -> DataFrame:
    return facets.sentiment_timeline(archive_posts(spark, d), _search(), "hour")


def country_timeline(spark: SparkSession, d: str) -> DataFrame:
    return facets.country_timeline(archive_posts(spark, d), _search(), "day")


def country_timeline_hourly(spark: SparkSession, d: str) -> DataFrame:
    return facets.country_timeline(archive_posts(spark, d), _search(), "hour")


def profession_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return facets.profession_breakdown(archive_posts(spark, d), _search())


def retweet_count(spark: SparkSession, d: str) -> DataFrame:
    return facets.retweet_count(live_posts(spark, d), _live_window())


def top_words(spark: SparkSession, d: str, n: int = 20) -> DataFrame:
    return facets.top_words(live_posts(spark, d), _live_window(), n)


def live_matched_posts(spark: SparkSession, d: str) -> DataFrame:
    return facets.matched_posts(live_posts(spark, d), _live_window(), "all")


def live_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    return facets.distinct_users(live_posts(spark, d), _live_window(), exact=True)


def live_country_timeline(spark: SparkSession, d: str, include: str = "coffee", exclude: str = "rain",
                          minutes: int = 10080) -> DataFrame:
    """Countries that matching live posts mention, per hour.  Only matches are
    searched for places."""
    lk = _lookups(spark, d)
    matches = _live_window(include, exclude, minutes).apply(live_posts(spark, d), "all")
    placed = enrich.tag_country(matches, lk.aliases, lk.cities).where(F.col("country") != "")
    return placed.groupBy(hour_bucket(F.col("created_at")).alias("bucket"), "country").agg(
        F.count(F.lit(1)).alias("posts")
    )


def live_term_comparison(spark: SparkSession, d: str, include: str = "coffee, #LaunchDay,traffic,zzunknown",
                         minutes: int = 10080) -> DataFrame:
    """Tracked terms of the live view side by side, each with its aliases."""
    return facets.term_comparison(live_posts(spark, d), _live_window(include, "", minutes), LIVE_ALIASES)


def profession_users(spark: SparkSession, d: str, include: str = "coffee", exclude: str = "rain") -> DataFrame:
    return facets.profession_users(archive_posts(spark, d), _search(include, exclude))


def trending_terms(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    return facets.trending_terms(archive_posts(spark, d), n)


def load_stop_words(spark: SparkSession, d: str) -> DataFrame:
    """A stop-word file (the lexicon's words) and how many live posts each word
    would be removed from."""
    listed = lookups.load_stop_words(_t(spark, d, "sentiment_words"))
    return facets.term_posts(live_posts(spark, d, []), listed)


# --- authors ---------------------------------------------------------------

def author_activity(spark: SparkSession, d: str) -> DataFrame:
    return authors.author_activity(_t(spark, d, "activities"))


def author_influence(spark: SparkSession, d: str) -> DataFrame:
    return authors.author_influence(archive_posts(spark, d))


def term_reach(spark: SparkSession, d: str) -> DataFrame:
    """Stores the daily summaries of authors by term, then reads the reach of
    every day's week from them."""
    path = scratch_path(spark, "daily-authors-" + uuid.uuid4().hex)
    authors.daily_authors(archive_posts(spark, d)).write.partitionBy("day").parquet(path)
    return authors.term_reach(spark.read.schema("term string, authors binary, day date").parquet(path))


def profession_interests(spark: SparkSession, d: str) -> DataFrame:
    return authors.profession_interests(archive_posts(spark, d))


# --- rankings ---------------------------------------------------------------

def top_posts(spark: SparkSession, d: str, n: int = 100) -> DataFrame:
    return ranking.top_posts(archive_posts(spark, d), _search(), n)


def latest_posts(spark: SparkSession, d: str, n: int = 100) -> DataFrame:
    return ranking.latest_posts(live_posts(spark, d), _live_window(), n)


def drop_noncompliant(spark: SparkSession, d: str) -> DataFrame:
    return ranking.drop_noncompliant(top_posts(spark, d), _t(spark, d, "blocked_posts"))


def post_cards(spark: SparkSession, d: str) -> DataFrame:
    return ranking.post_cards(drop_noncompliant(spark, d))


def drilldown_corpus(spark: SparkSession, d: str, sentiment: int = 1, cap: int | None = 5000) -> DataFrame:
    return ranking.drilldown_corpus(archive_posts(spark, d), _search(), sentiment, cap)


# --- words ------------------------------------------------------------------

def query_vector(spark: SparkSession, d: str, include: str = "coffee, #citydesk,coffee,zzunknown") -> DataFrame:
    return words.query_vector(word_model(spark, d), include)


def related_words(spark: SparkSession, d: str) -> DataFrame:
    return words.related_words(word_model(spark, d), SEARCH_INCLUDE, SEARCH_EXCLUDE)


def related_word_clusters(spark: SparkSession, d: str) -> DataFrame:
    return words.related_word_clusters(word_model(spark, d), SEARCH_INCLUDE, SEARCH_EXCLUDE)


def word_model_coverage(spark: SparkSession, d: str, include: str = "election,coffee,#citydesk,zzunknown") -> DataFrame:
    return words.word_model_coverage(word_model(spark, d), include)


def word_neighbours(spark: SparkSession, d: str, n: int = 20) -> DataFrame:
    """The nearest words of every word in the word model."""
    return words.word_neighbours(word_model(spark, d), n)


def word_frequencies(spark: SparkSession, d: str) -> DataFrame:
    return words.word_frequencies(archive_posts(spark, d))


def train_word_vectors(spark: SparkSession, d: str) -> DataFrame:
    return words.train_word_vectors(archive_posts(spark, d))


def cluster_words(spark: SparkSession, d: str, k: int = 24) -> DataFrame:
    return words.cluster_words(_t(spark, d, "word_vectors").select("word", "vector"), k=k)


def build_word_model(spark: SparkSession, d: str) -> DataFrame:
    """Trains the word model on the stored posts and writes it as a table
    related-word searches can read."""
    model = words.build_word_model(archive_posts(spark, d))
    path = scratch_path(spark, "word-model-" + uuid.uuid4().hex)
    model.write.parquet(path)
    return spark.read.parquet(path)


def related_words_trained(spark: SparkSession, d: str, include: str = "coffee", exclude: str = "rain") -> DataFrame:
    """Words related to a search in a model trained on the posts themselves."""
    return words.related_word_clusters(build_word_model(spark, d), include, exclude)


# --- topics -----------------------------------------------------------------

def topic_tokens(spark: SparkSession, d: str) -> DataFrame:
    return topics.topic_tokens(drilldown_corpus(spark, d))


def term_vectors(spark: SparkSession, d: str) -> DataFrame:
    return topics.term_vectors(topic_tokens(spark, d))


def _fitted(tokens: DataFrame, max_iter: int = 100):
    """The topic model of the tokens and its vocabulary."""
    tokens = tokens.cache()
    vocab = [r.word for r in topics.vocabulary(tokens).orderBy("term_index").collect()]
    vectors = topics.count_vectors(tokens, vocab).cache() if vocab else None
    try:
        return (topics.fit_topics(vectors, max_iter=max_iter) if vocab else None), vocab
    finally:
        tokens.unpersist()
        if vectors:
            vectors.unpersist()


def fit_topics(spark: SparkSession, d: str) -> DataFrame:
    """Topic-term weight matrix of the fitted model: (topic, term, weight)
    for every vocabulary word."""
    model, vocab = _fitted(topics.topic_tokens(drilldown_corpus(spark, d, cap=None)))
    if model is None:
        return spark.createDataFrame([], "term string, topic int, weight double")
    return topics.topic_terms(model, vocab, len(vocab))


def topic_terms(spark: SparkSession, d: str) -> DataFrame:
    model, vocab = _fitted(topics.topic_tokens(drilldown_corpus(spark, d, cap=None)))
    if model is None:
        return spark.createDataFrame([], "term string, topic int, weight double")
    return topics.topic_terms(model, vocab, 5)


def topic_quality(spark: SparkSession, d: str, include: str = "coffee", exclude: str = "rain",
                  sentiment: int = 1) -> DataFrame:
    """Topics of the matching posts of one sentiment, each with a score of how
    well its five heaviest terms belong together."""
    corpus = ranking.drilldown_corpus(archive_posts(spark, d), _search(include, exclude), sentiment, None)
    tokens = topics.topic_tokens(corpus)
    model, vocab = _fitted(tokens)
    heaviest: dict[int, list[str]] = {}
    if model:
        for r in topics.topic_terms(model, vocab, 5).collect():
            heaviest.setdefault(r.topic, []).append(r.term)
    return topics.topic_quality(tokens, heaviest)


# --- reports ----------------------------------------------------------------

def search_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.search_report(
        archive_posts(spark, d), word_model(spark, d), _search(), _t(spark, d, "blocked_posts")
    )


def live_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.live_report(
        live_posts(spark, d), Search(LIVE_INCLUDE, LIVE_EXCLUDE), _t(spark, d, "blocked_posts"),
        LIVE_MINUTES, LIVE_AS_OF,
    )


def topic_report(spark: SparkSession, d: str, sentiment: int = 1) -> DataFrame:
    return reports.topic_report(archive_posts(spark, d), _search(), sentiment)


# --- request log --------------------------------------------------------------

def flag_allowed(spark: SparkSession, d: str) -> DataFrame:
    return sessions.flag_allowed(_t(spark, d, "request_log"), _t(spark, d, "access_list"))


def reconcile_allow_list(spark: SparkSession, d: str) -> DataFrame:
    return sessions.reconcile_allow_list(_t(spark, d, "request_log"), _t(spark, d, "access_list"))


def answer_logged_searches(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct search of the request log with its number of requests,
    matching posts and authors."""
    return logged_searches.answer_searches(archive_posts(spark, d), _t(spark, d, "request_log"))


def user_sessions(spark: SparkSession, d: str) -> DataFrame:
    return sessions.user_sessions(_t(spark, d, "request_log"))


def suggest_searches(spark: SparkSession, d: str) -> DataFrame:
    """What users searched for after each search in the same session."""
    return sessions.suggest_searches(_t(spark, d, "request_log"))
