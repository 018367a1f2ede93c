"""The text operators applied to whole tables.

Each function takes the session and the folder of ``<table>.parquet`` inputs.
Tokenizer files are read from the folder that TOKENIZER_DIR names unless
another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    centroids,
    collocations,
    language_id,
    main_text,
    mixing,
    near_copies,
    outliers,
    phrase_index,
    quality,
    repeated_spans,
    token_counts,
    url_rules,
    vector_copies,
)

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_text(read(spark, tables_dir, "pages"))


def identify_languages(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document.  A third of the documents is never
    learnt from, so that accuracy can be measured on it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, tables_dir, "documents")
    vocabulary = tokenizer_file(language_id.VOCABULARY, tokenizers)
    found = language_id.identify(docs, vocabulary, usable=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix with target weights."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return near_copies.group_near_copies(read(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labels."""
    return quality.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and which hold their words
    close together (``near_items``)."""
    docs, items = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    return phrase_index.find_passages(docs, items, phrase_index.WITHIN)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without long strings found elsewhere."""
    return repeated_spans.remove_repeats(read(spark, tables_dir, "documents")).drop("text")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and are no outliers among the
    documents of their language and source."""
    return outliers.judge_documents(read(spark, tables_dir, "documents")).drop("distance")


def count_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the limit."""
    docs = read(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file(token_counts.TOKENIZER, tokenizers))


def group_vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding vector's links and group of near copies."""
    return vector_copies.group_copies(read(spark, tables_dir, "embeddings"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding vector's cluster and its distance to the centroid."""
    return centroids.cluster(read(spark, tables_dir, "embeddings"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.mine(read(spark, tables_dir, "documents"))
