"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables.  All but the last return documents again, with
the same columns.

Documents are judged one by one, also if they share an id or have none: a stage
gives each row a key made of its id and text, and decides by those keys.  Rows
with the same id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm import mixing, near_copies, phrase_index, quality, repeated_spans
from postlens.llm.jobs import read
from postlens.llm.tables import stored

# Bytes of a repeated string that is cut out.  Passages of over 50 words are
# longer; common phrases and notices are shorter.
REPEATED_BYTES = 250

OWN_ID = "_own_doc_id"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for doc_id, and the id itself in ``OWN_ID``."""
    return docs.withColumnRenamed("doc_id", OWN_ID).withColumn("doc_id", F.xxhash64(OWN_ID, "text"))


def _with_ids(keyed: DataFrame, columns: list[str]) -> DataFrame:
    return keyed.drop("doc_id").withColumnRenamed(OWN_ID, "doc_id").select(*columns)


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    return keyed.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def _once(keyed: DataFrame) -> DataFrame:
    """One row of each document."""
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("n_chars"))
    return keyed.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go.  It learns from the
    documents whose own ids have labels."""
    keyed = _keyed(docs)
    stats = stored(quality.statistics(keyed), "quality-statistics")
    ids = keyed.where(F.col(OWN_ID).isNotNull()).select("doc_id", OWN_ID).distinct()
    own = stats.join(ids, "doc_id").select(F.col(OWN_ID).alias("doc_id"), "stats")
    model = quality.fit(own, read(spark, sf_dir, "labels"))
    rejected = quality.score(stats, model).where("predicted = 0")
    return _with_ids(_without(keyed, rejected), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays,
    once; one without an id only if no other has one."""
    keyed = _keyed(docs)
    grouped = near_copies.group_near_copies(keyed).select("doc_id", "component_id").distinct()
    members = grouped.join(keyed.select("doc_id", OWN_ID).distinct(), "doc_id")
    first = F.min(F.struct(F.col(OWN_ID).isNull().alias("unnamed"), OWN_ID, "doc_id")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.doc_id")
    return _with_ids(_once(keyed.join(kept, "doc_id", "left_semi")), docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long strings that occur more than once are cut out of the texts;
    documents that consist of nothing else go."""
    keyed = _keyed(docs)
    others = {c: f"_in_{c}" for c in keyed.columns if c not in ("doc_id", "text", "n_chars")}
    cut = repeated_spans.remove_repeats(keyed.withColumnsRenamed(others), REPEATED_BYTES, tuple(others.values()))
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    named = left.select("doc_id", "text", n_chars, *(F.col(new).alias(c) for c, new in others.items()))
    return _with_ids(named, docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    keyed = _keyed(docs)
    found = phrase_index.find_passages(keyed, read(spark, sf_dir, "benchmark"))
    return _with_ids(_without(keyed, found.where("contaminated")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents that are in it, once, with the words taken from each.
    The mix's columns replace others of the same name."""
    keyed = _keyed(docs)
    mixed = mixing.mix_sources(keyed).groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("source_size"),
        F.max("target").alias("target"), F.sum("taken").alias("taken"),
    )
    own = [c for c in mixed.columns if c != "doc_id"]
    left = [c for c in docs.columns if c not in own]
    return _with_ids(_once(keyed.drop(*own)).join(mixed.where("taken > 0"), "doc_id"), left + own)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each result is written and read
    again before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
