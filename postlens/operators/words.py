"""Word model: related-word search and the jobs that build the model.

The model is one table ``(word, vector array<double>, freq, cluster)``.  A
query vector is the sum of the include terms' vectors; related words are the
model words of highest cosine similarity to it.  The query vector is one row
of fixed width, so it is brought to the driver and written into the plan as
literals: the similarity of every model word is then a plain arithmetic
expression (whole-stage code generation, no join), and the top ``n + 1``
is a per-partition top-n merge.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.terms import parse_terms
from postlens.operators.search import DEFAULT_END, DEFAULT_START, in_time_range
from postlens.workers import ensure_importable

# A query vector whose squared norm is at most this is treated as empty.
MIN_SQUARED_NORM = 1e-7


def query_vector(model: DataFrame, include: str) -> DataFrame:
    """(vector): element-wise sum of the include terms' vectors; unknown
    terms are skipped and a repeated term adds twice.  No row when no term
    is known or the sum is (nearly) zero."""
    terms = [t for t in parse_terms(include) if t != ""]
    if not terms:
        return model.sparkSession.createDataFrame([], "vector array<double>")
    wanted = model.sparkSession.createDataFrame([(i, t) for i, t in enumerate(terms)], "pos int, word string")
    # The term list is the request's, so broadcasting it is bounded.
    picked = model.select("word", "vector").join(F.broadcast(wanted), "word")
    parts = picked.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    summed = parts.agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).select(
        F.transform("v", lambda e: e["x"]).alias("vector")
    )
    norm2 = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return summed.where((F.size("vector") > 0) & (norm2 > MIN_SQUARED_NORM))


def _similarity_expr(q: list[float]):
    dot = sum((F.col("vector")[i] * F.lit(float(x)) for i, x in enumerate(q)), F.lit(0.0))
    norm2 = sum((F.col("vector")[i] * F.col("vector")[i] for i in range(len(q))), F.lit(0.0))
    qnorm = sum(x * x for x in q) ** 0.5
    return dot, norm2, qnorm


def related_words(model: DataFrame, include: str, exclude: str = "", n: int = 20) -> DataFrame:
    """(word, similarity, freq): the ``n + 1`` words of highest cosine
    similarity to the query vector (ties to the alphabetically first), minus
    the include and exclude terms.  Zero vectors are skipped."""
    rows = query_vector(model, include).collect()
    spark = model.sparkSession
    if not rows:
        return spark.createDataFrame([], "word string, similarity double, freq bigint")
    q = list(rows[0].vector)
    dot, norm2, qnorm = _similarity_expr(q)
    scored = model.where(F.size("vector") == len(q)).select(
        "word", "freq", F.try_divide(dot, F.sqrt(norm2) * F.lit(qnorm)).alias("similarity"), norm2.alias("_n2")
    ).where(F.col("_n2") > 0)
    top = scored.orderBy(F.desc("similarity"), F.asc("word")).limit(n + 1)
    dropped = [t for t in parse_terms(include) + parse_terms(exclude) if t != ""]
    if dropped:
        top = top.where(~F.col("word").isin(*dropped))
    return top.select("word", "similarity", F.col("freq").cast("bigint").alias("freq"))


def related_word_clusters(model: DataFrame, include: str, exclude: str = "", n: int = 20) -> DataFrame:
    """(word, similarity, cluster, freq): related words with each word's
    stored cluster.  Nothing is clustered at query time."""
    related = related_words(model, include, exclude, n)
    # At most n + 1 rows: broadcast them against the model.
    return model.select("word", "cluster").join(F.broadcast(related), "word").select(
        "word", "similarity", F.col("cluster").cast("int").alias("cluster"), "freq"
    )


# Words that a task compares with as many others.
NEIGHBOUR_BLOCK = 4096


def _nearest_in_block(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        asks, answers = group[group["asks"]], group[~group["asks"]].sort_values("word")
        if asks.empty or answers.empty:
            return pd.DataFrame({"word": [], "neighbour": [], "similarity": []})
        unit = lambda rows: (v := np.array(rows["vector"].tolist())) / np.linalg.norm(v, axis=1, keepdims=True)
        near = unit(asks) @ unit(answers).T
        words, others = asks["word"].to_numpy(), answers["word"].to_numpy()
        near[words[:, None] == others] = -np.inf
        kept = min(n, len(others))
        row, column = np.nonzero(near >= np.partition(near, -kept, axis=1)[:, -kept:-kept + 1 or None])
        found = pd.DataFrame({"word": words[row], "neighbour": others[column], "similarity": near[row, column]})
        found = found[np.isfinite(found["similarity"])]
        return found.sort_values("similarity", ascending=False, kind="stable").groupby("word").head(n)

    return nearest


def word_neighbours(model: DataFrame, n: int = 20) -> DataFrame:
    """(word, neighbour, similarity, freq): the ``n`` nearest words of every word
    by cosine, ties to the first in order.  Blocks of words are compared with all
    others, and the best of each block are merged, so the answer is exact.  Words
    with a zero vector are left out."""
    ensure_importable(model.sparkSession)
    usable = model.where(F.exists("vector", lambda x: x != 0)).select("word", "vector")
    blocks = -(-usable.count() // NEIGHBOUR_BLOCK)
    every = F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0))))
    own = F.pmod(F.xxhash64("word"), F.lit(max(blocks, 1))).cast("int")
    asks = usable.select("word", "vector", own.alias("block"), every.alias("other"), F.lit(True).alias("asks"))
    answers = usable.select("word", "vector", every.alias("block"), own.alias("other"), F.lit(False).alias("asks"))
    found = asks.unionByName(answers).groupBy("block", "other").applyInPandas(
        _nearest_in_block(n), "word string, neighbour string, similarity double"
    )
    best = Window.partitionBy("word").orderBy(F.desc("similarity"), "neighbour")
    nearest = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place")
    return nearest.join(model.select(F.col("word").alias("neighbour"), "freq"), "neighbour").select(
        "word", "neighbour", "similarity", "freq"
    )


def word_model_coverage(model: DataFrame, include: str) -> DataFrame:
    """(term, known, freq, cluster): for each distinct include term, whether
    the word model holds it, with its frequency and cluster, so a report
    can say why related words are missing."""
    terms = list(dict.fromkeys(t for t in parse_terms(include) if t != ""))
    spark = model.sparkSession
    if not terms:
        return spark.createDataFrame([], "term string, known boolean, freq bigint, cluster int")
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")
    # The term list is the request's, so broadcasting it is bounded.
    hits = model.select(F.col("word").alias("term"), "freq", "cluster").join(F.broadcast(wanted), "term")
    return wanted.join(hits, "term", "left").select(
        "term", F.col("cluster").isNotNull().alias("known"),
        F.col("freq").cast("bigint").alias("freq"), F.col("cluster").cast("int").alias("cluster"),
    )


def word_frequencies(posts: DataFrame) -> DataFrame:
    """(word, freq): occurrences of each token over all posts, repeats
    within a post counted."""
    return posts.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def train_word_vectors(
    posts: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    size: int = 32,
    min_count: int = 5,
    seed: int = 42,
    max_iter: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """(word, vector): Word2Vec vectors trained on the tokens of posts
    created in [start, end].  Words seen less than ``min_count`` times get
    none.  Training runs in ``partitions`` tasks (default: one per core), whose
    vectors are averaged after each iteration."""
    partitions = partitions or posts.sparkSession.sparkContext.defaultParallelism
    docs = in_time_range(posts, start, end).select("tokens").where(F.size("tokens") > 0)
    w2v = Word2Vec(
        vectorSize=size, minCount=min_count, seed=seed, maxIter=max_iter,
        numPartitions=partitions, inputCol="tokens", outputCol="_v",
    )
    fitted = w2v.fit(docs)
    return fitted.getVectors().select("word", vector_to_array("vector").alias("vector"))


def cluster_words(vectors: DataFrame, k: int = 24, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """(word, cluster): k-means cluster id of each word vector; zero
    vectors included."""
    feats = vectors.select("word", array_to_vector("vector").alias("features"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster")
    fitted = km.fit(feats)
    return fitted.transform(feats).select("word", F.col("cluster").cast("int").alias("cluster"))


def build_word_model(posts: DataFrame, k: int = 24, size: int = 32, seed: int = 42, min_count: int = 5) -> DataFrame:
    """(word, vector, freq, cluster): a word model trained on ``posts``:
    Word2Vec vectors, k-means clusters and token frequencies."""
    vectors = train_word_vectors(posts, size=size, min_count=min_count, seed=seed)
    clusters = cluster_words(vectors, k=k, seed=seed)
    freqs = word_frequencies(posts)
    return (
        vectors.join(clusters, "word")
        .join(freqs, "word", "left")
        .select("word", "vector", F.col("freq").cast("bigint").alias("freq"), "cluster")
    )
