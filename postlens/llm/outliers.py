"""Quality rules: fixed limits, then robust multivariate outliers.

Each document becomes a short vector of transformed text statistics.  For
every (language, source), every language and all documents together, the
minimum-covariance-determinant estimate of centre and spread is found by
concentration steps: keep the share of documents closest to the current centre,
re-estimate from them, repeat.  Of several starts, the one that ends with the
smallest determinant counts.

A document is judged by its source's estimate, blended with that of its language,
and that in turn with that of all documents, each by its number of documents.  So
a small source leans on its language, and no verdict jumps when a source grows.
Documents further away than ``cutoff`` (in Mahalanobis distance) are rejected.

Every step is a grouped aggregate over the statistics of all documents with
map-side partial sums, so one source with a third of all rows is no heavier
for any task than a small one; only one row per group moves on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import stored
from postlens.llm.text_stats import base_counts
from postlens.workers import ensure_importable

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution below ``x``, for odd degrees of freedom."""
    share = math.erf(math.sqrt(x / 2))
    for k in range(1, degrees, 2):
        share -= (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
    return share


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return low


#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.75
#: What the spread of that core is multiplied by to be the spread of all, for
#: normally distributed statistics.
CONSISTENCY = CORE_SHARE / chi_square_share(chi_square_quantile(CORE_SHARE, len(COUNTS)), len(COUNTS) + 2)
#: Usual spread of each statistic: where one start begins, and what the estimate of
#: all documents leans on.
USUAL = np.array([0.6, 0.12, 0.2, 0.5, 0.2])
#: An estimate leans on the wider one with the weight of this many documents.
LEAN = 30
#: Added to the spread, as a statistic may be the same in a whole group: then a
#: single symbol, line or phrase is no outlier yet.
FLOOR = np.array([0.1, 0.03, 0.1, 0.2, 0.08])
#: Share of normally distributed documents that are kept.
KEPT_SHARE = 0.9999
CUTOFF = math.sqrt(chi_square_quantile(KEPT_SHARE, len(COUNTS)))
STEPS = 3


def count_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the five counts of ``COUNTS``; null text
    counts as no words."""
    ensure_importable(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [base_counts(t) for t in batch.pop("text")]
            batch[COUNTS] = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS))
            yield batch

    kept = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    fields = ", ".join(f"{c} long" for c in COUNTS)
    key = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInPandas(count, f"doc_id {key}, lang string, source string, {fields}")


def failed_limits() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )


def _vector() -> list[Column]:
    """The transformed statistics, each of roughly even spread."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log1p(F.col("n_words").cast("double")),
        F.log1p(F.col("word_chars") / n),
        F.log1p(F.col("n_symbols") * 10 / n),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.sqrt(F.col("n_repeat_words") / n),
    ]


def _distance(center: str, precision: str) -> Column:
    """Squared Mahalanobis distance of the columns ``v0..`` of a row."""
    p = len(FLOOR)
    off = [F.col(f"v{i}") - F.col(center)[i] for i in range(p)]
    terms = [
        off[i] * off[j] * F.col(precision)[i * p + j] * (1 if i == j else 2)
        for i in range(p)
        for j in range(i, p)
    ]
    return sum(terms[1:], terms[0])


def _estimate(n: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Centre, spread, precision and determinant from summed first and second
    moments."""
    p = len(FLOOR)
    count = n.to_numpy(float)
    mean = np.array(first.tolist(), float).reshape(-1, p) / count[:, None]
    cov = np.array(second.tolist(), float).reshape(-1, p, p) / count[:, None, None]
    cov = CONSISTENCY * (cov - mean[:, :, None] * mean[:, None, :])
    held = cov + np.diag(FLOOR**2)
    return pd.DataFrame({
        "center": list(mean),
        "spread": list(cov.reshape(-1, p * p)),
        "precision": list(np.linalg.inv(held).reshape(-1, p * p)),
        "determinant": np.linalg.det(held),
    })


def _estimates(df: DataFrame, *keys: str) -> DataFrame:
    """(keys, n, center, spread, precision, determinant) of the vectors of each key."""
    p = range(len(FLOOR))
    shape = "center array<double>, spread array<double>, precision array<double>, determinant double"
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(f"v{i}") for i in p)).alias("first"),
        F.array(*(F.sum(F.col(f"v{min(i, j)}") * F.col(f"v{max(i, j)}")) for i in p for j in p)).alias("second"),
    )
    found = F.pandas_udf(_estimate, shape)("n", "first", "second")
    return moments.select(*keys, "n", found.alias("e")).select(*keys, "n", "e.*")


def robust_pools(vectors: DataFrame) -> DataFrame:
    """(pool, n, center, spread): the minimum-covariance-determinant estimate of
    each pool of vectors, from the ``n`` vectors at its core.

    One start is the median with the usual spread, the other the mean and
    covariance of the whole pool."""
    flat = F.array(*(F.lit(float(x)) for x in np.diag(1 / USUAL**2).ravel()))
    medians = F.array(*(F.percentile_approx(f"v{i}", 0.5, 1000).cast("double") for i in range(len(FLOOR))))
    usual = vectors.groupBy("pool").agg(medians.alias("center")).select(
        "pool", F.lit(0).alias("start"), "center", flat.alias("precision")
    )
    whole = _estimates(vectors, "pool").select("pool", F.lit(1).alias("start"), "center", "precision")
    found = stored(usual.union(whole), "outlier-estimates")
    for _ in range(STEPS):
        near = vectors.join(found.select("pool", "start", "center", "precision"), "pool").withColumn(
            "d2", _distance("center", "precision")
        )
        reach = stored(
            near.groupBy("pool", "start").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("reach")),
            "outlier-reach",
        )
        core = near.join(reach, ["pool", "start"]).where("d2 <= reach")
        found = stored(_estimates(core, "pool", "start"), "outlier-estimates")
    best = F.min_by(F.struct("n", "center", "spread"), F.struct("determinant", "start"))
    return found.groupBy("pool").agg(best.alias("b")).select("pool", "b.*")


def blend(levels: list) -> tuple[np.ndarray, np.ndarray] | None:
    """Centre and spread of estimates (n, centre, spread in one array) from the
    widest to the narrowest, each leaning on the one before."""
    p = len(FLOOR)
    center, spread = None, np.diag(USUAL**2)
    for level in levels:
        n, own, own_spread = level[0], level[1 : p + 1], level[p + 1 :].reshape(p, p)
        center = own if center is None else center
        share, off = n / (n + LEAN), own - center
        spread = share * own_spread + (1 - share) * spread + share * (1 - share) * np.outer(off, off)
        center = center + share * off
    return None if center is None else (center, spread)


def _blended(levels: pd.Series) -> pd.DataFrame:
    found = [blend([np.asarray(level, float) for level in each]) for each in levels]
    return pd.DataFrame({
        "center": [f and f[0] for f in found],
        "precision": [f and np.linalg.inv(f[1] + np.diag(FLOOR**2)).ravel() for f in found],
    })


def judges(groups: DataFrame, found: DataFrame) -> DataFrame:
    """(of_source, center, precision) of each group, given as the names of its
    pools: ``of_source``, ``of_lang`` and ``of_all``."""
    names = ["of_all", "of_lang", "of_source"]
    for name in names:
        level = F.concat(F.array(F.col("n").cast("double")), "center", "spread")
        groups = groups.join(found.select(F.col("pool").alias(name), level.alias(f"{name}_level")), name, "left")
    levels = F.array_compact(F.array(*(f"{name}_level" for name in names)))
    blended = F.pandas_udf(_blended, "center array<double>, precision array<double>")(levels)
    return groups.select("of_source", blended.alias("b")).select("of_source", "b.*")


def judge_documents(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: doc_id, the five counts, ``base_failed`` (a fixed
    limit), ``kept`` and ``distance`` from the centre that judges its source.

    Null language and null source form groups of their own.  Repeated rows are
    judged alike.  There is no distance if all documents fail the fixed limits.
    An empty table gives an empty result.
    """
    pools = {
        "of_source": F.concat(F.lit("source "), F.to_json(F.struct("lang", "source"))),
        "of_lang": F.concat(F.lit("language "), F.to_json(F.struct("lang"))),
        "of_all": F.lit("all"),
    }
    vector = {f"v{i}": v for i, v in enumerate(_vector())}
    stats = count_statistics(docs).withColumn("base_failed", failed_limits())
    stats = stored(stats.withColumns(vector | pools), "outlier-statistics")
    sound = stats.where(~F.col("base_failed"))
    vectors = stored(sound.select(F.explode(F.array(*pools)).alias("pool"), *vector), "outlier-vectors")
    judging = stored(judges(stats.select(*pools).distinct(), robust_pools(vectors)), "outlier-judges")
    judged = stats.join(judging, "of_source", "left").withColumn(
        "distance", F.sqrt(F.greatest(_distance("center", "precision"), F.lit(0.0)))
    )
    # Without a centre there is no distance.
    distance = F.when(F.col("center").isNotNull(), F.col("distance"))
    kept = ~F.col("base_failed") & (distance <= cutoff)
    return judged.select(
        "doc_id", *COUNTS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), distance.alias("distance")
    )
