"""Quality classifier: kernel ridge regression on document statistics.

A Gaussian kernel over standardised text statistics is approximated by random
Fourier features, so the model is linear in ``FEATURES`` cosines.  Partitions
sum their share of the normal equations; only the summed matrix, whose size
does not depend on the data, reaches the driver, which solves it.  Isotonic
regression over held-back labelled rows then turns raw scores into
probabilities that never fall as the raw score rises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import stored
from postlens.llm.text_stats import base_counts, shape_counts
from postlens.workers import ensure_importable

FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
SEED = 42
#: Raw scores are rounded to this many steps per unit before calibration.
BINS = 500


def describe(text: str | None) -> list[float]:
    """The statistics the classifier sees; a defined vector for empty text."""
    words, chars, symbols, dup_lines, repeated = base_counts(text)
    size, digits, capitals, stops, distinct, lines = shape_counts(text)
    n = max(words, 1)
    return [
        np.log1p(words),
        np.log1p(chars / n),
        np.log1p(20 * symbols / n),
        np.sqrt(dup_lines / max(lines, 1)),
        np.sqrt(repeated / n),
        np.sqrt(digits / max(size, 1)),
        np.sqrt(capitals / max(size, 1)),
        np.log1p(stops / n),
        distinct / n * np.log1p(words) / 5,
        np.log1p(words / max(lines, 1)),
    ]


WIDTH = len(describe(None))


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every document, from its whole text."""
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [describe(t) for t in batch["text"]]})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, stats array<double>")


def remainder(doc_id: str = "doc_id", parts: int = 3) -> Column:
    """A stable split of documents into ``parts`` by their id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


@dataclass
class QualityModel:
    """Standardisation, Fourier features, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        return fourier((stats - self.mean) / self.scale)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def fourier(z: np.ndarray) -> np.ndarray:
    """Random cosines whose products approximate a Gaussian kernel, and 1."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(scale=1 / BANDWIDTH, size=(WIDTH, FEATURES))
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(z, -10, 10) @ directions + shifts)
    return np.hstack([waves, np.ones((len(z), 1))])


def matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.array(column.tolist(), dtype=float).reshape(-1, width)


def normal_equations(
    rows: DataFrame, features: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Summed X'X and X'y of (stats, label) rows.  Each partition adds up its
    own rows and sends one row per feature."""
    size = FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = features(matrix(batch["stats"], WIDTH))
            total += x.T @ np.hstack([x, batch["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"i": range(size), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"][:1], "sums": [np.sum(group["sums"].tolist(), axis=0)]})

    shape = "i int, sums array<double>"
    summed = rows.mapInPandas(partial, shape).groupBy("i").applyInPandas(add, shape).toPandas()
    if summed.empty:
        return np.zeros((size, size)), np.zeros(size)
    total = matrix(summed.sort_values("i")["sums"], size + 1)
    return total[:, :-1], total[:, -1]


def isotonic(at: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances for rising scores: neighbours out of order are pooled.
    Half a good and half a bad row per block keep chances off 0 and 1."""
    blocks: list[list[float]] = []
    for x, g, n in zip(at, good, count):
        blocks.append([x * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    b = np.array(blocks)
    return b[:, 0] / b[:, 2], np.maximum.accumulate((b[:, 1] + 0.5) / (b[:, 2] + 1))


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality`` from (doc_id, stats) rows.

    Documents whose id has remainder 0 fit the weights, those with remainder 2
    the calibration; remainder 1 is never looked at.  Without any usable label
    every score is 0.5.
    """
    marked = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().distinct()
    rows = stored(
        stats.join(marked, "doc_id").select("stats", "label", remainder().alias("part")).where("part <> 1"),
        "quality-labelled",
    )
    moments = rows.agg(
        *(F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(WIDTH)),
        *(F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(WIDTH)),
    ).first()
    if moments["m0"] is None:
        return QualityModel(
            np.zeros(WIDTH), np.ones(WIDTH), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5])
        )
    mean = np.array([moments[f"m{i}"] for i in range(WIDTH)])
    scale = np.maximum([moments[f"s{i}"] for i in range(WIDTH)], 0.02)
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    gram, target = normal_equations(rows.where("part = 0"), model.features)
    model.weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(len(gram)), target)

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw(matrix(batch["stats"], WIDTH)), -1, 2)
            yield pd.DataFrame({"bin": np.rint(raw * BINS).astype(np.int32), "label": batch["label"]})

    seen = (
        rows.where("part = 2").mapInPandas(bins, "bin int, label double")
        .groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).toPandas()
    )
    if len(seen):
        seen = seen.sort_values("bin")
        model.steps, model.chances = isotonic(
            seen["bin"].to_numpy() / BINS, seen["good"].to_numpy(), seen["n"].to_numpy()
        )
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) of (doc_id, stats) rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(matrix(batch["stats"], WIDTH))})

    key = stats.schema["doc_id"].dataType.simpleString()
    scored = stats.mapInPandas(run, f"doc_id {key}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``held_out`` (never learnt from),
    ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5).

    Null and empty texts are scored like any text of no words.  Repeated rows
    get equal scores; an empty table gives an empty result.
    """
    stats = stored(statistics(docs), "quality-statistics")
    held_out = (remainder() == 1).alias("held_out")
    return score(stats, fit(stats, labels)).select("doc_id", held_out, "score", "predicted")
