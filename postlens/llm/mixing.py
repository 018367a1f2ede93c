"""Mixing sources to target weights by fitting subset sums.

Each source gets a target number of words.  Whole copies of the source cover
most of it; the rest must be a subset of its documents whose sizes sum to the
remaining budget.  Documents of equal size are interchangeable, so the
problem is solved on counts by exact size: an even share of every size first,
then larger documents while they fit, then a bounded-knapsack dynamic program
for the last ``TAIL`` words.  Which documents of a size are taken follows a
seeded hash, so reruns agree.

Only counts by size enter the fitting, one source per group; documents are
ranked within small hash ranges, so a source or size that holds a third of all
documents is spread like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.tables import stored
from postlens.workers import ensure_importable

MOST_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
SEED = 42
#: Words left to the dynamic program, which tries every sum up to here.
TAIL = 20_000
#: Hash ranges that a crowded size is ranked in.
RANGES = 256


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the words of the whole text, null: 0."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", F.col("source").cast("string"), size.cast("long").alias("size"))


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``most`` times
    its size, what is over goes to the others by weight."""
    total, shares = float(sum(sizes)), [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if total * weights[i] / weight > most * sizes[i]]
        for i in over or open_:
            shares[i] = most * sizes[i] if over else total * weights[i] / weight
        total -= sum(shares[i] for i in over)
        open_ = [i for i in open_ if i not in set(over)] if over else []
    return shares


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to
    ``budget`` or as little below it as can be found.  None are taken of size 0."""
    if not sizes.all():
        taken = np.zeros_like(counts)
        taken[sizes > 0] = fit_counts(sizes[sizes > 0], counts[sizes > 0], budget)
        return taken
    whole = int((sizes * counts).sum())
    if budget <= 0 or not whole:
        return np.zeros_like(counts)
    taken = counts * budget // whole if whole < 2**31 else (counts * (budget / whole)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= TAIL:
            break
        more = min(int(counts[i] - taken[i]), (left - TAIL) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    left = min(left, int((sizes * (counts - taken)).sum()))
    return taken + knapsack(sizes, counts - taken, left)


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded subset sum: the largest reachable sum up to ``budget``.

    ``reached`` has a bit for every reachable sum.  Counts are split into
    powers of two; the steps are kept to read the choice back."""
    chosen = np.zeros_like(counts)
    full, reached, steps = (1 << (budget + 1)) - 1, 1, []
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        count, lot = min(count, budget // size if size else 0), 1
        while count and not reached >> budget & 1:
            lot = min(lot, count)
            steps.append((i, lot, lot * size, reached))
            reached |= (reached << lot * size) & full
            count, lot = count - lot, lot * 2
    at = reached.bit_length() - 1
    for i, lot, weight, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] += lot
            at -= weight
    return chosen


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> pd.DataFrame:
    """(source, source_size, target), one row per source, sources by code
    point and null last; the weights repeat in that order."""
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = found.orderBy(F.col("source").asc_nulls_last()).toPandas()
    own = [weights[i % len(weights)] for i in range(len(rows))]
    rows["target"] = share_out(rows["source_size"].tolist(), own)
    return rows


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, size (words), source_size, the source's
    target, and ``taken``: its words in the mix, copies counted.

    Null texts have no words; null is a source of its own, the last one.
    Repeated rows are separate documents.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    sizes = stored(count_words(docs), "mix-sizes")
    targets = source_targets(sizes, weights)
    shares = spark.createDataFrame(
        list(targets.itertuples(index=False, name=None)), "source string, source_size long, target double"
    )
    histogram = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        whole, target = int(group["source_size"].iloc[0]), int(group["target"].iloc[0])
        copies = target // whole if whole else 0
        group["extra"] = fit_counts(group["size"].to_numpy(), group["n"].to_numpy(), target - copies * whole)
        group["copies"] = copies
        return group[["source", "size", "source_size", "target", "copies", "extra"]]

    joined = histogram.join(shares.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = joined.groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, copies long, extra long"
    )
    plan = stored(plan, "mix-plan").withColumnsRenamed({"source": "p_source", "size": "p_size"})

    # The place of a document among those of its size: documents in earlier
    # hash ranges, then its place within its own range.
    drawn = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("range", F.pmod("draw", F.lit(RANGES)))
    earlier = (
        drawn.groupBy("source", "size", "range").agg(F.count("*").alias("n"))
        .withColumn(
            "before",
            F.sum("n").over(Window.partitionBy("source", "size").orderBy("range")) - F.col("n"),
        )
        .select(*(F.col(c).alias(f"e_{c}") for c in ("source", "size", "range")), "before")
    )
    inside = Window.partitionBy("source", "size", "range").orderBy("draw", "doc_id")
    placed = drawn.withColumn("place", F.row_number().over(inside)).join(
        earlier,
        F.col("source").eqNullSafe(F.col("e_source"))
        & (F.col("size") == F.col("e_size")) & (F.col("range") == F.col("e_range")),
    )
    mixed = placed.join(plan, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")))
    times = F.col("copies") + (F.col("before") + F.col("place") <= F.col("extra")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
