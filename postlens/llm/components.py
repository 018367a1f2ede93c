"""Connected components of an edge table.

Alternates two grouped steps: every node hooks its larger neighbours to the
smallest node it knows, then its smaller ones, until each component is a star
around its smallest node.  The number of rounds grows with the logarithm of
the component size; each round's edges are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import stored


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` (u, v) hold, for each u, the neighbours to consider."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = edges.join(least, "u")
    if larger:
        return near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.toDF("u", "v"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root): each node of the (u, v) edges with the smallest node
    connected to it; the smallest nodes themselves are left out.  Self-loops
    and repeated edges are allowed."""
    now = stored(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "component-edges",
    )
    before = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both, larger=True).where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        now = stored(_hook(down, larger=False).where("u <> v").distinct(), "component-edges")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.toDF("node", "root")
        before = mark
