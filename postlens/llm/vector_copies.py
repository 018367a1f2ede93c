"""Near copies among embedding vectors: cells, blocked products, representatives.

Spherical k-means divides the sphere into cells of about ``CELL`` vectors.  Each
vector belongs to the cell with the nearest centre and visits the cells whose
border is close, so that near copies on two sides of a border meet.  Within a
cell, block by block, a matrix product gives the cosines of all vectors; pairs
at or above the threshold are links.  Of each group of linked vectors, the one
with the smallest id is kept.

A group of near copies may hold a large share of all vectors.  Two vectors that
are both within half the threshold's angle of a centre are certainly linked.  So
the vectors at the core of a cell are counted, not compared with one another, and
enter the search for groups as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.tables import stored
from postlens.workers import ensure_importable

COSINE = 0.9
# Vectors for each cell, and the most cells (centres are sent to every task).
CELL = 4096
MOST_CELLS = 65_536
# Cells are learnt from about this many vectors for each.
SAMPLE_EACH = 128
# How near a border a vector visits the other cell.  Where vectors spread evenly
# in 64 dimensions, 0.08 finds 998 of 1000 links of cosine 0.9, and more of the
# closer ones.  At sqrt(1 - cosine ** 2) none can be missed.
BORDER = 0.08
# Most residents and guests that one task compares.
RESIDENTS, GUESTS = 4096, 16_384
ROUNDING = 1e-5

CORE, SHELL = 0, 1


def sound(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    """The vectors scaled to length one, in double precision."""
    rows = np.array(vectors, "f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _parts(n: np.ndarray, most: int) -> np.ndarray:
    return -(-n // most)


class Cells:
    """Centres of the cells, and how many vectors live in and visit each."""

    def __init__(self, centres: np.ndarray, cosine: float, border: float):
        self.centres, self.cosine, self.border = centres, cosine, border
        angle = math.acos(cosine)
        self.core = math.cos(angle / 2) + ROUNDING
        # A vector farther from a centre has no link to its core.
        self.core_reach = math.cos(1.5 * angle) - ROUNDING
        self.width = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(home cell, CORE or SHELL, cosines to all centres)."""
        near = rows @ self.centres.T
        home = near.argmax(axis=1)
        return home, np.where(near[np.arange(len(rows)), home] >= self.core, CORE, SHELL), near

    def visits(self, home: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Which other cells (columns) each vector (row) visits."""
        each = np.arange(len(near))
        close = near[each, home][:, None] - near <= self.border * self.width[home]
        close[each, home] = False
        return close

    def count(self, vectors: DataFrame) -> None:
        """Counts each cell's vectors, so that full cells are compared in parts."""
        cells = len(self.centres)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            least = np.full(cells, np.iinfo("i8").max)
            counts = np.zeros((3, cells), "i8")
            for batch in filter(len, batches):
                home, kind, near = self.place(unit(batch["v"].tolist()))
                for k in (CORE, SHELL):
                    counts[k] += np.bincount(home[kind == k], minlength=cells)
                counts[2] += self.visits(home, near).sum(axis=0)
                core = kind == CORE
                np.minimum.at(least, home[core], batch["vec_id"].to_numpy()[core])
            used = np.flatnonzero(counts.any(axis=0))
            yield pd.DataFrame({"cell": used, "core": counts[0, used], "shell": counts[1, used],
                                "visitors": counts[2, used], "least": least[used]})

        parts = vectors.select("vec_id", "v").mapInPandas(run, "cell int, core long, shell long, visitors long, least long")
        sums = [F.sum(c).alias(c) for c in ("core", "shell", "visitors")]
        # One row for each cell.
        facts = parts.groupBy("cell").agg(*sums, F.min("least").alias("least")).toPandas().set_index("cell")
        facts = facts.reindex(range(cells), fill_value=0)
        self.core_size, self.core_name = facts["core"].to_numpy(), facts["least"].to_numpy()
        self.blocks = [_parts(facts["core"].to_numpy(), RESIDENTS), _parts(facts["shell"].to_numpy(), RESIDENTS)]
        self.guest_parts = np.maximum(1, _parts((facts["visitors"] + facts["shell"]).to_numpy(), GUESTS))


def merged(centres: np.ndarray, cosine: float) -> np.ndarray:
    """Centres that lie within one tight group become one."""
    close = math.cos(math.acos(cosine) / 4)
    left, found = centres, []
    while len(left):
        same = left @ left[0] >= close
        found.append(left[same].mean(axis=0))
        left = left[~same]
    return unit(found)


def learn_cells(vectors: DataFrame, n: int, cosine: float, border: float) -> Cells:
    """Cells for ``n`` vectors, learnt from a sample of them."""
    k = min(-(-n // CELL), MOST_CELLS)
    if k < 2:
        return Cells(unit([vectors.select("v").first().v]), cosine, border)
    share = int(min(1.0, k * SAMPLE_EACH / n) * (1 << 30))
    sample = vectors.where(F.xxhash64("v").bitwiseAND((1 << 30) - 1) < share)
    features = sample.select(array_to_vector(F.col("v").cast("array<double>")).alias("features"))
    learnt = KMeans(k=k, seed=1, maxIter=10, distanceMeasure="cosine").fit(features)
    return Cells(merged(unit(learnt.clusterCenters()), cosine), cosine, border)


def _dealt(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Each vector once for every block that it lives in or is compared with."""
    ids = np.arange(len(cells.centres), dtype="i4")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            home, kind, near = cells.place(unit(batch["v"].tolist()))
            visits = cells.visits(home, near)
            each = np.arange(len(batch))
            hashed = batch["digest"].to_numpy().view("u8") >> np.uint64(8)
            living = np.where(kind == CORE, cells.blocks[CORE][home], cells.blocks[SHELL][home])
            own = (hashed % living.astype("u8")).astype("i8")
            dealt = []

            def deal(rows, cell, to, block, part, guest):
                dealt.append(pd.DataFrame({"row": rows, "cell": cell, "kind": to, "block": block, "part": part, "guest": guest}))

            parts = cells.guest_parts[home]
            rows = np.repeat(each, parts)
            deal(rows, home[rows], kind[rows], own[rows], np.arange(len(rows)) - np.repeat(parts.cumsum() - parts, parts), False)
            for to in (CORE, SHELL):
                guests = visits.copy()
                # In their own cell, vectors outside the core meet the core and
                # the blocks before their own.
                guests[each[kind == SHELL], home[kind == SHELL]] = True
                if to == CORE:
                    guests &= near >= cells.core_reach
                rows, cell = np.nonzero(guests)
                times = cells.blocks[to][cell]
                block = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
                rows, cell = np.repeat(rows, times), np.repeat(cell, times)
                part = (hashed[rows] // np.uint64(1 << 20) % cells.guest_parts[cell].astype("u8")).astype("i8")
                met = (cell != home[rows]) | (to == CORE) | (block < own[rows])
                deal(rows[met], cell[met], to, block[met], part[met], True)
            out = pd.concat(dealt, ignore_index=True)
            rows = out.pop("row").to_numpy()
            node = np.where(kind == CORE, cells.core_name[home], batch["vec_id"].to_numpy())
            packed = np.array([v.tobytes() for v in batch["v"]], object)
            visited = np.empty(len(batch), object)
            visited[:] = [ids[v].tobytes() for v in visits]
            yield out.assign(vec_id=batch["vec_id"].to_numpy()[rows], digest=batch["digest"].to_numpy()[rows],
                             node=node[rows], home=home[rows], visited=visited[rows], v=packed[rows])

    return vectors.mapInPandas(
        run, "cell int, kind int, block long, part long, guest boolean, vec_id long, digest long, node long, "
        "home int, visited binary, v binary"
    )


def lowest_names(links: np.ndarray, rows: np.ndarray, columns: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest name that rows and columns reach over ``links``.  The first
    ``shared`` columns are the rows themselves."""
    most = np.iinfo("i8").max
    while True:
        before = rows, columns
        rows = np.minimum(rows, np.where(links, columns, most).min(axis=1, initial=most))
        columns = np.minimum(columns, np.where(links, rows[:, None], most).min(axis=0, initial=most))
        if shared:
            rows = np.minimum(rows, columns[:shared])
            columns = np.append(rows, columns[shared:])
        if (rows == before[0]).all() and (columns == before[1]).all():
            return rows, columns


def _compare(cells: Cells, kind_of_value: str):
    """Compares the residents of a block with one another and with its guests."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        guest = group["guest"].to_numpy()
        inside, outside = group[~guest], group[guest]
        cell, kind, part = (group[c].iloc[0] for c in ("cell", "kind", "part"))
        if not len(inside):
            return _found(outside, np.zeros(len(outside), "i8"), outside["node"].to_numpy(), False)
        alone = kind == SHELL and part == 0
        columns = pd.concat([inside, outside]) if alone else outside
        shared = len(inside) if alone else 0
        read = lambda some: unit([np.frombuffer(v, kind_of_value) for v in some["v"]])
        rows = read(inside)
        links = np.zeros((len(inside), len(columns)), bool)
        if len(columns):
            other = read(columns).T
            for at in range(0, len(rows), 512):
                links[at:at + 512] = rows[at:at + 512] @ other >= cells.cosine
        if shared:
            np.fill_diagonal(links[:, :shared], False)
        # A pair whose two vectors visit each other's cell counts in the first cell.
        homes = columns["home"].to_numpy()
        visited = [set(np.frombuffer(v, "i4")) for v in inside["visited"]]
        for home in np.unique(homes[homes < cell]):
            both = np.array([home in v for v in visited])
            links[np.ix_(both, homes == home)] = False
        mine, theirs = links.sum(axis=1), links[:, shared:].sum(axis=0)
        some, any_ = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        names, others = inside["node"].to_numpy().copy(), columns["node"].to_numpy().copy()
        if len(some):
            if shared:
                any_ = np.concatenate([some, any_[any_ >= shared]])
            low, low_others = lowest_names(links[np.ix_(some, any_)], names[some], others[any_], len(some) if shared else 0)
            names[some], others[any_] = low, low_others
        if kind == CORE and part == 0:
            mine = mine + cells.core_size[cell] - 1
        return pd.concat([_found(inside, mine, names, part == 0), _found(outside, theirs, others[shared:], False)])

    return run


def _found(rows: pd.DataFrame, n: np.ndarray, root: np.ndarray, at_home: bool) -> pd.DataFrame:
    """Links found for ``rows``; at home, vectors without links are kept too."""
    out = pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "digest": rows["digest"].to_numpy(),
                        "node": rows["node"].to_numpy(), "root": root, "n": n, "rows": int(at_home)})
    return out if at_home else out[out["n"] > 0]


def group_copies(vectors: DataFrame, cosine: float = COSINE, border: float = BORDER) -> DataFrame:
    """One row per vector: vec_id, ``n_links`` (vectors with a cosine of at least
    ``cosine``), ``component_id`` (the smallest vec_id reachable over links) and
    ``kept`` (whether that is its own).

    Vectors that are null or zero, that hold null or non-finite components, or
    that have no id link with nothing; vectors link only with those of the same
    length.  Repeated rows stay repeated and link with one another.  Of rows that
    share an id but not a vector, each has its own links.  An empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    double = vectors.schema["embedding"].dataType.elementType.simpleString() == "double"
    usable = sound(F.col("embedding")) & F.col("vec_id").isNotNull()
    all_rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("v"), usable.alias("usable"))
    good = all_rows.where("usable").select("vec_id", "v", F.xxhash64("v").alias("digest"))
    found = None
    # Embeddings have one length, or a few.
    for size, n in good.groupBy(F.size("v")).count().collect():
        alike = good.where(F.size("v") == size)
        cells = learn_cells(alike, n, cosine, border)
        cells.count(alike)
        groups = _dealt(alike, cells).groupBy("cell", "kind", "block", "part")
        schema = "vec_id long, digest long, node long, root long, n long, rows long"
        links = stored(groups.applyInPandas(_compare(cells, "f8" if double else "f4"), schema), "vector-links")
        found = links if found is None else found.union(links)
    alone = all_rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if found is None:
        return alone
    roots = components(found.where("node <> root").select(F.col("node").alias("u"), F.col("root").alias("v")))
    each = found.groupBy("vec_id", "digest").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"), F.max("node").alias("node"))
    named = each.join(roots, "node", "left").select(
        "vec_id", F.expr("n div rows").alias("n_links"), F.coalesce("root", "node").alias("component_id"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")),
    ).drop("col")
    return named.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(alone)
