"""Clusters against a plain version that compares every vector with every
centroid, in exact integers."""

import hashlib
import math
import random

import pytest

from postlens.llm import centroids


def plain_clusters(rows, k, rounds, dimensions):
    vectors = [
        (i, [min(max(math.floor(1024 * x), -2**27), 2**27) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    name = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    middle = [v for _, _, v in sorted((name(i), v, v) for i, v in vectors)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(middle))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            middle[n] = [sum(x) // len(group) for x in zip(*group)]
    placed = [(i, *nearest(v)[::-1]) for i, v in vectors]
    inertia = {n: sum(d for _, m, d in placed if m == n) for _, n, _ in placed}
    digest = lambda n: hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest()
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest(n)) for i, n, d in placed)


def clustered(spark, rows, **how):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    return sorted(tuple(r) for r in centroids.cluster(table, **how).collect())


@pytest.mark.parametrize("spread", [0.002, 0.3, 90_000.0])
def test_clusters_equal_a_plain_version(spark, spread):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(i % 3, spread) for _ in range(4)]) for i in range(400)]
    rows += [rows[0], rows[0], (900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, []),
             (904, [math.inf, 0.0, 0.0, 0.0]), (905, [math.nan] * 4), (906, [1e300, -1e300, 0.0, -0.0])]
    how = {"k": 5, "rounds": 6, "dimensions": 4}
    assert clustered(spark, rows, **how) == plain_clusters(rows, **how)


def test_equal_vectors_go_to_the_first_centroid(spark):
    rows = [(i, [1.0, 2.0]) for i in range(20)]
    found = clustered(spark, rows, k=3, dimensions=2)
    assert {r[1:5] for r in found} == {(0, 0, 0, 0)} and len(found) == 20


def test_few_and_no_vectors(spark):
    assert clustered(spark, []) == []
    assert clustered(spark, [(1, None)]) == []
    how = {"k": 8, "rounds": 10, "dimensions": 2}
    rows = [(1, [0.5, 0.5]), (2, [-0.5, 0.25])]
    assert clustered(spark, rows, **how) == plain_clusters(rows, **how)
