"""Near copies of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from postlens.llm import vector_copies


def all_pairs(rows, cosine=0.9):
    """{vec_id: (n_links, component_id)} of rows with distinct ids."""
    good = [(i, np.array(v, "f8")) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, names = [i for i, _ in good], {i: i for i, _ in rows}
    near = {i: [j for j, w in good if j != i and len(v) == len(w)
                and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= cosine] for i, v in good}
    for start in sorted(ids):
        front = [start]
        while front:
            node = front.pop()
            for other in near[node]:
                if names[other] > names[start]:
                    names[other] = names[start]
                    front.append(other)
    return {i: (len(near.get(i, [])), names[i]) for i, _ in rows}


def grouped(spark, rows, kind="float", **how):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], f"vec_id long, embedding array<{kind}>, node int")
    found = vector_copies.group_copies(table, **how).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    return found


def as_map(found):
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def made_up(seed, n, dims, groups):
    """Scattered vectors, then groups of (size, noise) around one direction."""
    chance = np.random.default_rng(seed)
    rows = list(chance.normal(size=(n, dims)))
    for size, noise in groups:
        middle = chance.normal(size=dims)
        middle /= np.linalg.norm(middle)
        rows += list((middle + chance.normal(size=(size, dims)) * noise / dims ** 0.5) * chance.uniform(0.1, 9, (size, 1)))
    order = chance.permutation(len(rows))
    return [(int(i), rows[at].astype("f4").tolist()) for i, at in enumerate(order)]


ODD = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] + [1.0] * 15), (9005, [None] + [1.0] * 15),
       (9006, [float("inf")] * 16), (9007, [1.0, 2.0]), (9008, [2.0, 4.0]), (9009, [1e-30] * 16), (9010, [1e30] * 16)]


@pytest.mark.parametrize("cell, most", [(4096, 4096), (60, 4096), (60, 25)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, most):
    """In one cell, in many cells, and in cells cut into many blocks."""
    monkeypatch.setattr(vector_copies, "CELL", cell)
    monkeypatch.setattr(vector_copies, "RESIDENTS", most)
    monkeypatch.setattr(vector_copies, "GUESTS", 3 * most)
    rows = made_up(1, 250, 16, [(120, 0.1), (60, 0.25), (80, 0.42), (2, 0.1), (1, 0)]) + ODD
    # At this border no link can be missed.
    assert as_map(grouped(spark, rows, border=0.4359)) == all_pairs(rows)


def test_most_links_are_found_at_the_usual_border(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "CELL", 100)
    rows = made_up(2, 300, 64, [(2, 0.3)] * 250)
    found, wanted = as_map(grouped(spark, rows)), all_pairs(rows)
    linked = [i for i, (n, _) in wanted.items() if n]
    assert len(linked) > 400
    assert all(found[i][0] <= wanted[i][0] for i in found)
    assert sum(found[i] == wanted[i] for i in linked) >= 0.99 * len(linked)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (3, [-1.0, 0.0]), (None, [1.0, 0.0])]
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in grouped(spark, rows, "double")), key=str)
    assert found == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)]
    assert grouped(spark, []) == []
    assert as_map(grouped(spark, [(4, None)])) == {4: (0, 4)}
