"""Learned-partition search against all products, on made-up vectors."""

import numpy as np
import pytest

from tripstar.llm.neighbours import balanced_parts, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, class_id string"


def search(spark, rows, every, count):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {}
    for r in nearest_neighbours(table, table["vec_id"] % every == 0, count).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in found.values())
    return {q: [v[k] for k in sorted(v)] for q, v in found.items()}


def all_products(rows, every, count):
    whole = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) > 1}
    out = {}
    for q in whole:
        if q % every == 0:
            scored = sorted((-float((whole[q] * v).sum()), i) for i, v in whole.items() if i != q)
            out[q] = [(i, -s) for s, i in scored[:count]]
    return out


def test_small_and_odd_tables_are_searched_exactly(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist(), "") for i in range(300)]
    rows += [(1000 + i, rows[7][1], None) for i in range(60)]  # many copies, found as ties by smaller id
    odd = [None, [], [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [3.0]]
    rows += [(2000 + i, v, None) for i, v in enumerate(odd)]
    assert search(spark, rows, 10, 8) == all_products(rows, 10, 8)


@pytest.mark.parametrize("size", [0, 1, 5])
def test_fewer_rows_than_neighbours(spark, size):
    rows = [(i, [1.0, float(i)], "") for i in range(size)]
    assert search(spark, rows, 1, 20) == ({} if size < 2 else all_products(rows, 1, 20))


def test_recall_of_routed_queries(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(40, 24))
    vectors = (centres[draw.integers(0, 40, 6000)] + 0.6 * draw.normal(size=(6000, 24))).astype(np.float32)
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    found = search(spark, rows, 50, 10)
    x = vectors.astype(float)
    hits = 0
    for q in range(0, 6000, 50):
        products = x @ x[q]
        products[q] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & {i for i, _ in found[q]})
    assert len(found) == 120 and hits / 1200 >= 0.9


def test_parts_are_balanced_and_follow_the_graph():
    # Four groups without links between them make four parts.
    group = np.arange(400) // 100 * 100
    graph = group[:, None] + np.random.default_rng(7).integers(0, 100, (400, 6))
    part = balanced_parts(graph, 2)
    assert np.bincount(part).tolist() == [100] * 4
    assert (part[graph] == part[:, None]).mean() > 0.9
