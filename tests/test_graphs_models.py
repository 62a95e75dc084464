"""Graph and model jobs against brute-force computations on small made-up inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import LOAD_TS
from tripstar.operators.graph import connected_components, pagerank
from tripstar.operators.models import least_squares


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 3, 1.0), (1, 4, 1.0), (5, 1, 2.0)]  # 4 is dangling
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src int, dst int, weight double")).collect()}
    ids = sorted(got)
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-12
    for v in ids:
        assert abs(got[v] - r[ix[v]]) < 1e-10


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 12), (7, 3), (20, 21), (21, 22), (22, 20)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in got}


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2))
    y = 2.0 + x @ np.array([1.5, -0.7]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "a": x[:, 0], "b": x[:, 1]}))
    coef, r2, n = least_squares(df, "y", ["a", "b"])
    design = np.column_stack([np.ones(500), x])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert n == 500
    assert np.allclose(coef, want, atol=1e-9)
    resid = y - design @ want
    assert abs(r2 - (1 - resid.var() / y.var())) < 1e-9


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 700)] + [(2000, 2001)], "src int, dst int")
    got = {(r["component"], r["n"]) for r in connected_components(chain).groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, 700), (2000, 2)}


def test_graphs_without_edges(spark):
    none = spark.createDataFrame([], "src int, dst int, weight double")
    assert connected_components(none).collect() == []
    assert pagerank(none).collect() == []
