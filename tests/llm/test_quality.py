"""Text statistics against plain Python, and outliers among made-up documents."""

import random
import re
from collections import Counter

import numpy as np

from tripstar.llm.quality import COUNTS, MEDIAN, document_quality, judge_documents, robust_distances, text_statistics


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_statistics(spark):
    texts = [None, "", " \n\t ", "a b c", "a b c a b c d", "x x x x", "a\x0bb é日 ###|\na\n\na\n a\n", "w " * 30_000, "b a b a b a b"]
    rows = text_statistics(spark.createDataFrame([(t, "old") for t in texts], "text string, N_Words string")).collect()
    for r in rows:
        assert [r[c] for c in COUNTS] == expected(r.text)


def test_documents(spark, odd_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_quality(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        assert [r[c] for c in COUNTS] == expected(docs[r.doc_id].text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_distances_ignore_the_odd_ones(spark):
    rng = np.random.default_rng(4)
    mixing = np.array([[2.0, 0, 0], [1, 1, 0], [0.5, 0.2, 0.6]])
    clean = rng.normal(size=(1500, 3)) @ mixing.T
    odd = rng.normal(size=(250, 3)) * 0.1 + [9, -9, 9]  # enough to pull a plain covariance
    data = [("a", *map(float, v)) for v in np.concatenate([clean, odd])]
    got = np.array([r.distance for r in robust_distances(spark.createDataFrame(data, "g string, x double, y double, z double"), "g", ["x", "y", "z"]).orderBy("x", "y").collect()])
    ordered = np.array(sorted((d[1], d[2], d[3]) for d in data))
    covariance = mixing @ mixing.T
    exact = np.einsum("ni,ij,nj->n", ordered, np.linalg.inv(covariance), ordered)
    is_odd = ordered[:, 1] < -6
    assert got[is_odd].min() > 10 * np.quantile(got[~is_odd], 0.99)
    assert np.corrcoef(got[~is_odd], exact[~is_odd])[0, 1] > 0.95
    assert abs(np.median(got) - MEDIAN) < 0.1


def test_outlying_documents(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9)))
    docs = [(i, " ".join(word() for _ in range(rng.randint(80, 400))), "en", None) for i in range(400)]
    docs += [(1000, " ".join("$#|&" * 9 + word() for _ in range(100)), "en", None), (1001, None, None, None), (None, "short", "fr", "s")]
    frame = spark.createDataFrame(docs, "doc_id int, text string, lang string, source string")
    rows = judge_documents(frame).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id for r in rows if not r.kept} == {1000, 1001, None}
    # pairs of few documents are compared together, and so is a table of few
    assert {r.doc_id for r in judge_documents(frame, least=1000).collect() if not r.kept} == {1000, 1001, None}
    few = frame.where("doc_id < 150 OR doc_id >= 1000")
    assert {r.doc_id for r in judge_documents(few).collect() if not r.kept} == {1000, 1001}
    assert judge_documents(frame.limit(0)).collect() == []
