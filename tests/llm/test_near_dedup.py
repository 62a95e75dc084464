"""Near-duplicate classes against all pairs of documents; signatures against the similarity they estimate."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tripstar.llm.frames import SHUFFLE_CLEANUP, Scratch
from tripstar.llm.near_dedup import document_classes, drop_near_duplicates, near_duplicate_classes, odd_sketches, shingles, signatures

SCHEMA = "doc_id long, text string, node string, kept string"


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """doc_id -> smallest doc_id of its class, by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if x == y or min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in ids}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**32, 80, np.uint64)
    a, b = (np.concatenate([shared, rng.integers(0, 2**32, n, np.uint64)]) for n in (10, 30))
    wa, wb = 1.0 + np.arange(90) % 3, 1.0 + np.arange(110) % 3
    document = np.repeat([0, 1], [90, 110])
    won = signatures(document, np.concatenate([a, b]), np.concatenate([wa, wb]), 2, 4000)
    weights = [dict(zip(x.tolist(), w / w.sum(), strict=True)) for x, w in ((a, wa), (b, wb))]
    # the probability Jaccard similarity, straight from its definition
    every = {*weights[0], *weights[1]}
    exact = sum(
        1 / sum(max(weights[0].get(j, 0) / weights[0][i], weights[1].get(j, 0) / weights[1][i]) for j in every)
        for i in shared.tolist()
    )
    assert abs((won[0] == won[1]).mean() - exact) < 0.03


def test_odd_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for common, own in ((0, 1), (50, 3), (400, 40), (2000, 900)):
        shared = rng.choice(2**32, common + 2 * own, replace=False).astype(np.uint64)
        a, b = shared[: common + own], np.concatenate([shared[:common], shared[common + own :]])
        left, right = odd_sketches(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2).view(np.uint64)
        differing = int(np.bitwise_count(left ^ right).sum())
        assert (differing > 0 or own == 1) and differing <= 2 * own


def test_shingles_of_short_documents():
    words = np.arange(1, 14, dtype=np.uint64)
    document, _, count = shingles(words, np.array([0, 1, 4, 0, 5, 3]))
    assert document.tolist() == [1, 2, 4, 5] and count.tolist() == [1, 1, 1, 1]


def test_made_up_classes(spark):
    rng = random.Random(2)
    texts = {}
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(200)] = "edited"
            texts[group * 10 + copy] = " ".join(words)
    texts |= {500: "", 501: None, 502: "one", 503: "one", 504: "one two", 505: "long " * 9000, 506: "long " * 8000}
    rows = near_duplicate_classes(spark.createDataFrame([(i, t, "n", "k") for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in rows} == brute_force(texts)
    assert len({r.class_id for r in rows}) == sum(r.kept for r in rows)


def test_repeated_and_missing_ids(spark):
    data = [(1, "a b c d e f")] * 3 + [(None, "a b c d e f"), (None, "x y z"), (1, "other words here")]
    rows = near_duplicate_classes(spark.createDataFrame([(i, t, "n", "k") for i, t in data], SCHEMA)).collect()
    assert sorted((r.class_size, r.kept) for r in rows) == [(1, True), (1, True), (4, False), (4, False), (4, False), (4, True)]
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_between_outer_members(spark):
    """Pairs that lie just outside the similarity of every other text around them."""
    rng = random.Random(4)
    base = [f"w{n}" for n in range(300)]
    texts = {}
    for pair in range(30):
        words = list(base)
        for at in rng.sample(range(300), 8):
            words[at] = f"p{pair}-{at}"
        texts[2 * pair] = " ".join(words)
        words[rng.randrange(300)] = "edited"
        texts[2 * pair + 1] = " ".join(words)
    rows = near_duplicate_classes(spark.createDataFrame([(i, t, "n", "k") for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in rows} == brute_force(texts)


def test_passages_repeated_in_one_text_only(spark):
    texts = {}
    for pair in range(30):
        once, again = ([f"{kind}{pair}-{n}" for n in range(size)] for kind, size in (("w", 100), ("r", 30)))
        texts |= {2 * pair + i: " ".join(once + again * times) for i, times in enumerate((2, 500))}
    rows = near_duplicate_classes(spark.createDataFrame([(i, t, "n", "k") for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in texts}


def test_dropping_keeps_one_row_of_each_class_whatever_the_ids(spark):
    data = [(1, "a b c d e f")] * 2 + [(1, "other words here"), (None, "x y z"), (None, "a b c d e f")]
    docs = spark.createDataFrame([(i, t, "n", "k") for i, t in data], SCHEMA)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == ["a b c d e f", "other words here", "x y z"]


def test_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in document_classes(spark, odd_dir).collect()}
    assert got == brute_force(texts)


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for folder in disk.localDirsString() for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    counts = Scratch(spark).write(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert shuffled() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sorted(r["count"] for r in counts.collect()) == [142] + [143] * 6
