"""Exact duplicate groups against a dictionary of texts."""

import hashlib
import re
from collections import defaultdict

from tripstar.llm.exact_dedup import document_copies, drop_duplicates, duplicate_groups

SCHEMA = "doc_id long, text string, kept string, _n string"


def plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_made_up_texts(spark):
    long = "word " * 4000
    texts = [(5, "a  b"), (3, "a\tb"), (4, "a b c"), (9, None), (8, ""), (7, long + "x"), (6, long + "y"), (2, long + "x"), (1, "ab")]
    texts += [(20, "again"), (20, "again"), (21, "again"), (None, "no id"), (30, "no id"), (None, "none"), (None, "none")]
    texts += [(40, "same id, one length"), (40, "same id, two length")]
    rows = duplicate_groups(spark.createDataFrame([(i, t, "k", "n") for i, t in texts], SCHEMA)).collect()
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str)
    want = [(5, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (9, 8, 2, False), (8, 8, 2, True)]
    want += [(7, 2, 2, False), (2, 2, 2, True), (6, 6, 1, True), (1, 1, 1, True)]
    want += [(20, 20, 3, True), (20, 20, 3, False), (21, 20, 3, False)]
    want += [(None, 30, 2, False), (30, 30, 2, True), (None, None, 2, True), (None, None, 2, False)]
    want += [(40, 40, 1, True), (40, 40, 1, True)]
    assert got == sorted(want, key=str)


def test_documents(spark, odd_dir):
    texts = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    rows = document_copies(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_dropping_copies_keeps_the_other_columns(spark):
    docs = spark.createDataFrame([(2, "a  b", "x", "n"), (1, "a b", "y", "n"), (None, None, None, None), (3, "c", "z", "n")], SCHEMA)
    kept = drop_duplicates(docs)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {(1, "a b", "y", "n"), (None, None, None, None), (3, "c", "z", "n")}
