"""Shards of equal size: balance, gapless slots, hot keys and odd rows."""

import zlib
from collections import defaultdict

import pytest

from tripstar.llm.sharding import document_shards, shard_rows

SCHEMA = "id long, k string, size long, shard string"


def check(rows, shards, size=lambda r: r.size):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert set(by_shard) <= set(range(shards))
    for held in by_shard.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    sizes = [sum(map(size, by_shard[s])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 2 * max(map(size, rows))


@pytest.mark.parametrize("piece_rows", [7, 100_000])
def test_hot_key_and_uneven_sizes(spark, piece_rows):
    # a third of the rows share one key; sizes run from 1 to 500
    data = [(i, "hot" if i % 3 == 0 else f"k{i * 7919 % 1000:04d}", 1 + i * i % 500, "old") for i in range(3000)]
    rows = shard_rows(spark.createDataFrame(data, SCHEMA), "k", "size", 7, ranges=20, sampled=300, piece_rows=piece_rows).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    check(rows, 7)


def test_nulls_repeats_and_single_rows(spark):
    data = [(1, None, None, None)] * 5 + [(2, "a", 3, None), (None, "b", -4, None)]
    rows = shard_rows(spark.createDataFrame(data, SCHEMA), "k", "size", 4).collect()
    assert len(rows) == 7
    check(rows, 4, size=lambda r: max(r.size or 1, 1))
    assert [(r.shard, r.slot) for r in shard_rows(spark.createDataFrame(data[:1], SCHEMA), "k", "size", 1).collect()] == [(0, 0)]
    assert shard_rows(spark.createDataFrame([], SCHEMA), "k", "size").collect() == []


def test_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_shards(spark, odd_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    assert len(rows) == len(texts)
    check(rows, 16)
