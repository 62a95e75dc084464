"""Token ids, decoded texts, token counts and packed sequences against the tokenizers library."""

import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tripstar.llm.packing import OpenSequences, pack_documents, packed_pieces
from tripstar.llm.token_counts import PairMerger, TokenCounter, count_tokens, document_token_counts
from tripstar.llm.tokens import decode_documents, encode_documents, token_round_trip
from tripstar.llm.vocabulary import load_vocabulary, vocabulary_path, word_codes

SCHEMA = "doc_id long, text string, ids string, n_tokens string, piece string"

# texts made up for the test: empty, repeated, special strings, odd white space, very long words
TEXTS = [
    None,
    "",
    " ",
    "It's the dogs' day, they'll say.",
    "It's the dogs' day, they'll say.",
    "a <|endoftext|><|endoftext|> b",
    "tabs\t\tand　wide\x85 lines \n\n  x",
    "½²³ Ⅷ १२३ 日本語 😀👍🏽 𝒳𝒴 é",
    "aaaaaaa aaaa aaa" + "a" * 3001,
    "x9Yz" * 2000 + " end",
    "plain words " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)], SCHEMA)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode(docs, library):
    for words in (10, 1000):  # most words beyond the shared table, and none
        rows = decode_documents(encode_documents(docs, words=words)).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            assert r.ids == expected(library, r.text)
            assert r.decoded == library.decode(r.ids, skip_special_tokens=False) == (r.text or "")


def test_decode_of_cut_characters(spark, library):
    ids = [expected(library, "日本")[:1], None, []]
    rows = decode_documents(spark.createDataFrame([(i,) for i in ids], "ids array<int>")).collect()
    assert [r.decoded for r in rows] == [library.decode(ids[0], skip_special_tokens=False), "", ""]


def test_counts(docs, library):
    rows = count_tokens(docs).collect()
    assert [r.n_tokens for r in rows] == [len(expected(library, r.text)) for r in rows]


def test_counter_starts_anew_when_full(library):
    counter = TokenCounter(load_vocabulary(vocabulary_path()), limit=3)
    for text in TEXTS * 2:
        assert counter.count([text]) == [len(expected(library, text))]


def test_long_words_are_counted_like_short_ones(library):
    rng = random.Random(1)
    merger = PairMerger(load_vocabulary(vocabulary_path()))
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "etaoin", "ab", "a", "日本語の文é"]
    words = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (1, 2, 3, 60, 501, 3000)]
    wanted = [len(expected(library, w)) for w in words]
    encoded = [w.encode() for w in words]
    assert [merger.count_long(w) for w in encoded] == merger.count_short(encoded).tolist() == wanted
    assert merger.count(encoded).tolist() == wanted


def check_packing(pieces, texts, library, capacity):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(texts)
    for doc_id, held in by_doc.items():
        held.sort(key=lambda p: p.piece)
        tokens = b"".join(p.tokens for p in held)
        ids = expected(library, texts[doc_id]) + [2]
        assert tokens == struct.pack(f"<{len(ids)}I", *ids)
        assert [p.piece for p in held] == list(range(len(held)))
        assert [p.start for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        assert all(p.length == capacity for p in held[1:]) and (len(ids) > capacity or len(held) == 1)
    for held in by_sequence.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("open_sequences", [1, 64])
def test_packing(docs, library, open_sequences):
    pieces = pack_documents(docs, capacity=100, open_sequences=open_sequences).collect()
    check_packing(pieces, dict(enumerate(TEXTS)), library, 100)


def test_packing_wastes_little(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").coalesce(1)
    pieces = pack_documents(docs).collect()
    used = check_packing(pieces, {r.doc_id: r.text for r in docs.collect()}, library, 1024)
    assert used <= 1.02 * sum(p.length for p in pieces) / 1024 + 1


def test_the_fullest_sequence_closes_first():
    sequences = OpenSequences(capacity=10, most_open=2)
    assert [sequences.place(n) for n in (8, 7, 6)] == [(0, 0), (1, 0), (2, 0)]
    # sequence 0 had the least room and was closed for the third
    assert sequences.place(2) == (1, 7)
    assert sequences.place(4) == (2, 6)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert decode_documents(encode_documents(none)).collect() == []
    assert count_tokens(none).collect() == []
    assert pack_documents(none).collect() == []


def test_reports_on_documents_with_nulls(spark, odd_dir, library):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    counts = {r.doc_id: r for r in document_token_counts(spark, odd_dir).collect()}
    trips = {r.doc_id: r for r in token_round_trip(spark, odd_dir).collect()}
    lengths = defaultdict(int)
    for p in packed_pieces(spark, odd_dir).collect():
        lengths[p.doc_id] += p.length
    assert set(counts) == set(trips) == set(lengths) == set(texts)
    for doc_id, text in texts.items():
        ids = expected(library, text)
        assert lengths[doc_id] == len(ids) + 1
        assert (counts[doc_id].n_bytes, counts[doc_id].n_tokens) == (len((text or "").encode()), len(ids))
        assert counts[doc_id].over_limit == (len(ids) > 1024)
        assert trips[doc_id].n_tokens == len(ids)
        assert trips[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert trips[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_encodes_each_word_of_a_rich_vocabulary_once(monkeypatch):
    # 150,000 made-up words, met twice
    codes, encoded = word_codes(vocabulary_path()), []
    monkeypatch.setattr(codes.vocabulary, "packed", lambda word: encoded.append(word) or b"")
    words = [f" made{i}" for i in range(150_000)]
    try:
        for word in words * 2:
            codes[word]
    finally:
        word_codes.cache_clear()
    assert len(encoded) == len(words)
