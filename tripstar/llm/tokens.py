"""Encoding documents to token ids and back through tables of distinct words and pieces.

A text is a sequence of words, and byte-level BPE encodes each of them by itself. So Spark
first gathers the corpus' distinct words and encodes each once. Documents then look up their
words by position. Decoding looks up each id's piece and joins the bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from tripstar.llm.frames import Scratch, read_documents, slices, with_fields, without
from tripstar.llm.vocabulary import WordCodes, load_vocabulary, vocabulary_path

#: Words in the table that every task receives: a bound of about 20 MB.
TABLE_WORDS = 200_000
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 150_000


def distinct_words(docs: DataFrame, vocabulary: str | None = None, *, text_col: str = "text") -> DataFrame:
    """The corpus' words (word, n), each once with its number of occurrences."""
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = load_vocabulary(path).split, Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py() or ""))
                if len(seen) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, vocabulary: str | None = None, *, text_col: str = "text", words: int = TABLE_WORDS) -> DataFrame:
    """(word, codes): the most frequent distinct words, at most `words` of them, each encoded once.

    Words of about the same frequency form a level, and whole levels go in from the top. So
    only the levels' sizes are brought together, not the words of all partitions.
    """
    path = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = load_vocabulary(path).packed
        for batch in batches:
            words = batch.column(0)
            yield pa.RecordBatch.from_arrays([words, pa.array(map(packed, words.to_pylist()), pa.binary())], ["word", "codes"])

    short = distinct_words(docs, vocabulary, text_col=text_col).where(F.length("word") <= WordCodes.LONGEST)
    levelled = Scratch(docs.sparkSession).write(short.select("word", F.floor(8 * F.log2("n")).alias("level")))
    sizes = levelled.groupBy("level").count().orderBy(F.desc("level")).collect()
    held = accumulate(r["count"] for r in sizes)
    levels = [r["level"] for r, total in zip(sizes, held, strict=True) if total <= words]
    frequent = levelled.where(F.col("level") >= F.lit(min(levels))) if levels else levelled.limit(0)
    return frequent.select("word").mapInArrow(encode, "word string, codes binary")


@dataclass
class WordTable:
    """Encoded words as sent to the tasks; those of one Python worker share a single dictionary."""

    path: str
    words: pa.Table

    @cached_property
    def codes(self) -> WordCodes:
        rows = (row for b in self.words.to_batches() for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        return WordCodes(load_vocabulary(self.path), rows)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, *, text_col: str = "text", words: int = TABLE_WORDS) -> DataFrame:
    """docs with `ids` (array of int): the whole text's token ids.

    The table of frequent words has a fixed bound and goes to every task; a task encodes the
    words beyond it where it meets them. Null and empty texts have no ids. Special tokens'
    strings in a text become their ids. A column named ids is replaced.
    """
    path = vocabulary_path(vocabulary)
    spark = docs.sparkSession
    table = word_table(docs, vocabulary, text_col=text_col, words=words).toArrow()
    known = spark.sparkContext.broadcast(WordTable(path, table))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = known.value.codes
        for batch in batches:
            for part in slices(batch, text_col):
                packed = [codes.encode(t) for t in part.column(text_col).to_pylist()]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    rest = without(docs, ["ids"])
    rest = rest.withColumn(text_col, rest[text_col].cast("string"))
    return rest.mapInArrow(encode, with_fields(rest, [StructField("ids", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None, *, ids_col: str = "ids") -> DataFrame:
    """encoded with `decoded`: the text of its ids. Null ids give an empty text.

    Bytes that are not UTF-8, as when ids were cut within a character, become U+FFFD. A column
    named decoded is replaced.
    """
    path = vocabulary_path(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_vocabulary(path).pieces
        pieces = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column(ids_col)
                joined = pc.take(pieces, ids.flatten())
                ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
                data = joined.buffers()[2]
                bounds = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])]
                texts = [
                    data[int(a) : int(b)].to_pybytes().decode("utf-8", "replace") if b > a else ""
                    for a, b in zip(bounds[:-1], bounds[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    rest = without(encoded, ["decoded"])
    return rest.mapInArrow(decode, with_fields(rest, [StructField("decoded", StringType())]))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number and a digest of its token ids, and a digest of the decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = encode_documents(docs).drop("text")
    digests = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    return decode_documents(digests).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
