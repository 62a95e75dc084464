"""Packing tokenised documents into training sequences of a fixed length.

Each task packs the documents of its partition in one pass and moves no text: pieces go to
the open sequence that they fill best, out of a bounded number of open ones. Open sequences
are found through a bitset over free space; when too many are open, the fullest is closed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import read_documents, slices
from tripstar.llm.vocabulary import vocabulary_path, word_codes

SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 1024

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"


class OpenSequences:
    """At most `most_open` sequences of `capacity` tokens that still have room."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.free = 0  # bit f is set when a sequence with f free tokens is open
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _take(self, free: int) -> int:
        ids = self.by_free[free]
        sequence = ids.pop()
        if not ids:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset there for a piece of 1 to `capacity` tokens."""
        room = self.free >> length
        if room:
            free = length + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than the capacity."""
    first = tokens % capacity or min(tokens, capacity)
    yield 0, first
    for start in range(first, tokens, capacity):
        yield start, capacity


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece of a document: its tokens, its sequence and its place there.

    Every document ends with `end_id`, so a null or empty text becomes one piece of one token.
    Documents longer than the capacity are cut; the pieces after the first fill a sequence
    each. `tokens` holds little-endian unsigned 32-bit ids. Sequence ids have gaps between
    partitions. Repeated rows are packed as often as they occur, an empty table gives no rows,
    and columns other than the id and the text are ignored.
    """
    path, end = vocabulary_path(vocabulary), struct.pack("<I", end_id)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(path)
        sequences = OpenSequences(capacity, open_sequences, first_id=TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    tokens = codes.encode(text) + end
                    for piece, (start, length) in enumerate(cut(len(tokens) // 4, capacity)):
                        rows.append((doc_id, piece, start, length, tokens[4 * start : 4 * (start + length)]))
                # of the pieces at hand, short ones go last: they fit what the long ones leave
                rows.sort(key=lambda r: -r[3])
                rows = [(*r, *sequences.place(r[3])) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                )

    named = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return named.mapInArrow(pack, PIECES_SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, data_dir))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )
