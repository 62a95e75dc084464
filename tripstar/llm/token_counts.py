"""Counting tokens without building their ids, by merging many words at once.

Words that a worker has not seen are laid end to end in one numpy array of symbols. Each step
merges the lowest-ranked pair of every word at the same time, until no word has a pair left.
What remains of a word is its number of tokens.

A long word needs too many steps to go over all of it in each. Its symbols are chained instead, and
each step touches only the places where its pair occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tripstar.llm.frames import read_documents, slices, with_fields, without
from tripstar.llm.vocabulary import Vocabulary, load_vocabulary, vocabulary_path

CONTEXT_TOKENS = 1024
NO_PAIR = np.iinfo(np.int64).max
# Bytes from which a word's symbols are chained; both ways count alike.
LONG_WORD = 500


class PairMerger:
    """The merge table as sorted arrays: pair key -> rank and merged symbol."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        self.width = max(vocabulary.pieces) + 1
        keys = left * self.width + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        single = {p[0]: i for i, p in vocabulary.pieces.items() if len(p) == 1}
        self.of_byte = np.array([single[b] for b in range(256)], np.int64)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each word; words are not empty."""
        long = np.fromiter((len(w) >= LONG_WORD for w in words), bool, len(words))
        if not long.any():
            return self.count_short(words)
        counts = np.zeros(len(words), np.int64)
        counts[long] = [self.count_long(w) for w in words if len(w) >= LONG_WORD]
        if not long.all():
            counts[~long] = self.count_short([w for w in words if len(w) < LONG_WORD])
        return counts

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, and its place in the merge table."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), at

    def count_long(self, word: bytes) -> int:
        """The number of symbols left of one word, in time that hardly grows faster than its length."""
        symbols = np.append(self.of_byte[np.frombuffer(word, np.uint8)], -1)  # the end pairs with nothing
        end = len(word)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        ranks = np.full(end + 1, NO_PAIR)  # of the pair that begins at each place
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        order: list[int] = []

        def note(places: np.ndarray) -> None:
            """Look up the pairs that begin at these places and queue them by rank."""
            found, _ = self.pairs(symbols[places], symbols[after[places]])
            found[after[places] == end] = NO_PAIR
            ranks[places] = found
            places, found = places[found != NO_PAIR], found[found != NO_PAIR]
            if len(places):
                by_rank = np.argsort(found, kind="stable")
                places, found = places[by_rank], found[by_rank]
                cuts = np.flatnonzero(np.diff(found, prepend=-1))
                for rank, start, stop in zip(found[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(found)]):
                    if rank not in waiting:
                        heappush(order, rank)
                    waiting[rank].append(places[start:stop])

        note(np.arange(end))
        left = end
        while order:
            rank = heappop(order)
            hits = np.unique(np.concatenate(waiting.pop(rank)))
            hits = hits[ranks[hits] == rank]  # others were merged away or have a new neighbour
            if not len(hits):
                continue
            # of overlapping equal pairs, as in "aaa", every second one merges
            position = np.arange(len(hits))
            chained = np.append(False, after[hits[:-1]] == hits[1:])
            run = np.maximum.accumulate(np.where(chained, 0, position))
            hits = hits[(position - run) % 2 == 0]
            gone = after[hits]
            symbols[hits] = self.merged[self.pairs(symbols[hits[:1]], symbols[gone[:1]])[1]]
            ranks[gone] = NO_PAIR
            after[hits] = after[gone]
            before[after[hits]] = hits
            left -= len(hits)
            previous = before[hits]
            note(np.unique(np.concatenate([hits, previous[previous >= 0]])))
        return left

    def count_short(self, words: list[bytes]) -> np.ndarray:
        """As count, going over all of every word in each step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, active = lengths.copy(), np.arange(len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        while len(active):
            starts = np.cumsum(lengths) - lengths
            keys = symbols * self.width
            keys[:-1] += symbols[1:]
            keys[starts + lengths - 1] = -1  # the last symbol of a word has no right neighbour
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)
            lowest = np.minimum.reduceat(ranks, starts)
            hits = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_PAIR))
            # of overlapping equal pairs, as in "aaa", every second one merges
            position = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, position, 0))
            hits = hits[(position - run) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            lengths = np.add.reduceat(kept, starts, dtype=np.int64)
            counts[active] = lengths
            going = (lowest != NO_PAIR) & (lengths > 1)
            symbols = symbols[kept & np.repeat(going, np.diff(starts, append=len(kept)))]
            lengths, active = lengths[going], active[going]
        return counts


class WordNumbers(dict):
    """Word -> its index in an array of counts; new words queue up for counting."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class TokenCounter:
    """Counts tokens of texts; remembers up to `limit` distinct words between batches."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 800_000):
        self.vocabulary, self.merger, self.limit = vocabulary, PairMerger(vocabulary), limit
        self.numbers, self.counts = WordNumbers(), np.zeros(0, np.int64)

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.numbers) > self.limit:
            self.numbers, self.counts = WordNumbers(), np.zeros(0, np.int64)
        number = self.numbers.__getitem__
        rows = [np.fromiter(map(number, self.vocabulary.split(t)), np.int32) if t else None for t in texts]
        if new := self.numbers.new:
            fresh = self.merger.count([w.encode() for w in new])
            fresh[[i for i, w in enumerate(new) if w in self.vocabulary.special]] = 1
            self.counts = np.concatenate([self.counts, fresh])
            self.numbers.new = []
        return [0 if r is None else int(self.counts[r].sum()) for r in rows]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter that all tasks of one Python worker share."""
    return TokenCounter(load_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, *, text_col: str = "text") -> DataFrame:
    """docs with `n_tokens`: the number of tokens of the whole text, 0 for a null or empty one.

    A column named n_tokens is replaced.
    """
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            for part in slices(batch, text_col):
                counts = counter.count(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], [*part.schema.names, "n_tokens"])

    rest = without(docs, ["n_tokens"])
    rest = rest.withColumn(text_col, rest[text_col].cast("string"))
    return rest.mapInArrow(count, with_fields(rest, [StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 1024 tokens."""
    counted = count_tokens(read_documents(spark, data_dir).select("doc_id", "text"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
