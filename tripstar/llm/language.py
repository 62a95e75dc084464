"""Language identification word by word, for documents that may switch languages.

A linear-chain conditional random field labels every word of a text. A word speaks for a
language through its affixes, its letter trigrams and a lexicon; learned transitions tie it to
its neighbours. Forward-backward gives each word's language probabilities, and the document
takes the language that most of its words are expected to have.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.frames import read_documents, slices, without

UNDETERMINED = "und"
#: Bounds of the training sample: documents per language, and word sequences made of them.
SAMPLED_DOCUMENTS = 300
SEQUENCES = 4000
SEQUENCE_WORDS = 40
FEATURES = 1 << 17
#: Letters of a word whose emissions a task keeps for its next occurrence.
LONGEST_KEPT = 60
#: Words per row in forward-backward, and how many words of context a row has on either side.
ROW_WORDS, CONTEXT = 256, 32
#: Rows weighed at once; bounds a task's memory.
ROWS_AT_ONCE = 512

_WORD = re.compile(r"[^\W\d_]+")


def letters(text: str) -> list[str]:
    """The text's lower-case runs of letters."""
    return _WORD.findall(text.lower())


def features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features: prefixes and suffixes of 1 to 3 letters, trigrams, and the word if known."""
    framed = f"^{word}$"
    found = [f"<{word[:n]}" for n in (1, 2, 3)] + [f">{word[-n:]}" for n in (1, 2, 3)]
    found += [framed[i : i + 3] for i in range(len(framed) - 2)]
    if word in lexicon:
        found.append(f"={word}")
    return [zlib.crc32(f.encode()) % FEATURES for f in found]


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # features x labels
    transitions: np.ndarray  # log weight of label b after label a
    lexicon: frozenset[str]

    def emission(self, word: str) -> np.ndarray:
        return self.weights[features(word, self.lexicon)].sum(axis=0)

    @cached_property
    def reader(self) -> WordReader:
        return WordReader(self)


def forward_backward(emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities of words in many chains at once.

    emissions: steps x chains x labels, log weights; starts: steps x chains, true where a new
    chain begins. Returns the probabilities, and the normalised forward and backward weights.
    """
    weight = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    for t in range(len(weight)):
        before = weight[t] if t == 0 else np.where(starts[t][:, None], 1.0, forward[t - 1] @ move) * weight[t]
        forward[t] = before / before.sum(axis=1, keepdims=True)
    for t in range(len(weight) - 2, -1, -1):
        after = np.where(starts[t + 1][:, None], 1.0, (weight[t + 1] * backward[t + 1]) @ move.T)
        backward[t] = after / after.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), forward, weight * backward


def train(sample: list[tuple[str, str]], steps: int = 60, seed: int = 7) -> LanguageModel:
    """Fit the field to labelled texts, spliced into sequences that switch languages.

    Maximises the penalised likelihood of the word labels with Adam. Without any labelled text
    that has letters, the model has no labels.
    """
    rng = np.random.default_rng(seed)
    texts = [(lang, words) for lang, text in sample if (words := letters(text))]
    labels = sorted({lang for lang, _ in texts})
    counts = Counter(w for _, words in texts for w in words)
    lexicon = frozenset(w for w, n in counts.items() if n >= 3)
    weights, moves = np.zeros((FEATURES, len(labels))), np.zeros((len(labels), len(labels)))
    if len(labels) < 2:
        return LanguageModel(labels, weights, moves, lexicon)

    by_label = [[words for lang, words in texts if lang == label] for label in labels]
    numbers: dict[str, int] = {}
    words, truth = np.zeros((SEQUENCE_WORDS, SEQUENCES), int), np.zeros((SEQUENCE_WORDS, SEQUENCES), int)
    for s in range(SEQUENCES):
        cuts = sorted({0, *rng.integers(1, SEQUENCE_WORDS, rng.integers(0, 4)).tolist(), SEQUENCE_WORDS})
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            label = rng.integers(len(labels))
            text = by_label[label][rng.integers(len(by_label[label]))]
            at = rng.integers(len(text))
            for t in range(start, stop):
                words[t, s] = numbers.setdefault(text[(at + t - start) % len(text)], len(numbers))
            truth[start:stop, s] = label

    found = [features(w, lexicon) for w in numbers]
    feature, word = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    eye = np.eye(len(labels))
    starts = np.zeros(words.shape, bool)
    size = words.size
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(word, weights[feature, k], len(found)) for k in range(len(labels))], axis=1)
        probability, forward, ahead = forward_backward(scores[words], starts, moves)
        error = eye[truth] - probability
        of_word = np.stack([np.bincount(words.ravel(), error[..., k].ravel(), len(found)) for k in range(len(labels))], axis=1)
        up = np.stack([np.bincount(feature, of_word[word, k], FEATURES) for k in range(len(labels))], axis=1) / size
        pair = forward[:-1, :, :, None] * np.exp(moves) * ahead[1:, :, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        seen = np.einsum("tsa,tsb->ab", eye[truth[:-1]], eye[truth[1:]])
        gradients = (up - 1e-6 * weights, (seen - pair.sum(axis=(0, 1))) / size - 1e-6 * moves)
        for i, (values, gradient) in enumerate(zip((weights, moves), gradients, strict=True)):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient**2
            values += 0.1 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(labels, weights.astype(np.float32), moves, lexicon)


class WordReader(dict):
    """Word -> row of its emissions, or -1 if it has no letter; keeps at most `limit` words."""

    def __init__(self, model: LanguageModel, limit: int = 150_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.rows = np.zeros((1024, len(model.labels)), np.float32)
        self.used = 0

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            return -1
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[self.used] = self.model.emission(word)
        number = self.used
        if len(word) <= LONGEST_KEPT:
            self[word] = number
        self.used += 1
        return number

    def label(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's language and the expected share of its words in that language."""
        if self.used > self.limit:
            self.clear()
            self.used = 0
        number = self.__getitem__
        found = [np.fromiter(map(number, letters(t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        found = [f[f >= 0] for f in found]
        lengths = np.array([len(f) for f in found])
        labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not lengths.sum() or not self.model.labels:
            return labels, scores
        shares = self._shares(np.concatenate(found), lengths)
        for i in np.flatnonzero(lengths):
            best = int(shares[i].argmax())
            labels[i], scores[i] = self.model.labels[best], float(min(1.0, shares[i, best]))
        return labels, scores

    def _shares(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """texts x labels. All texts form one stream, cut into rows that overlap by their context."""
        total = len(words)
        ends = np.cumsum(lengths)
        first = np.zeros(total, bool)
        first[(ends - lengths)[lengths > 0]] = True
        sums = np.zeros((len(lengths), len(self.model.labels)))
        for start in range(0, total, ROWS_AT_ONCE * ROW_WORDS):
            stop = min(start + ROWS_AT_ONCE * ROW_WORDS, total)
            at = np.arange(-CONTEXT, ROW_WORDS + CONTEXT)[:, None] + np.arange(start, stop, ROW_WORDS)
            inside = (at >= 0) & (at < total)
            at = at.clip(0, total - 1)
            starts = first[at] | ~inside
            starts[1:] |= ~inside[:-1]
            probability = forward_backward(self.rows[words[at]], starts, self.model.transitions)[0]
            own = probability[CONTEXT:-CONTEXT].transpose(1, 0, 2).reshape(-1, sums.shape[1])[: stop - start]
            document = np.searchsorted(ends, np.arange(start, stop), side="right")
            low, high = document[0], document[-1] + 1
            for k in range(sums.shape[1]):
                sums[low:high, k] += np.bincount(document - low, own[:, k], high - low)
        return sums / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", documents: int = SAMPLED_DOCUMENTS
) -> LanguageModel:
    """Learn from at most `documents` distinct texts of each language, those of lowest hash.

    Every task drops the texts above a threshold that leaves about twice as many of each language.
    """
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    number = F.xxhash64("text")
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(number).alias("texts"))
    low = (number.cast("double") / 2.0**64 + 0.5) * F.col("texts") <= 2 * documents + 20
    drawn = rows.join(texts, "lang").where(low).select("lang", number.alias("number"), "text").distinct().collect()
    sample, held = [], Counter()
    for r in sorted(drawn):
        if held[r["lang"]] < documents:
            held[r["lang"]] += 1
            sample.append((r["lang"], r["text"]))
    return train(sorted(sample))


def label_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """docs with `lang_pred` and `score`, from the whole text alone.

    The score is the expected share of words in that language. A text that is null or has no
    letter is `und` with score 0. Columns named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def labelled(texts: pa.Array) -> pa.Array:
        found: tuple[list[str], list[float]] = [], []
        for part in slices(pa.record_batch([texts], ["text"])):
            for column, values in zip(found, shared.value.reader.label(part.column("text").to_pylist())):
                column.extend(values)
        return pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["lang_pred", "score"])

    # Only the labels come back from Python, not the texts. A filter on the labels would be
    # pushed down with a second call of its own if the function were marked as deterministic.
    rest = without(docs, ["lang_pred", "score"])
    found = labelled.asNondeterministic()(rest[text_col].cast("string"))
    return rest.select(F.struct(*rest.columns).alias("row"), found.alias("found")).select("row.*", "found.*")


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels outside the held-out fifth."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
