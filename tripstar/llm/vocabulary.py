"""Byte-level BPE vocabularies: the word split, the byte alphabet and the merge table.

A vocabulary file is the JSON that the tokenizers library writes for a byte-level BPE. Its
path is an argument everywhere; by default it is looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import islice

DEFAULT_FILE = "byte_bpe_50k.json"

#: Words that one Python worker keeps with their codes, up to about 150 MB.
WORKER_WORDS = 600_000

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _category_ranges(initial: str, last: int) -> str:
    """The inside of a character class: the code points up to `last` of one general category."""
    parts, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == initial
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            parts.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(parts)


@lru_cache(maxsize=2)
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Splits text into the words that byte-level BPE encodes one by one; they cover all of it.

    For texts whose characters go up to code point `last`; classes without characters beyond
    U+FFFF match several times faster.
    """
    letters, numbers = _category_ranges("L", last), _category_ranges("N", last)
    return re.compile(
        f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


def split_words(text: str) -> list[str]:
    return word_pattern(sys.maxunicode if _BEYOND_BASIC_PLANE.search(text) else 0xFFFF).findall(text)


class Vocabulary:
    """One vocabulary file, read once per process through `load_vocabulary`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = _byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.pieces |= {i: t.encode() for t, i in self.special.items()}
        ids = spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        #: (left id, right id, merged id) in order of rank
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def split(self, text: str) -> list[str]:
        """The words of a text in order; a special token's string is one word of its own."""
        if not any(s in text for s in self.special):
            return split_words(text)
        words: list[str] = []
        for i, part in enumerate(self._special_pattern.split(text)):
            words.extend([part] if i % 2 else split_words(part))
        return words

    @cached_property
    def _encoding(self):
        import tiktoken

        ranks = {piece: i for i, piece in self.pieces.items() if i not in self.special.values()}
        return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_word(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return self._encoding.encode_ordinary(word)

    def packed(self, word: str) -> bytes:
        """A word's ids as little-endian uint32."""
        ids = self.encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class WordCodes(dict):
    """Word -> packed little-endian uint32 ids. A missing word is encoded on its first use.

    Keeps `limit` words of at most `LONGEST` characters besides the given ones and drops them
    when full, so memory stays bounded on any text.
    """

    LONGEST = 16

    def __init__(self, vocabulary: Vocabulary, known: Iterable[tuple[str, bytes]] = (), limit: int = 100_000):
        super().__init__(known)
        self.vocabulary, self.given = vocabulary, len(self)
        self.limit = limit + self.given

    def __missing__(self, word: str) -> bytes:
        code = self.vocabulary.packed(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.limit:
                # the given words came first and stay
                for old in list(islice(self, self.given, None)):
                    del self[old]
            self[word] = code
        return code

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, packed; null and empty texts have none."""
        return b"".join(map(self.__getitem__, self.vocabulary.split(text))) if text else b""


@lru_cache(maxsize=2)
def word_codes(path: str) -> WordCodes:
    """The codes that all tasks of one Python worker share, for a worker that holds no other table of words."""
    return WordCodes(load_vocabulary(path), limit=WORKER_WORDS)
