"""Byte-level BPE encoding and decoding from a published vocabulary and merge list.

A piece of text is a doubly linked list of symbols. A priority queue holds the
rank of every adjacent pair that can merge; the lowest rank, leftmost first,
merges next, and queue entries whose symbols have changed since are skipped. A
piece of n symbols takes O(n log n) steps, however long it is. Decoding joins the
vocabulary's strings.

Words repeat, so each Python worker keeps the ids of the words it has seen, up to
a fixed number (:mod:`paddock.llm.word_cache`).

Defined cases: a null text counts as empty and has no ids; the strings of special
tokens become their ids, as the library does by default; repeated rows each get
a row; extra columns are not read; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame

from paddock.llm.column_batches import Columns, map_columns
from paddock.llm.word_cache import WordCache

PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes as the ``tokenizers`` library does with the same vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        characters = byte_characters()
        self.byte_ids = [vocabulary[characters[b]] for b in range(256)]
        back = {c: b for b, c in characters.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(back[c] for c in token) for token, i in vocabulary.items() if token not in self.specials}
        self.strings |= {i: token.encode() for token, i in self.specials.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.words = WordCache(self._encode_words)
        self.pieces = WordCache(self._encode_pieces)  # words differ in their punctuation more than in their letters

    def merge(self, symbols: list[int]) -> list[int]:
        """Ids of one piece, given the ids of its bytes."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = []

        def offer(left: int) -> None:
            right = after[left]
            if right >= 0 and (found := self.merges.get((symbols[left], symbols[right]))):
                heapq.heappush(queue, (found[0], left, symbols[left], symbols[right], found[1]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, left, a, b, merged = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue  # stale: one of the two has merged since
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [s for s in symbols if s >= 0]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Parts that the tokenizer never joins: each single space begins one, unless white space stands before it."""
        if SPACE_AFTER_SPACE.search(text):
            return PRE_TOKENS.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + w for w in others]]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [self.pieces.join(PRE_TOKENS.findall(w)) for w in words]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        ids = (self.merge([self.byte_ids[b] for b in p.encode()]) for p in pieces)
        return [np.array(x, dtype="<u4").tobytes() for x in ids]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.words.join(self._words(text))
        parts = self.special_pattern.split(text)
        return b"".join(
            np.array([self.specials[p]], dtype="<u4").tobytes() if p in self.specials else self.words.join(self._words(p)) for p in parts
        )

    def decode(self, ids: bytes) -> str:
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec_for(path: str) -> BytePairCodec:
    """One codec for all tasks of a Python worker."""
    return BytePairCodec(path)


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text: digests of its ids and of the text they decode to."""

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        codec = codec_for(vocabulary_path)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch["text"]]
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [sha256(codec.decode(i).encode()).hexdigest() for i in ids],
            }

    doc_id = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_columns(docs.select("doc_id", "text"), run, schema)
