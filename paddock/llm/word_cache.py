"""Token ids of whole texts, looked up word by word.

A tokenizer's work on one word doesn't depend on the other words, and most words
of a text have been seen before. Each Python worker keeps the ids of the words it
has met, so the tokenizer itself runs only on new ones.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np


class WordCache:
    """Ids as little-endian unsigned 32-bit numbers; holds about ``limit`` bytes plus the words of one call.

    Most words of a large corpus are rare and most text consists of few words. When half of the room is taken, the
    words met since then start anew in the other half, and those that aren't met again are forgotten with the next change.
    """

    ENTRY = 150  # bytes that an entry takes besides its characters and ids

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], limit: int = 192 << 20):
        self.encode_words, self.limit, self.held = encode_words, limit, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def join_all(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words."""
        if self.held > self.limit // 2:
            self.older, self.known, self.held = self.known, {}, 0
        look_up = self.known.get
        ids = [list(map(look_up, words)) for words in texts]
        gaps = [(n, i) for n, found in enumerate(ids) if None in found for i, part in enumerate(found) if part is None]
        if gaps:
            missing = {texts[n][i] for n, i in gaps}
            self.recall(missing)
            new = [w for w in missing if w not in self.known]
            if new:
                self.keep(new, self.encode_words(new))
            for n, i in gaps:
                ids[n][i] = self.known[texts[n][i]]
        return list(map(b"".join, ids))

    def join(self, words: list[str]) -> bytes:
        return self.join_all([words])[0]

    def recall(self, words: Iterable[str]) -> None:
        """Take those of ``words`` that are in the older half over to the newer one."""
        again = [w for w in words if w in self.older]
        self.keep(again, [self.older[w] for w in again])

    def keep(self, words: list[str], ids: list[bytes]) -> None:
        before = len(self.known)
        self.known.update(zip(words, ids))
        if words:  # some may have been there
            size = sum(map(len, words)) + sum(map(len, ids)) + self.ENTRY * len(words)
            self.held += size * (len(self.known) - before) // len(words)


class WordTokenizer:
    """A ``tokenizers`` file whose pre-tokenizer drops white space, so that texts can be encoded word by word."""

    # White space to Python but not to the tokenizer; added tokens, which may span words.
    NOT_BY_WORD = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
    TOGETHER = 1 << 16  # characters of short texts whose new words are encoded in one call
    PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe may begin a contraction

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_piece[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.cache = WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Punctuation after letters is a piece of its own, so the letters are encoded apart from it."""
        letters = [w.rstrip(self.PUNCTUATION) for w in words]
        # Some capitals leave a mark behind in lower case, which belongs to what follows.
        letters = [part if part.lower().isalpha() else "" for part in letters]
        ends = [w[len(part) :] for w, part in zip(words, letters)]
        if self.lowers:
            letters = [part.lower() if part.isascii() else part for part in letters]
        known = self.cache.known
        self.cache.recall({part for part in letters if part not in known})  # the same letters often stand before other punctuation
        ids = {part: known[part] for part in letters if part in known} | {"": b""}
        if new := list(set(letters) - ids.keys()):
            found = self._encode_letters(new)
            self.cache.keep(new, found)
            ids.update(zip(new, found))
        if new := list(set(ends) - ids.keys()):
            ids.update(zip(new, self._encode_any(new)))
        return [ids[part] + ids[end] for part, end in zip(letters, ends)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """One call for all words, divided after each token that ends a piece."""
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        cuts = [0, *(np.flatnonzero(self.ends_piece[ids]) + 1).tolist()]
        if len(cuts) != len(words) + 1:  # a word has at least one piece, and one of these has more
            return self._encode_any(words)
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _encode_any(self, words: list[str]) -> list[bytes]:
        """One call for all words; the tokens' places in the joined text say whose they are."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        starts = np.array([start for start, _ in found.offsets])
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= self.TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        whole = [any(part in text for part in self.NOT_BY_WORD) for text in texts]
        by_word = iter(self.cache.join_all([text.split() for text, at_once in zip(texts, whole) if not at_once]))
        for text, at_once in zip(texts, whole):
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() if at_once else next(by_word)
