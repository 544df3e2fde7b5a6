"""Language identification with interpolated Kneser-Ney models of letter trigrams.

Each language has a model of its letters, learned from a bounded sample of labelled
documents; all models share sorted arrays of packed letter groups, with one column
of log probabilities per language. A text goes to the language with the lowest
cross-entropy per letter. It is rejected when its letters fit the models worse than
nearly all documents of the languages themselves do; short texts, whose figures vary by
chance, are allowed more. Each part of a text is held against the language that fits it
best, so a text in two known languages is kept. Languages with few labelled documents
have the loosest limit of the others.

Letters are compared in lower case, and every run of other characters counts as
one gap, so numbers, markup and punctuation say nothing about the language.

Defined cases: a null text or one without a letter is ``und`` and rejected, with
score 0; texts of any length are read whole; without labelled rows every text is
``und``; repeated rows each get a row; extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.column_batches import Columns, map_columns

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2000  # documents, about; half give the counts and half the calibration
FEW = 40  # all documents of a language with fewer give counts
CHANCE = 4.0  # standard deviations by which a text may pass the limit by chance, for its length
USUAL = 0.99  # a limit lies twice as far above the median of a language's own documents as this quantile
PART = 8  # letters of a text that are held against one language
BITS = 21  # a code point
GAP = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or ``GAP``."""
    table = np.full(0x110000, GAP, dtype=np.uint64)
    for point in (*range(0xD800), *range(0xE000, 0x323B0)):
        c = chr(point)
        if c.isalpha():
            table[point] = ord(c.lower()[0])
    return table


def letter_codes(text: str) -> np.ndarray:
    """The letters of a text, each run of other characters as one gap, with a gap before and after."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    codes = np.concatenate([[GAP], codes, [GAP]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != GAP) | (codes[:-1] != GAP)])]


def trigrams(codes: np.ndarray) -> np.ndarray:
    """Packed groups of each character with the two before it; a second gap stands before the text."""
    padded = np.concatenate([[np.uint64(GAP)], codes])
    return (padded[:-2] << np.uint64(2 * BITS)) | (padded[1:-1] << np.uint64(BITS)) | padded[2:]


LAST = np.uint64((1 << BITS) - 1)
LAST_TWO = np.uint64((1 << 2 * BITS) - 1)
SHIFT = np.uint64(BITS)


@dataclass
class Table:
    """Sorted keys with a row of values per key, one column per language."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def _level(counts: pd.DataFrame, languages: list[str], below) -> tuple[Table, Table]:
    """One order of the model: log probabilities of the groups seen, and log weights of the lower order by context.

    ``counts`` has ``lang, key, n``; ``below`` gives the lower order's probabilities for keys.
    """
    keys = np.unique(counts["key"].to_numpy(np.uint64))
    contexts = np.unique(keys >> SHIFT)
    n = np.zeros((len(keys), len(languages)))
    n[np.searchsorted(keys, counts["key"].to_numpy(np.uint64)), counts["lang"].map(languages.index)] = counts["n"]
    once, twice = (n == 1).sum(axis=0), (n == 2).sum(axis=0)
    discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.95)
    of = np.searchsorted(contexts, keys >> SHIFT)
    total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
    np.add.at(total, of, n)
    np.add.at(kinds, of, n > 0)
    weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    p = np.maximum(n - discount, 0) / np.maximum(total, 1)[of] + weight[of] * below(keys)
    return Table(keys, np.log(p)), Table(contexts, np.log(weight))


class LanguageModels:
    def __init__(self, counts: pd.DataFrame):
        """``counts``: ``lang, key, n`` for every trigram of the sample."""
        self.languages = sorted(counts["lang"].unique())
        # Lower orders count the different groups that a shorter one ends (Kneser-Ney), not its occurrences.
        pairs = counts.assign(key=counts["key"].to_numpy(np.uint64) & LAST_TWO).groupby(["lang", "key"], as_index=False).agg(n=("n", "size"))
        singles = pairs.assign(key=pairs["key"].to_numpy(np.uint64) & LAST).groupby(["lang", "key"], as_index=False).agg(n=("n", "size"))
        self.levels = [_level(singles, self.languages, lambda keys: np.exp(self.log_p(keys, -1)))]
        self.levels.append(_level(pairs, self.languages, lambda keys: np.exp(self.log_p(keys & LAST, 0))))
        self.levels.append(_level(counts, self.languages, lambda keys: np.exp(self.log_p(keys & LAST_TWO, 1))))
        self.limit = np.full(len(self.languages), np.inf)
        self.per_letter = np.zeros(len(self.languages))

    def log_p(self, keys: np.ndarray, level: int = 2) -> np.ndarray:
        """Log probability of each group's last letter after the others: a row per key, a column per language."""
        if level < 0:
            return np.full((len(keys), len(self.languages)), np.log(1e-5))
        seen, weights = self.levels[level]
        at, found = seen.find(keys)
        out = seen.values[at]
        if not found.all():
            new = keys[~found]
            shorter = self.log_p(new & (LAST_TWO if level == 2 else LAST), level - 1)
            context, known = weights.find(new >> SHIFT)
            out[~found] = shorter + np.where(known[:, None], weights.values[context], 0.0)
        return out

    def entropies(self, text: str | None) -> tuple[int, np.ndarray, float]:
        """Number of letters and gaps, and the cross-entropy per letter in each language; 0 letters if there are none.

        Last comes by how much the text exceeds the limits, per letter, when each part counts as the language that fits it best.
        """
        codes = letter_codes(text or "")
        if len(codes) < 2 or not (codes != GAP).any():
            return 0, np.zeros(len(self.languages)), 0.0
        total, keys, excess = np.zeros(len(self.languages)), trigrams(codes), 0.0
        for at in range(0, len(keys), 1 << 16):
            some = keys[at : at + (1 << 16)]
            starts = np.arange(0, len(some), PART)
            parts = -np.add.reduceat(self.log_p(some), starts, axis=0)
            total += parts.sum(axis=0)
            excess += (parts - np.diff(starts, append=len(some))[:, None] * self.limit).min(axis=1).sum()
        return len(keys), total / len(keys), excess / len(keys)

    def calibrate(self, scored: pd.DataFrame) -> None:
        """Set the limits from documents that gave no counts: ``lang, letters`` and the ``entropies`` in each language."""
        # Letters drawn evenly give the limit where no language has documents to spare.
        pooled, spread = np.log(len(self.levels[0][0].keys)), 0.0
        if not scored.empty:
            entropies, root = np.stack(scored["entropies"].to_numpy()), np.sqrt(scored["letters"].to_numpy())
            for i, language in enumerate(self.languages):
                own = (scored["lang"] == language).to_numpy()
                if own.any():
                    median = np.median(entropies[own, i])
                    self.limit[i] = 2 * np.quantile(entropies[own, i], USUAL) - median
                    self.per_letter[i] = 1.4826 * np.median(np.abs(entropies[own, i] - median) * root[own])
            measured = np.isfinite(self.limit)
            pooled, spread = self.limit[measured].max(), self.per_letter[measured].max()
        self.per_letter[np.isinf(self.limit)] = spread
        self.limit[np.isinf(self.limit)] = pooled

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability among the known ones, and whether the text is accepted as that language."""
        letters, entropy, excess = self.entropies(text)
        if not letters:
            return UNKNOWN, 0.0, False
        best = int(entropy.argmin())
        score = 1 / np.exp((entropy[best] - entropy) * min(letters, 100)).sum()
        return self.languages[best], float(score), bool(excess <= CHANCE * self.per_letter[best] / np.sqrt(letters))


def _sample(docs: DataFrame, use: Column) -> DataFrame:
    """About ``SAMPLE_PER_LANGUAGE`` whole labelled documents per language, picked by a hash of the id."""
    labelled = docs.where(use & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("doc_id").alias("pick"))
    sizes = labelled.groupBy("lang").count().withColumnRenamed("lang", "of")
    spot = F.pmod(F.col("pick"), F.lit(1 << 30)) / float(1 << 30)
    first_half = F.pmod(F.shiftright("pick", 31), F.lit(2)) == 0
    return labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(spot * F.col("count") < SAMPLE_PER_LANGUAGE).select(
        "lang", "text", (first_half | (F.col("count") < FEW)).alias("counts")
    )


def train(docs: DataFrame, use: Column) -> LanguageModels | None:
    """Models of every language among the labelled documents that ``use`` allows; None without any."""
    sample = _sample(docs, use)

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for language in set(batch["lang"]):
                grams = [trigrams(letter_codes(t)) for lang, t in zip(batch["lang"], batch["text"]) if lang == language]
                keys, n = np.unique(np.concatenate(grams), return_counts=True)
                yield {"lang": [language] * len(keys), "key": keys.astype(np.int64), "n": n}

    counted = map_columns(sample.where("counts").select("lang", "text"), count, "lang string, key long, n long")
    # As many rows as the sample has different trigrams.
    counts = counted.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    models = LanguageModels(counts)

    def measure(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            found = [models.entropies(t) for t in batch["text"]]
            yield {"lang": batch["lang"], "letters": [f[0] for f in found], "entropies": [f[1].tolist() for f in found]}

    rest = map_columns(sample.where("not counts").select("lang", "text"), measure, "lang string, letters long, entropies array<double>")
    models.calibrate(rest.where("letters > 0").toPandas())
    return models


def identify_languages(docs: DataFrame, use: Column) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every document; models learn only from labelled rows that ``use`` allows."""
    models = train(docs, use)

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            judged = [models.judge(t) if models else (UNKNOWN, 0.0, False) for t in batch["text"]]
            yield {"doc_id": batch["doc_id"], **{name: [j[i] for j in judged] for i, name in enumerate(("lang_pred", "score", "accepted"))}}

    doc_id = dict(docs.dtypes)["doc_id"]
    return map_columns(docs.select("doc_id", "text"), run, f"doc_id {doc_id}, lang_pred string, score double, accepted boolean")
