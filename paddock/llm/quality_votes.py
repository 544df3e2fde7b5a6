"""Text quality from the labels of the most similar labelled documents.

1. A document is a vector of term shares: its words, and their shapes (letter case, digits, punctuation,
   repeats), which tell junk from prose in any language. Terms are hashed to ``BUCKETS`` places and
   weighted by how few of all documents hold them.
2. The main directions of the labelled documents' vectors are the latent space. Labelled documents are
   points in it, and so small that every task gets all of them.
3. Each document meets all labelled ones in blocked products. The labels of its ``NEIGHBOURS`` nearest,
   weighted by their cosine, are its score.

At most ``EXAMPLES`` labelled documents are learned from, picked by a hash of their ids; term weights come
from all documents and every document is scored from its whole text.

Defined cases: a text without words, and a null, gets the share of label 1 among the examples; so does one
that is like none of them. Without any example all scores are 0.5. Null labels don't count, repeated rows
each get a score, extra columns are not read, an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.column_batches import Columns, map_columns

BUCKETS = 4096
SHAPES = 512  # buckets of shapes; 0 counts repeats
EXAMPLES = 4096
DIRECTIONS = 32
NEIGHBOURS = 15
BLOCK = 256  # documents compared at a time
REMEMBERED = 100_000  # words of up to 32 bytes

# Letters become a or A, digits 0; characters beyond ASCII count as small letters.
_SHAPE = bytes(97 if 97 <= b < 123 or b > 127 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


class Terms:
    """Turns texts into counts per bucket; remembers the buckets of short words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def _buckets(self, word: bytes) -> int:
        """The word's bucket times ``SHAPES`` plus its shape's; longer runs of a kind count as two."""
        found = self.known.get(word)
        if found is None:
            shape = xxh3_64_intdigest(_RUN.sub(rb"\1\1", word.translate(_SHAPE))) % (SHAPES - 1) + 1
            found = (SHAPES + xxh3_64_intdigest(word.lower()) % (BUCKETS - SHAPES)) * SHAPES + shape
            if len(word) <= 32 and len(self.known) < REMEMBERED:
                self.known[word] = found
        return found

    def counts(self, text: bytes | None) -> np.ndarray:
        found = np.array([self._buckets(w) for w in (text or b"").split()], np.int64)
        counts = np.bincount(found // SHAPES, minlength=BUCKETS)
        counts[:SHAPES] += np.bincount(found % SHAPES, minlength=SHAPES)
        counts[0] = np.count_nonzero(found[1:] == found[:-1])
        return counts


def _term_weights(texts: DataFrame) -> np.ndarray:
    """Log of the share of documents without each bucket's terms."""

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        terms, holding, documents = Terms(), np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            documents += len(batch["text"])
            for text in batch["text"]:
                holding += terms.counts(text) > 0
        held = np.flatnonzero(holding)
        yield {"bucket": [-1, *held.tolist()], "n": [documents, *holding[held].tolist()]}

    counts = {r["bucket"]: r["n"] for r in map_columns(texts, count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    return np.log((counts.get(-1, 0) + 1) / np.array([counts.get(i, 0) + 1 for i in range(BUCKETS)])) + 0.1


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Examples:
    """Labelled documents as points of the latent space."""

    weights: np.ndarray  # of the buckets
    directions: np.ndarray  # buckets x directions
    points: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Votes of the nearest examples for documents with these term counts."""
        prior = self.labels.mean()
        near = _unit(_unit(counts * self.weights) @ self.directions) @ self.points.T
        k = min(NEIGHBOURS, len(self.labels))
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, axis=1), 0)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[top]).sum(axis=1) / np.where(total > 0, total, 1), prior)


def _directions(rows: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by repeated multiplication."""
    found = np.random.default_rng(0).normal(size=(BUCKETS, DIRECTIONS))
    for _ in range(6):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    return found


def learn(docs: DataFrame, labels: DataFrame, label: str, use: Column) -> Examples | None:
    """Examples from ``labels`` (``doc_id`` and a 0/1 ``label``) where ``use``, a condition on ``doc_id``, holds."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    chosen = labels.where(use & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(EXAMPLES)

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        terms = Terms()
        for batch in batches:
            found = [terms.counts(t) for t in batch["text"]]
            yield {"label": batch["label"], "counts": [np.stack([n.nonzero()[0], n[n > 0]]).astype(np.uint32).tobytes() for n in found]}

    labelled = texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = map_columns(labelled, count, "label double, counts binary").orderBy("counts", "label").limit(EXAMPLES).collect()
    if not found:
        return None
    weights = _term_weights(texts.select("text"))
    rows = np.zeros((len(found), BUCKETS), np.float32)
    for row, r in zip(rows, found):
        buckets, counts = np.frombuffer(r["counts"], np.uint32).reshape(2, -1)
        row[buckets] = counts * weights[buckets]
    rows = _unit(rows)
    directions = _directions(rows)
    return Examples(weights, directions, _unit(rows @ directions), np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, labels: DataFrame, use: Column, label: str = "quality") -> DataFrame:
    """``doc_id, score, predicted`` of every document; the score is high where ``label`` 1 is likely."""
    examples = learn(docs, labels, label, use)

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        terms = Terms()
        for batch in batches:
            for start in range(0, len(batch["text"]), BLOCK):
                texts = batch["text"][start : start + BLOCK]
                scores = examples.scores(np.array([terms.counts(t) for t in texts])) if examples else np.full(len(texts), 0.5)
                yield {"doc_id": batch["doc_id"][start : start + BLOCK], "score": scores.clip(0, 1), "predicted": (scores >= 0.5).astype(np.int32)}

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_columns(texts, run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")
