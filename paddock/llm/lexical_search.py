"""Ranked lexical search: the best documents for each item of a fixed list of questions or passages.

Documents are compared by what the score can see of them, which is far less than their text:

1. Only the words of the items matter. A document is cut down to a bag: how often each of these
   words occurs, and its length as the score counts it.
2. Documents with the same bag are a class. They are brought together by a hash of the bag and
   told apart by the bag itself.
3. Each class is scored once, in blocks, against all items by one matrix product.
4. The classes' documents take the ranks in ascending order of their ids. A class needs at most
   as many of them as there are ranks, so no task gathers a large class.

The score of a document is the sum over an item's words of ``weight * saturation``, in whole numbers:
rare words weigh more, and repeats count less the longer the document is. See :func:`weight` and
:func:`saturation`.

Items are searched for in blocks of about ``ITEMS``; what is broadcast are the words of one block.

Defined cases: null texts and texts without words are found by nothing and don't count in the statistics;
documents without an id count in the statistics but can't be named by a result; items without words
find nothing; repeated documents and items are each ranked; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from paddock.llm.column_batches import Columns, map_columns
from paddock.sources.workspace import cut_lineage

ITEMS = 1024  # searched for at a time
CLASSES = 256  # scored by one product
SCALE = 1_000_000_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z lose their case.
_SPLIT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_SPLIT).split()


def weight(documents: int, holding: int) -> int:
    """How much a word counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturation(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What repeats of a word add in a document of relative ``length`` (100: average)."""
    return SCALE * times // (1000 * times + 8 * length)


@dataclass
class Vocabulary:
    """The words of a block of items and the corpus's statistics of them."""

    ids: dict[bytes, int]
    holds: np.ndarray  # words x items, 1 where the item has the word
    documents: int = 0
    all_words: int = 0
    weights: np.ndarray | None = None


def _vocabulary(items: Sequence[Row]) -> Vocabulary:
    bags = [set(words(r["text"])) for r in items]
    ids = {w: i for i, w in enumerate(sorted(set().union(*bags)))}
    holds = np.zeros((len(ids), len(items)))
    for item, bag in enumerate(bags):
        holds[[ids[w] for w in bag], item] = 1
    return Vocabulary(ids, holds)


def _statistics(docs: DataFrame, known: Vocabulary) -> Vocabulary:
    """``known`` with word weights from all documents."""
    ids = known.ids

    def count(batches: Iterator[Columns]) -> Iterator[Columns]:
        found, documents, total = np.zeros(len(ids), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                bag = words(text)
                documents += bool(bag)
                total += len(bag)
                found[[ids[w] for w in set(bag) if w in ids]] += 1
        held = np.flatnonzero(found)
        yield {"word": [-2, -1, *held.tolist()], "n": [documents, total, *found[held].tolist()]}

    counts = {r["word"]: r["n"] for r in map_columns(docs.select("text"), count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    documents = counts.get(-2, 0)
    weights = np.array([weight(documents, counts.get(i, 0)) for i in range(len(ids))], np.int64)
    return Vocabulary(ids, known.holds, documents, counts.get(-1, 0), weights)


def _bags(known: Vocabulary):
    ids, documents, all_words = known.ids, known.documents, known.all_words

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            out: Columns = {"doc_id": [], "length": [], "bag": []}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                bag = Counter(ids[w] for w in found if w in ids)
                if bag:
                    out["doc_id"].append(doc_id)
                    out["length"].append(10 + 90 * len(found) * documents // all_words)
                    out["bag"].append(np.array(sorted(bag.items()), np.uint32).tobytes())
            yield out

    return run


def _best(known: Vocabulary, k: int):
    """The ``k`` best documents of a task for every item, from the scores of their classes."""
    holds, weights = known.holds, known.weights

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        best: list[list[tuple[int, int]]] = [[] for _ in range(holds.shape[1])]  # negative score, doc_id
        least = np.ones(len(best))  # the score that a class must reach
        for batch in batches:
            for start in range(0, len(batch["bag"]), CLASSES):
                lengths, bags, members = (batch[c][start : start + CLASSES] for c in ("length", "bag", "members"))
                bags = [np.frombuffer(b, np.uint32).reshape(-1, 2).astype(np.int64) for b in bags]
                at = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
                word, times = np.concatenate(bags).T
                seen = np.zeros((len(bags), len(weights)))
                seen[at, word] = weights[word] * saturation(times, np.array(lengths, np.int64)[at])
                scores = seen @ holds  # exact: whole numbers far below 2**53
                for item in np.flatnonzero((scores >= least).any(axis=0)):
                    for c in np.flatnonzero(scores[:, item] >= least[item]):
                        best[item] += [(-int(scores[c, item]), doc_id) for doc_id in members[c]]
                    best[item] = sorted(best[item])[:k]
                    if len(best[item]) == k:
                        least[item] = -best[item][-1][0]
        found = [(item, -score, doc_id) for item, docs in enumerate(best) for score, doc_id in docs]
        yield {c: [row[i] for row in found] for i, c in enumerate(("item", "score", "doc_id"))}

    return run


def _search(docs: DataFrame, items: Sequence[Row], k: int) -> DataFrame:
    kind = dict(docs.dtypes)["doc_id"]
    known = _statistics(docs, _vocabulary(items))
    bags = map_columns(docs.where("doc_id is not null"), _bags(known), f"doc_id {kind}, length long, bag binary")
    same = ["hash", "length", "bag"]
    # Spark applies the limit before the shuffle too, so that a large class leaves few rows.
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    few = bags.withColumn("hash", F.xxhash64("length", "bag")).withColumn("nth", nth).where(F.col("nth") <= k)
    classes = few.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    return map_columns(classes.select("length", "bag", "members"), _best(known, k), f"item int, score long, doc_id {kind}")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents with a score above 0.

    Equal scores are ranked by ascending ``doc_id``. ``docs`` has ``doc_id`` and ``text``, ``items`` has
    ``item_id`` and ``text``.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    listed = cut_lineage(items.select("item_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row")))
    blocks = max(1, -(-listed.count() // ITEMS))
    found = []
    for i in range(blocks):
        of_block = listed.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == i).collect()
        rows = docs.sparkSession.createDataFrame([(at, r["row"]) for at, r in enumerate(of_block)], "item int, row long")
        found.append(_search(docs, of_block, k).join(F.broadcast(rows), "item").drop("item"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(listed.select("item_id", "row"), "row").select("item_id", "rank", "doc_id", "score")
