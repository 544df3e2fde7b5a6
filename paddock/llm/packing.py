"""Pack tokenized documents into fixed windows that follow a target mixture of sources.

Documents are dealt evenly over the tasks. Each task keeps one queue per source
and fills its windows by deficit round-robin: every round credits each waiting
source with its share of a packet, and a source sends packets of its next
document while its credit covers them. Credit that is left when a window is full
is carried to later windows. A task stops filling when sources run short of their
shares. What it then has too much of goes on to a second pass in pieces, which are
dealt to groups of bounded size; there they meet the surplus of the other tasks, and
each group is packed in its own proportions, so that no source is left over alone.
What is then left of a window is cut into
sequences whose lengths are powers of two, so no sequence needs padding.

Defined cases: a null text counts as empty and is only its end token; a null
source counts as the source with the empty name; repeated rows are packed each on their own; extra
columns are not read; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.column_batches import Columns, map_columns, map_group
from paddock.llm.word_cache import WordTokenizer
from paddock.sources.workspace import cut_lineage

KNOWN_SHARES = 1 << 16  # sources whose shares are sent to the tasks; the others' follow from a task's own documents
PACKET = 256
GROUP_TOKENS = 1 << 21  # about, in each group of the second pass
SHORT = 1 / 16  # of a window may be missing from sources that have run short
MIXED_WINDOWS = 512  # windows' worth of tokens that wait in the queues before they are filled
TEXTS = 1000  # that are held as Python strings at a time
SECOND_PASS = 1 << 61  # first sequence id of the second pass

PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]


@lru_cache(maxsize=2)
def tokenizer_for(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class WindowFiller:
    """Deficit round-robin over source queues. Queue entries are ``[doc_id, start, ids, doc_tokens, source]``."""

    def __init__(self, shares: Mapping[str, float], window: int, first_sequence: int):
        self.shares, self.window, self.sequence = shares, window, first_sequence
        self.queues: dict[str, deque] = defaultdict(deque)
        self.held: dict[str, int] = defaultdict(int)  # tokens waiting in each queue
        self.waiting = 0
        self.rows: list[tuple] = []
        # Time runs in tokens of all sources. A queue's credit is what its share makes of the time since ``spent``.
        self.now = 0.0
        self.spent: dict[str, float] = defaultdict(float)
        self.due: list[tuple[float, str]] = []  # heap: when a queue's credit covers its next packet

    def add(self, queue: str, entry: list) -> None:
        if not self.queues[queue]:
            self.spent[queue] = max(self.spent[queue], self.now)
        self.queues[queue].append(entry)
        self.held[queue] += len(entry[2]) // 4
        self.waiting += len(entry[2]) // 4

    def _share(self, queue: str) -> float:
        return max(self.shares.get(queue, 0.0), 1e-9)

    def _next(self, queue: str) -> tuple[float, str]:
        return self.spent[queue] + min(PACKET, len(self.queues[queue][0][2]) // 4) / self._share(queue), queue

    def _begin(self) -> None:
        """Line the waiting queues up by their present shares."""
        self.due = [self._next(q) for q, entries in self.queues.items() if entries]
        heapify(self.due)

    def _send(self, queue: str, most: int, offset: int) -> int:
        entry = self.queues[queue][0]
        doc_id, start, ids, doc_tokens, source = entry
        length = min(most, len(ids) // 4)
        self.rows.append((doc_id, start, length, zlib.crc32(ids[: 4 * length]), doc_tokens, self.sequence, offset, source))
        if length * 4 == len(ids):
            self.queues[queue].popleft()
        else:
            entry[1], entry[2] = start + length, memoryview(ids)[4 * length :]
        self.held[queue] -= length
        self.waiting -= length
        return length

    def fill(self, size: int) -> None:
        """Fill one sequence of ``size`` tokens; at least as many are waiting."""
        filled = 0
        while filled < size:
            _, queue = heappop(self.due)
            self.now = max(self.now, self.spent[queue])
            sent = self._send(queue, min(PACKET, size - filled), filled)
            self.spent[queue] += sent / self._share(queue)
            filled += sent
            if self.queues[queue]:
                heappush(self.due, self._next(queue))
        self.sequence += 1

    def fill_windows(self) -> None:
        """Fill windows while the sources hold their shares of one."""
        self._begin()
        while self.waiting >= self.window:
            held = {q: n for q, n in self.held.items() if n}
            there = sum(min(self.shares.get(q, 0.0) * self.window, n) for q, n in held.items())
            if there < (1 - SHORT) * self.window:
                break
            self.fill(self.window)

    def surplus(self) -> list[tuple]:
        """Take all that waits, as ``(doc_id, start, ids, doc_tokens, source, queue)`` of a window's length at most."""
        size, out = 4 * self.window, []
        for queue, entries in self.queues.items():
            for doc_id, start, ids, doc_tokens, source in entries:
                out += [(doc_id, start + at // 4, bytes(ids[at : at + size]), doc_tokens, source, queue) for at in range(0, len(ids), size)]
            entries.clear()
        self.held.clear()
        self.waiting = 0
        return out

    def fill_rest(self) -> None:
        """Pack all that waits in its own proportions; the last sequences have 1024, 512, 256 ... tokens, each length at most once."""
        self.shares = {q: n / max(1, self.waiting) for q, n in self.held.items()}
        self._begin()
        while self.waiting >= self.window:
            self.fill(self.window)
        while self.waiting:
            self.fill(1 << (self.waiting.bit_length() - 1))

    def taken(self) -> Columns:
        rows, self.rows = self.rows, []
        return {name: [r[i] for r in rows] for i, name in enumerate(PIECES)}


def source_shares(docs: DataFrame) -> dict[str, float]:
    """Each source's share of all text, in bytes, for the ``KNOWN_SHARES`` largest."""
    sizes = docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("q")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("bytes")
    )
    total = sizes.agg(F.sum("bytes")).first()[0] or 1
    return {r["q"]: r["bytes"] / total for r in sizes.orderBy(F.desc("bytes"), "q").limit(KNOWN_SHARES).collect()}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
    shares: Mapping[str, float] | None = None, tasks: int | None = None,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``shares`` is the target mixture by source; by default the corpus's own. ``window`` is a power of two.
    """
    in_bytes = not shares
    shares = dict(shares or source_shares(docs))
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_id = dict(docs.dtypes)["doc_id"]
    end = np.array([end_id], dtype="<u4").tobytes()
    pieces = (
        f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
    )
    others = max(0.0, 1.0 - sum(shares.values()))

    def pack(batches: Iterator[Columns]) -> Iterator[Columns]:
        task, tokenizer = TaskContext.get().partitionId(), tokenizer_for(tokenizer_path)
        filler = WindowFiller(shares, window, task << 32)
        tokens, size = defaultdict(int), defaultdict(int)

        def fill_windows() -> None:
            if in_bytes:  # the documents so far tell how many tokens a source's bytes make
                rest = sum(n for q, n in size.items() if q not in shares)
                known = shares | {q: others * n / rest for q, n in size.items() if q not in shares}
                made = {q: share * (tokens[q] / size[q] if q in size else 0.25) for q, share in known.items()}
                total = sum(made.values()) or 1
                filler.shares = {q: n / total for q, n in made.items()}
            filler.fill_windows()

        for batch in batches:
            encoded = tokenizer.encode_all(text or "" for text in batch["text"])
            for i, text, source, ids in zip(batch["doc_id"], batch["text"], batch["source"], encoded):
                ids += end
                tokens[source] += len(ids) // 4
                size[source] += len((text or "").encode()) + 1
                filler.add(source, [i, 0, ids, len(ids) // 4, source])
                if filler.waiting >= MIXED_WINDOWS * window:
                    fill_windows()
                    yield filler.taken()
                    if filler.waiting >= MIXED_WINDOWS * window // 2:
                        yield from handed_on(filler)
        fill_windows()
        yield filler.taken()
        yield from handed_on(filler)

    def handed_on(filler: WindowFiller) -> Iterator[Columns]:
        rest = filler.surplus()
        for at in range(0, len(rest), 1000):
            yield {name: [r[i] for r in rest[at : at + 1000]] for i, name in enumerate(("doc_id", "start", "ids", "doc_tokens", "source", "queue"))}

    def pack_rest(rows: Columns) -> Columns:
        filler = WindowFiller(shares, window, SECOND_PASS + (rows["group"][0] << 32))
        for queue, *entry in zip(rows["queue"], *(rows[c] for c in ("doc_id", "start", "ids", "doc_tokens", "source"))):
            filler.add(queue, entry)
        filler.fill_rest()
        return filler.taken()

    dealt = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    dealt = dealt.repartition(tasks, F.monotonically_increasing_id())
    packed = cut_lineage(map_columns(dealt, pack, f"{pieces}, ids binary, queue string", rows=TEXTS))
    surplus = packed.where("ids is not null")
    tokens = surplus.agg(F.sum(F.octet_length("ids") / 4)).first()[0] or 0
    group = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(int(tokens // GROUP_TOKENS) + 1))
    rest = map_group(surplus.withColumn("group", group).groupBy("group"), pack_rest, pieces)
    return packed.where("ids is null").select(PIECES).unionByName(rest)
