"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns several points (virtual nodes) of a ring of cells. A document
hashes to a cell and goes to the next virtual node clockwise. Every shard has a
fixed capacity; documents that meet a full shard continue clockwise to the next
one with room, after every shard has taken its own. The capacities add up to the number of documents, so the row
counts of any two shards differ by at most one, and only overflowing documents
leave the shard their hash names.

Only the number of documents in each cell reaches the driver: ``cells``
numbers, however large the corpus. The walk over them says which ranks of
a cell go to which shard. Everything else is DataFrame work on a few small
columns; texts are read once and never shuffled.

Defined cases: a null text has no bytes and the checksum of the empty string;
null and repeated ids are placed by their hash like any other; an
empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_OVERHEAD = 16


def _places(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring: ``(cell, first rank, end rank, shard, slot of the first rank)`` for each run of documents."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs = []

    def place(cell: int, rank: int, node: int) -> int:
        shard = nodes[node][1]
        taken = min(counts[cell] - rank, room[shard] - used[shard])
        if taken:
            runs.append((cell, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    overflow, positions = [], [cell for cell, _ in nodes]
    for cell in sorted(counts):
        node = bisect_left(positions, cell) % len(nodes)
        if (rank := place(cell, 0, node)) < counts[cell]:
            overflow.append((cell, rank, node))

    onward = list(range(len(nodes)))  # past nodes known to be full
    for cell, rank, node in overflow:
        while rank < counts[cell]:
            passed = []
            while used[nodes[node][1]] == room[nodes[node][1]]:
                passed.append(node)
                node = onward[node] if onward[node] != node else (node + 1) % len(nodes)
            for p in passed:
                onward[p] = node
            rank = place(cell, rank, node)
    return runs


def shard_documents(docs: DataFrame, shards: int = 40, virtual_nodes: int = 64, cells: int = 1 << 14) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document; slots count from 0 in each shard."""
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(cells)).cast("int")
    counts = {r["cell"]: r["count"] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    ring = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(cells)).cast("int").alias("cell"), F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard")
    )
    nodes = sorted((r["cell"], r["shard"]) for r in ring.collect())
    runs = spark.createDataFrame(
        _places(counts, nodes, shards), "ring_cell int, first_rank long, end_rank long, shard int, first_slot long"
    )

    text = F.coalesce("text", F.lit(""))
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "text_crc32", "size")
    ranked = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), cell.alias("cell"),
    ).withColumn("rank", F.row_number().over(order) - 1)
    # At most cells + shards runs.
    here = (F.col("cell") == F.col("ring_cell")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(runs), here).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
