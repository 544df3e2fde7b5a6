"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

The result is exact (up to 64-bit hashes): two documents are in one group if and
only if a chain of pairs at or above the similarity joins them.

1. Documents with equal shingle sets become one node, so exact copies cost nothing more.
2. Two sets as similar as asked share a shingle among the first few of each, in any order
   common to all documents. Frequent shingles are put last in that order, so that passages
   shared by many documents bring few of them together. Nodes that share such a shingle are candidates,
   unless their sizes alone rule out that similarity; in a large corpus most shared shingles are chance.
3. The shingles of a group of near copies bring the same nodes together again and again. Each shingle is
   therefore replaced by one of its nodes, its leader, picked by a hash: the nodes under a leader are searched once.
4. The search uses a count-vector R-tree. A set's hashes are dealt into groups, and the numbers per group are
   a point. The summed minima of two points' coordinates bound the overlap of their sets, and those of a point
   and a tree node's largest coordinates bound it for every set below.
5. It is made three times, with more data on fewer nodes: small points find the nodes that have anything near
   them, larger points put these into clusters, and inside a cluster surviving pairs are verified on their whole
   shingle sets. A set is moved once, to its cluster. Pairs that earlier ones have joined already are left out, so
   a search returns at most one link per node and not the pairs it has looked at.
6. A leader or cluster with many nodes is first searched in blocks that all contain one of them, which joins most
   near copies. Only nodes that are still apart then meet across blocks.

Defined cases: a null text and one without words have no shingles and are linked with
nothing; a text with fewer words than a shingle is one shingle; repeated rows each get a row; documents
without an id are linked like others, and a group of nothing else has no ``component_id``; extra columns
are not read; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.column_batches import Columns, map_columns, map_group
from paddock.llm.components import connected_components, gathered
from paddock.llm.shingles import shingle_set
from paddock.sources.workspace import cut_lineage

COORDINATES = 128
FINE_COORDINATES = 2048  # of the larger points
LEAF = 32  # points below a node of the tree
BLOCK = 1024  # nodes of one leader that are compared with as many others at a time
FREQUENT = 1 << 17  # shingles put last in the order; any order gives the same result
BROADCAST_IDS = 4_000_000  # at most 32 MB
BROADCAST_PLACES = 500_000  # at most 40 MB


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _node(hashes: np.ndarray) -> int:
    digest = xxh3_64_intdigest(hashes.tobytes())
    return digest - (1 << 64) if digest >> 63 else digest


def _point(hashes: np.ndarray, coordinates: int = COORDINATES) -> bytes:
    """Numbers of hashes per group, each up to 255; what is above that follows from the set's size."""
    return np.minimum(np.bincount(hashes % np.uint64(coordinates), minlength=coordinates), 255).astype(np.uint8).tobytes()


def _points(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)


def _overlap_bound(x: np.ndarray, over_x: np.ndarray, y: np.ndarray, over_y: np.ndarray) -> np.ndarray:
    """Most hashes that sets at points ``x`` and ``y`` can share; ``over_x`` and ``over_y`` are the numbers above 255 a group."""
    return np.minimum(x, y).sum(axis=1, dtype=np.int64) + np.minimum(over_x, over_y)


def _describe(words: int):
    """Nodes of all documents, and the shingles that are frequent in a batch."""

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            nodes = [_node(s) if len(s) else None for s in sets]
            yield {"doc_id": batch["doc_id"], "node": nodes, "n": [len(s) for s in sets], "point": [_point(s) for s in sets]}
            different = {node: s for node, s in zip(nodes, sets) if node is not None}
            if different:
                tokens, times = np.unique(np.concatenate(list(different.values())), return_counts=True)
                often = times >= max(3, len(different) // 500)
                yield {"doc_id": [None] * int(often.sum()), "token": _signed(tokens[often]).tolist(), "times": times[often].tolist()}

    return run


def _first_shingles(words: int, part: int, whole: int, frequent: np.ndarray):
    """``token, node, n`` for the shingles that a set must share one of with any similar set."""
    tokens, ranks = np.sort(frequent), np.argsort(frequent)

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        seen: set[int] = set()
        for batch in batches:
            found, nodes, sizes = [], [], []
            for text in batch["text"]:
                s = shingle_set(text, words)
                node = _node(s)
                if not len(s) or node in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
                    s = s[np.argsort(np.where(tokens[at] == s, ranks[at] + 1, 0), kind="stable")]
                first = s[: len(s) + (-part * len(s)) // whole + 1]
                found.append(_signed(first))
                nodes.append(np.full(len(first), node))
                sizes.append(np.full(len(first), len(s), dtype=np.int32))
            if found:
                yield {"token": np.concatenate(found), "node": np.concatenate(nodes), "n": np.concatenate(sizes)}

    return run


def _led(first: DataFrame, part: int, whole: int) -> DataFrame:
    """``leader, node`` of the nodes that share a token with others of a size at which they may be similar.

    Sorted by size, a token's nodes fall apart where the next one is too large for the one before it.
    """
    of_token = Window.partitionBy("token")
    shared = first.withColumn("several", F.min("node").over(of_token) < F.max("node").over(of_token)).where("several")
    by_size = of_token.orderBy("n")
    apart = F.coalesce(F.lag("n").over(by_size) * F.lit(whole) < F.col("n") * F.lit(part), F.lit(False)).cast("int")
    runs = shared.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_size))
    of_run = Window.partitionBy("token", "run")
    return (
        runs.withColumn("leader", F.min(F.struct(F.xxhash64("node"), "node")).over(of_run)["node"])
        .withColumn("several", F.min("node").over(of_run) < F.max("node").over(of_run))
        .where("several").select("leader", "node").distinct()
    )


def _near(rows: Columns, root: np.ndarray, part: int, whole: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each right row with the left rows of its leader that may be similar and have another root, likeliest first.

    Found with a tree over the left points. ``root`` may change in between.
    """
    leader, n = (np.array(rows[c], dtype=np.int64) for c in ("leader", "n"))
    points = _points(rows["point"])
    over = n - points.sum(axis=1, dtype=np.int64)
    left = np.flatnonzero(rows["as_left"])
    if not len(left):
        return
    # Packing by size, then by the first coordinates, keeps similar points of a leader together.
    left = left[np.lexsort((points[left, 1], points[left, 0] // 4, n[left] // 8, leader[left]))]
    # A leaf ends after LEAF points and where the leader changes.
    begins = np.concatenate([[True], leader[left[1:]] != leader[left[:-1]]])
    since = np.arange(len(left)) - np.maximum.accumulate(np.where(begins, np.arange(len(left)), 0))
    starts = np.flatnonzero(since % LEAF == 0)
    ends = np.append(starts[1:], len(left))
    most, most_over = np.maximum.reduceat(points[left], starts), np.maximum.reduceat(over[left], starts)
    smallest, leaf_leader = np.minimum.reduceat(n[left], starts), leader[left[starts]]
    for i in np.flatnonzero(rows["as_right"]):
        low, high = np.searchsorted(leaf_leader, leader[i], "left"), np.searchsorted(leaf_leader, leader[i], "right")
        # whole * overlap >= part * union, with the union as both sizes less the overlap
        bound = _overlap_bound(most[low:high], most_over[low:high], points[i], over[i])
        for leaf in low + np.flatnonzero((part + whole) * bound >= part * (smallest[low:high] + n[i])):
            below = left[starts[leaf] : ends[leaf]]
            below = below[root[below] != root[i]]
            bound = _overlap_bound(points[below], over[below], points[i], over[i])
            spare = (part + whole) * bound - part * (n[below] + n[i])
            below = below[np.argsort(-spare, kind="stable")][: np.count_nonzero(spare >= 0)]
            if len(below):
                yield i, below


def _promising(part: int, whole: int):
    """``leader, node`` for the nodes that have anything near them."""

    def run(rows: Columns) -> Columns:
        node, found = np.array(rows["node"], dtype=np.int64), np.zeros(len(rows["node"]), bool)
        for i, below in _near(rows, node, part, whole):
            found[i] = found[below] = True
        return {"leader": np.array(rows["leader"], dtype=np.int64)[found], "node": node[found]}

    return run


def _search(part: int, whole: int, verify: bool):
    """Links, as nodes ``a, b``, that join different components; without ``verify`` the larger points decide."""

    def run(rows: Columns) -> Columns:
        root, n, links = np.array(rows["comp"], dtype=np.int64), np.array(rows["n"], dtype=np.int64), {"a": [], "b": []}
        fine = _points(rows["fine"])
        over = n - fine.sum(axis=1, dtype=np.int64)

        def similar(i: int, j: int) -> bool:
            x, y = (np.frombuffer(rows["shingles"][k], np.uint64) for k in (i, j))
            both = len(np.intersect1d(x, y, assume_unique=True))
            return whole * both >= part * (len(x) + len(y) - both)

        for i, below in _near(rows, root, part, whole):
            bound = _overlap_bound(fine[below], over[below], fine[i], over[i])
            below = below[(part + whole) * bound >= part * (n[below] + n[i])]
            while len(below):
                j, below = below[0], below[1:]
                if not verify or similar(i, j):
                    links["a"].append(rows["node"][i])
                    links["b"].append(rows["node"][j])
                    root[root == root[j]] = root[i]
                    below = below[root[below] != root[i]]
        return links

    return run


def _shingle_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node, n, point, fine, shingles`` of the ``wanted`` nodes, from the texts of one document each.

    The sets are written where they are made. Documents that share an id may add other nodes or one twice.
    """
    chosen, _ = gathered(nodes.join(wanted, "node").select("node", "doc_id"))
    ids, unnamed = chosen.select("doc_id").where("doc_id is not null"), chosen.where("doc_id is null")
    texts = docs.select("doc_id", "text")

    def sets(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            found = [s for s in (shingle_set(t, words) for t in batch["text"]) if len(s)]
            yield {
                "node": [_node(s) for s in found], "n": [len(s) for s in found], "point": [_point(s) for s in found],
                "fine": [_point(s, FINE_COORDINATES) for s in found], "shingles": [s.tobytes() for s in found],
            }

    def described(some: DataFrame) -> DataFrame:
        return map_columns(some, sets, "node long, n long, point binary, fine binary, shingles binary")

    found = described(texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi"))
    if not unnamed.isEmpty():
        found = found.unionByName(described(texts.where("doc_id is null")).join(unnamed, "node", "left_semi").dropDuplicates(["node"]))
    return cut_lineage(found)


def near_duplicate_groups(docs: DataFrame, words: int = 5, part: int = 80, whole: int = 100) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; linked means ``whole * overlap >= part * union``.

    ``component_id`` is the smallest ``doc_id`` of the document's group.
    """
    doc_id = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text")
    described = cut_lineage(map_columns(
        texts, _describe(words), f"doc_id {doc_id}, node long, n long, point binary, token long, times long"
    ))
    members = described.where("token is null").select("doc_id", "node", "n", "point")
    nodes = cut_lineage(members.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("point").alias("point")
    ))
    often = described.where("token is not null").groupBy("token").agg(F.sum("times").alias("times"))
    often = sorted(often.orderBy(F.desc("times"), "token").limit(FREQUENT).collect(), key=lambda r: (r["times"], r["token"]))
    frequent = np.array([r["token"] for r in often], dtype=np.int64).view(np.uint64)

    first = map_columns(texts.select("text"), _first_shingles(words, part, whole, frequent), "token long, node long, n int")
    led, _ = gathered(_led(first, part, whole))
    # Most nodes have nothing near them; only the others' sets are made.
    sized, tasks = _sized(led)
    points = _in_blocks(sized, tasks).join(nodes.select("node", "n", "point"), "node")
    near = map_group(points.groupBy("task", "i", "j"), _promising(part, whole), "leader long, node long")
    near, _ = gathered(near.unionByName(sized.where(F.col("all") > BLOCK).select("leader", "node")).distinct())
    sets = _shingle_sets(docs, nodes, near.select("node").distinct(), words)
    clusters = _joined(near, sets.drop("shingles"), _search(part, whole, verify=False))
    roots = _joined(clusters.select(F.col("root").alias("leader"), "node"), sets, _search(part, whole, verify=True))

    grouped = nodes.select("node", "doc_id").join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = grouped.join(smallest, "root").select("node", "component_id")
    return members.join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _sized(led: DataFrame) -> tuple[DataFrame, int]:
    """``led`` with the number of nodes of each leader, and the tasks that small leaders are dealt to."""
    return led.join(gathered(led.groupBy("leader").agg(F.count("*").alias("all")))[0], "leader"), 1 + led.count() // BLOCK


def _joined(led: DataFrame, sets: DataFrame, search: Callable[[Columns], Columns]) -> DataFrame:
    """``node, root`` of all nodes that ``search`` links to another one of the same leader."""

    def links(dealt: DataFrame) -> DataFrame:
        few = F.broadcast(dealt) if dealt.count() <= BROADCAST_PLACES else dealt  # then the sets move once, to their groups
        return gathered(map_group(few.join(sets, "node").groupBy("task", "i", "j"), search, "a long, b long"))[0]

    sized, tasks = _sized(led)
    found = links(_in_blocks(sized, tasks))
    roots = connected_components(found)
    large = sized.where(F.col("all") > BLOCK)
    if large.isEmpty():
        return roots
    placed = large.join(roots, "node", "left").select("leader", "node", F.coalesce("root", "node").alias("comp"))
    return connected_components(found.unionByName(links(_across_blocks(gathered(placed)[0]))))


def _in_blocks(led: DataFrame, tasks: int) -> DataFrame:
    """Each leader's nodes in blocks, with the leader in every one of them. Small leaders share a task, a large one has its own."""
    blocks = F.ceil(F.col("all") / BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("node"), blocks).cast("int"))
    everywhere = F.sequence(F.lit(0), blocks - 1)
    both = F.lit(True)
    return led.select(
        F.when(F.col("all") > BLOCK, F.col("leader")).otherwise(F.pmod(F.xxhash64("leader"), F.lit(tasks))).alias("task"), "leader", "node", F.col("node").alias("comp"), both.alias("as_left"), both.alias("as_right"),
        F.explode(F.when(F.col("node") == F.col("leader"), everywhere).otherwise(own)).alias("i"), F.lit(0).alias("j"),
    )


def _across_blocks(placed: DataFrame) -> DataFrame:
    """Nodes of large leaders, dealt so that all that are in different components meet.

    Each leader's largest component is compared with its other nodes, and those with each other.
    """
    sizes = placed.groupBy("leader", "comp").count().groupBy("leader").agg(
        F.max(F.struct("count", "comp"))["comp"].alias("main"), F.sum("count").alias("all"),
        (F.sum("count") - F.max("count")).alias("others"),
    ).where("others > 0")
    spot = F.xxhash64("node")
    i, j = F.pmod(spot, "lefts").cast("int"), F.pmod(spot, "rights").cast("int")

    def cell(as_left: bool, i: Column, j: Column) -> Column:
        return F.struct(F.lit(as_left).alias("as_left"), F.lit(not as_left).alias("as_right"), i.alias("i"), j.alias("j"))

    zero = F.lit(0)
    as_left = F.transform(F.sequence(zero, F.col("rights") - 1), lambda other: cell(True, i, other))
    as_right = F.transform(F.sequence(zero, F.col("lefts") - 1), lambda other: cell(False, other, j))
    return placed.join(sizes, "leader").select(
        "leader", "node", "comp", (F.col("comp") != F.col("main")).alias("other"), F.col("leader").alias("task"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("lefts"), F.ceil(F.col("others") / BLOCK).cast("int").alias("rights"),
    ).select("task", "leader", "node", "comp", F.inline(F.when(F.col("other"), F.concat(as_left, as_right)).otherwise(as_left)))
