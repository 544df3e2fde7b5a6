"""A Merkle manifest of a dataset: one root hash that proves every row, and a short proof for each.

Rows are hashed to leaves. The leaves of each part (a source, say) form a tree in which every
``FANOUT`` consecutive nodes have a parent, and the roots of the parts form another such tree,
whose root stands for the dataset.

The trees are kept as a log of nodes in postorder, the order in which they are completed:

* Leaves are dealt to builders in aligned blocks of ``FANOUT ** LEVELS``. A builder appends each node
  to its block's part of the log as soon as the node's children are there, so it only ever holds
  one unfinished run per level. The blocks' own roots are the leaves of the next tier of blocks.
* The place of a node in such a log follows from its level, its index and the sizes of the complete
  subtrees before it (:func:`place`). A proof reads its siblings at these places, without a search.

No task holds more than a block at a time, however many rows a part has, and small parts share tasks.

Defined cases: rows without a part form a part of their own, which comes first, and so do rows without
an id within a part; rows that share an id are ordered by their hashes; equal rows each get a leaf;
columns that aren't named don't count; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.column_batches import Columns, map_columns
from paddock.sources.workspace import cut_lineage

FANOUT = 3
LEVELS = 6  # a block has up to 729 leaves
DIGEST = 64  # characters of a hash in the log


def row_digest(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _nodes(leaves: int, level: int) -> int:
    """How many nodes of a level cover that many leaves."""
    return -(-leaves // FANOUT**level)


@lru_cache(1 << 16)
def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree of ``leaves`` leaves holds the ``index``-th node of ``level``, counted from 0.

    Before it come all nodes up to its level that cover leaves up to its last one, and the nodes
    above its level that were complete before that leaf.
    """
    last = min((index + 1) * FANOUT**level, leaves)
    found = sum(_nodes(last, below) for below in range(level + 1)) - 1
    above = level + 1
    while FANOUT**above < last:
        found += (last - 1) // FANOUT**above
        above += 1
    return found


def _height(leaves: int, whole: bool) -> int:
    """Levels above the leaves of a block; a block that isn't a ``whole`` tree reaches the full height."""
    height = 0
    while whole and FANOUT**height < leaves:
        height += 1
    return height if whole else LEVELS


def append_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes above and at ``leaves`` in the order of their completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, _hash(*run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):  # the last run of a level may be short
        if waiting[level]:
            close(level)
    return log


def siblings(log: str, index: int, leaves: int, height: int) -> tuple[list[str], list[str]]:
    """Per level, the hashes to the left and to the right of the path from a leaf to the top of ``log``."""
    lefts, rights = [], []
    for level in range(height):
        first = index - index % FANOUT
        run = range(first, min(first + FANOUT, _nodes(leaves, level)))
        found = [log[DIGEST * at : DIGEST * (at + 1)] for at in (place(level, i, leaves) for i in run)]
        lefts.append("".join(found[: index - first]))
        rights.append("".join(found[index - first + 1 :]))
        index //= FANOUT
    return lefts, rights


def fold(leaf: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda node, pair: _hash(pair[0], node, pair[1]), zip(lefts, rights), leaf)


@dataclass
class Forest:
    """Logs of one tree per ``tree``; ``tiers`` go from the leaves' blocks upwards."""

    tiers: list[DataFrame]  # tree, block, blocks, leaves, log, top
    roots: DataFrame  # tree, tier, root


def _numbered(rows: DataFrame, part: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, the place within the part from 0, and ``n``, the part's rows.

    A range partitioning spreads a large part over many tasks; only a count per part and range is summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in (part, *order)]
    ranged = rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    placed = cut_lineage(ranged.sortWithinPartitions(*keys).withColumn("__id", F.monotonically_increasing_id()))
    placed = placed.withColumn("__range", F.shiftright("__id", 33))
    counts = placed.groupBy(F.col("__range").alias("__of"), F.col(part).alias("__part")).agg(F.count("*").alias("c"), F.min("__id").alias("first"))
    of_part = Window.partitionBy("__part")  # at most a row per range
    earlier = of_part.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "__of", "__part", F.sum("c").over(of_part).alias("n"), (F.coalesce(F.sum("c").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    joined = placed.join(starts, (F.col("__range") == F.col("__of")) & F.col(part).eqNullSafe(F.col("__part")))
    return joined.withColumn("at", F.col("__id") + F.col("shift")).drop("__id", "__range", "__of", "__part", "shift")


def _dealt(rows: DataFrame) -> DataFrame:
    """Each block's rows together and in order; many blocks share a task."""
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def _build(batches: Iterator[Columns]) -> Iterator[Columns]:
    key, leaves = None, []

    def segment() -> Columns:
        tree, block, n = key
        blocks = _nodes(n, LEVELS)
        log = append_nodes(leaves, _height(len(leaves), blocks == 1))
        row = {"tree": tree, "block": block, "blocks": blocks, "leaves": len(leaves), "log": "".join(log), "top": log[-1]}
        return {c: [v] for c, v in row.items()}

    for batch in batches:
        for *now, node in zip(batch["tree"], batch["block"], batch["n"], batch["node"]):
            if now != key:
                if leaves:
                    yield segment()
                key, leaves = now, []
            leaves.append(node)
    if leaves:
        yield segment()


def build_forest(leaves: DataFrame) -> Forest:
    """Log all trees over ``leaves`` (``tree, at, n, node``)."""
    kind = dict(leaves.dtypes)["tree"]
    most = leaves.agg(F.max("n")).first()[0] or 0
    tiers, items = [], leaves
    while True:
        blocks = items.select("tree", F.floor(F.col("at") / FANOUT**LEVELS).cast("long").alias("block"), "at", "n", "node")
        built = map_columns(_dealt(blocks), _build, f"tree {kind}, block long, blocks long, leaves long, log string, top string")
        tiers.append(cut_lineage(built))
        most = _nodes(most, LEVELS)
        if most <= 1:
            break
        items = tiers[-1].where("blocks > 1").select("tree", F.col("block").alias("at"), F.col("blocks").alias("n"), F.col("top").alias("node"))
    roots = [t.where("blocks = 1").select("tree", F.lit(i).alias("tier"), F.col("top").alias("root")) for i, t in enumerate(tiers)]
    return Forest(tiers, reduce(DataFrame.unionByName, roots))


def _paths(kind: str) -> Callable[[Iterator[Columns]], Iterator[Columns]]:
    """Siblings up to the root for every leaf of the blocks, given those of the blocks' tops."""

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for tree, blocks, block, n, log, lefts, rights in zip(*(batch[c] for c in ("tree", "blocks", "block", "leaves", "log", "lefts", "rights"))):
                found = [siblings(log, i, n, _height(n, blocks == 1)) for i in range(n)]
                yield {
                    "tree": [tree] * n, "block": [block * FANOUT**LEVELS + i for i in range(n)],
                    "lefts": [x + lefts for x, _ in found], "rights": [y + rights for _, y in found],
                }

    return run


def _with_paths(tier: DataFrame, above: DataFrame) -> DataFrame:
    """The blocks of a tier with the siblings of their tops (``tree, block, lefts, rights``)."""
    above = above.select(F.col("tree").alias("__tree"), F.col("block").alias("__block"), "lefts", "rights")
    return tier.join(above, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("block") == F.col("__block"))).drop("__tree", "__block")


def leaf_blocks(forest: Forest, above_roots: DataFrame | None = None) -> DataFrame:
    """The lowest blocks of ``forest`` with their tops' siblings, up to and beyond the trees' roots.

    ``above_roots`` has the siblings of the roots (``tree, lefts, rights``) in a tree of trees.
    """
    kind = dict(forest.roots.dtypes)["tree"]
    if above_roots is None:
        none = F.array().cast("array<string>")
        above_roots = forest.roots.select("tree", none.alias("lefts"), none.alias("rights"))
    tops = forest.roots.join(above_roots.withColumnRenamed("tree", "__tree"), F.col("tree").eqNullSafe(F.col("__tree")))
    above = None
    for i in reversed(range(len(forest.tiers))):
        mine = tops.where(F.col("tier") == i).select("tree", F.lit(0).cast("long").alias("block"), "lefts", "rights")
        blocks = _with_paths(forest.tiers[i], mine if above is None else mine.unionByName(above))
        above = map_columns(blocks, _paths(kind), f"tree {kind}, block long, lefts array<string>, rights array<string>")
    return blocks


def _check(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Proofs of the rows that follow their block, and the roots that follow from the claimed leaves."""
    log = None
    for batch in batches:
        out: Columns = {c: [] for c in ("doc_id", "leaf", "subroot", "proof_sha256", "folded_root")}
        for i, at in enumerate(batch["at"]):
            if at is None:  # the block itself
                log, n, lefts, rights, subroot = (batch[c][i] for c in ("log", "leaves", "lefts", "rights", "subroot"))
                height = _height(n, batch["blocks"][i] == 1)
                continue
            left, right = siblings(log, at % FANOUT**LEVELS, n, height)
            left, right = left + lefts, right + rights
            out["doc_id"].append(batch["doc_id"][i])
            out["leaf"].append(batch["node"][i])
            out["subroot"].append(subroot)
            out["proof_sha256"].append(_hash(*(x for pair in zip(left, right) for x in pair)))
            out["folded_root"].append(fold(batch["claim"][i], left, right))
        yield out


def verify_rows(rows: DataFrame, part: str, leaf: Column, claim: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check a claimed hash of every row against it.

    ``leaf`` is a row's hash and ``claim`` the hash of what a reader was given for it. Returns per row
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the part's and the dataset's
    roots, the hash of the proof's siblings from the leaf upwards, the root that follows from the claim
    and the proof, and whether that is the dataset's root.
    """
    hashed = rows.select("doc_id", F.col(part).alias("tree"), leaf.alias("node"), claim.alias("claim"))
    leaves = _numbered(hashed, "tree", ["doc_id", "node"])
    parts = build_forest(leaves)
    roots = _numbered(parts.roots.select("tree", F.lit(0).alias("all"), F.col("root").alias("node")), "all", ["tree"])
    dataset = build_forest(roots.select(F.col("all").alias("tree"), "at", "n", "node"))

    of_part = map_columns(leaf_blocks(dataset), _paths("int"), "tree int, block long, lefts array<string>, rights array<string>")
    above = roots.join(of_part.drop("tree"), F.col("at") == F.col("block")).select("tree", "lefts", "rights")

    subroots = parts.roots.select(F.col("tree").alias("__tree"), F.col("root").alias("subroot"))
    blocks = leaf_blocks(parts, above).join(subroots, F.col("tree").eqNullSafe(F.col("__tree"))).drop("__tree")
    claims = leaves.select("tree", F.floor(F.col("at") / FANOUT**LEVELS).cast("long").alias("block"), "at", "doc_id", "node", "claim")
    schema = f"doc_id {dict(hashed.dtypes)['doc_id']}, leaf string, subroot string, proof_sha256 string, folded_root string"
    checked = map_columns(_dealt(claims.unionByName(blocks, allowMissingColumns=True)), _check, schema)
    found = dataset.roots.first()  # one row, as all parts are in one tree
    root = F.lit(found["root"] if found else None).cast("string")
    return checked.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
