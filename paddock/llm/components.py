"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.workspace import cut_lineage

ROWS_PER_TASK = 1 << 17  # of tables with a few numbers a row


def gathered(df: DataFrame) -> tuple[DataFrame, int]:
    """``df``, written out, in as few partitions as its rows need, and their number.

    Steps that run in rounds would otherwise leave a file per partition and round, however small the table.
    """
    written = cut_lineage(df)
    tasks = 1 + written.count() // ROWS_PER_TASK
    return written.coalesce(tasks), tasks


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the smallest node of its component.

    Alternates two steps until nothing changes: every node joins its larger
    neighbours, then its smaller ones, to the smallest node it knows. Long
    chains shrink to stars in a logarithmic number of rounds, and no node's
    neighbours are gathered in one place.
    """
    edges, tasks = gathered(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = edges.select(F.inline(ways))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").coalesce(tasks).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges, tasks = gathered(smaller.where("a <> b").coalesce(tasks).distinct())
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
