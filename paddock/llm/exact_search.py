"""Exact top-k search by inner product, selected with global score histograms.

Queries and vectors are cut into blocks of bounded size and every query block
meets every vector block in one cell, so all scores are computed and no side is
broadcast. A cell returns a histogram of each query's best scores, never the
scores. The summed histograms show which bin holds the k-th score; the next pass
divides that bin, until it is one value wide. The last pass returns the scores
above the k-th value and, of those equal to it, the ``k`` smallest ids per cell:
a vector repeated any number of times sends at most ``k`` rows a cell.

Vectors are whole numbers (components scaled and floored), so scores are exact.

Defined cases: vectors that are null, or hold a null or a component that is not
finite, take no part; a query with fewer than ``k`` candidates returns them all;
a query's own row is recognised by its id; identical rows count as one, and rows
with one id and different vectors are searched, and found, each on its own; an empty table gives no rows. All
vectors that take part have the same number of components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.workspace import cut_lineage

BINS = 256


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the whole numbers ``floor(scale * component)``, of each usable vector."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(finite).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _scores(cell: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray] | None:
    """A cell's queries and vectors, their score matrix and the mask of pairs that are not a query with itself."""
    queries, vectors = cell[cell["asks"]], cell[~cell["asks"]].sort_values("vec_id")
    if queries.empty or vectors.empty:
        return None
    q, v = np.stack(queries["v"].to_numpy()), np.stack(vectors["v"].to_numpy())
    # Below 2**53 sums of products are exact as doubles, which multiply faster.
    exact = float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1] < 2.0**53
    score = ((q.astype(float) @ v.astype(float).T) if exact else (q @ v.T)).astype(np.int64)
    return queries, vectors, score, queries["vec_id"].to_numpy()[:, None] != vectors["vec_id"].to_numpy()[None, :]


def _histograms(k: int, span: int, width: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        if (scored := _scores(cell)) is None:
            return pd.DataFrame({"row": [], "bin": [], "n": []})
        queries, _, score, other = scored
        above_low = score - queries["low"].to_numpy()[:, None]
        use = other & (above_low >= 0) & (above_low < span)
        flat = (above_low // width + np.arange(len(queries))[:, None] * BINS)[use]
        counts = np.bincount(flat, minlength=len(queries) * BINS).reshape(-1, BINS)
        # Bins below the cell's own k-th score can't hold the k-th of all.
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, col = np.nonzero((counts > 0) & (above < k))
        return pd.DataFrame({"row": queries["row"].to_numpy()[row], "bin": col, "n": counts[row, col]})

    return run


def _winners(k: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        if (scored := _scores(cell)) is None:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})
        queries, vectors, score, other = scored
        low = queries["low"].to_numpy()[:, None]
        equal = other & (score == low)
        row, col = np.nonzero((other & (score > low)) | (equal & (equal.cumsum(axis=1) <= k)))
        ids = queries["vec_id"].to_numpy()[row], vectors["vec_id"].to_numpy()[col]
        return pd.DataFrame({"row": queries["row"].to_numpy()[row], "query_id": ids[0], "vec_id": ids[1], "score": score[row, col]})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, query_block: int = 1024, vector_block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``v`` (see :func:`whole_vectors`).
    """
    different = vectors.select("vec_id", "v", is_query.alias("is_query")).distinct()
    rows = cut_lineage(different.withColumn("row", F.monotonically_increasing_id()))
    norm2 = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    n, n_queries, most = rows.agg(F.count("vec_id"), F.count_if("is_query"), F.max(norm2)).first()
    slices, groups = -(-(n or 1) // vector_block), -(-(n_queries or 1) // query_block)
    bound = int((most or 0) * (1 + 1e-9)) + 1  # no score is further from zero

    def part(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    vectors_placed = rows.select(
        "row", "vec_id", "v", F.lit(0).cast("long").alias("low"), F.lit(False).alias("asks"), part(slices, 1).alias("slice"), each(groups).alias("group")
    )
    queries = rows.where("is_query").select("row", "vec_id", "v", part(groups, 2).alias("group"))

    def in_cells(state: DataFrame, body, schema: str) -> DataFrame:
        placed = queries.join(state, "row").select(
            "row", "vec_id", "v", "low", F.lit(True).alias("asks"), each(slices).alias("slice"), "group"
        )
        return placed.unionByName(vectors_placed).groupBy("slice", "group").applyInPandas(body, schema)

    state = queries.select("row", F.lit(-bound).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    span = 2 * bound + 1
    while span > 1:
        width = -(-span // BINS)
        bins = in_cells(state, _histograms(k, span, width), "row long, bin int, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("row").orderBy(F.desc("bin"))  # at most BINS rows
        reached = bins.withColumn("upto", F.sum("n").over(down)).join(state, "row").where(
            (F.col("above") + F.col("upto") >= k) & (F.col("above") + F.col("upto") - F.col("n") < k)
        ).select("row", F.col("bin").alias("hit"), (F.col("upto") - F.col("n")).alias("passed"))
        # A query with fewer than k candidates reaches no bin and keeps the lowest bound.
        state = cut_lineage(state.join(reached, "row", "left").select(
            "row", (F.col("low") + F.coalesce("hit", F.lit(0)) * width).alias("low"),
            (F.col("above") + F.coalesce("passed", F.lit(0))).alias("above"),
        ))
        span = width
    best = in_cells(state, _winners(k), "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
