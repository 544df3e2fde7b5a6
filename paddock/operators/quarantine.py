"""One row per key: a table split into the rows that are accepted and those set aside."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import quoted
from paddock.operators.joins import broadcast_if_small
from paddock.sources.workspace import cut_lineage

COPIES_PER_TASK = 1 << 16


def split_by_key(df: DataFrame, keys: Sequence[str], latest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: one row of each key, and the others with ``reason``.

    With ``latest``, a row with the highest value of that column is accepted. The reason is ``repeat`` when all rows
    of the key are equal in every column, else ``conflict``. Keys and rows compare with null equal to null and text
    exactly. Together the two parts hold every row as often as ``df`` does.

    Only rows whose key occurs more than once are moved; hashes of the keys find them, and a few others that
    share a hash. Of these, equal rows are counted first, so a row that is repeated very often is one row
    until the copies are written, by as many tasks as they need.
    """
    columns = [quoted(c) for c in df.columns]
    keyed = df.withColumn("__key", F.xxhash64(*[quoted(k) for k in keys]))
    several = broadcast_if_small(cut_lineage(keyed.groupBy("__key").agg(F.count("*").alias("__n")).where("__n > 1").select("__key")))
    alone = keyed.join(several, "__key", "left_anti").select(*columns)
    rows = keyed.join(several, "__key", "left_semi").groupBy(*columns).agg(F.count("*").alias("__copies"))
    order = F.struct(*([quoted(latest)] if latest else []), *columns)
    best = rows.groupBy(*[quoted(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        F.max(order).alias("__best"), F.count("*").alias("__different")
    )
    same_key = reduce(Column.__and__, [quoted(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    placed = cut_lineage(rows.join(best, same_key).select(
        *columns, order.eqNullSafe(F.col("__best")).alias("__accepted"), "__copies",
        F.when(F.col("__different") == 1, "repeat").otherwise("conflict").alias("reason"),
    ))
    left = F.col("__copies") - F.col("__accepted").cast("long")
    parts = F.sequence(F.lit(0), F.floor((left - 1) / COPIES_PER_TASK))
    dealt = placed.where(left > 0).select("*", left.alias("__left"), F.explode(parts).alias("__part"))
    dealt = dealt.repartition("__part", *columns)
    copies = F.least(F.lit(COPIES_PER_TASK), F.col("__left") - F.col("__part") * COPIES_PER_TASK).cast("int")
    quarantined = dealt.select(*columns, "reason", F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy")).drop("__copy")
    return alone.unionByName(placed.where("__accepted").select(*columns)), quarantined
