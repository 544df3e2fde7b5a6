"""Rolling aggregates per key that stay bounded when one key is very large.

A window ``PARTITION BY key`` places every row of a key in one task, so a
driver with a third of all rows would make one task do a third of the work.
Here each row first gets its position within its key (a distributed rank),
positions are cut into fixed-size blocks, and the last ``size - 1`` rows of
each block are copied into the next one. A window over ``(key, block)`` then
sees every row it needs and never more than ``block_rows + size - 1`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import quoted
from paddock.operators.ranking import global_row_number

BLOCK_ROWS = 1 << 20


def position_in_key(df: DataFrame, key: str, order: Sequence[Column], name: str) -> DataFrame:
    """Append ``name``: the 1-based position of each row among the rows of its ``key``, in ``order``."""
    return global_row_number(df, list(order), name, group=[key])


def rolling(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    aggregates: Mapping[str, Column],
    size: int,
    block_rows: int = BLOCK_ROWS,
    position_name: str = "key_position",
) -> DataFrame:
    """Each row plus ``aggregates`` over the ``size`` rows of its key ending at it (fewer at the start).

    ``aggregates`` are window aggregate columns such as ``F.avg("points")``;
    they are evaluated over a ``rowsBetween(-(size - 1), 0)`` frame.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    if block_rows < size:
        raise ValueError("block_rows must be at least size")
    placed = position_in_key(df, key, order, position_name)
    block = F.floor((F.col(position_name) - 1) / F.lit(block_rows)).cast("long")
    real = placed.withColumn("__b", block).withColumn("__real", F.lit(True))
    inside = F.col(position_name) - 1 - F.col("__b") * F.lit(block_rows)
    carried = real.where(inside >= block_rows - (size - 1)).withColumn("__b", F.col("__b") + 1).withColumn(
        "__real", F.lit(False)
    )
    framed = real.unionByName(carried) if size > 1 else real
    w = Window.partitionBy(quoted(key), F.col("__b")).orderBy(position_name).rowsBetween(-(size - 1), 0)
    out = framed.select("*", *[agg.over(w).alias(name) for name, agg in aggregates.items()])
    return out.where(F.col("__real")).drop("__b", "__real")
