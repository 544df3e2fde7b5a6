"""Histograms of many numeric columns in two passes over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import present_value
from paddock.sources.workspace import cut_lineage

BINS = 10


def distributions(df: DataFrame, columns: Sequence[str], label: str, bins: int = BINS) -> DataFrame:
    """``column_name, bin, bin_start, row_count, podium_count`` for each of ``bins`` equally wide bins that holds a value.

    ``podium_count`` counts the rows whose ``label`` is 1. The last bin includes the highest value; a column with
    one value has one bin; missing values are left out. The first pass finds every column's range. The second
    counts, and combines its counts before the shuffle, which carries at most ``bins`` rows per column and task.
    """
    values = cut_lineage(df.select(F.coalesce(F.col(label) == 1, F.lit(False)).alias("__hit"), *[present_value(df, c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]))
    ends = values.agg(*[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(columns)) for f in (F.min, F.max)]).first()
    cells, ranges = [], []
    for i, name in enumerate(columns):
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        if low is None:
            continue
        share = (F.col(f"v{i}") - low) * bins / (high - low) if high > low else F.when(F.col(f"v{i}").isNotNull(), F.lit(0.0))
        cells.append(F.struct(F.lit(i).alias("column"), F.least(F.floor(share) + 1, F.lit(bins)).alias("bin"), F.col(f"v{i}").isNotNull().alias("known")))
        ranges.append((i, name, low, high))
    found = df.sparkSession.createDataFrame(ranges, "column int, column_name string, low double, high double")
    if not cells:
        return found.selectExpr("column_name", "0L AS bin", "low AS bin_start", "0L AS row_count", "0L AS podium_count")
    counts = values.select("__hit", F.inline(F.array(*cells))).where("known").groupBy("column", "bin").agg(
        F.count("*").alias("row_count"), F.count_if("__hit").alias("podium_count")
    )
    start = F.col("low") + (F.col("bin") - 1) * (F.col("high") - F.col("low")) / bins
    return counts.join(F.broadcast(found), "column").select("column_name", "bin", start.alias("bin_start"), "row_count", "podium_count")
