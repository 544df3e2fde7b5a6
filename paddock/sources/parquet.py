"""Parquet scan and sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet table with its stored column names, order and types."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table as read back.

    No index or extra column is added. ``partition_by`` is optional; the layer
    tables are written unpartitioned so that a reader gets exactly the columns
    it wrote, in order.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    return back
