"""Layer tables: one dataset folder per table name under a layer root.

A table ``name`` lives at ``<root>/<name>.parquet`` or, as a fallback format,
``<root>/<name>.csv``. A table that was written as CSV also has a small
description, ``<root>/<name>.table``, with its current format and column types:
whichever format was written last is the one that is read, and a CSV table comes
back with the types that it had. Without a description, readers prefer Parquet and
fall back to headed CSV only when the Parquet path does not exist; any other read
error is raised.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.csv import csv_scan, csv_sink
from paddock.sources.parquet import parquet_sink

FORMATS = ("parquet", "csv")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown layer format {fmt!r}; expected one of {FORMATS}")
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _is_missing_path(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def _description(spark: SparkSession, root: str, name: str) -> tuple[str, T.StructType] | None:
    """Format and columns of the last write, for tables that have been written as CSV."""
    try:
        row = spark.read.schema("format string, columns string").parquet(f"{root.rstrip('/')}/{name}.table").first()
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return None
    return row["format"], T.StructType.fromJson(json.loads(row["columns"]))


def _describe(df: DataFrame, root: str, name: str, fmt: str) -> None:
    row = df.sparkSession.createDataFrame([(fmt, df.schema.json())], "format string, columns string")
    row.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}.table")


def read_layer_table(
    spark: SparkSession, root: str, name: str, csv_schema: T.StructType | None = None
) -> DataFrame:
    """Read layer table ``name``: as it was written last, else Parquet when present, else headed CSV.

    The CSV is read with ``csv_schema`` when given, else with the types it was written with, else with
    inferred ones. A name with neither file is an error, never an empty table.
    """
    known = _description(spark, root, name)
    if known and known[0] == "csv":
        return csv_scan(spark, table_path(root, name, "csv"), csv_schema or known[1])
    try:
        return spark.read.parquet(table_path(root, name, "parquet"))
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
    try:
        return csv_scan(spark, table_path(root, name, "csv"), csv_schema)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(f"layer table {name!r} has neither Parquet nor CSV under {root}") from err
        raise


def write_layer_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite layer table ``name`` in ``fmt`` and return it as read back."""
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        parquet_sink(df, path)
        if _description(df.sparkSession, root, name):
            _describe(df, root, name, fmt)
    else:
        csv_sink(df, path)
        _describe(df, root, name, fmt)
    return read_layer_table(df.sparkSession, root, name)


def layer_manifest(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``table_name``, ``row_count``, ``column_count`` of each named table, read back from the layer."""
    parts = []
    for name in names:
        table = read_layer_table(spark, root, name)
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(table.columns)).cast("bigint").alias("column_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
