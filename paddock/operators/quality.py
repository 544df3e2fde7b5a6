"""Data-quality checks and profiles that return DataFrames.

Per-column statistics are computed in long form: the table is unpivoted to
``(ordinal, column_name, value)`` rows so that one narrow aggregate covers any
number of columns, and distinct counts become a two-step ``groupBy`` (distinct
pairs, then a count per column) with map-side combining for hot values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import (
    is_float_type,
    missing,
    present_value,
    quoted,
    sql_type_name,
    text_columns,
)
from paddock.operators.ranking import global_running_sum, ranked_report


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``stage`` = name, ``row_count`` (all rows) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("stage"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count")
    )


def _comparable_text(df: DataFrame, name: str) -> Column:
    """The value as text for exact distinct counting: NaN is missing and -0.0 equals 0.0."""
    dtype = df.schema[name].dataType
    value = present_value(df, name)
    if is_float_type(dtype):
        value = F.when(value == 0, F.lit(0.0).cast(dtype)).otherwise(value)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(value).cast("string")  # local text is the same for two instants when clocks go back
    return value.cast("string")


def long_form(df: DataFrame, columns: Sequence[str], as_text: bool = True) -> DataFrame:
    """Unpivot ``columns`` into ``(ordinal, column_name, value)`` rows; ordinal is the 1-based position in ``df``."""
    position = {c: i + 1 for i, c in enumerate(df.columns)}
    cells = [
        F.struct(
            F.lit(position[c]).cast("bigint").alias("ordinal"),
            F.lit(c).alias("column_name"),
            (_comparable_text(df, c) if as_text else present_value(df, c).cast("double")).alias("value"),
        )
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells)))


def _column_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(ordinal, column_name, data_type)`` for ``columns``, built from the schema."""
    position = {c: i + 1 for i, c in enumerate(df.columns)}
    rows = [(position[c], c, sql_type_name(df.schema[c].dataType)) for c in columns]
    return df.sparkSession.createDataFrame(rows, "ordinal bigint, column_name string, data_type string")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, rows, nulls)`` from a single aggregate over ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(missing(df, c)).alias(f"__n{i}") for i, c in enumerate(columns)
    ]
    one = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*cells)))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``ordinal``, ``column_name``, ``data_type`` and ``non_null_count`` (NaN is null)."""
    counts = null_counts(df, df.columns)
    return (
        _column_table(df, df.columns)
        .join(counts, "column_name")
        .select("ordinal", "column_name", "data_type", (F.col("rows") - F.col("nulls")).alias("non_null_count"))
        .orderBy("ordinal")
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows`` = rows minus distinct rows over all columns; null equals null.

    Rows are compared by 128 bits of hashes over their values and gaps, so a wide row costs no more to move than a
    narrow one. The copies of one row are combined inside each task before the shuffle, so a row repeated a
    billion times costs no more than a distinct one.
    """
    cells = [quoted(c) for c in df.columns]
    gaps = F.array(*[c.isNull() for c in map(quoted, df.columns)])  # a hash passes over nulls
    same = F.xxhash64(gaps, *cells).alias("__a"), F.xxhash64(F.lit(1), *cells, gaps).alias("__b")
    groups = df.select(*same).groupBy("__a", "__b").agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def missing_report(df: DataFrame) -> DataFrame:
    """Percent missing per column, only columns with some missing; highest first, ties by column order."""
    position = {c: i + 1 for i, c in enumerate(df.columns)}
    counts = null_counts(df, df.columns)
    order_col = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(position[c]))])
    with_pct = counts.where(F.col("nulls") > 0).select(
        "column_name",
        (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("missing_percent"),
        order_col[F.col("column_name")].alias("__ordinal"),
    )
    ranked = ranked_report(
        with_pct, [F.col("missing_percent").desc(), F.col("__ordinal").asc()], "missing_rank"
    )
    return ranked.select("missing_rank", "column_name", "missing_percent")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(ordinal, column_name, distinct_count)``: exact distinct non-missing values per column.

    Text compares exactly (case, spaces and Unicode form count). Columns with
    no values get 0.
    """
    cells = long_form(df, columns).where(F.col("value").isNotNull())
    pairs = cells.select("ordinal", "value").distinct()
    found = pairs.groupBy("ordinal").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
    all_cols = _column_table(df, columns).select("ordinal", "column_name")
    return all_cols.join(found, "ordinal", "left").select(
        "ordinal", "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")
    )


def key_cardinality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact distinct non-missing values of each key column separately."""
    return distinct_counts(df, keys).orderBy("ordinal").select("column_name", "distinct_count")


def key_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many complete keys occur once, twice and so on: ``rows_per_key``, ``key_count``."""
    complete = df
    for k in keys:
        complete = complete.where(quoted(k).isNotNull())
    per_key = complete.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias("rows_per_key"))
    return (
        per_key.groupBy("rows_per_key")
        .agg(F.count(F.lit(1)).alias("key_count"))
        .select(F.col("rows_per_key").cast("bigint"), F.col("key_count").cast("bigint"))
        .orderBy(F.desc("key_count"), F.asc("rows_per_key"))
    )


def range_check(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column over non-missing values (null when there are none)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(present_value(df, c)).alias(f"__lo{i}"), F.max(present_value(df, c)).alias(f"__hi{i}")]
    one = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__lo{i}").alias("min_value"), F.col(f"__hi{i}").alias("max_value"))
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*cells)))


QUARTILES = (0.25, 0.5, 0.75)


def _moments(cells: DataFrame) -> DataFrame:
    return cells.groupBy("ordinal", "column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def exact_quantiles(cells: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``column_name`` in long-form ``cells``.

    The value at 0-based rank ``h = (n - 1) p`` interpolates between the sorted
    values at ``floor(h)`` and ``ceil(h)``. Values are first counted per
    distinct value (map-side combined), then a distributed running count over
    the sorted distinct values locates each rank, so no column's values are
    ever gathered in one task.
    """
    present = cells.where(F.col("value").isNotNull())
    per_value = present.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__w"))
    cum = global_running_sum(per_value, [F.col("value")], "__w", "__upto", group=["column_name"])
    cum = cum.withColumn("__from", F.col("__upto") - F.col("__w"))
    sizes = per_value.groupBy("column_name").agg(F.sum("__w").alias("__n"))
    targets = []
    for i, p in enumerate(probabilities):
        h = (F.col("__n") - 1) * F.lit(p)
        targets.append(
            F.struct(
                F.lit(i).alias("__q"),
                h.alias("__h"),
                F.floor(h).cast("bigint").alias("__lo"),
                F.ceil(h).cast("bigint").alias("__hi"),
            )
        )
    wanted = sizes.select("column_name", F.inline(F.array(*targets)))
    # One row per column and quantile: a bounded table, broadcast to the running counts.
    ends = wanted.select("column_name", "__q", "__h", F.lit("lo").alias("__end"), F.col("__lo").alias("__pos")).unionByName(
        wanted.select("column_name", "__q", "__h", F.lit("hi").alias("__end"), F.col("__hi").alias("__pos"))
    )
    ends = ends.withColumnRenamed("column_name", "__column")
    located = cum.join(
        F.broadcast(ends),
        (F.col("column_name") == F.col("__column")) & (F.col("__pos") >= F.col("__from")) & (F.col("__pos") < F.col("__upto")),
    ).select("column_name", "__q", "__h", "__end", "value")
    picked = located.groupBy("column_name", "__q", "__h").agg(
        F.max(F.when(F.col("__end") == "lo", F.col("value"))).alias("__vlo"),
        F.max(F.when(F.col("__end") == "hi", F.col("value"))).alias("__vhi"),
    )
    quantile = F.col("__vlo") + (F.col("__h") - F.floor("__h")) * (F.col("__vhi") - F.col("__vlo"))
    return picked.groupBy("column_name").pivot("__q", list(range(len(probabilities)))).agg(F.first(quantile))


def describe_numeric(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column over non-missing values.

    ``exact`` gives interpolated quartiles; otherwise ``percentile_approx``
    with ``accuracy`` (rank error about 1/accuracy of the count), for tables
    too large to rank.
    """
    cells = long_form(df, columns, as_text=False)
    moments = _moments(cells)
    if exact:
        q = exact_quantiles(cells, QUARTILES).select(
            "column_name", F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75")
        )
    else:
        approx = cells.where(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("__q")
        )
        q = approx.select(
            "column_name", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")
        )
    return (
        moments.join(q, "column_name", "left")
        .orderBy("ordinal")
        .select(
            "column_name",
            "count",
            "mean",
            "std",
            F.col("min").cast("double").alias("min"),
            "q25",
            "q50",
            "q75",
            F.col("max").cast("double").alias("max"),
        )
    )


def categorical_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct count of every text column, highest first, ties by column order."""
    counts = distinct_counts(df, text_columns(df))
    ranked = ranked_report(counts, [F.col("distinct_count").desc(), F.col("ordinal").asc()], "cardinality_rank")
    return ranked.select("cardinality_rank", "column_name", "distinct_count")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-missing values per column (relative std. error ``rsd``)."""
    cells = long_form(df, columns)
    return cells.groupBy("ordinal", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")
    ).orderBy("ordinal").select("column_name", "approx_distinct")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in order: type, non-null count, missing percent and exact distinct count."""
    counts = null_counts(df, df.columns)
    distinct = distinct_counts(df, df.columns)
    return (
        _column_table(df, df.columns)
        .join(counts, "column_name")
        .join(distinct.drop("ordinal"), "column_name")
        .select(
            "ordinal",
            "column_name",
            "data_type",
            (F.col("rows") - F.col("nulls")).alias("non_null_count"),
            (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("missing_percent"),
            "distinct_count",
        )
        .orderBy("ordinal")
    )


def key_check(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row for a table: rows, distinct keys, keys on more than one row, and exact repeated rows.

    Keys and rows compare with null equal to null and text exactly. Whole rows
    are grouped first (copies combine map-side), then the distinct rows are
    grouped by key, so both counts come out of one aggregation chain.
    """
    per_row = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*[quoted(k) for k in keys]).agg(
        F.sum("__copies").alias("__n"), F.count(F.lit(1)).alias("__distinct_rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("__n") - F.col("__distinct_rows")), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        "row_count",
        "distinct_keys",
        "repeated_keys",
        "duplicate_rows",
    )


def input_key_check(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """:func:`key_check` for each named table, one row per table."""
    parts = [key_check(tables[name], name, keys[name]) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "approx_distinct_counts",
    "categorical_cardinality",
    "column_profile",
    "describe_numeric",
    "distinct_counts",
    "duplicate_count",
    "exact_quantiles",
    "input_key_check",
    "key_cardinality",
    "key_check",
    "key_multiplicity",
    "long_form",
    "null_counts",
    "missing_report",
    "range_check",
    "schema_profile",
    "table_shape",
]
