"""Row-preserving transforms: renames, fills, labels, projections, sorts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.ranking import global_row_number
from paddock.functions.columns import (
    is_float_type,
    numeric_columns,
    present_value,
    quoted,
    standardized_name,
    text_columns,
)

SENTINEL_TIME = "00:00.000"


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standardised form; values are untouched.

    Raises ``ValueError`` when two columns would end up with the same name.
    """
    names = [standardized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both standardise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def fill_sentinel(df: DataFrame, columns: Sequence[str], text: str = SENTINEL_TIME) -> DataFrame:
    """Replace nulls in ``columns`` with the text ``text``; other columns are unchanged.

    A non-text column is cast to text first, so the fill never silently skips
    it. The sentinel stays text and is never parsed as a duration.
    """
    wanted = set(columns)
    missing_cols = wanted - set(df.columns)
    if missing_cols:
        raise KeyError(f"no such columns: {sorted(missing_cols)}")
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.name in wanted:
            value = present_value(df, f.name).cast("string") if not isinstance(f.dataType, T.StringType) else c
            out.append(F.coalesce(value, F.lit(text)).alias(f.name))
        else:
            out.append(c)
    return df.select(out)


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing values (null, or NaN in floating columns) with 0 in numeric ``columns``.

    With ``columns`` omitted every numeric column is filled. Names and types
    are kept; non-numeric columns pass through.
    """
    targets = set(numeric_columns(df) if columns is None else columns)
    out = []
    for f in df.schema.fields:
        if f.name in targets:
            out.append(F.coalesce(present_value(df, f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(quoted(f.name))
    return df.select(out)


def alias_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Append ``target`` as a copy of ``source``; both columns stay."""
    return df.withColumn(target, quoted(source))


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``subset`` is missing (NaN counts as missing)."""
    return df.dropna(how="any", subset=list(subset))


def podium_flag(df: DataFrame, position: str = "position", label: str = "is_podium", top: int = 3) -> DataFrame:
    """Append ``label`` = 1 when ``position`` <= ``top``, else 0; a missing position gives 0."""
    value = present_value(df, position)
    return df.withColumn(label, F.when(value <= F.lit(top), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def position_delta(
    df: DataFrame, start: str = "qualifying_position", finish: str = "position", name: str = "grid_to_finish_delta"
) -> DataFrame:
    """Append ``name`` = ``start`` - ``finish``: places gained; missing when either side is."""
    return df.withColumn(name, present_value(df, start) - present_value(df, finish))


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the ``"text"`` or the ``"numeric"`` columns, in their order."""
    if kind == "text":
        names = text_columns(df)
    elif kind == "numeric":
        names = numeric_columns(df)
    else:
        raise ValueError("kind must be 'text' or 'numeric'")
    return df.select([quoted(c) for c in names])


def split_features_label(df: DataFrame, label: str, features: Sequence[str] | None = None) -> DataFrame:
    """Project onto ``features`` (default: every numeric column) minus ``label``, then ``label`` last.

    Dropping the label from the features never fails when it is not among
    them. Features and label stay in one frame because Spark rows have no
    position to align two frames by.
    """
    names = numeric_columns(df) if features is None else list(features)
    names = [c for c in names if c != label]
    return df.select([quoted(c) for c in names] + [quoted(label)])


def sort_by_metric(
    df: DataFrame,
    metric: str,
    ascending: bool = False,
    tie_breakers: Sequence[str] = (),
    rank_name: str | None = None,
) -> DataFrame:
    """Sort on ``metric`` with missing values last in either direction, ties by ``tie_breakers``.

    With ``rank_name`` a 1-based rank in that order is added instead of relying
    on row order, which Spark does not keep across stages. The rank is computed
    by range partitioning (:func:`global_row_number`), never in one task; rows
    equal in every sort key get consecutive ranks in an arbitrary order.
    """
    value = present_value(df, metric)
    key = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    order = [key] + [quoted(c).asc_nulls_last() for c in tie_breakers]
    if rank_name is None:
        return df.orderBy(*order)
    return global_row_number(df, order, rank_name)


def preview_rows(df: DataFrame, order_by: Sequence, n: int = 10, rank_name: str = "preview_rank") -> DataFrame:
    """The first ``n`` rows in the given order, with a 1-based ``rank_name``.

    Spark tables have no stored row order, so a preview always takes an explicit
    sort key. ``limit`` after a sort plans as a distributed top-k.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")).select(
        rank_name, *df.columns
    )


__all__ = [
    "SENTINEL_TIME",
    "alias_key",
    "drop_null_rows",
    "fill_sentinel",
    "fill_zero",
    "is_float_type",
    "podium_flag",
    "position_delta",
    "preview_rows",
    "select_by_type",
    "sort_by_metric",
    "split_features_label",
    "standardize_columns",
]
