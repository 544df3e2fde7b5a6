"""Left enrichment joins with pandas-style name handling.

One operator, :func:`enrich`, attaches a right table to a left one:

* keys may have different names on each side; a key pair with the same name
  appears once, a differently named pair keeps both columns;
* other clashing names get ``suffixes`` (left, right), computed from the
  schemas at hand, and a name that still clashes is an error;
* left columns come first, then the right table's remaining columns in order;
* null keys match null keys (``<=>``), which still plans as a hash join;
* every matching right row yields a row, so repeated right keys multiply rows.

A right side is broadcast only after its size has been measured and found
below a bound; otherwise Spark plans a shuffle join (and adaptive execution
may still split skewed partitions or switch to a broadcast at run time).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import quoted

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_TAGS = itertools.count()

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of ``df`` in bytes (fixed widths plus string lengths), from one aggregate."""
    parts = [F.lit(16)]
    for f in df.schema.fields:
        width = _FIXED_WIDTH.get(type(f.dataType))
        if width is not None:
            parts.append(F.lit(width))
        elif isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(quoted(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(quoted(f.name)))), F.lit(0)))
    row_bytes = parts[0]
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes.cast("bigint")).alias("b")).collect()[0]["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is at most ``max_bytes``; else return it unchanged."""
    if measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class JoinLayout:
    """How the output names of one enrichment join were decided."""

    left_names: list[str]
    right_kept: list[str]
    right_names: list[str]

    @property
    def output(self) -> list[str]:
        return self.left_names + self.right_names


def plan_names(
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    left_on: Sequence[str],
    right_on: Sequence[str],
    suffixes: tuple[str | None, str | None],
) -> JoinLayout:
    """Output names of a left join, following pandas ``merge`` rules (see module docstring)."""
    merged_keys = {r for lk, r in zip(left_on, right_on) if lk == r}
    right_kept = [c for c in right_cols if c not in merged_keys]
    clash = set(left_cols) & set(right_kept)
    left_suffix, right_suffix = (s or "" for s in suffixes)
    if clash and not left_suffix and not right_suffix:
        raise ValueError(f"columns overlap but no suffix is given: {sorted(clash)}")
    left_names = [c + left_suffix if c in clash else c for c in left_cols]
    right_names = [c + right_suffix if c in clash else c for c in right_kept]
    names = left_names + right_names
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"join would produce duplicate columns {dupes}")
    return JoinLayout(left_names, right_kept, right_names)


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str | None, str | None] = ("_x", "_y"),
    null_safe: bool = True,
    broadcast_max_bytes: int | None = None,
    match_flag: str | None = None,
    meet_on_first: bool = False,
) -> DataFrame:
    """Left-join ``right`` onto ``left`` on ``left_on`` = ``right_on``.

    With ``meet_on_first`` rows meet by their first key alone and the other keys are compared there. Successive
    joins on the same first key then move and sort the left side once, whatever their other keys are. Meant for
    first keys with few rows each.

    ``broadcast_max_bytes`` measures the right side and broadcasts it when it is
    at most that size. ``match_flag`` names an extra boolean output column that
    is true on rows that found a right match; it is meant for join reports.
    """
    right_on = list(left_on if right_on is None else right_on)
    left_on = list(left_on)
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must have the same length")
    layout = plan_names(left.columns, right.columns, left_on, right_on, suffixes)

    # Only the right side is renamed (to names that cannot clash); left columns keep their
    # names, so the plan carries no chain of aliases from one join to the next.
    tag = f"__r{next(_TAGS)}"
    key_alias = {c: f"{tag}_k{i}" for i, c in enumerate(dict.fromkeys(right_on))}
    kept_alias = [f"{tag}_v{i}" for i in range(len(layout.right_kept))]
    right_select = [quoted(c).alias(key_alias[c]) for c in key_alias]
    right_select += [quoted(c).alias(a) for c, a in zip(layout.right_kept, kept_alias)]
    if match_flag:
        right_select.append(F.lit(True).alias(f"{tag}_m"))
    prepared = right.select(right_select)
    if broadcast_max_bytes is not None:
        prepared = broadcast_if_small(prepared, broadcast_max_bytes)

    conditions = []
    for i, (lk, rk) in enumerate(zip(left_on, right_on)):
        lcol = left[lk]
        rcol = prepared[key_alias[rk]]
        if meet_on_first and i:  # as a value, not as a key of the join
            conditions.append(F.coalesce(lcol == rcol, lcol.isNull() & rcol.isNull() if null_safe else F.lit(False)))
        else:
            conditions.append(lcol.eqNullSafe(rcol) if null_safe else lcol == rcol)
    condition = conditions[0]
    for c in conditions[1:]:
        condition = condition & c
    joined = left.join(prepared, condition, "left")

    out = [
        left[c] if new == c else left[c].alias(new) for c, new in zip(left.columns, layout.left_names)
    ]
    out += [F.col(a).alias(n) for a, n in zip(kept_alias, layout.right_names)]
    if match_flag:
        out.append(F.coalesce(F.col(f"{tag}_m"), F.lit(False)).alias(match_flag))
    return joined.select(out)
