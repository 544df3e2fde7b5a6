"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

RACING_TABLES = (
    "race_results", "qualifying_results", "driver_standings", "constructor_standings",
    "circuits_metadata", "historical_drivers",
)


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RACING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return round(v, max(0, digits - 1 - math.floor(math.log10(abs(v)))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    theirs = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    if list(df.columns) != cols:
        return False, f"columns {df.columns} != {cols}"
    ours = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    if ours == theirs:
        return True, ""
    return False, f"ours-only {list((ours - theirs).elements())[:2]} theirs-only {list((theirs - ours).elements())[:2]}"
