"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written with its labels reversed and a dot after each
(``m.example.org`` becomes ``org.example.m.``). A rule's host then covers
exactly the keys that start with it: one interval, and the intervals of any two
rules are nested or apart. URLs and rules are dealt out by key ranges and
sorted together; one sweep per range keeps a stack of the rules whose interval
holds the current key and picks the longest whose path fits.

Ranges are cut on host and path, and a key so common that several cuts fall on
it is spread over all of them, so a busy host or one repeated URL does not end
up in one task. A rule is copied to each range that its interval meets: at most
``rules + ranges * nesting depth`` copies.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and fits no rule; a URL that fits no rule gets ``default_verdict``; repeated
rows each get a row; extra columns are not read.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from paddock.llm.column_batches import Columns, map_columns

AFTER_ALL = "\U0010ffff"  # sorts after every character of a host
SWEPT = ("part", "key", "kind", "page_id", "host", "path", "rule", "verdict")
JUDGED = ("page_id", "host", "path", "rule", "verdict")
RANGES_PER_TASK = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; path: from there up to ``?``, ``#`` or the end."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def host_key(host: str) -> str:
    return "".join(f"{label}." for label in reversed(host.split("."))) if host else ""


def _cuts(keys: DataFrame, ranges: int) -> list[str]:
    """``ranges - 1`` keys from a sample; any cuts give the same result, even ones only balance the work."""
    picked = sorted(r[0] for r in keys.orderBy(F.xxhash64("key", "page_id")).limit(ranges * 20).collect())
    return [picked[i * len(picked) // ranges] for i in range(1, ranges)] if picked else []


def _sweep(default_verdict: str):
    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        part, stack = None, []  # the stack holds (host key, {path: (rule text, verdict)}, {path lengths})
        for batch in batches:
            judged = []
            for p, key, kind, page_id, host_name, path, name, verdict in zip(*(batch[c] for c in SWEPT)):
                if p != part:
                    part, stack = p, []
                host = key if kind == 0 else key.split("/", 1)[0]
                while stack and not host.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != host:
                        stack.append((host, {}, set()))
                    stack[-1][1].setdefault(path, (name, verdict))
                    stack[-1][2].add(len(path))
                    continue
                best = None
                for _, by_path, lengths in stack:
                    for length in lengths:
                        found = by_path.get(path[:length])
                        if found and (best is None or len(found[0]) > len(best[0])):
                            best = found
                judged.append((page_id, host_name, path, *(best or (None, default_verdict))))
            yield {name: [row[i] for row in judged] for i, name in enumerate(JUDGED)}

    return run


def apply_url_rules(pages: DataFrame, rules: Sequence[Rule], default_verdict: str = "allow", ranges: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; ``rule`` is host and path of the longest rule that fits."""
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    labels = F.reverse(F.split("host", r"\."))
    reversed_host = F.when(F.col("host") == "", "").otherwise(F.concat(F.array_join(labels, "."), F.lit(".")))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", F.concat(reversed_host, "path"))

    cuts = _cuts(keyed.select("key", "page_id"), ranges * RANGES_PER_TASK)
    # bisect on the cuts; a key that equals several of them may lie in any of their ranges
    @F.pandas_udf("int")
    def range_of(key: pd.Series, salt: pd.Series) -> pd.Series:
        spans = ((bisect_left(cuts, k), bisect_right(cuts, k)) for k in key)
        return pd.Series([low + s % (high - low + 1) for (low, high), s in zip(spans, salt)], dtype="int32")

    copies = []
    for rule in rules:
        start = host_key(rule.host)
        for part in range(bisect_left(cuts, start), bisect_right(cuts, start + AFTER_ALL) + 1):
            copies.append((part, start, 0, None, rule.host, rule.path, rule.host + rule.path, rule.verdict))
    page_id = dict(pages.dtypes)["page_id"]
    rule_rows = spark.createDataFrame(
        copies, f"part int, key string, kind int, page_id {page_id}, host string, path string, rule string, verdict string"
    )
    page_rows = keyed.select(
        range_of("key", F.pmod(F.xxhash64("page_id"), F.lit(1 << 20))).alias("part"), "key", F.lit(1).alias("kind"), "page_id", "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    swept = page_rows.unionByName(rule_rows).repartition(ranges, "part").sortWithinPartitions("part", "key", "kind")
    return map_columns(swept, _sweep(default_verdict), f"page_id {page_id}, host string, path string, rule string, verdict string")
