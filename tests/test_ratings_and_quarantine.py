"""One row per key, standings before a race, distributions, team-mate duels and driver tiers."""

import os
from collections import Counter

import numpy as np
import pytest
from paddock.operators.quarantine import split_by_key
from paddock.operators.ratings import strengths, tiers
from paddock.plans import jobs


def test_both_parts_together_are_the_table(spark, monkeypatch):
    monkeypatch.setattr("paddock.operators.quarantine.COPIES_PER_TASK", 3)
    rows = [(1, "a", 1)] * 11 + [(1, "b", 1), (1, "b", 2), (1, "b", None), (None, None, 5), (None, None, 5), (2, "a", None), (2, "A", 0)]
    df = spark.createDataFrame(rows, "race long, name string, at int")
    accepted, quarantined = (part.collect() for part in split_by_key(df, ["race", "name"], latest="at"))
    assert Counter(tuple(r) for r in accepted) + Counter(tuple(r)[:3] for r in quarantined) == Counter(rows)
    assert sorted(map(str, accepted)) == sorted(map(str, df.where("at = 5 or at = 2 or name = 'A' or race = 2 or name = 'a'").distinct().collect()))
    assert {(r["race"], r["name"]): r["reason"] for r in quarantined} == {(1, "a"): "repeat", (1, "b"): "conflict", (None, None): "repeat"}
    assert all(part.isEmpty() for part in split_by_key(df.limit(0), ["race"]))


def test_rows_alone_with_their_key_stay_where_they_are(spark, monkeypatch):
    moved = []
    monkeypatch.setattr("paddock.operators.quarantine.cut_lineage", lambda df: moved.append(df.count()) or df)
    df = spark.range(1000).selectExpr("id", "id % 7 as at").unionByName(spark.createDataFrame([(5, 9)], "id long, at long"))
    accepted, quarantined = split_by_key(df, ["id"], latest="at")
    assert max(moved) <= 2
    assert accepted.count() == 1000 and [tuple(r) for r in quarantined.collect()] == [(5, 5, "conflict")]


def test_strengths_maximize_the_penalized_likelihood(spark):
    rng = np.random.default_rng(3)
    duels = {(int(a), int(b)): int(n) for a, b, n in rng.integers(0, 12, (60, 3)) if a != b and n}
    duels |= {(20, 21): 500}  # one always wins
    found = strengths(spark.createDataFrame([(f"d{a}", f"d{b}", n) for (a, b), n in duels.items()], "winner string, loser string, times long"))
    s = {r["name"]: r["strength"] for r in found.collect()}
    slope = {name: -value for name, value in s.items()}  # zero at the only solution
    for (a, b), n in duels.items():
        lost = n / (1 + np.exp(s[f"d{a}"] - s[f"d{b}"]))
        slope[f"d{a}"] += lost
        slope[f"d{b}"] -= lost
    assert max(map(abs, slope.values())) < 1e-4


def test_tiers_follow_the_groups_in_the_rows(spark):
    rows = [(f"{g}{i}", g * 10.0 + i % 3, None if g == 1 else 20.0 - g * 10, 1.0) for g in range(3) for i in range(9)]
    df = spark.createDataFrame(rows, "name string, finish double, points double, same double")
    found = tiers(df, ["finish", "points", "same"], "finish", ["elite", "midfield", "backmarker"]).collect()
    assert {(r["name"][0], r["tier"]) for r in found} == {("0", "elite"), ("1", "midfield"), ("2", "backmarker")}
    assert {r["tier"] for r in tiers(df.limit(1), ["finish"], "finish", ["elite", "midfield", "backmarker"]).collect()} == {"elite"}


def test_driver_tiers_keep_the_summary(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    found, summary = jobs.driver_tiers(spark, path), jobs.driver_summary(spark, path)
    assert same_set(found.drop("tier"), summary.select(*found.columns[:-1]))
    assert {r[0] for r in found.select("tier").distinct().collect()} == {"elite", "midfield", "backmarker"}


def same_set(a, b) -> bool:
    return Counter(map(str, a.collect())) == Counter(map(str, b.collect()))
