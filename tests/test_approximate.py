"""The approximate profiles stay within their stated error of the exact ones."""

import os

from pyspark.sql import functions as F

from paddock.plans import jobs, racing


def test_approximate_distinct_counts_are_close(spark, data_root):
    raw = os.path.join(data_root, "odd")
    exact = {r["column_name"]: r["distinct_count"] for r in jobs.categorical_cardinality(spark, raw).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_categorical_cardinality(spark, raw).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name
    keys_exact = {r["column_name"]: r["distinct_count"] for r in jobs.key_cardinality(spark, raw).collect()}
    keys_approx = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_key_cardinality(spark, raw).collect()}
    for name, n in keys_exact.items():
        assert abs(keys_approx[name] - n) <= 0.02 * n, name


def test_approximate_quartiles_are_values_of_the_column_near_the_exact_rank(spark, data_root):
    raw = os.path.join(data_root, "odd")
    gold = racing.with_delta(jobs.gold_table(spark, raw))
    approx = {r["column_name"]: r for r in jobs.approx_describe_numeric(spark, raw).collect()}
    exact = {r["column_name"]: r for r in jobs.describe_numeric(spark, raw).collect()}
    for name in ("points", racing.DELTA):
        values = sorted(r[0] for r in gold.select(F.col(name).cast("double")).where(F.col(name).isNotNull()).collect())
        n = len(values)
        for key in ("count", "mean", "std", "min", "max"):
            assert approx[name][key] == exact[name][key] or abs(approx[name][key] - exact[name][key]) < 1e-9
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            got = approx[name][q]
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (name, q)
            target = (n - 1) * p
            assert min(abs(r - target) for r in ranks) <= 0.01 * n or ranks[0] <= target <= ranks[-1]
