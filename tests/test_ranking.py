import random

from pyspark.sql import functions as F

from paddock.operators.ranking import global_row_number, global_running_sum
from paddock.operators.windows import rolling


def test_row_numbers_match_a_sort_and_survive_repartitioning(spark):
    random.seed(3)
    rows = [(random.randint(0, 5), i) for i in range(500)] + [(9, 1000)] * 200  # a block of copies
    df = spark.createDataFrame(rows, "k long, i long").repartition(7)
    ranked = global_row_number(df, [F.col("k"), F.col("i")], "rn", num_partitions=5)
    got = sorted((r["rn"], r["k"]) for r in ranked.collect())
    expected = sorted(rows)
    assert [k for _, k in got] == [k for k, _ in expected]
    assert [n for n, _ in got] == list(range(1, len(rows) + 1))


def test_grouped_running_sums_restart_per_group(spark):
    rows = [("a", 1, 2), ("a", 2, 3), ("b", 1, 5), ("b", 3, 1), (None, 1, 4)]
    df = spark.createDataFrame(rows, "g string, o long, w long")
    out = {(r["g"], r["o"]): r["s"] for r in global_running_sum(df, ["o"], "w", "s", num_partitions=3, group=["g"]).collect()}
    assert out == {("a", 1): 2, ("a", 2): 5, ("b", 1): 5, ("b", 3): 6, (None, 1): 4}


def test_rolling_means_match_brute_force_across_small_blocks(spark):
    random.seed(5)
    rows = []
    for key, n in (("hot", 60), ("cold", 7), ("one", 1)):
        for j in range(n):
            rows.append((key, j, float(random.randint(1, 20))))
    df = spark.createDataFrame(rows, "k string, o long, v double").repartition(4)
    out = rolling(df, "k", [F.col("o").asc()], {"m": F.avg("v"), "n": F.count(F.lit(1))}, size=5, block_rows=8)
    got = {(r["k"], r["o"]): (r["m"], r["n"]) for r in out.collect()}
    assert len(got) == len(rows)
    for key in ("hot", "cold", "one"):
        values = [v for k, _, v in rows if k == key]
        for j in range(len(values)):
            window = values[max(0, j - 4): j + 1]
            m, n = got[(key, j)]
            assert n == len(window) and abs(m - sum(window) / len(window)) < 1e-12
