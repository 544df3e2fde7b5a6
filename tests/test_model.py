import os

from pyspark.sql import functions as F

from paddock.plans import jobs


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_podium_classifier_ranks_and_calibrates_held_out_races(spark, data_root):
    raw = os.path.join(data_root, "sf0.01")
    scored = jobs.podium_classifier(spark, raw)
    gold = jobs.gold_table(spark, raw)
    labels = gold.where(F.col("race_id") % 2 == 1).groupBy("race_id", "driver_name").agg(F.max("is_podium").alias("y"))
    rows = scored.join(labels, ["race_id", "driver_name"]).collect()
    assert len(rows) == scored.count() == labels.count()
    assert all(0.0 <= r["podium_probability"] <= 1.0 for r in rows)
    auc = _auc([(r["podium_probability"], r["y"]) for r in rows])
    share = sum(r["y"] for r in rows) / len(rows)
    mean_p = sum(r["podium_probability"] for r in rows) / len(rows)
    assert auc >= 0.75
    assert abs(mean_p - share) <= 0.03
