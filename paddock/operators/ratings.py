"""Ratings from duels and tiers from measures, both fitted by Spark's own learners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import quoted
from paddock.operators.ranking import global_row_number
from paddock.sources.workspace import cut_lineage

STARTS = 8  # of the search for tiers; the best one counts


def strengths(duels: DataFrame) -> DataFrame:
    """``name, strength`` of everyone in ``duels`` (``winner, loser, times``), by a paired-comparison model.

    Someone of strength a beats one of strength b with probability 1 / (1 + exp(b - a)). The strengths maximize the
    log-likelihood less half their squared sum, which keeps those finite who won or lost every duel. That is a logistic
    regression without intercept on +1 for one side and -1 for the other. The model holds one number per name.
    """
    names = duels.select(F.col("winner").alias("name")).unionByName(duels.select(F.col("loser").alias("name"))).distinct()
    placed = cut_lineage(global_row_number(names, ["name"], "at", split_ties=False))
    size, total = placed.count(), duels.agg(F.sum("times")).first()[0]
    if not size:
        return placed.select("name", F.lit(0.0).alias("strength"))
    pair = F.udf(lambda up, down: Vectors.sparse(size, {up - 1: 1.0, down - 1: -1.0}), VectorUDT())
    winner, loser = (placed.select(F.col("name").alias(side), F.col("at").alias(f"{side}_at")) for side in ("winner", "loser"))
    known = duels.join(winner, "winner").join(loser, "loser")
    # Each duel is seen from both sides, at half its weight, so that both labels occur.
    sides = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("winner_at").alias("up"), F.col("loser_at").alias("down")),
        F.struct(F.lit(0.0).alias("label"), F.col("loser_at").alias("up"), F.col("winner_at").alias("down")),
    )
    rows = known.select((F.col("times") / 2).alias("weight"), F.inline(sides)).select("weight", "label", pair("up", "down").alias("features"))
    # No double resolves this tolerance: the search ends where it can't improve any more, which Spark may log as a failed line search.
    learner = LogisticRegression(regParam=1.0 / total, fitIntercept=False, standardization=False, tol=1e-13, maxIter=1000, weightCol="weight")
    found = learner.fit(cut_lineage(rows)).coefficients.toArray()
    values = duels.sparkSession.createDataFrame([(i + 1, float(v)) for i, v in enumerate(found)], "at long, strength double")
    return placed.join(values, "at").select("name", "strength")


def tiers(df: DataFrame, measures: Sequence[str], by: str, labels: Sequence[str]) -> DataFrame:
    """``df`` with ``tier``: rows with similar ``measures`` share one of ``labels``, which follow the tiers' mean ``by``.

    Every measure is put on one scale (less its mean, by its standard deviation); a missing one, or one that
    is equal for all, counts as 0. With fewer different rows than labels, the first labels and the last are used.
    """
    known = df.agg(*[f(quoted(m)).alias(f"{f.__name__}_{m}") for m in measures for f in (F.avg, F.stddev_pop)]).first()
    scaled = [
        F.coalesce((quoted(m) - known[f"avg_{m}"]) / known[f"stddev_pop_{m}"], F.lit(0.0)) if known[f"stddev_pop_{m}"] else F.lit(0.0)
        for m in measures
    ]
    rows = df.select("*", *[c.alias(f"__{i}") for i, c in enumerate(scaled)])
    rows = cut_lineage(VectorAssembler(inputCols=[f"__{i}" for i in range(len(scaled))], outputCol="__at").transform(rows))
    if rows.isEmpty():
        return df.withColumn("tier", F.lit(None).cast("string"))
    models = [KMeans(k=len(labels), featuresCol="__at", predictionCol="__tier", seed=s, maxIter=100, tol=1e-6).fit(rows) for s in range(STARTS)]
    placed = min(models, key=lambda m: m.summary.trainingCost).transform(rows)
    order = [r["__tier"] for r in placed.groupBy("__tier").agg(F.avg(quoted(by)).alias("mean")).orderBy("mean", "__tier").collect()]
    used = [*labels[: len(order) - 1], labels[-1]] if len(order) > 1 else labels[:1]
    tier = F.element_at(F.create_map(*[F.lit(x) for pair in zip(order, used) for x in pair]), F.col("__tier"))
    return placed.select(*[quoted(c) for c in df.columns], tier.alias("tier"))
