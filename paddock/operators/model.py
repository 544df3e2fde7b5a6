"""A podium classifier trained on pre-race gold features with Spark MLlib.

Only what is known before the start is used: qualifying and grid columns,
circuit facts, the career record and the car number. Race outcomes and the
standings (which already include the race) are never features. Missing values
are imputed with the training median and flagged with an indicator, so the
model can tell "no qualifying time" from an average one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRE_RACE_FEATURES = (
    "grid", "qualifying_position", "gap_to_pole", "laps_qual", "driver_number",
    "circuit_length_km", "total_laps", "number_of_turns", "drs_zones", "race_distance_km",
    "elevation_change_m", "first_race_year", "lap_record_year",
    "birth_year", "debut_year", "career_length_years", "race_wins", "pole_positions_career",
    "podiums_career", "fastest_laps_career", "championships", "estimated_race_starts",
    "win_rate_percent", "podium_rate_percent",
)

# Start places act on the podium chance roughly by their logarithm.
LOG_FEATURES = ("grid", "qualifying_position")


def _prepared(gold: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    cols: list[Column] = [F.col("race_id"), F.col("driver_name"), F.col("is_podium").cast("double").alias("label")]
    imputed, flags = [], []
    for f in features:
        value = F.col(f).cast("double")
        value = F.nanvl(value, F.lit(None).cast("double"))
        cols.append(value.alias(f))
        cols.append(F.col(f).isNull().cast("double").alias(f"{f}_missing"))
        imputed.append(f)
        flags.append(f"{f}_missing")
        if f in LOG_FEATURES:
            cols.append(F.when(value >= 1, F.log(value)).alias(f"{f}_log"))
            imputed.append(f"{f}_log")
    return gold.select(*cols), imputed, flags


def fit_podium_model(train: DataFrame, features: Sequence[str] = PRE_RACE_FEATURES):
    """Fit imputer, assembler and logistic regression on gold rows; returns the fitted pipeline."""
    prepared, imputed, flags = _prepared(train, features)
    imputer = Imputer(strategy="median", inputCols=imputed, outputCols=[f"{c}_imp" for c in imputed])
    assembler = VectorAssembler(inputCols=[f"{c}_imp" for c in imputed] + flags, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[imputer, assembler, lr]).fit(prepared)


def score(fitted, rows: DataFrame, features: Sequence[str] = PRE_RACE_FEATURES) -> DataFrame:
    """``race_id, driver_name, podium_probability`` per distinct key (mean over the key's rows).

    Scoring is a column expression built from the fitted medians and
    coefficients, sigmoid(intercept + sum of coefficient * feature), so it runs
    in Spark's generated code and the model object never travels to a task.
    """
    imputer, assembler, lr = fitted.stages
    medians = imputer.surrogateDF.first().asDict()
    prepared, imputed, _ = _prepared(rows, features)
    filled = {c: F.coalesce(F.col(c), F.lit(float(medians[c]) if medians[c] is not None else 0.0)) for c in imputed}
    terms = []
    for name, weight in zip(assembler.getInputCols(), lr.coefficients.toArray().tolist()):
        source = name[: -len("_imp")] if name.endswith("_imp") else name
        value = filled[source] if source in filled else F.col(source)
        terms.append(value * F.lit(float(weight)))
    linear = F.lit(float(lr.intercept))
    for t in terms:
        linear = linear + t
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    scored = prepared.select("race_id", "driver_name", probability.alias("p"))
    return scored.groupBy("race_id", "driver_name").agg(F.avg("p").alias("podium_probability"))


def podium_probabilities(gold: DataFrame, features: Sequence[str] = PRE_RACE_FEATURES) -> DataFrame:
    """Train on races with an even ``race_id`` and score every (race, driver) of the odd ones."""
    even = (F.col("race_id") % 2) == 0
    train = gold.where(even & F.col("is_podium").isNotNull())
    test = gold.where(~even)
    fitted = fit_podium_model(train, features)
    return score(fitted, test, features)
