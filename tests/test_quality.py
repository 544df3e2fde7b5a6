import math

from pyspark.sql import functions as F

from paddock.operators import quality


def test_duplicates_count_rows_with_missing_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 1), (2, 1)], "a long, b long")
    assert quality.duplicate_count(df).collect()[0]["duplicate_rows"] == 2
    empty = spark.createDataFrame([], "a long")
    assert quality.duplicate_count(empty).collect()[0]["duplicate_rows"] == 0


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    row = quality.describe_numeric(df, ["v"]).collect()[0]
    assert row["count"] == 4 and math.isclose(row["mean"], 4.25)
    assert math.isclose(row["std"], 4.031128874, rel_tol=1e-9)
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 3.0, 5.5)
    assert (row["min"], row["max"]) == (1.0, 10.0)


def test_describe_with_a_dominant_value_and_single_values(spark):
    rows = [(0.0, 7.0)] * 50 + [(float(i), None) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "v double, w double")
    got = {r["column_name"]: r for r in quality.describe_numeric(df, ["v", "w"]).collect()}
    assert got["v"]["q50"] == 0.0 and got["v"]["max"] == 5.0
    assert got["w"]["count"] == 50 and got["w"]["q25"] == 7.0
    one = spark.createDataFrame([(3.0,)], "v double")
    r = quality.describe_numeric(one, ["v"]).collect()[0]
    assert r["std"] is None and r["q50"] == 3.0


def test_approximate_quartiles_are_close(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    row = quality.describe_numeric(df, ["v"], exact=False).collect()[0]
    for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert abs(row[q] - 999 * p) <= 0.01 * 1000


def test_missing_report_counts_nan_and_orders_by_share(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (2, None, 1.0), (3, "x", 2.0), (None, "y", 3.0)], "a long, s string, d double"
    )
    got = [(r["missing_rank"], r["column_name"], r["missing_percent"]) for r in quality.missing_report(df).orderBy("missing_rank").collect()]
    assert got == [(1, "s", 50.0), (2, "a", 25.0), (3, "d", 25.0)]


def test_profiles_agree_with_their_laws(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", float("nan")), (None, "b", 2.0)], "k long, t string, d double")
    prof = {r["column_name"]: r for r in quality.column_profile(df).collect()}
    assert prof["k"]["non_null_count"] == 2 and prof["k"]["distinct_count"] == 1
    assert prof["d"]["non_null_count"] == 2 and prof["d"]["distinct_count"] == 2
    assert prof["t"]["data_type"] == "STRING" and prof["t"]["distinct_count"] == 2
    schema = {r["column_name"]: r for r in quality.schema_profile(df).collect()}
    assert [schema[c]["ordinal"] for c in ("k", "t", "d")] == [1, 2, 3]


def test_key_check_and_multiplicity(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "a", 2), (2, None, 3), (2, None, 3)], "r long, d string, v long")
    row = quality.key_check(df, "t", ["r", "d"]).collect()[0]
    assert (row["row_count"], row["distinct_keys"], row["repeated_keys"], row["duplicate_rows"]) == (5, 2, 2, 2)
    mult = {r["rows_per_key"]: r["key_count"] for r in quality.key_multiplicity(df, ["r", "d"]).collect()}
    assert mult == {3: 1}


def test_distinct_counts_compare_text_exactly(spark):
    df = spark.createDataFrame([("Monza",), ("monza",), ("Monza ",), (None,)], "c string")
    assert quality.categorical_cardinality(df).collect()[0]["distinct_count"] == 3


def test_duplicates_of_wide_rows_are_found_without_moving_the_rows(spark):
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), (None, "a", math.nan), (None, "a", math.nan), ("a", "b", None), ("ab", "", None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    counted = quality.duplicate_count(df)
    assert counted.collect()[0]["duplicate_rows"] == 2
    plan = counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "hashpartitioning(__a" in plan and "hashpartitioning(x" not in plan
