import math

from pyspark.sql import functions as F

from paddock.operators import transforms


def test_standardize_names_strip_lower_and_underscore(spark):
    df = spark.createDataFrame([(1, 2)], ["x", "y"]).toDF(" A  b ", "Lap-Time (s)")
    assert transforms.standardize_columns(df).columns == ["a__b", "lap-time_(s)"]


def test_standardize_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], ["x", "y"]).toDF("Team", " team ")
    try:
        transforms.standardize_columns(df)
    except ValueError as err:
        assert "team" in str(err)
    else:
        raise AssertionError("a name collision must fail")


def test_standardize_keeps_values(spark):
    df = spark.createDataFrame([(" Monaco ", "ABC")], ["Circuit Name", "Code"])
    out = transforms.standardize_columns(df).collect()[0]
    assert out["circuit_name"] == " Monaco " and out["code"] == "ABC"


def test_fill_sentinel_fills_an_all_null_double_column_as_text(spark):
    df = spark.createDataFrame([(None, "1:20.000"), (None, None)], "q2_time double, q3_time string")
    out = transforms.fill_sentinel(df, ["q2_time", "q3_time"]).collect()
    assert [r["q2_time"] for r in out] == ["00:00.000", "00:00.000"]
    assert [r["q3_time"] for r in out] == ["1:20.000", "00:00.000"]


def test_fill_sentinel_leaves_other_columns(spark):
    df = spark.createDataFrame([(None, None)], "q1_time string, q2_time string")
    out = transforms.fill_sentinel(df, ["q2_time"]).collect()[0]
    assert out["q1_time"] is None and out["q2_time"] == "00:00.000"


def test_podium_flag_missing_and_nan_positions_are_zero(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "position double")
    out = [r["is_podium"] for r in transforms.podium_flag(df).collect()]
    assert out == [1, 1, 0, 0, 0]
    assert dict(transforms.podium_flag(df).dtypes)["is_podium"] == "bigint"


def test_select_by_type_numeric_excludes_booleans(spark):
    df = spark.createDataFrame([(1, 2, 1.5, True, "s")], "i int, l long, d double, b boolean, s string")
    assert transforms.select_by_type(df, "numeric").columns == ["i", "l", "d"]
    assert transforms.select_by_type(df, "text").columns == ["s"]


def test_sort_by_metric_puts_missing_last_both_ways(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v long")
    asc = [r["v"] for r in transforms.sort_by_metric(df, "v", ascending=True).collect()]
    desc = [r["v"] for r in transforms.sort_by_metric(df, "v", ascending=False).collect()]
    assert asc == [1, 2, None] and desc == [2, 1, None]


def test_sort_by_metric_rank_column(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (2, "a"), (5, "z")], "v long, k string")
    ranked = transforms.sort_by_metric(df, "v", ascending=False, tie_breakers=["k"], rank_name="r")
    got = sorted((r["r"], r["v"], r["k"]) for r in ranked.collect())
    assert got == [(1, 5, "z"), (2, 2, "a"), (3, 2, "b"), (4, None, "a")]


def test_fill_zero_treats_nan_as_missing_and_keeps_types(spark):
    df = spark.createDataFrame([(None, float("nan"), "x"), (3, 2.5, None)], "a long, b double, s string")
    out = transforms.fill_zero(df)
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "s": "string"}
    rows = out.collect()
    assert (rows[0]["a"], rows[0]["b"], rows[0]["s"]) == (0, 0.0, "x")
    assert (rows[1]["a"], rows[1]["b"]) == (3, 2.5)


def test_drop_null_rows_drops_only_missing_positions(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (2, "y"), (2, "y")], "position long, s string")
    assert transforms.drop_null_rows(df, ["position"]).count() == 3


def test_split_features_label_puts_label_last_and_tolerates_absence(spark):
    df = spark.createDataFrame([(1, 0, 2.0, "t")], "a long, is_podium long, b double, s string")
    assert transforms.split_features_label(df, "is_podium").columns == ["a", "b", "is_podium"]
    no_label = df.drop("is_podium").withColumn("is_podium", F.lit(1))
    assert transforms.split_features_label(no_label, "is_podium", ["a", "b"]).columns == ["a", "b", "is_podium"]


def test_position_delta_is_missing_when_either_side_is(spark):
    df = spark.createDataFrame([(5, 2), (None, 1), (3, None)], "qualifying_position long, position long")
    out = [r["grid_to_finish_delta"] for r in transforms.position_delta(df).collect()]
    assert out == [3, None, None]
    assert not any(isinstance(v, float) and math.isnan(v) for v in out)
