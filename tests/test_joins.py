from pyspark.sql import functions as F

from paddock.operators.joins import broadcast_if_small, enrich, measured_bytes, plan_names
from paddock.plans import racing


def test_null_keys_match_and_integers_stay_bigint(spark):
    left = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, v bigint")
    out = enrich(left, right, ["k"])
    rows = {r["k"]: r["v"] for r in out.collect()}
    assert rows == {"a": 10, None: 20, "c": None}
    assert dict(out.dtypes)["v"] == "bigint"


def test_plain_equality_when_null_safe_is_off(spark):
    left = spark.createDataFrame([(None,)], "k string")
    right = spark.createDataFrame([(None, 20)], "k string, v bigint")
    assert enrich(left, right, ["k"], null_safe=False).collect()[0]["v"] is None


def test_suffixes_and_key_layout(spark):
    left = spark.createDataFrame([(1, "r1", 5)], "k long, r string, v long")
    right = spark.createDataFrame([(1, "r1", 7)], "k2 long, r string, v long")
    out = enrich(left, right, ["r", "k"], ["r", "k2"], suffixes=("", "_s"))
    assert out.columns == ["k", "r", "v", "k2", "v_s"]
    row = out.collect()[0]
    assert (row["k"], row["k2"], row["v"], row["v_s"]) == (1, 1, 5, 7)


def test_default_suffixes_rename_both_sides(spark):
    layout = plan_names(["circuit", "city"], ["circuit_name", "city"], ["circuit"], ["circuit_name"], ("_x", "_y"))
    assert layout.output == ["circuit", "city_x", "circuit_name", "city_y"]


def test_suffixed_name_that_still_clashes_is_an_error():
    try:
        plan_names(["k", "v", "v_s"], ["k", "v"], ["k"], ["k"], ("", "_s"))
    except ValueError:
        return
    raise AssertionError("duplicate output names must fail")


def test_repeated_right_keys_multiply_rows_and_unmatched_rows_stay(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string")
    out = enrich(left, right, ["k"], match_flag="m")
    assert out.count() == 4
    assert out.where(~F.col("m")).count() == 1


def test_broadcast_only_below_the_measured_bound(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(100).select(F.concat(F.lit("x" * 99), (F.col("id") % 10).cast("string")).alias("s"))
        right = spark.createDataFrame([("x" * 99 + str(i), i) for i in range(10)], "s string, v int")
        assert measured_bytes(right) >= 1000
        left.join(broadcast_if_small(right, 10_000), "s").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        left.join(broadcast_if_small(right, 100), "s").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joins_on_the_same_first_key_move_the_left_side_once(spark):
    left = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (None, "a", "x"), (2, None, "y")], "race long, driver string, team string")
    places = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (None, "a", 7), (2, None, 8), (2, "c", 9)], "race long, driver string, place long")
    totals = spark.createDataFrame([(1, None, 50), (1, "x", 60), (2, "z", 70)], "race long, team string, total long")
    out = enrich(left, places.hint("merge"), ["race", "driver"], meet_on_first=True)
    out = enrich(out, totals.hint("merge"), ["race", "team"], meet_on_first=True)
    assert {tuple(r) for r in out.collect()} == {
        (1, "a", "x", 5, 60), (1, "a", "x", 6, 60), (1, "b", None, None, 50), (None, "a", "x", 7, None), (2, None, "y", 8, None),
    }
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 3


def test_tables_for_missing_counts_move_only_keys_and_gaps(spark):
    silver = {name: spark.createDataFrame([], racing.schema(name)) for name in racing.TABLES}
    nan = float("nan")
    silver[racing.QUALIFYING] = spark.createDataFrame(
        [(7, "Ann", "1:20.1", 3, 0.5), (7, "Bob", None, None, nan), (8, "Ann", "1:21.9", 5, 1.5)],
        "race_id long, driver_name string, q1_time string, qualifying_position long, gap_to_pole double",
    )
    narrow = racing.gaps_of(silver)
    assert all(narrow[name].dtypes == silver[name].dtypes for name in silver)
    assert sorted(map(tuple, narrow[racing.QUALIFYING].collect())) == [(7, "Ann", "", 0, 0.0), (7, "Bob", None, None, None), (8, "Ann", "", 0, 0.0)]
