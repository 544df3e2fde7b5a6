import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs, medallion, racing
from paddock.sources.layers import table_path


def test_bronze_keeps_every_row_and_fails_before_writing_when_an_input_is_missing(spark, data_root, scratch):
    raw = os.path.join(data_root, "odd")
    manifest = {r["table_name"]: r for r in medallion.bronze_ingest(spark, raw, f"{scratch}/bronze").collect()}
    for name in racing.TABLES:
        source = spark.read.parquet(table_path(raw, name))
        assert manifest[name]["row_count"] == source.count()
        assert manifest[name]["column_count"] == len(source.columns)
        landed = spark.read.parquet(table_path(f"{scratch}/bronze", name))
        assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
    with pytest.raises(Exception):
        medallion.bronze_ingest(spark, raw, f"{scratch}/bronze2", names=["race_results", "no_such_table"])
    assert not os.path.exists(f"{scratch}/bronze2")


def test_full_refresh_twice_gives_identical_tables(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    first = medallion.full_refresh(spark, raw, scratch)
    first_rows = first.collect()
    second = medallion.full_refresh(spark, raw, scratch)
    assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, first_rows), key=str)
    gold = spark.read.parquet(table_path(f"{scratch}/gold", racing.MASTER))
    assert len(gold.columns) == 83
    reports = os.listdir(f"{scratch}/reports")
    assert "feature_ranking.parquet" in reports and "describe_numeric.parquet" in reports


def test_a_failing_stage_stops_the_refresh(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    medallion.full_refresh(spark, raw, scratch)
    before = spark.read.parquet(table_path(f"{scratch}/gold", racing.MASTER)).count()
    broken = os.path.join(scratch, "raw_missing_one")
    os.makedirs(broken)
    for name in racing.TABLES[:-1]:
        os.symlink(table_path(raw, name), table_path(broken, name))
    with pytest.raises(Exception):
        medallion.full_refresh(spark, broken, scratch)
    assert spark.read.parquet(table_path(f"{scratch}/gold", racing.MASTER)).count() == before


def test_reports_read_stored_gold_without_a_cached_copy(spark, data_root, scratch, monkeypatch):
    levels = []
    monkeypatch.setattr(medallion, "report_builders", lambda: {"first": lambda gold: levels.append(gold.storageLevel) or gold.limit(1)})
    medallion.gold_master(spark, jobs.silver_tables(spark, os.path.join(data_root, "sf0.001")), scratch)
    assert medallion.gold_report(spark, scratch, f"{scratch}/reports").first()["row_count"] == 1
    assert not levels[0].useMemory and not levels[0].useDisk


@pytest.mark.parametrize("job", [jobs.sparse_leaky_column_cleanup, jobs.podium_classifier, jobs.feature_ranking])
def test_jobs_that_go_over_gold_again_read_it_stored(spark, data_root, job):
    files = job(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert all(racing.MASTER in name for name in files)


def test_gold_join_report_and_shapes(spark, data_root):
    raw = os.path.join(data_root, "odd")
    report = jobs.join_match_report(spark, raw).orderBy("step").collect()
    assert [r["columns_after"] for r in report] == [29, 43, 55, 67, 82]
    for prev, cur in zip(report, report[1:]):
        assert cur["left_rows"] == prev["output_rows"]
    shapes = jobs.table_shapes(spark, raw).orderBy("stage_order").collect()
    assert [r["stage"] for r in shapes][6:] == [
        "base", "after_qualifying", "after_circuits", "after_driver_standings",
        "after_constructor_standings", "after_career", "gold",
    ]
    assert [r["column_count"] for r in shapes][6:] == [17, 29, 43, 55, 67, 82, 83]


def test_circuit_join_plan_broadcasts_the_measured_dimension(spark, data_root, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.gold_table(spark, os.path.join(data_root, "sf0.001")).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rolling_form_and_qualifying_deltas(spark, data_root):
    raw = os.path.join(data_root, "sf0.001")
    form = jobs.driver_rolling_form(spark, raw)
    gold = jobs.gold_table(spark, raw)
    entries = gold.select("race_id", "driver_name").distinct().count()
    assert form.count() == entries
    assert form.agg(F.max("form_entries")).collect()[0][0] == 5
    deltas = jobs.qualifying_delta_features(spark, raw)
    assert deltas.count() == entries
    bad = deltas.where((F.col("qualifying_percentile") < 0) | (F.col("qualifying_percentile") > 1)).count()
    assert bad == 0


def test_report_ranks_the_same_features_as_the_query(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    jobs.gold_table(spark, raw).write.parquet(f"{scratch}/gold.parquet")
    ranked = medallion.feature_ranking(spark.read.parquet(f"{scratch}/gold.parquet"))
    assert ranked.count() == 53
