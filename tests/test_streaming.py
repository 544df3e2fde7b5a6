import os
import shutil

from pyspark.sql import functions as F

from paddock.plans import jobs, racing
from paddock.streaming import gold_stream, ingest, running


def _staged_parts(spark, data_root, staging, parts=4):
    """The small results table split into ``parts`` Parquet files under ``staging``."""
    results = spark.read.parquet(os.path.join(data_root, "sf0.001", "race_results.parquet"))
    bucket = (F.abs(F.hash("race_id", "driver_name", "recorded_at")) % parts).alias("part")
    tagged = results.withColumn("part", bucket)
    files = []
    for p in range(parts):
        folder = os.path.join(staging, f"part-{p}")
        tagged.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(folder)
        files += [os.path.join(folder, n) for n in sorted(os.listdir(folder)) if n.endswith(".parquet")]
    return results, files


def _land(files, landing):
    for i, path in files:
        shutil.copy(path, os.path.join(landing, f"race_results-{i}.parquet"))


def _split_results(spark, data_root, landing, parts=4):
    results, files = _staged_parts(spark, data_root, landing + "-staging", parts)
    _land(list(enumerate(files)), landing)
    return results


def test_ingest_restart_loses_and_repeats_nothing(spark, data_root, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    results, files = _staged_parts(spark, data_root, os.path.join(scratch, "staging"))
    work = os.path.join(scratch, "work")
    glob = "race_results-*.parquet"

    def run():
        ingest.ingest_stream(spark, landing, f"{work}/bronze", racing.RESULTS, racing.schema(racing.RESULTS),
                             f"{work}/cp", file_glob=glob, files_per_batch=1)

    _land(list(enumerate(files))[:2], landing)
    run()  # the run stops after what has arrived so far
    _land(list(enumerate(files))[2:], landing)
    run()  # the restart resumes from the checkpoint
    run()  # nothing new: nothing is written twice
    bronze = spark.read.parquet(f"{work}/bronze/{racing.RESULTS}.parquet")
    assert bronze.count() == results.count()
    assert bronze.exceptAll(results).count() == 0 and results.exceptAll(bronze).count() == 0


def test_streamed_gold_equals_batch_gold(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_results(spark, data_root, landing)
    silver = jobs.silver_tables(spark, raw)
    work = os.path.join(scratch, "gold")
    streamed = gold_stream.gold_from_stream(spark, landing, silver, work, file_glob="race_results-*.parquet", files_per_batch=2)
    batch = jobs.gold_table(spark, raw)
    assert len(streamed.columns) == 83
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    checks = gold_stream.running_row_check(spark, work).collect()
    assert len(checks) >= 2
    assert sum(r["gold_rows"] for r in checks) == batch.count()


def test_running_summaries_equal_the_batch_ones(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    source = os.path.join(scratch, "gold_source")
    gold = jobs.gold_table(spark, raw)
    gold.repartition(3).write.parquet(source)
    summary = running.driver_summary_stream(spark, source, os.path.join(scratch, "s"))
    batch = jobs.driver_summary(spark, raw).drop("summary_rank")
    assert summary.exceptAll(batch).count() == 0 and batch.exceptAll(summary).count() == 0
    classes = {r["is_podium"]: (r["row_count"], r["percent"]) for r in running.class_counts_stream(spark, source, os.path.join(scratch, "c")).collect()}
    expected = {r["is_podium"]: r["row_count"] for r in jobs.class_counts(spark, raw).collect()}
    assert {k: v[0] for k, v in classes.items()} == expected
    assert abs(sum(v[1] for v in classes.values()) - 100.0) < 1e-9


def test_streams_read_a_table_stored_as_part_files(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "race_results.parquet"))
    table.repartition(3).write.parquet(f"{scratch}/raw/race_results.parquet")
    single = ingest.ingest_results_stream(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/one")
    parts = ingest.ingest_results_stream(spark, f"{scratch}/raw", f"{scratch}/many")
    assert single.count() == parts.count() == table.count() and parts.exceptAll(table).isEmpty()
