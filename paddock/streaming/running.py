"""Summaries kept up to date while gold rows stream in.

Both use Spark's stateful streaming aggregation: the per-key state (sums and
counts) lives in the checkpointed state store, so a restart resumes from the
last committed batch without losing or double-counting rows. After every
batch the complete, current result overwrites a summary table; the state is
one row per driver (or per label value), never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans import racing
from paddock.streaming.ingest import landing_reader


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(stream: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def driver_summary_stream(spark: SparkSession, gold_source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per driver: avg_finish, avg_qualifying, podium_rate, avg_points and races, over all gold rows so far."""
    schema = spark.read.parquet(gold_source).schema
    rows = landing_reader(spark, schema, files_per_batch=files_per_batch).parquet(gold_source)
    summary = rows.where(F.col("driver_name").isNotNull()).groupBy("driver_name").agg(
        F.avg("position").alias("avg_finish"),
        F.avg("qualifying_position").alias("avg_qualifying"),
        F.avg(racing.LABEL).alias("podium_rate"),
        F.avg("points").alias("avg_points"),
        F.count("race_id").alias("races"),
    )
    path = f"{work}/driver_summary.parquet"
    _run(summary, path, f"{work}/checkpoints/driver_summary")
    return spark.read.parquet(path)


def class_counts_stream(spark: SparkSession, gold_source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per podium label value: rows so far and their percent of the labelled rows so far."""
    schema = spark.read.parquet(gold_source).schema
    rows = landing_reader(spark, schema, files_per_batch=files_per_batch).parquet(gold_source)
    counts = rows.where(F.col(racing.LABEL).isNotNull()).groupBy(racing.LABEL).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    path = f"{work}/class_counts.parquet"
    _run(counts, path, f"{work}/checkpoints/class_counts")
    # One row per label value: the share is a window over that small table.
    table = spark.read.parquet(path)
    total = F.sum("row_count").over(Window.partitionBy())
    return table.select(racing.LABEL, "row_count", (F.lit(100.0) * F.col("row_count") / total).alias("percent"))
