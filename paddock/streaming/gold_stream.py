"""Build the gold master incrementally from a stream of race results.

Each micro-batch of results is cleaned, enriched against the five other
silver tables (held fixed for the run), labelled and filtered exactly as the
batch build does, and written to its own batch folder under gold. The folder
is overwritten if the same batch id is replayed after a failure, so gold gets
every batch exactly once. Each batch also records its input and output row
counts, which make up the running explosion check.

The dimension tables are measured once, before the stream starts, and only
marked for broadcast when they are small; the fact tables (qualifying,
standings) are joined with a shuffle in every batch.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from paddock.plans import racing
from paddock.streaming.ingest import landing_path, landing_reader, one_table

BATCH_COLUMN = "batch_id"


def _for_batch(fixed: Mapping[str, DataFrame], results: DataFrame) -> dict[str, DataFrame]:
    """The fixed tables, with the fact tables cut down to the races of this micro-batch.

    A batch holds a few races, so a semi-join on its race ids (their list is
    measured and broadcast when small) lets each batch shuffle only the
    qualifying and standings rows it can match, instead of the whole tables.
    Keys compare null-safely, as in the joins themselves.
    """
    races = broadcast_if_small(results.select(F.col("race_id").alias("__race")).distinct())
    cut = dict(fixed)
    for step in racing.GOLD_STEPS:
        if step.broadcast or step.left_on[0] not in ("race_id", "race_round"):
            continue
        key = step.right_on[0]
        table = fixed[step.table]
        cut[step.table] = table.join(races, table[key].eqNullSafe(races["__race"]), "left_semi")
    return cut


def gold_batch_writer(fixed: Mapping[str, DataFrame], small: Collection[str], gold_dir: str, checks_dir: str):
    """The ``foreachBatch`` function: enrich one batch, write it and its row check idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        results = racing.clean_table(racing.RESULTS, batch)
        tables = _for_batch(fixed, results)
        build = racing.build_gold(tables, observe=True, small=small, results=results)
        folder = f"{BATCH_COLUMN}={batch_id:012d}"
        build.gold.write.mode("overwrite").parquet(f"{gold_dir}/{folder}")
        counts = build.counts
        check = batch.sparkSession.createDataFrame(
            [(counts.base.get["rows"], counts.before_drop.get["rows"], counts.gold.get["rows"])],
            "stream_rows bigint, rows_before_drop bigint, gold_rows bigint",
        )
        check.write.mode("overwrite").parquet(f"{checks_dir}/{folder}")

    return write


def gold_from_stream(
    spark: SparkSession,
    landing: str,
    silver: Mapping[str, DataFrame],
    work: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Run the stream over everything available, then return gold (all 83 columns) read back."""
    gold_dir = f"{work}/gold/{racing.MASTER}"
    checks_dir = f"{work}/gold/row_checks"
    small = racing.small_tables(silver, broadcast_max_bytes)
    source = landing_reader(spark, racing.schema(racing.RESULTS), files_per_batch).parquet(
        landing_path(landing, file_glob or one_table(racing.RESULTS))
    )
    query = (
        source.writeStream.foreachBatch(gold_batch_writer(silver, small, gold_dir, checks_dir))
        .option("checkpointLocation", f"{work}/checkpoints/gold")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stream_gold(spark, gold_dir)


def read_stream_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Gold written by the stream, without the batch folder column."""
    return spark.read.parquet(gold_dir).drop(BATCH_COLUMN)


def running_row_check(spark: SparkSession, work: str) -> DataFrame:
    """Per batch and cumulatively: rows streamed in against gold rows written."""
    checks = spark.read.parquet(f"{work}/gold/row_checks")
    # One row per micro-batch: the running totals are a window over that small table.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return checks.select(
        "batch_id",
        "stream_rows",
        "rows_before_drop",
        "gold_rows",
        F.sum("stream_rows").over(upto).alias("stream_rows_so_far"),
        F.sum("gold_rows").over(upto).alias("gold_rows_so_far"),
        (F.sum("stream_rows").over(upto) == F.sum("gold_rows").over(upto)).alias("ok"),
    )
