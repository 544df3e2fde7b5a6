"""Land a raw feed in bronze as a stream, exactly once across restarts.

Files arriving in a landing folder are read with the feed's declared schema
and appended to the bronze table unchanged: no deduplication, trimming or
lateness filter, because bronze must equal the feed. The Parquet file sink
records every committed batch in the table's ``_spark_metadata`` log and the
source offsets in the checkpoint, so a stop and restart at any point neither
loses a row nor writes one twice; readers of the bronze folder only see
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from paddock.plans import racing
from paddock.sources.layers import table_path


def landing_reader(
    spark: SparkSession, schema: T.StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """A Parquet stream reader with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def landing_path(landing: str, table_glob: str | None) -> str:
    """Where a stream finds its files: tables in ``landing`` that match ``table_glob``, single files or folders of part files."""
    return f"{landing}/{table_glob}" if table_glob else landing


def one_table(name: str) -> str:
    """A pattern that only the table ``name`` matches; a stream reads a single file only through a pattern."""
    return f"{name}.parque[t]"


def ingest_stream(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    name: str,
    schema: T.StructType,
    checkpoint: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append everything available in ``landing`` to bronze table ``name``, then stop.

    Run it again (same ``checkpoint``) to pick up files that arrived since; a
    long-running deployment uses a processing-time trigger instead.
    """
    source = landing_reader(spark, schema, files_per_batch).parquet(landing_path(landing, file_glob))
    query = (
        source.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path(bronze_root, name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_results_stream(spark: SparkSession, landing: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Stream race results from ``landing`` into ``work``'s bronze layer and return bronze read back."""
    glob = file_glob or one_table(racing.RESULTS)
    ingest_stream(
        spark,
        landing,
        f"{work}/bronze",
        racing.RESULTS,
        racing.schema(racing.RESULTS),
        f"{work}/checkpoints/{racing.RESULTS}",
        file_glob=glob,
    )
    return spark.read.parquet(table_path(f"{work}/bronze", racing.RESULTS))
