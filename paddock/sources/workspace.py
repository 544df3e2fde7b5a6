"""Shared folders for layer tables, stream checkpoints and lineage cuts.

On a cluster every executor must see the same folder, so the default location
is the one the cluster already names in ``spark.checkpoint.dir``. A folder on
the local disk is only used when Spark itself runs in local mode and no
checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode.

    A cluster without ``spark.checkpoint.dir`` is a configuration error: a
    machine-local folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    found = _configured_checkpoint_dir(spark)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-checkpoint-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint root, named for its purpose."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/paddock-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where later steps read the same intermediate result more than once and
    must see identical rows even if an executor is lost and work is recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
