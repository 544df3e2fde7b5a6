"""Prepare a corpus for training: languages, copies, near copies, secrets, packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_dedup import drop_exact_duplicates
from paddock.llm.language_id import identify_languages
from paddock.llm.near_duplicates import near_duplicate_groups
from paddock.llm.packing import pack_documents
from paddock.llm.secret_scan import redact_secrets
from paddock.sources.workspace import fresh_folder


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's own number as ``doc_id`` and the delivered id as ``__delivered``.

    Ids may be shared or missing, so the stages tell documents apart by row. ``docs`` is a written table, whose
    rows get the same numbers each time it is read.
    """
    return docs.withColumn("__delivered", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())


def _delivered(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of :func:`_by_row` with their delivered ids and the columns of ``docs``."""
    return rows.withColumn("doc_id", F.col("__delivered")).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages; ``lang`` stays as it was delivered."""
    rows = _by_row(docs)
    accepted = identify_languages(rows, use=F.lit(True)).where("accepted").select("doc_id")
    return _delivered(rows.join(accepted, "doc_id", "left_semi"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, or one without an id if there is no other."""
    rows = _by_row(docs)
    order = F.struct(F.col("__delivered").isNull().alias("none"), F.col("__delivered").alias("id"), F.col("doc_id").alias("row"))
    groups = near_duplicate_groups(rows.select(order.alias("doc_id"), "text"))
    dropped = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("doc_id"))
    return _delivered(rows.join(dropped, "doc_id", "left_anti"), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    masked = _delivered(redact_secrets(_by_row(docs)), docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' tokens out to windows that follow the corpus's mixture of sources."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
