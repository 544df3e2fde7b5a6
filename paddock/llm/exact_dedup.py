"""Exact duplicates by a 128-bit content hash, with the bytes compared inside every group.

Texts are equal when they are identical after their ASCII white space is
deleted. Only the hash, the length and the id of a document are grouped, so a
text with any number of copies costs its tasks a few dozen bytes per row. The
texts of groups with several rows are then compared byte for byte; if two
different texts share a hash, that group is divided by the texts themselves.

Defined cases: a null text counts as empty and all empty texts form one group;
a null id counts as the smallest id; each of several identical rows gets its
own result row; extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.workspace import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _points(text: Column) -> Column:
    return F.length(F.coalesce(text, F.lit("")))


def _collided(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The hashes that different texts share; ``texts`` has ``hash, body``, ``rows`` the same rows' ``hash``."""
    # min and max combine inside each task, so a group of copies moves one text per task, not one per row.
    several = rows.groupBy("hash").count().where("count > 1").select("hash")
    return cut_lineage(
        texts.join(several, "hash", "left_semi")
        .groupBy("hash").agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .where("low <> high").select("hash")
    )


def exact_duplicates(docs: DataFrame, hash128: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most code points in its original text
    stays, then the smallest ``doc_id``.
    """
    texts = docs.select(
        "doc_id", _points(F.col("text")).alias("points"), without_white_space(F.col("text")).alias("body")
    ).withColumn("hash", hash128(F.col("body")))
    rows = cut_lineage(texts.select("doc_id", "points", "hash", F.sha2("body", 256).alias("text_sha256")))
    collided = _collided(texts, rows)
    members = rows.withColumn("body", F.lit(""))
    if not collided.isEmpty():
        apart = texts.join(collided, "hash", "left_semi").select(
            "doc_id", "points", "hash", F.sha2("body", 256).alias("text_sha256"), "body"
        )
        members = members.join(collided, "hash", "left_anti").unionByName(apart)

    groups = members.groupBy("hash", "body").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("points"), "doc_id")).alias("best")
    )
    return members.join(groups, ["hash", "body"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, hash128: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with one row of every group of equal texts, whatever ids the rows have.

    The row that stays is chosen as in :func:`exact_duplicates`; of several rows with
    the same id and equally long, equal texts any one stays.
    """
    body = without_white_space(F.col("text"))
    texts = docs.select("doc_id", _points(F.col("text")).alias("points"), hash128(body).alias("hash"), body.alias("body"))
    rows = cut_lineage(texts.drop("body"))
    collided = _collided(texts, rows)
    keyed = docs.withColumns({"__points": _points(F.col("text")), "__hash": hash128(body), "__body": F.lit("")})
    members = rows.withColumn("body", F.lit(""))
    if not collided.isEmpty():
        shared = collided.withColumnRenamed("hash", "__hash")
        apart = keyed.join(shared, "__hash", "left_semi").withColumn("__body", body)
        keyed = keyed.join(shared, "__hash", "left_anti").unionByName(apart)
        members = members.join(collided, "hash", "left_anti").unionByName(texts.join(collided, "hash", "left_semi"))

    # Rows that can't be told apart are counted first, so each group's best row comes with the number of its likes.
    alike = members.groupBy("hash", "body", "doc_id", "points").agg(F.count(F.lit(1)).alias("rows"))
    best = alike.groupBy("hash", "body").agg(F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id", "rows")).alias("best"))
    best = cut_lineage(best.select("hash", "body", "best.doc_id", (-F.col("best.shorter")).alias("points"), "best.rows"))

    def kept(which: str) -> DataFrame:
        b = best.where(which)
        same = (keyed["__hash"] == b["hash"]) & (keyed["__body"] == b["body"]) & (keyed["__points"] == b["points"])
        return keyed.join(b, same & keyed["doc_id"].eqNullSafe(b["doc_id"]), "left_semi")

    return kept("rows = 1").unionByName(kept("rows > 1").dropDuplicates(["__hash", "__body"])).select(*docs.columns)
