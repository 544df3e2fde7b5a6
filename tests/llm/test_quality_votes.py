"""Quality scores: held-out accuracy on the labelled documents, and odd rows."""

import os

from pyspark.sql import functions as F

from paddock.llm import queries
from paddock.llm.quality_votes import score_quality

DOCS, LABELS = "doc_id long, text string, label int, score double", "doc_id long, quality int, text string"


def scores(spark, docs, labels, use=None):
    docs = spark.createDataFrame([(i, t, 0, 0.0) for i, t in docs], DOCS)
    labels = spark.createDataFrame([(i, q, "") for i, q in labels], LABELS)
    return [tuple(r) for r in score_quality(docs, labels, F.lit(True) if use is None else use).collect()]


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = {q: [r["predicted"] == q for r in judged if r["quality"] == q] for q in (0, 1)}
    assert all(len(r) >= 10 and sum(r) >= 0.9 * len(r) for r in right.values())


def test_odd_rows_have_defined_scores(spark):
    prose, junk = "a quiet sentence about boats and rivers.", "BUY!! NOW!! $$$ BUY!! NOW!! $$$"
    docs = [(i, f"{prose} {i}") for i in range(30)] + [(100 + i, f"{junk} {i}") for i in range(10)]
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)] + [(200, None), (999, 1)]
    odd = [(200, None), (201, ""), (202, " \n"), (203, junk * 20_000), (204, prose), (204, prose), (None, prose)]
    found = scores(spark, docs + odd, labels)
    assert len(found) == len(docs + odd) and all(0 <= s <= 1 and p == (s >= 0.5) for _, s, p in found)
    of = {i: s for i, s, _ in found}
    assert of[200] == of[201] == of[202] == 0.75  # the share of label 1
    assert of[203] < 0.1 and of[204] > 0.9 and of[None] > 0.9


def test_unlabelled_and_empty_tables(spark):
    assert scores(spark, [(1, "a"), (2, None)], []) == [(1, 0.5, 1), (2, 0.5, 1)]
    assert scores(spark, [(1, "a")], [(1, 0)], F.col("doc_id") != 1) == [(1, 0.5, 1)]
    assert scores(spark, [], [(1, 0)]) == []
