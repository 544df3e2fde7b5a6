"""Every operator of this subpackage over whole tables, as functions of ``(spark, folder of tables)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.byte_pair import encode_and_decode
from paddock.llm.exact_dedup import exact_duplicates
from paddock.llm.exact_search import top_k, whole_vectors
from paddock.llm.hash_ring import shard_documents
from paddock.llm.language_id import identify_languages
from paddock.llm.lexical_search import search
from paddock.llm.main_text import extract_main_text
from paddock.llm.merkle_manifest import row_digest, verify_rows
from paddock.llm.near_duplicates import near_duplicate_groups
from paddock.llm.packing import pack_documents
from paddock.llm.quality_votes import score_quality
from paddock.llm.secret_scan import find_secrets
from paddock.llm.url_rules import Rule, apply_url_rules

URL_RULES = (
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out() -> Column:
    """A third of all documents, picked by checksum, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(whole_vectors(_table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    return shard_documents(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for all documents from models that never saw a third of them."""
    judged = identify_languages(_table(spark, root, "documents"), use=~_held_out())
    return judged.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return near_duplicate_groups(_table(spark, root, "documents"), words=4, part=85, whole=100)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    return extract_main_text(_table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    return find_secrets(_table(spark, root, "documents"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return encode_and_decode(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return apply_url_rules(_table(spark, root, "pages"), URL_RULES)


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents, checked against texts that lost their line breaks for every other checksum of an id."""
    docs = _table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify_rows(docs, "source", row_digest([*fields, F.col("text")]), row_digest([*fields, altered]))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item by its words."""
    return search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents from labels of two thirds of them."""
    scored = score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), use=~_held_out())
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")
