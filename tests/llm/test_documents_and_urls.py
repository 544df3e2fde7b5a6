"""Deduplication, search, sharding, packing, tokenizing and URL rules against plain versions of the same job.

All rows are made up for the tests, the odd ones deliberately so.
"""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from paddock.llm.exact_search import top_k, whole_vectors
from paddock.llm.byte_pair import codec_for, encode_and_decode
from paddock.llm.hash_ring import shard_documents
from paddock.llm.packing import pack_documents
from paddock.llm.url_rules import Rule, apply_url_rules

DOCS = "doc_id long, text string, source string, kept string"
TEXTS = [
    None, "", " \n", "a b", "ab", "a  b", "A b", "x" * 50_000, "word " * 20_000, "naïve café 'tis we'll", "tab\there \n\n next  two ",
    "<|endoftext|> inside", "\x1cunit\x1dsep\x85 \u2003wide", "emoji 👩‍👩‍👧 ½ Ⅷ 123 4567", "e\u0301 combining", "it's   I'M don't", "\n lead", "trail \n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, DOCS).repartition(5, "doc_id")


def stripped(text):
    return (text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_match_a_plain_grouping_even_when_hashes_collide(docs, weak):
    hash128 = (lambda body: F.substring(F.md5(body), 1, 1)) if weak else F.md5
    groups = defaultdict(list)
    for r in docs.collect():
        groups[stripped(r.text)].append((-len(r.text or ""), r.doc_id))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g
    }
    got = exact_duplicates(docs, hash128).collect()
    assert len(got) == docs.count() and {tuple(r) for r in got} == expected


def test_dropping_duplicates_keeps_the_columns_and_collapses_repeated_rows(spark, docs):
    kept = drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(stripped(r.text) for r in kept.collect()) == sorted({stripped(t) for t in TEXTS})
    assert drop_exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_dropping_duplicates_keeps_different_texts_under_one_id(spark, weak):
    rows = [(None, "one"), (None, "two"), (None, "t w o"), (None, "two"), (5, "three"), (5, "four"), (5, "four"), (6, "one"), (7, "five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_exact_duplicates(docs, (lambda body: F.lit("same")) if weak else F.md5)
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(None, "one"), (None, "t w o"), (5, "three"), (5, "four"), (7, "five")])


def test_search_matches_brute_force_with_many_equal_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.normal(size=4)] for _ in range(150)] + [[0.5, 0.5, -0.25, 1.0]] * 120
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (920, [1.0, None, 0.0, 0.0]), (940, [float("nan"), 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.array(v, dtype="float32").astype(float)).astype(int) for i, v in rows[: len(vectors)]}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = top_k(whole_vectors(df), F.col("vec_id") % 20 == 0, query_block=5, vector_block=60)
    assert {tuple(r) for r in got.collect()} == expected
    few = top_k(whole_vectors(df.where("vec_id < 6")), F.col("vec_id") == 0)
    assert few.count() == 5
    assert top_k(whole_vectors(df.where("vec_id < 0")), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_do_not_change_the_search(spark):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(60)], "vec_id long, embedding array<float>")
    whole, is_query = whole_vectors(vectors), F.col("vec_id") % 20 == 0
    once = sorted(top_k(whole, is_query, k=5).collect())
    assert len(once) == 15
    assert sorted(top_k(whole.unionByName(whole).unionByName(whole), is_query, k=5).collect()) == once
    # A second vector under a query's id is a query of its own.
    other = whole.where("vec_id = 1").withColumn("vec_id", F.lit(20).cast("long"))
    two = Counter(r.query_id for r in top_k(whole.unionByName(other), is_query, k=5).collect())
    assert two == {0: 5, 20: 10, 40: 5}


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_hold_equal_counts_with_gapless_slots(docs, shards):
    rows = shard_documents(docs, shards=shards).collect()
    slots = defaultdict(list)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r["size"] == len(text[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) == len(text) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_ring_with_one_more_shard_moves_few_documents(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = {r.doc_id: r.shard for r in shard_documents(docs, shards=10).collect()}
    after = {r.doc_id: r.shard for r in shard_documents(docs, shards=11).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.6 * len(before)  # dealing anew would move 10 of 11


def test_packed_pieces_restore_every_document_and_fill_every_window(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = pack_documents(docs, path, tasks=3).collect()
    at, sequences = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) and p.length > 0
        at[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : at[p.doc_id]], dtype="<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
    assert at == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_windows_follow_the_mixture(spark):
    rows = [(i, "the cat sat on the mat " * random.Random(i).randint(5, 60), "a" if i % 4 else "b") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tasks=1)
    share = pieces.groupBy("sequence_id").agg((F.sum(F.when(F.col("source") == "b", F.col("length")).otherwise(0)) / F.sum("length")).alias("b"), F.sum("length").alias("n"))
    full = [r.b for r in share.where("n = 2048").orderBy("sequence_id").collect()]
    whole = pieces.where("source = 'b'").agg(F.sum("length")).first()[0] / pieces.agg(F.sum("length")).first()[0]
    assert max(abs(b - whole) for b in full[:-3]) < 0.15


def test_hundreds_of_sources_each_follow_their_share(spark):
    rows = [(i, "the cat sat on the mat " * random.Random(i).randint(5, 40), f"s{random.Random(i).randint(0, 399) % random.Random(-i).randint(1, 400)}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tasks=1).collect()
    total, sent, so_far = sum(p.length for p in pieces), Counter(), 0
    share = {s: sum(p.length for p in pieces if p.source == s) / total for s in {r[2] for r in rows}}
    first = sorted((p for p in pieces if p.sequence_id < 1 << 32), key=lambda p: (p.sequence_id, p.offset))
    assert len(share) > 300 and sum(p.length for p in first) > total / 2
    for p in first:
        sent[p.source] += p.length
        so_far += p.length
        if p.offset + p.length == 2048:
            assert all(abs(sent[s] - part * so_far) <= 512 for s, part in share.items())  # two packets


def test_every_window_follows_the_mixture_beside_long_documents(spark):
    rows = [(i, "the cat sat on the mat " * random.Random(i).randint(5, 60), "a" if i % 4 else "b") for i in range(1600)]
    rows += [(5000, "the cat sat on the mat " * 12_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tasks=4)
    b = F.sum(F.when(F.col("source") == "b", F.col("length")).otherwise(0)) / F.sum("length")
    whole = pieces.agg(b).first()[0]
    full = [r.b for r in pieces.groupBy("sequence_id").agg(b.alias("b"), F.sum("length").alias("n")).where("n = 2048").collect()]
    assert len(full) > 100 and max(abs(b - whole) for b in full) < 0.25


def test_encoding_and_decoding_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    alphabet = " \t\n\r\x1c\x1f\x85\xa0\u2028\u3000aábBß.,'’!?-_0१½Ⅷ²中文🙂\u0301\u200d#$"
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]:
        assert np.frombuffer(codec_for(path).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    for r in encode_and_decode(docs, path).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_word_by_word_ids_equal_whole_text_ids():
    from tokenizers import Tokenizer

    from paddock.llm.packing import tokenizer_for

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    alphabet = " \t\n\x1c\x85\xa0\u3000aAáBßΣσİ.'!0१½Ⅷ中🙂\u0301\u0308\u200d#<|"
    for text in ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3000)] + ["a<|endoftext|>b", "I'M it's 'S"]:
        assert np.frombuffer(tokenizer_for(path).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_url_rules_match_a_check_of_every_rule(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"), Rule("a-b.com", "/", "block")]
    hosts = ["example.org", "m.example.org", "-x.example.org", "anexample.org", "org", "a-b.com", "a.com", "x.a-b.com", "Example.ORG:80", "", "net"]
    paths = ["", "/", "/es/1", "/en/12/x", "/en/2", "/fr/?/es/", "/es#/", "?q=/es/", "/fr/a"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "a://b://org/"] + ["http://m.example.org/es/same"] * 200
    rows = list(enumerate(urls))

    def judge(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    pages = spark.createDataFrame(rows, "page_id long, url string").repartition(4)
    got = apply_url_rules(pages, rules, ranges=6).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, *judge(u)) for i, u in rows)
    assert apply_url_rules(pages.where("page_id < 0"), rules).count() == 0
