"""Ranks and scores against a plain search that scores every document for every item."""

import math
import re

from paddock.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs, items, k=10):
    bags = {doc_id: words(text) for doc_id, text in docs if words(text)}
    count, total = len(bags), sum(map(len, bags.values()))
    out = []
    for item_id, text in items:
        found = []
        for doc_id, bag in bags.items():
            score, m = 0, 100 - 90 + 90 * len(bag) * count // total
            for w in set(words(text)) & set(bag):
                df = sum(w in b for b in bags.values())
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * bag.count(w) // (1000 * bag.count(w) + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def found(spark, docs, items):
    rows = [(i, t, "x", 0) for i, t in docs]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, score int")  # clashing extra columns
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, lexical_search.search(docs, items).collect()))


def test_equals_a_search_over_all_pairs(spark):
    pool = "the of ÉTÉ été 42 fish-hook Fish hook's über_all x y 中文 end".split(" ")
    docs = [(i, " ".join(pool[(i * j + j * j) % len(pool)] for j in range(1 + i % 23))) for i in range(300)]
    docs += [(1000 + i, "fish the fish") for i in range(50)]  # a class of equal bags
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "fish " * 50_000), (2004, "unheard words only")]
    items = [(0, "The fish, the HOOK"), (1, "été"), (2, "nothing like it"), (3, None), (4, "42 42 über all 中文 end"), (5, "x y of")]
    assert found(spark, docs, items) == plain_search(docs, items)


def test_equal_scores_are_ranked_by_id_and_repeated_items_are_searched_twice(spark):
    docs = [(i, "same words") for i in range(30, 0, -1)] + [(99, "other")]
    rows = found(spark, docs, [(7, "same"), (7, "same")])
    assert [(r[1], r[2]) for r in rows] == [(i, i) for i in range(1, 11) for _ in range(2)]


def test_empty_tables_and_missing_ids(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a b")], []) == []
    assert [r[2] for r in found(spark, [(None, "a"), (1, "a b"), (2, "b"), (3, "b")], [(1, "a")])] == [1]


def test_items_are_searched_in_blocks(spark, monkeypatch):
    docs, items = [(i, f"w{i} w{i % 7} common") for i in range(60)], [(i, f"w{i}") for i in range(20)]
    monkeypatch.setattr(lexical_search, "ITEMS", 6)
    assert found(spark, docs, items) == plain_search(docs, items)
