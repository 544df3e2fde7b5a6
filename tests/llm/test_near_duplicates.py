"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the test."""

import random

import pytest

from paddock.llm import near_duplicates
from paddock.llm.components import connected_components
from paddock.llm.near_duplicates import near_duplicate_groups


def grouped(rows, words, part, whole):
    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ")
        w = [x for x in w if x]
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and whole * both >= part * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, part, block", [(4, 85, 2048), (5, 80, 7)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, words, part, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(words)
    common = " ".join(f"c{i}" for i in range(60))
    texts = [None, "", " \n ", "one", "One", "one two", "one\ttwo", "É é", "é é", "x " * 5000, "x " * 3000]
    for size in (8, 30, 60, 120, 300):
        base = [f"w{rng.randrange(10**5)}" for _ in range(size)]
        # Edits on both sides of the limit, chains included.
        texts += [edited(rng, base, rng.randint(0, max(1, size // 40))) for _ in range(30)]
    texts += [common + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randint(5, 200))) for _ in range(60)]
    texts += texts[11:20]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(4)
    got = near_duplicate_groups(docs, words, part)
    expected = grouped(rows, words, part, 100)
    assert {tuple(r) for r in got.collect()} == expected
    assert len({root for _, _, root in expected}) < len(expected)


def test_nodes_of_too_different_sizes_are_not_brought_together(spark):
    rows = [(1, 10, 100), (1, 11, 400), (1, 12, 420), (2, 10, 100), (2, 13, 118), (3, 14, 50), (4, 10, 100), (4, 11, 400)]
    first = spark.createDataFrame(rows, "token long, node long, n int")
    led = near_duplicates._led(first, 85, 100).collect()
    assert {r["node"] for r in led} == {11, 12}
    assert len({r["leader"] for r in led}) == 1
    assert {r["node"] for r in near_duplicates._led(first, 84, 100).collect()} == {10, 11, 12, 13}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1050)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1050)}
