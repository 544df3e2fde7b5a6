"""The manifest's roots and proofs against trees built level by level in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from paddock.llm import merkle_manifest as merkle

SCHEMA = "doc_id long, source string, text string, extra int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    """All levels of the tree over ``nodes``, the leaves first."""
    found = [nodes]
    while len(found[-1]) > 1:
        below = found[-1]
        found.append([digest(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return found


def proof(tree, index):
    out = []
    for level in tree[:-1]:
        first = index - index % 3
        out += [n for i, n in enumerate(level[first : first + 3], first) if i != index]
        index //= 3
    return out


def expected(rows):
    parts = {}
    for doc_id, source, text, *_ in rows:
        parts.setdefault(source, []).append((doc_id, leaf_of(doc_id, source, text)))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, leaf in sorted(parts[s])]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    out = []
    for at, s in enumerate(order):
        for i, (doc_id, leaf) in enumerate(sorted(parts[s])):
            out.append((doc_id, leaf, trees[s][-1][0], top[-1][0], digest(*proof(trees[s], i), *proof(top, at))))
    return sorted(out)


def checked(spark, rows, claim="text"):
    docs = spark.createDataFrame(rows, SCHEMA)
    hashed = [merkle.row_digest([F.col("doc_id"), F.col("source"), F.expr(text)]) for text in ("text", claim)]
    return merkle.verify_rows(docs, "source", *hashed).collect()


def test_places_are_those_of_the_log():
    for leaves in range(1, 100):
        nodes = levels([str(i) for i in range(leaves)])
        log = merkle.append_nodes(nodes[0], len(nodes) - 1)
        assert sorted(log) == sorted(n for level in nodes for n in level)
        for h, level in enumerate(nodes):
            assert [log[merkle.place(h, i, leaves)] for i in range(len(level))] == level


def test_roots_and_proofs_equal_trees_built_level_by_level(spark):
    block = merkle.FANOUT**merkle.LEVELS
    sizes = {None: 1, "a": 3 * block + 1, "b": block, "é": 10, "z": block + 1, "": 3}
    rows = [(10_000 * k + i, s, None if i % 7 == 0 else f"text\n{i}" * (i % 3), i, "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    found = checked(spark, rows)
    assert sorted(tuple(r)[:5] for r in found) == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_a_changed_text_is_noticed_and_an_unchanged_one_passes(spark):
    rows = [(1, "a", "one\ntwo", 0, ""), (2, "a", "one", 0, ""), (3, "b", None, 0, "")]
    found = {r["doc_id"]: r for r in checked(spark, rows, "replace(text, '\n', '')")}
    assert [found[i]["verified"] for i in (1, 2, 3)] == [False, True, True]
    assert found[1]["folded_root"] != found[1]["root"]


def test_one_row_no_row_and_repeated_or_missing_ids(spark):
    only = checked(spark, [(1, "a", "x", 0, "")])[0]
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof_sha256"] == digest()
    assert checked(spark, []) == []
    rows = [(None, "a", "x", 0, ""), (7, "a", "y", 0, ""), (7, "a", "y", 0, ""), (7, "a", "long" * 100_000, 0, "")]
    found = checked(spark, rows)
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {r["root"] for r in checked(spark, rows[::-1])}
