"""The manifest of a dataset against digests taken row by row."""

from hashlib import sha256

import numpy as np
import pytest

from rxtrends.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, id string, tree int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings on the way up."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, at):
            first = i // 16 * 16
            path.append((leaves[first:i], leaves[i + 1 : first + 16]))
        at = [i // 16 for i in at]
        leaves = [digest("".join(leaves[i : i + 16])) for i in range(0, len(leaves), 16)]
    return leaves[0], paths


def test_addresses_fill_a_tree_without_gaps():
    for levels in range(1, 5):
        found = [merkle.address(levels, depth, np.arange(16**depth)) for depth in range(levels)]
        assert sorted(np.concatenate(found)) == list(range(merkle.tree_size(levels)))
    # Cut at half the height: the root's children follow it, then come the lower trees one by one.
    assert merkle.address(4, 1, 15) == 16 and merkle.address(4, 2, 1) == 17 + 17 and merkle.address(4, 3, 0) == 18


@pytest.mark.parametrize("levels", [2, 4])  # small blocks make trees of several levels of blocks
def test_rows_are_checked_against_the_root(spark, levels):
    sources = {None: 1, "": 2, "a": 300, "é": 17, "Z": 16}
    rows, i = [], 0
    for source, n in sources.items():
        for _ in range(n):
            rows.append((i * 7 % 1009, source, None if i % 3 else "en", i, None if i % 11 == 0 else f"Text {i} é\n", "x", 1))
            i += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    later = [(*r[:4], "changed", *r[5:]) if r[0] % 5 == 0 else r for r in rows if r[0] != 7]
    later.append((5000, "new", None, 0, "", "x", 1))
    manifest = merkle.build_manifest(docs, levels=levels)
    found = {r.id: r for r in merkle.verify(manifest, spark.createDataFrame(later, SCHEMA)).collect()}

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in order}
    trees = {s: plain_tree([leaf(r) for r in groups[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    assert manifest.root == root and len(found) == len(rows) + 1
    for source, top in zip(order, tops):
        for row, path in zip(groups[source], trees[source][1]):
            r = found[row[0]]
            proof = digest("".join("".join(a + b) for a, b in path + top))
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(row), trees[source][0], root, proof)
            assert r.verified == (row[0] % 5 != 0 and row[0] != 7) == (r.folded_root == root)
    assert found[7].folded_root is None and found[5000].leaf is None and not found[5000].verified


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None, 1), (1, "a", "en", 1, "x", "", 1), (1, "a", "en", 1, "x", "", 1), (1, "a", "en", 1, "y", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.verify(merkle.build_manifest(docs), docs).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    empty = merkle.build_manifest(docs.limit(0))
    assert empty.root is None and merkle.verify(empty, docs.limit(0)).isEmpty()
    assert [r.verified for r in merkle.verify(empty, docs).collect()] == [False] * 4
