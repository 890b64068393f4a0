"""Near-duplicate groups against comparing every pair of small made-up texts."""

import random

import pytest

from rxtrends.llm.components import connected_components
from rxtrends.llm.near_duplicates import near_duplicate_groups


def texts():
    """Families of edited copies, exact copies, short, blank and null texts; all made up."""
    pick = random.Random(3)

    def word():
        return "".join(pick.choice("abcdefgh") for _ in range(5))

    rows = [None, "", " \t\n", "one", "One", "two words", "a b c d", "A b\tc\nd", "x " * 5000]
    for _ in range(6):
        base = [word() for _ in range(80)]
        for _ in range(14):
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(80)] = word()
            rows.append(" ".join(copy))
    return [(i * 3, t) for i, t in enumerate(rows + rows[-4:])]


def expected(rows, size=4):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        size_ = min(size, len(words)) or 1
        sets[key] = {tuple(words[i : i + size_]) for i in range(len(words) - size_ + 1)} if words else set()
    root = {key: key for key in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in sets}


@pytest.mark.parametrize("block_shingles", [1_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, block_shingles):
    rows = texts()
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, id int, part int")
    found = near_duplicate_groups(docs, shingle_words=4, block_shingles=block_shingles).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.n_shingles, r.component) for r in found} == expected(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e F")], docs.schema)
    assert {(r.id, r.component) for r in near_duplicate_groups(docs).collect()} == {(None, 4), (4, 4), (9, 4)}


def test_components_of_a_chain_a_hub_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 50), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {50: 50}
    )
