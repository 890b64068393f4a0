"""The tree of shared openings against one made turn by turn; all chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from rxtrends.llm.prefix_tree import prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node int, words string"


def plain_tree(turns, others=()):
    talks = {c: [] for c in others}
    for conv, turn, role, text, *_ in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        said = [t[2:] for t in sorted(talks[conv])]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
        ends[tuple(said)].append(conv)
    parents = {n[:-1] for n in members if n}
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = members[node[:-1]][0] if node else None
        found.append((convs[0], len(node), parent, len(convs), children, sum(n not in parents for n in below), saved, digest))
    return sorted(found, key=lambda r: r[:2])


def test_tree_equals_the_plain_one(spark):
    pick = random.Random(4)
    turns = []
    for conv in range(60):
        opening = [("user", f"hello {i} there") for i in range(pick.randrange(4))]
        said = opening + [(pick.choice(["user", None]), pick.choice(["a b", "c", None, ""])) for _ in range(pick.randrange(5))]
        turns += [(conv, i or None, role, text, 1, "x") for i, (role, text) in enumerate(said)]
    # Many equal conversations, and a long one.
    turns += [(conv, 1, "user", "same words again", 1, "x") for conv in range(100, 700)]
    turns += [(900, i, "user", f"turn {i}", 1, "x") for i in range(150)]
    others = [3, 1000, 1001]
    df = spark.createDataFrame([*turns, (None, 1, "user", "no id", 1, "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in others], "conv_id long")
    found = sorted((tuple(r) for r in prefix_tree(df, ids).collect()), key=lambda r: r[:2])
    assert found == plain_tree(turns, others)
    assert prefix_tree(df.limit(0)).isEmpty()


def test_totals_of_a_comb_and_a_star(spark):
    # 0-1-2-...-200, with a leaf at every other node, and a star under the last one.
    parents = {i: i - 1 for i in range(1, 201)} | {1000 + i: i for i in range(0, 200, 2)} | {2000 + i: 200 for i in range(300)}
    depth = {0: 0}
    for node in sorted(parents):
        depth[node] = depth[parents[node]] + 1
    totals = dict.fromkeys(depth, 0)
    for node in depth:
        up = node
        while up is not None:
            totals[up] += node
            up = parents.get(up)
    nodes = spark.createDataFrame([(n, parents.get(n), d) for n, d in depth.items()], "node long, parent long, depth long")
    found = subtree_totals(nodes.withColumn("value", F.col("node")), ["value"]).collect()
    assert {r.node: r.value for r in found} == totals
