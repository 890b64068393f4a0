"""A manifest of a dataset: a tree of digests against which any row can be checked.

Every row is a leaf of its group's tree, and the groups' roots are the leaves
of one more tree. Trees are stored in blocks, aligned subtrees of
:data:`LEVELS` levels, whose roots are the leaves of the next blocks. Within a
block the nodes lie in van Emde Boas order: the tree is cut at half its height,
the upper part comes first and the lower parts follow, each laid out likewise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtrends.llm.texts import arrow_schema, numbered, stored

#: Children of a node, and levels of a stored block, which thus holds up to 4,096 leaves.
CHILDREN, LEVELS = 16, 4

_BLOCKS = "tree string, block long, n long, nodes binary, root string"
_CHECKED = "id {id}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def tree_size(levels: int) -> int:
    """Nodes of a full tree."""
    return (CHILDREN**levels - 1) // (CHILDREN - 1)


def address(levels: int, depth: int, index):
    """Where node ``index`` (from the left) at ``depth`` (from the top) lies in a tree of ``levels`` levels."""
    if levels == 1:
        return index
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, depth = levels - upper, depth - upper
    tree, within = np.divmod(index, CHILDREN**depth)
    return tree_size(upper) + tree * tree_size(lower) + address(lower, depth, within)


def _block_of(at: str, levels: int) -> Column:
    return F.expr(f"{at} div {CHILDREN ** (levels - 1)}")


def _digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def _widths(block: int, n: int, most: int) -> list[int]:
    """How many nodes each level of a block has, from its root down to its ``n`` leaves.

    The only block of a tree ends where a single node remains; others have ``most`` levels.
    """
    widths = [n]
    while widths[0] > 1 or (block and len(widths) < most):
        widths.insert(0, -(-widths[0] // CHILDREN))
    return widths


def grow(leaves: np.ndarray, block: int, most: int = LEVELS) -> np.ndarray:
    """The nodes of block number ``block`` of a tree, in the order of :func:`address`, from its leaves' digests."""
    widths = _widths(block, len(leaves), most)
    levels = len(widths)
    nodes = np.zeros(tree_size(levels), "S64")
    nodes[address(levels, levels - 1, np.arange(len(leaves)))] = leaves
    for depth in range(levels - 2, -1, -1):
        below = nodes[address(levels, depth + 1, np.arange(widths[depth + 1]))]
        above = [_digest(below[i : i + CHILDREN].tobytes()) for i in range(0, len(below), CHILDREN)]
        nodes[address(levels, depth, np.arange(widths[depth]))] = above
    # Places behind the last node stay empty and are not stored.
    return nodes[: np.flatnonzero(nodes != b"")[-1] + 1]


def siblings(nodes: np.ndarray, block: int, n: int, most: int = LEVELS) -> Callable[[int], list[bytes]]:
    """A function of a leaf's number: digests before and after it among its siblings, then those of its ancestors."""
    widths = _widths(block, n, most)
    rows = [nodes[address(len(widths), depth, np.arange(w))].tobytes() for depth, w in enumerate(widths)]

    def path(leaf: int) -> list[bytes]:
        found = []
        for row in rows[:0:-1]:
            start, here = leaf // CHILDREN * CHILDREN * 64, leaf * 64
            found += row[start:here], row[here + 64 : start + CHILDREN * 64]
            leaf //= CHILDREN
        return found

    return path


def _forest(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of the trees whose leaves are ``tree, at, digest``: first those that hold them, last the roots'."""
    types = arrow_schema(leaves.sparkSession, _BLOCKS)

    def block_of(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        digests = np.array(rows.sort_by("at")["digest"].to_pylist(), "S64")
        nodes = grow(digests, block, levels)
        return pa.Table.from_pylist(
            [{"tree": tree, "block": block, "n": len(digests), "nodes": nodes.tobytes(), "root": nodes[0].decode()}], types
        )

    rounds = []
    while True:
        grouped = leaves.select("tree", _block_of("at", levels).alias("block"), "at", "digest").groupBy("tree", "block")
        rounds.append(stored(grouped.applyInArrow(block_of, _BLOCKS), "blocks"))
        large = rounds[-1].where("block > 0").select("tree").distinct()
        if large.isEmpty():
            return rounds
        leaves = rounds[-1].join(large, "tree", "left_semi").selectExpr("tree", "block as at", "root as digest")


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree: its only block in the last round that has it."""
    found = rounds[-1].select("tree", "root")
    for blocks, higher in zip(rounds, rounds[1:]):
        found = found.unionByName(blocks.join(higher, "tree", "left_anti").select("tree", "root"))
    return found


def _climb(rows: DataFrame, blocks: DataFrame, levels: int, result: Callable, schema: str) -> DataFrame:
    """``result(row, path, block)`` for each of ``rows`` (``tree, at, ...``), with the siblings on its way to the root."""
    types = arrow_schema(rows.sparkSession, schema)

    def run(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(rows):
            return types.empty_table()
        (block,) = blocks.to_pylist()
        above = [x.encode() for x in block["above"]]
        within = siblings(np.frombuffer(block["nodes"], "S64"), block["block"], block["n"], levels)
        found = (result(row, within(row["at"] % CHILDREN ** (levels - 1)) + above, block) for row in rows.to_pylist())
        return pa.Table.from_pylist(list(found), types)

    placed = rows.withColumn("block", _block_of("at", levels))
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(run, schema)


def _with_paths(rounds: list[DataFrame], levels: int) -> DataFrame:
    """The first round's blocks with ``above``, the siblings on the way from their roots to their tree's root."""

    def path(row: dict, path: list[bytes], block: dict) -> dict:
        return {"tree": row["tree"], "block": row["at"], "above": [x.decode() for x in path]}

    nothing = F.expr("cast(array() as array<string>)")
    blocks = rounds[-1].withColumn("above", nothing)
    for lower in rounds[-2::-1]:
        below = lower.join(blocks.select("tree").distinct(), "tree", "left_semi")
        below = below.selectExpr("tree", "block as at")
        paths = _climb(below, blocks, levels, path, "tree string, block long, above array<string>")
        joined = lower.join(paths, ["tree", "block"], "left")
        blocks = stored(joined.withColumn("above", F.coalesce("above", nothing)), "block-paths")
    return blocks


@dataclass
class Manifest:
    """``leaves``: every row's id, tree and place; ``blocks``: digests and the way up from each block; ``root``."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    levels: int = LEVELS


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or ``-`` for a null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digests(docs: DataFrame, columns: list[str], id_column: str, group_column: str) -> DataFrame:
    # A null group comes before all others, the empty one included.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column)), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), group.alias("tree"), row_digest(columns).alias("digest"))


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    group_column: str = "source",
    levels: int = LEVELS,
) -> Manifest:
    """Digest the ``columns`` of every row, with one tree per value of ``group_column``.

    Leaves stand in the order of their ids (null first; rows that share an id,
    by digest). Sixteen nodes at a time, the last ones perhaps fewer, are hashed
    into their parent until one remains. An empty table has no root.

    Only digests are shuffled. Blocks of ``levels`` levels hold 4,096 leaves at
    most by default, so a group of any size is spread over many tasks.
    """
    digests = stored(_digests(docs, list(columns), id_column, group_column), "digests")
    leaves = stored(numbered(digests, ["tree"], ["id", "digest"]).drop("part"), "leaves")
    rounds = _forest(leaves, levels)
    roots = _roots(rounds).selectExpr("'' as tree", "tree as name", "root as digest")
    names = stored(numbered(roots, ["tree"], ["name"]), "groups")
    top = _forest(names, levels)

    def path(row: dict, path: list[bytes], block: dict) -> dict:
        return {"tree": row["name"], "subroot": row["digest"], "onward": [x.decode() for x in path]}

    onward = _climb(names, _with_paths(top, levels), levels, path, "tree string, subroot string, onward array<string>")
    blocks = _with_paths(rounds, levels).join(onward, "tree").withColumn("above", F.concat("above", "onward")).drop("onward", "root")
    root = _roots(top).first()
    return Manifest(leaves, stored(blocks, "manifest"), root and root.root, levels)


def verify(
    manifest: Manifest,
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
) -> DataFrame:
    """Check the rows of ``docs`` against ``manifest``: which are still what they were?

    One row per id: ``leaf``, ``subroot`` (of its group) and ``root`` as recorded,
    ``proof_sha256``, a digest of all siblings on the way to the root,
    ``folded_root``, what the row as it is now and those siblings give, and
    ``verified``, whether that is the root. A row that is gone has no
    ``folded_root``, one that is new has nothing recorded; neither is verified.
    Rows that share an id are matched in the order of their digests.
    """
    root = manifest.root
    nth = F.row_number().over(Window.partitionBy("id").orderBy("digest"))
    now = docs.select(F.col(id_column).alias("id"), row_digest(list(columns)).alias("digest")).withColumn("nth", nth)
    now = now.select(F.col("id").alias("now_id"), F.col("nth").alias("now_nth"), F.col("digest").alias("now"))
    same = F.col("id").eqNullSafe(F.col("now_id")) & (F.col("nth") == F.col("now_nth"))
    rows = manifest.leaves.withColumn("nth", nth).join(now, same, "full_outer")
    schema = _CHECKED.format(id=manifest.leaves.schema["id"].dataType.simpleString())

    def check(row: dict, path: list[bytes], block: dict) -> dict:
        folded = row["now"] and row["now"].encode()
        if folded:
            for before, after in zip(path[::2], path[1::2]):
                folded = _digest(before + folded + after)
        return {
            "id": row["id"],
            "leaf": row["digest"],
            "subroot": block["subroot"],
            "root": root,
            "proof_sha256": sha256(b"".join(path)).hexdigest(),
            "folded_root": folded and folded.decode(),
            "verified": bool(folded) and folded.decode() == root,
        }

    known = rows.where("at is not null").select("tree", "at", "id", "digest", "now")
    new = rows.where("at is null").select(F.col("now_id").alias("id"), F.lit(root).cast("string").alias("root"), F.lit(False).alias("verified"))
    return _climb(known, manifest.blocks, manifest.levels, check, schema).unionByName(new, allowMissingColumns=True)
