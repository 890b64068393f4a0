"""Near-duplicate groups by circulant MinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rxtrends.llm.components import connected_components
from rxtrends.llm.texts import arrow_schema, as_bytes, map_rows, possibly_among, shingle_set, stored, texts_of

#: Shingle positions are permuted over this many places.
UNIVERSE = 1 << 20
#: 32 bands of 5 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
#: Shingles that one task compares at a time; larger candidate groups are split.
BLOCK_SHINGLES = 1_000_000
#: Members of each local group that are held against the other blocks first.
PROBES = 16


class CirculantMinHash:
    """MinHash signatures from two permutations of a fixed universe.

    The first permutation scatters the shingles. Coordinate ``k`` is the
    smallest value that the second one, shifted circularly by ``k`` places,
    gives to any of them, so one table serves every coordinate.
    """

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        self.bands, self.rows = bands, rows
        random = np.random.default_rng(seed)
        self.scatter = random.permutation(UNIVERSE).astype(np.int32)
        ring = random.permutation(UNIVERSE).astype(np.int32)
        size = bands * rows
        self.shifts = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: size - 1]]), size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.scatter[(shingles >> np.uint64(44)).astype(np.int64)]
        low = np.full(self.bands * self.rows, UNIVERSE, np.int32)
        for start in range(0, len(places), 2048):
            np.minimum(low, self.shifts[places[start : start + 2048]].min(0), out=low)
        return low

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band, as signed integers; the band's number is part of the key."""
        grid = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for i in range(self.rows):
            keys = (keys ^ grid[:, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64)


def sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``id, n_shingles, content, bands`` per text; ``content`` is equal for equal shingle sets."""
    state: dict[str, CirculantMinHash] = {}

    def sketch(batch: dict):
        minhash = state.setdefault("minhash", CirculantMinHash())
        for key, text in zip(batch["id"].to_pylist(), as_bytes(batch["text"])):
            found = shingle_set(text, shingle_words)
            if len(found):
                yield key, len(found), xxh3_128_digest(found.tobytes()), minhash.band_keys(found)
            else:
                yield key, 0, None, None

    return map_rows(texts, sketch, "id long, n_shingles long, content binary, bands array<long>")


class Block:
    """Texts compared in one task; the similarity of one text to many is a pass over shared marks."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks, self.percent = np.zeros(len(values), np.int32), percent

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose intersection with ``one`` is large enough for a link."""
        size = self.sizes[one]
        sizes = self.sizes[others]
        near = (100 * sizes >= self.percent * size) & (100 * size >= self.percent * sizes)
        others, sizes = others[near], sizes[near]
        if not len(others):
            return others
        own = self.codes[self.starts[one] : self.starts[one + 1]]
        self.marks[own] = 1
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        places = np.arange(sizes.sum()) + np.repeat(self.starts[others] - begins, sizes)
        common = np.add.reduceat(self.marks[self.codes[places]], begins)
        self.marks[own] = 0
        return others[100 * common >= self.percent * (size + sizes - common)]

    def groups(self) -> np.ndarray:
        """The lowest position in each text's group. Every pair across groups has been compared."""
        label = np.full(len(self.sizes), -1)
        left = np.arange(len(label))
        while len(left):
            first, left = left[0], left[1:]
            label[first], queue = first, [first]
            while queue and len(left):
                linked = self.similar(queue.pop(), left)
                label[linked] = first
                queue.extend(linked)
                left = left[label[left] < 0]
        return label


def _by_block(texts: DataFrame, function: Callable[[Iterator[dict]], Iterable[tuple]], schema: str) -> DataFrame:
    """Bring candidate texts to their blocks and apply ``function`` to the rows of each, probes last."""
    names = ("part", "block", "probe", "id", "root", "text")
    types = arrow_schema(texts.sparkSession, schema)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in types]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[tuple] = []
        for _, block in groupby(rows, key=lambda r: (r["part"], r["block"])):
            out.extend(function(block))
            if len(out) >= 10_000:
                yield table(out)
                out = []
        yield table(out)

    dealt = texts.select(*names).repartition("part", "block")
    return dealt.sortWithinPartitions("part", "block", "probe", "id").mapInArrow(run, schema)


def _joined_blocks(texts: DataFrame, split: DataFrame, sets: Callable, percent: int) -> DataFrame:
    """``root, component``: how local groups of candidate groups over several blocks belong together.

    First some members of each local group are held against the other blocks,
    which joins the large groups. Then all members outside the largest group
    of a candidate group are, so that no pair across groups stays uncompared.
    """

    def links(found: Iterator[dict]) -> Iterator[tuple]:
        rows: list[dict] = []
        for probing, part in groupby(found, key=lambda r: r["probe"]):
            if not probing:
                rows = list(part)
            while probing and (probes := list(islice(part, 1000))):
                block = Block(sets(rows + probes), percent)
                for i, probe in enumerate(probes, len(rows)):
                    for root in {rows[j]["root"] for j in block.similar(i, np.arange(len(rows)))}:
                        yield probe["root"], root

    def linked(probes: DataFrame) -> DataFrame:
        away = probes.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        away = away.where("to != block").select("part", F.col("to").alias("block"), "id", "root", F.lit(True).alias("probe"))
        here = split.select("part", "block", "id", "root", F.lit(False).alias("probe"))
        return stored(_by_block(here.unionByName(away).join(texts, "id"), links, "a long, b long"), "links")

    some = Window.partitionBy("root").orderBy(F.xxhash64("id"), "id")
    first = linked(split.withColumn("at", F.row_number().over(some)).where(F.col("at") <= PROBES))
    joined = connected_components(first).withColumnRenamed("node", "root")
    split = stored(
        split.join(joined, "root", "left").withColumn("component", F.coalesce("component", "root")), "split"
    )
    largest = split.groupBy("part", "component").count().groupBy("part").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    second = linked(split.join(largest, "part").where("component != largest"))
    return connected_components(first.unionByName(second)).withColumnRenamed("node", "root")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``id, n_shingles, component`` for every row of ``docs``.

    Two texts are linked if their sets of distinct ``shingle_words``-word
    shingles (A-Z lower-cased) share at least ``percent`` % of their union;
    ``component`` is the smallest id that links lead to.

    1. Texts with equal sets are one class from here on, however many there are.
    2. Circulant MinHash signatures are cut into bands. Classes that share a
       band with its smallest member form candidate groups; pairs within a
       band are never listed.
    3. Each candidate group's texts meet in a task, which compares full sets
       until every pair is in one group or known not to be linked. A group
       with over ``block_shingles`` shingles is split into blocks: some members
       of each local group, then all members of the smaller ones, are held
       against the other blocks.

    A null, empty or blank text has no shingles and is alone in its component;
    rows with a null id are alone too. Rows with the same id count as one node.
    """
    texts = texts_of(docs, id_column, text_column)
    rows = stored(sketches(texts, shingle_words), "sketches")
    classes = rows.where("content is not null and id is not null").groupBy("content").agg(
        F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first")
    )
    classes = stored(classes.select("content", "first.*"), "classes")

    members = classes.select("id", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    edges = members.join(leaders, "band").where("id != leader").select("id", "leader").distinct()
    candidates = connected_components(edges).withColumnsRenamed({"node": "id", "component": "part"})
    candidates = stored(candidates.join(classes.select("id", "n_shingles"), "id"), "candidates")
    blocks = candidates.groupBy("part").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("long").alias("n_blocks")
    )
    placed = candidates.join(blocks, "part").select(
        "id", "part", "n_blocks", F.expr("pmod(xxhash64(id), n_blocks)").alias("block")
    )

    def sets(found: list[dict]) -> list[np.ndarray]:
        return [shingle_set(row["text"].encode(), shingle_words) for row in found]

    def local_groups(found: Iterator[dict]) -> Iterator[tuple]:
        rows = list(found)
        for row, first in zip(rows, Block(sets(rows), percent).groups()):
            yield row["id"], rows[first]["id"], row["part"], row["block"]

    texts = possibly_among(texts, candidates).where("_maybe").drop("_maybe")
    held = texts.join(placed, "id").withColumns({"probe": F.lit(False), "root": F.col("id")})
    local = _by_block(held, local_groups, "id long, root long, part long, block long")
    local = stored(local.groupBy("id").agg(*(F.min(c).alias(c) for c in ("root", "part", "block"))), "groups")

    split = stored(local.join(blocks.where("n_blocks > 1"), "part"), "split")
    if not split.isEmpty():
        joined = _joined_blocks(texts, split, sets, percent)
        local = local.join(joined, "root", "left").select("id", F.coalesce("component", "root").alias("root"))
    groups = classes.join(local.select("id", "root"), "id", "left")
    groups = groups.select("content", F.coalesce("root", "id").alias("component"))
    return rows.join(groups, "content", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
