"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from rxtrends.llm.bpe import SPLIT, read_ranks
from rxtrends.llm.texts import map_rows, stored, texts_of

#: Pieces of one length that one task numbers, about.
SLICE_ROWS = 1_000_000


@lru_cache(maxsize=2)
def _encoding(ranks_path: str, end_of_text: str) -> Encoding:
    ranks = read_ranks(ranks_path)
    return Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})


def token_pieces(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    end_of_text: str = "<|endoftext|>",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id, piece, start, length, ids``: each document's tokens and ``end_id``, cut where they exceed ``capacity``.

    All pieces of a longer document but the first are full. ``ids`` holds
    little-endian unsigned 32-bit integers. ``end_of_text`` within a text is
    the special token after the last rank. Null and empty texts have ``end_id``
    alone.
    """

    def cut(batch: dict):
        encoding = _encoding(ranks_path, end_of_text)
        for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.array([*encoding.encode(text, allowed_special="all"), end_id], "<u4")
            first = (len(ids) - 1) % capacity + 1
            ends = range(first, len(ids) + 1, capacity)
            for piece, end in enumerate(ends):
                start = max(0, end - capacity) if piece else 0
                yield key, piece, start, end - start, ids[start:end].tobytes()

    return map_rows(texts_of(docs, id_column, text_column), cut, "id long, piece int, start long, length long, ids binary")


def fullest_bin(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one bin best, among those that hold the longest piece left.

    ``counts[n]`` pieces of length ``n`` are there. Bit ``s`` of ``reach`` is set
    if some choice of the lengths seen so far sums to ``s``; the states before
    each length lead back from the largest sum to a choice.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest, room = lengths[0], capacity - lengths[0]
    reach, seen = 1, []
    for length in lengths:
        left, some = int(counts[length]) - (length == longest), 1
        left = min(left, room // length)
        while left > 0 and not reach >> room & 1:
            take = min(some, left)
            seen.append((length, take, reach))
            reach |= reach << length * take & (2 << room) - 1
            left, some = left - take, 2 * some
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(seen):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: np.ndarray, capacity: int) -> dict[int, np.ndarray]:
    """Places for all pieces: per length, rows ``first rank, first bin, pieces per bin, offset in the bin``.

    Minimum bin slack: the fullest bin is packed and its pieces are removed, as
    often as the counts allow before the next one is looked for. Every such
    round uses up a length, so there are at most ``capacity`` rounds.
    """
    counts, used = counts.copy(), np.zeros_like(counts)
    places: dict[int, list] = {}
    bins = 0
    while counts.any():
        chosen = fullest_bin(counts, capacity)
        times = min(int(counts[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            places.setdefault(length, []).append((used[length], bins, n, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
        bins += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (``id, piece, length`` and others) with ``sequence_id`` and ``offset``.

    Lengths are counted on the cluster; bins are planned from the counts alone,
    at most ``capacity`` numbers however many pieces there are, and each piece
    finds its place by its rank among those of its length. Ranks are given in
    slices, so a common length is spread over many tasks.

    ``length`` lies between 1 and ``capacity``. Repeated rows are packed as
    often as they occur; an empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    slices = max(16, -(-pieces.count() // SLICE_ROWS))
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64("id", "piece"), F.lit(slices)))
    sizes = stored(pieces.groupBy("length", "_slice").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    plan = plan_bins(counts, capacity)

    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("id", "piece"))
    ranked = pieces.withColumn("_rank", rank).join(sizes, ["length", "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before") - 1)

    names = [c for c in pieces.columns if c != "_slice"]
    fields = ", ".join(f"`{n}` {pieces.schema[n].dataType.simpleString()}" for n in names)

    def place(batch: dict):
        lengths, ranks = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
        bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            rows = plan[length]
            row = rows[np.searchsorted(rows[:, 0], ranks[at], "right") - 1]
            full, over = np.divmod(ranks[at] - row[:, 0], row[:, 2])
            bins[at], offsets[at] = row[:, 1] + full, row[:, 3] + over * length
        yield from zip(*(batch[n].to_pylist() for n in names), bins.tolist(), offsets.tolist())

    return map_rows(ranked.select(*names, "_rank"), place, fields + ", sequence_id long, offset long")
