"""Document fingerprints by locally consistent parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import arrow_schema

#: Rounds of parsing; each makes phrases of about three of the ones before, so two give about ten bytes.
LEVELS = 2
#: Phrase names that a fingerprint keeps, the smallest of all.
NAMES = 64
#: Texts are parsed together up to this many bytes.
PARSE_BYTES = 1_000_000

_LOWEST_BIT = np.array([8] + [(i & -i).bit_length() - 1 for i in range(1, 256)], np.uint8)
_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _toss(labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One round of deterministic coin tossing on labels of which no neighbours are equal.

    A label becomes the place of the lowest bit in which it differs from its
    left neighbour, with the value of that bit. Neighbours stay different.
    """
    place = np.zeros_like(labels)
    place[1:] = _LOWEST_BIT[labels[1:] ^ labels[:-1]]
    place[starts] = 0
    return 2 * place + (labels >> place & 1)


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts, and where each text's phrases start.

    ``symbols`` holds the texts one after another, none of them empty. Where a
    phrase begins depends on a few neighbouring symbols only, never on the
    offset, so equal passages fall into equal phrases but for their edges. Runs
    of one symbol count as one, with their length.
    """
    head = np.ones(len(symbols), bool)
    head[1:] = symbols[1:] != symbols[:-1]
    head[starts] = True
    places = np.flatnonzero(head)
    runs = np.diff(places, append=len(symbols)).astype(np.uint64)
    starts = np.searchsorted(places, starts)
    symbols = symbols[places]

    if symbols.dtype == np.uint8:
        labels = symbols
    else:
        other = np.zeros_like(symbols)
        other[1:] = symbols[1:] ^ symbols[:-1]
        other[starts] = 1
        lowest = other & (~other + np.uint64(1))
        place = np.log2(lowest.astype(np.float64)).astype(np.uint64)
        labels = (2 * place + (symbols >> place & np.uint64(1))).astype(np.uint8)
    for _ in range(3):
        labels = _toss(labels, starts)

    levels = labels.astype(np.int8)
    left, right = np.full_like(levels, -1), np.full_like(levels, -1)
    left[1:], right[:-1] = levels[:-1], levels[1:]
    left[starts], right[starts[1:] - 1] = -1, -1
    begins = (levels > left) & (levels > right)
    begins[starts] = True
    phrases = np.flatnonzero(begins)
    offsets = np.arange(len(symbols)) - np.repeat(phrases, np.diff(phrases, append=len(symbols)))
    values = _mixed(symbols.astype(np.uint64) + runs * np.uint64(0x9E3779B97F4A7C15))
    return _mixed(np.add.reduceat(values * _WEIGHTS[offsets & 255], phrases)), np.searchsorted(phrases, starts)


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """The :data:`NAMES` smallest phrase names of each text, in order; none for an empty text."""
    full = [i for i, text in enumerate(texts) if text]
    found = [np.empty(0, np.uint32)] * len(texts)
    if full:
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.cumsum([0] + [len(texts[i]) for i in full[:-1]])
        for _ in range(LEVELS):
            symbols, starts = parse(symbols, starts)
        names = (symbols >> np.uint64(32)).astype(np.uint32)
        for i, own in zip(full, np.split(names, starts[1:])):
            found[i] = np.unique(own)[:NAMES]
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases of two texts, from their fingerprints; 1 for two empty texts."""
    union = np.union1d(a, b)[:NAMES]
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, True)).mean())


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def with_successors(texts: DataFrame, parts: int) -> DataFrame:
    """Rows ``part, seam, id, text`` in which each row's successor by descending ``id`` is the next one of its part.

    Parts are ranges of ids with about equally many rows. The first row of each
    part is also the last, as ``seam``, of the part before; that of the first
    part ends the last. So no task needs more than its own part.
    """
    cuts = texts.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    part = F.lit(0)
    if cuts:
        known = F.coalesce("id", F.lit(cuts[0]))
        part = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < known))
    placed = texts.withColumn("part", part)
    first = sorted(placed.groupBy("part").agg(F.max("id")).collect())
    heads = [(row[1], above[0]) for row, above in zip(first, first[1:] + first[:1]) if row[1] is not None]
    seams = F.create_map(*(F.lit(x) for pair in heads for x in pair)) if heads else F.expr("cast(map() as map<bigint,int>)")
    twice = placed.withColumn("also", seams[F.col("id")]).withColumn(
        "at",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct("part", F.lit(False).alias("seam")),
                    F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("part"), F.lit(True).alias("seam"))),
                )
            )
        ),
    )
    dealt = twice.select("at.part", "at.seam", "id", "text").repartition("part")
    return dealt.sortWithinPartitions("part", "seam", F.desc("id"))


def compare_with_successors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints follow an edit, for every row of ``docs``.

    The last third of each text is replaced by as many of the first characters
    of the next document by descending id (the first one follows the last).
    ``id, n_chars, edited`` (the edited text), ``fingerprint`` and
    ``edited_fingerprint`` come with ``near_edited`` and ``near_next``: the
    likeness of the text to the edited text and to the next document.

    Null texts count as empty; an empty text's fingerprint is empty. Rows with
    a null id come last; among rows with equal ids the order is open.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    spark = docs.sparkSession
    schema = (
        "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    types = arrow_schema(spark, schema)

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        edited = []
        for _, text, after in rows:
            third = len(text) // 3
            edited.append(text[: len(text) - third] + after[:third])
        every = [t.encode() for t in (*(r[1] for r in rows), *edited, rows[-1][2])] if rows else []
        prints = fingerprints(every)
        own, changed = prints[: len(rows)], prints[len(rows) : -1]
        out = []
        for i, (key, text, after) in enumerate(rows):
            follows = i + 1 < len(rows) and after is rows[i + 1][1]
            following = own[i + 1] if follows else prints[-1] if i + 1 == len(rows) else fingerprints([after.encode()])[0]
            near = likeness(own[i], changed[i]), likeness(own[i], following)
            out.append((key, len(text), edited[i], as_text(own[i]), as_text(changed[i]), *near))
        columns = zip(*out) if out else [[] for _ in types]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows, size = None, [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("part", "seam", "id", "text"))):
                if before and before[0] == row[0] and not before[1]:
                    rows.append((before[2], before[3], row[3]))
                    size += len(row[3])
                    if size > PARSE_BYTES:
                        yield compared(rows)
                        rows, size = [], 0
                before = row
        yield compared(rows)

    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_successors(texts, parts).mapInArrow(run, schema)
