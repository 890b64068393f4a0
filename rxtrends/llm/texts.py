"""Words, shingle hashes and Arrow plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxtrends.session import fresh_folder

#: Size of a broadcast set of hashed ids: at most 131,072 rows of 64 bits.
HASH_BITS = 1 << 23


def hashed(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order."""
    return hashed(text.split())


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words (none if there are fewer)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out ^= words[i : i + count]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z lower-cased.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; one without words has none.
    """
    words = word_hashes(text.lower())
    if 0 < len(words) < size:
        size = len(words)
    return np.unique(window_hashes(words, size))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_columns(
    df: DataFrame, function: Callable[[dict], Sequence[pa.Array]], schema: str, size: int = 4_000_000
) -> DataFrame:
    """Apply ``function`` to the rows of ``df``, some at a time, within its partitions.

    ``function`` gets a dict of Arrow columns with about ``size`` bytes of data
    (or a single row), so that long texts do not add up in a Python worker, and
    returns the columns of ``schema``.
    """
    types = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, size):
                columns = function(dict(zip(part.schema.names, part.columns)))
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, types)], schema=types)

    return df.mapInArrow(run, schema)


def map_rows(
    df: DataFrame, function: Callable[[dict], Iterable[tuple]], schema: str, size: int = 4_000_000
) -> DataFrame:
    """Like :func:`map_columns`, for a ``function`` that returns rows as tuples."""
    types = arrow_schema(df.sparkSession, schema)

    def columns(batch: dict) -> list[pa.Array]:
        found = list(function(batch))
        return [pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * len(types), types)]

    return map_columns(df, columns, schema, size)


def _parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes each."""
    total = np.zeros(batch.num_rows)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            total += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_list(column.type):
            total += 8 * pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    turns = np.flatnonzero(np.diff(np.cumsum(total) // size)) + 1
    for start, end in zip([0, *turns], [*turns, batch.num_rows]):
        yield batch.slice(start, end - start)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a new table of the shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach, whatever
    executors are lost meanwhile.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[str], label: str = "ordered") -> DataFrame:
    """``df`` with ``at``, the place of each row (from 0) by ``order`` within its ``group``, whose columns hold no nulls.

    Rows are dealt out by ranges of both, so a group may be of any size;
    ``part`` tells which range a row is in, and ``at`` rises within it and from
    one to the next. Only one row per group and range is counted further.
    """
    keys = [*group, *order]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(rows, label).withColumn("part", F.shiftright("_row", 33))
    parts = rows.groupBy(*group, "part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    placed = rows.join(parts, [*group, "part"]).withColumn("at", F.col("_row") - F.col("_first") + F.col("_before"))
    return placed.select(*df.columns, "part", "at")


def possibly_among(df: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """``df`` with a column ``_maybe``: false only if a row's id is surely not in the column ``id`` of ``ids``.

    Rows that a join could not match need no shuffle. One bit per hash of an
    id is broadcast, :data:`HASH_BITS` in all, however many ids there are. With
    very many ids all rows may match, which costs only time.
    """

    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(HASH_BITS))

    marks = ids.select(bit("id").alias("bit")).groupBy(F.expr("bit div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("_bits")
    )
    found = df.withColumn("_word", F.floor(bit(id_column) / 64)).join(F.broadcast(marks), "_word", "left")
    maybe = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit(id_column) % 64) == 1
    return found.withColumn("_maybe", maybe).select(*df.columns, "_maybe")


def without_ids(df: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """Rows of ``df`` whose id is not in the column ``id`` of ``ids``; most of them are not shuffled."""
    ids = stored(ids.select("id").distinct(), "ids")
    marked = possibly_among(df, ids, id_column)
    some = marked.where("_maybe").join(ids.withColumnRenamed("id", "_gone"), F.col(id_column) == F.col("_gone"), "left_anti")
    return some.select(*df.columns).unionByName(marked.where("not _maybe").select(*df.columns))


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the identifier and text of ``docs``, as ``id`` and ``text``; null text becomes empty."""
    return docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
