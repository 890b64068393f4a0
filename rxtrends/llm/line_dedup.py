"""Lines repeated across documents: one document keeps each, the others get a bitmap of what goes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtrends.llm.texts import possibly_among, stored

#: A line with more than this share of all lines is decided before the shuffle, so at most 1,000 are.
COMMON_SHARE = 0.001


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: the line without outer white space, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """``id, dropped`` for each document that loses lines.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the one with the largest id, there with all its
    repeats. ``dropped`` is a sparse bitmap, ``map<bigint, bigint>``: bit
    ``i % 64`` of entry ``i div 64`` is set if line ``i`` (from 0) goes.

    Only two 64-bit hashes, the id and the position of a line are shuffled:
    they are partitioned by ranges of the hashes and sorted by hash and
    document, so that the first row of each run names the document that keeps
    the line. Lines with more than :data:`COMMON_SHARE` of all rows, which
    would gather in one task, are counted before the shuffle instead.

    Null and empty texts have one empty line, which always stays; rows with a
    null id lose nothing. Rows that share an id count as one document.
    """
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.posexplode(F.split(F.col(text_column), "\n", -1)).alias("at", "line")
    )
    keyed = lines.select("id", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    hashes = ["h1", "h2"]
    rows = stored(
        keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "at"), "lines"
    )

    most = rows.count() * COMMON_SHARE
    common = stored(rows.groupBy(*hashes).count().where(F.col("count") > most).select(*hashes), "common-lines")
    held = rows.join(F.broadcast(common), hashes)
    keepers = held.groupBy(*hashes).agg(F.max("id").alias("keeper"), F.count_distinct("id").alias("n_docs"))
    often = held.join(F.broadcast(keepers), hashes)

    run = Window.partitionBy(*hashes)
    order = run.orderBy(F.desc("id"))
    rare = (
        rows.join(F.broadcast(common), hashes, "left_anti")
        .repartitionByRange(*hashes)
        .withColumns({"keeper": F.first("id").over(order), "nth_doc": F.dense_rank().over(order)})
        .withColumn("n_docs", F.max("nth_doc").over(run))
        .drop("nth_doc")
    )

    gone = often.unionByName(rare).where((F.col("n_docs") >= min_docs) & (F.col("id") != F.col("keeper")))
    words = gone.groupBy("id", F.expr("cast(at div 64 as bigint)").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits")
    )
    return words.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines that the bitmap ``dropped`` marks; a null bitmap marks none."""
    stays = F.filter(
        F.split(text, "\n", -1),
        lambda _, i: F.getbit(F.coalesce(dropped[F.floor(i / 64)], F.lit(0).cast("long")), i % 64) == 0,
    )
    return F.when(dropped.isNull(), text).otherwise(F.array_join(stays, "\n"))


def with_marks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """``docs`` with the bitmap ``_dropped`` of :func:`repeated_lines`, null where nothing goes."""
    marks = stored(repeated_lines(docs, id_column, text_column, **rules), "line-marks")
    marked = possibly_among(docs, marks, id_column)
    marks = marks.select(F.col("id").alias("_marked_id"), F.col("dropped").alias("_dropped"))
    # Marks grow with the corpus, so they are never broadcast, not even where they would be small enough.
    some = marked.where("_maybe").join(marks.hint("merge"), F.col(id_column) == F.col("_marked_id"), "left")
    return some.select(*docs.columns, "_dropped").unionByName(
        marked.where("not _maybe").select(*docs.columns), allowMissingColumns=True
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; all rows and columns stay."""
    marked = with_marks(docs, id_column, text_column, **rules)
    return marked.withColumn(text_column, without_lines(F.col(text_column), F.col("_dropped"))).select(*docs.columns)
