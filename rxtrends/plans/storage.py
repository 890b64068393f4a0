"""Stored tables whose parts (months, cohorts) are replaced whole.

Rows are always written to a new folder. A small record next to them names, for
every part, the folder that counts; it is written last and as one file, so it
takes effect at once for all parts of a replacement. A job that stops earlier
has changed nothing, and one that is reading meanwhile keeps the files it began
with. Folders that no longer count can be deleted once no reader is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rxtrends.functions.literals import literal_rows


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder, or an empty DataFrame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return literal_rows(spark, [], schema)
        raise


@dataclass(frozen=True)
class PartTable:
    """A table at ``path`` that is replaced by parts, the rows with the same values of the columns ``parts``.

    ``notes`` are further columns of the record, about a part as a whole. One
    job at a time may replace parts.
    """

    path: str
    schema: T.StructType
    parts: tuple[str, ...]
    notes: tuple[T.StructField, ...] = ()

    def history(self, spark: SparkSession) -> DataFrame:
        """Every replacement of every part: ``parts, version`` (null if it left no rows), ``nth, recorded_at`` and the notes."""
        fields = [
            *(self.schema[c] for c in self.parts),
            T.StructField("version", T.StringType()),
            T.StructField("nth", T.LongType()),
            T.StructField("recorded_at", T.TimestampType()),
            *self.notes,
        ]
        return read_if_exists(spark, f"{self.path}/record", T.StructType(fields))

    def record(self, spark: SparkSession) -> DataFrame:
        """The latest replacement of each part."""
        history = self.history(spark)
        rest = F.struct(*(c for c in history.columns if c not in self.parts))
        return history.groupBy(*self.parts).agg(F.max_by(rest, "nth").alias("last")).select(*self.parts, "last.*")

    def _key(self) -> Column:
        return F.concat_ws("/", "version", *(F.col(c).cast("string") for c in self.parts))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows that count. Filters on ``parts`` keep other parts' files from being opened."""
        counting = [r[0] for r in self.record(spark).where("version is not null").select(self._key()).collect()]
        if not counting:
            return literal_rows(spark, [], self.schema)
        fields = [f for f in self.schema.fields if f.name not in self.parts]
        laid_out = [T.StructField("version", T.StringType()), *(self.schema[c] for c in self.parts)]
        rows = spark.read.schema(T.StructType(fields + laid_out)).parquet(f"{self.path}/rows")
        return rows.where(self._key().isin(counting)).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, replaced: DataFrame, sort_by: Sequence[str] = (), about: DataFrame | None = None
    ) -> None:
        """Replace the parts that ``replaced`` lists, with their notes, by ``rows``.

        A listed part without rows ends up empty; a part that has rows but is
        not listed is replaced too. ``about`` may give notes by some of the columns
        ``parts`` instead, for all parts alike. Other parts stay as they are.
        ``rows`` may come from this table. They are computed once and written by
        one task per part, sorted by ``sort_by``, so that readers can skip some.
        """
        spark = rows.sparkSession
        nth = (self.history(spark).agg(F.max("nth")).first()[0] or 0) + 1
        version = f"{nth}-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/version={version}"
        out = rows.select(*self.schema.names).repartition(*self.parts).sortWithinPartitions(*self.parts, *sort_by)
        out.write.partitionBy(*self.parts).parquet(folder)
        written = spark.read.schema(self.schema).parquet(folder).select(*self.parts).distinct()
        entries = replaced.join(written.withColumn("version", F.lit(version)), list(self.parts), "full_outer")
        entries = entries.withColumns({"nth": F.lit(nth).cast("long"), "recorded_at": F.current_timestamp()})
        if about is not None:
            entries = entries.join(about, [c for c in about.columns if c in self.parts], "left")
        notes = (
            (F.col(f.name) if f.name in entries.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.notes
        )
        entries = entries.select(*self.parts, "version", "nth", "recorded_at", *notes)
        # One file, but the joins above keep their own tasks: one task for all their partitions
        # would hold the buffers of each until its end.
        entries.repartition(1).write.mode("append").parquet(f"{self.path}/record")
