"""Cleaning and packing a corpus: a chain of stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtrends.llm import line_dedup, near_duplicates, packing, personal_data, quality
from rxtrends.llm.jobs import ranks_path
from rxtrends.llm.texts import stored, without_ids
from rxtrends.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = quality.judge(docs, read_table(spark, sf_dir, "labels")).where("not kept")
    return without_ids(docs, rejected, "doc_id")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another document keeps."""
    return _measured(line_dedup.drop_repeated_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    copies = near_duplicates.near_duplicate_groups(docs).where("id != component")
    return without_ids(docs, copies, "doc_id")


def private_terms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced."""
    return _measured(personal_data.redact(docs))


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a sequence of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, ranks_path())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near copies", near_copies),
    ("personal data", private_terms),
    ("packing", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the table ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
