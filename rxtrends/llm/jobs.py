"""Corpus jobs over the stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtrends.llm import bpe, compression, fingerprints, language_model, line_dedup, near_duplicates, packing, personal_data, quality, secret_scan, toxicity
from rxtrends.sources.tables import read_table


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizer_dir`` (default: the folder named by ``TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """How many of a row's ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which group of near-copies each document belongs to, and the one kept of each (4-word shingles, 80 %)."""
    docs = read_table(spark, tables_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def text_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict per document, by base rules and by cutoffs that labelled documents prove safe."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality.judge(docs, labels).withColumnRenamed("id", "doc_id").drop("stratum")


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses because others hold them too, with a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = F.aggregate(F.map_values("_dropped"), F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x))
    kept = line_dedup.without_lines(F.col("text"), F.col("_dropped"))
    return line_dedup.with_marks(docs).select(
        "doc_id",
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(bits, F.lit(0).cast("long")).alias("n_dropped"),
        F.sha2(F.encode(kept, "utf-8"), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of each document and what they decode to, as digests."""
    ranks = ranks_path(tokenizer_dir)
    decoded = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), ranks_path(tokenizer_dir))
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.withColumnRenamed("id", "doc_id")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds, a digest of their places and all places."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    basic = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count_of(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined_spans(basic).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint next to those of an edited version and of the next document."""
    found = fingerprints.compare_with_successors(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
        *found.columns[3:],
    )


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from labelled documents outside a held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(docs, labels, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", "doc_id")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of the basic kinds, a digest of their places and all places."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    basic = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        F.col("id").alias("doc_id"),
        *(count_of(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS),
        F.sha2(joined_spans(basic).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is by word frequencies and by a language model, learned without a held-out seventh."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)
    return scored.withColumnRenamed("id", "doc_id")


def quality_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from labelled documents outside a held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    scored = compression.score_quality(docs, labels, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int")).withColumnRenamed("id", "doc_id")
