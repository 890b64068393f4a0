"""Compression scores on held-out made-up texts."""

import random

from pyspark.sql import functions as F

from rxtrends.llm.compression import blocks, score_quality


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(6)
    usual = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(900):
        words = pick.choices(usual, k=pick.randrange(30, 120))
        junk = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words) + ".", int(not junk)))
    odd = [(1000, None, None), (1001, "", None), (1002, "word", 1), (1003, "long text " * 30_000, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    docs = table.select("doc_id", "text", F.lit("x").alias("id"), F.lit(1).alias("score"))
    scores = {r.id: r for r in score_quality(docs, table.select("doc_id", "quality"), F.col("id") % 5 == 0).collect()}
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores.values())
    assert scores[1000].score == scores[1001].score
    held_out = [(scores[i].score >= 0.3, bool(good)) for i, _, good in rows if scores[i].held_out]
    assert len(held_out) == 180 and sum(a == b for a, b in held_out) >= 176


def test_without_labels_every_text_is_undecided(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels, F.lit(False)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, F.lit(False)).isEmpty()


def test_blocks_hold_the_whole_text():
    text = "é".encode() * 5000
    assert b"".join(blocks(text)) == text and blocks(b"") == [b""]
