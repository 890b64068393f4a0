"""Tests of what the language model learns from pairs and triples of words."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxtrends.llm import language_model


def scores(spark, training, held):
    """Scores of the texts in ``held`` by a model of those in ``training``: (word counts, this model)."""
    rows = [(i, t, False) for i, t in enumerate(training)] + [(-1 - i, t, True) for i, t in enumerate(held)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r.id: r for r in language_model.score_texts(docs, F.col("id") < 0).collect()}
    return np.array([(found[-1 - i].base_score, found[-1 - i].score) for i in range(len(held))])


def test_gain_over_word_counts_grows_with_the_corpus(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    followers = {w: pick.choices(words, k=3) for w in words}

    def text():
        found = [pick.choice(words)]
        while len(found) < 60:
            found.append(pick.choice(followers[found[-1]]))
        return " ".join(found)

    held, training = [text() for _ in range(40)], [text() for _ in range(800)]
    gains = [np.subtract(*scores(spark, training[:n], held).sum(0)[::-1]) for n in (8, 80, 800)]
    assert 0 < gains[0] < gains[1] < gains[2]


def test_chances_of_all_texts_add_up_to_one_at_most(spark):
    training = ["a b", "a b a", "b a", "a", "", "a b b a"] * 3
    words = ["a", "b", "unseen"]
    every = [" ".join(t) for n in range(5) for t in product(words, repeat=n)]
    total = (10 ** scores(spark, training, every)[:, 1]).sum()
    assert 0.5 < total <= 1  # the rest is left to longer texts and other unseen words


def test_copies_of_training_texts_are_likelier(spark):
    pick = random.Random(9)
    texts = [" ".join(pick.choices("abcdefghijklmnop", k=50)) for _ in range(60)]
    copies, others = scores(spark, texts[:50], texts[:10])[:, 1], scores(spark, texts[:50], texts[50:])[:, 1]
    assert copies.min() > others.max()


@pytest.mark.parametrize("block_bytes", [300, 8_000_000])
def test_counts_do_not_depend_on_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    texts = ["the cat sat on the mat", "the cat sat", None, "", "The\tCAT", "ß 🙂 the cat"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    language_model.score_texts(docs, F.lit(False)).createOrReplaceTempView("scored")
    found = spark.sql("select sum(n_tokens), sum(n_known), max(train_tokens) from scored").first()
    n = sum(len((t or "").split()) + 1 for t in texts)
    assert tuple(found) == (n, n, n)
    equal = spark.sql("select max(score) - min(score) from scored where id % 6 in (2, 3)").first()[0]
    assert equal == pytest.approx(0, abs=1e-9)
