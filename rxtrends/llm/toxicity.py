"""Toxicity scores from a subsequence string kernel.

Words are compared by the subsequences of three letters that they share, gaps
costing a little, so that an insult is still known with letters inserted,
dropped or added. A support vector machine over kernel values with landmark
words (Nyström) gives each word a margin, and the highest margins of a text
its score.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import map_rows, stored, texts_of

#: Weight of a subsequence per place that it spans.
DECAY = 0.7
#: Symbols: 1 to 26 for a to z, five for other letters, 0 for what matches nothing.
SYMBOLS = 32
#: Words longer than this are compared by overlapping windows of this length.
WINDOW = 18
#: Highest word margins that describe a text.
HIGHEST = 3


def _codes(words: list[str], length: int) -> np.ndarray:
    points = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)
    plain = np.where((points >= 97) & (points <= 122), points - 96, 0)
    return np.where(points > 191, 27 + points % 5, plain).astype(np.int32)


def _norms(codes: np.ndarray) -> np.ndarray:
    """Square root of each word's kernel with itself."""
    n = codes.shape[1]
    gaps = np.subtract.outer(np.arange(n), np.arange(n))
    decay = np.where(gaps > 0, DECAY ** np.maximum(gaps, 0), 0).astype(np.float32)
    equal = ((codes[:, :, None] == codes[:, None, :]) & (codes[:, :, None] > 0)).astype(np.float32)
    paths = equal
    for _ in range(2):
        paths = equal * (decay @ paths @ decay.T)
    return np.sqrt(np.maximum(paths.sum((1, 2)), 1e-6))


def _sums(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's weighted subsequences, multiplied with ``table`` (a row per subsequence)."""
    total = np.zeros((len(codes), table.shape[1]), np.float32)
    for i, j, k in combinations(range(codes.shape[1]), 3):
        total += table[(codes[:, i] * SYMBOLS + codes[:, j]) * SYMBOLS + codes[:, k]] * np.float32(DECAY ** (k - i))
    return total


def _by_length(words: list[str]) -> dict[int, list[int]]:
    found = defaultdict(list)
    for i, word in enumerate(words):
        found[len(word)].append(i)
    return found


def kernel_products(words: list[str], table: np.ndarray) -> np.ndarray:
    """Products of normalised words with the columns of ``table``; words under three letters have none."""
    out = np.zeros((len(words), table.shape[1]), np.float32)
    for length, at in _by_length(words).items():
        for some in (at[i : i + 4096] for i in range(0, len(at), 4096)):
            if length >= 3:
                codes = _codes([words[i] for i in some], length)
                out[some] = _sums(codes, table) / _norms(codes)[:, None]
    return out


def landmark_table(landmarks: list[str]) -> np.ndarray:
    """A column per landmark with the weights of its subsequences, normalised."""
    table = np.zeros((SYMBOLS**3, len(landmarks)), np.float32)
    for column, word in enumerate(landmarks):
        codes = _codes([word], len(word))
        for i, j, k in combinations(range(len(word)), 3):
            triple = codes[0, [i, j, k]]
            if triple.all():
                table[(triple[0] * SYMBOLS + triple[1]) * SYMBOLS + triple[2], column] += DECAY ** (k - i)
        table[:, column] /= _norms(codes)[0]
    return table


def units(text: str) -> set[str]:
    """Distinct lower-case words of a text, long ones in overlapping windows."""
    found = set()
    for word in set(text.lower().split()):
        if len(word) <= WINDOW:
            found.add(word)
        else:
            found.update(word[i : i + WINDOW] for i in range(0, len(word) - WINDOW // 2, WINDOW // 2))
    return found


def nystroem(kernels: np.ndarray) -> np.ndarray:
    """What turns kernel values with the landmarks into coordinates, from the landmarks' own kernels."""
    values, vectors = np.linalg.eigh(kernels.astype(float))
    return vectors / np.sqrt(np.maximum(values, 1e-3))


def fit_machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, block: int = 20_000) -> np.ndarray:
    """A linear machine with squared hinge loss; the last weight is the bias.

    ``toxic`` and ``clean`` weigh each row as an example of either class.
    """
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        square, line = np.eye(len(beta)), np.zeros(len(beta))
        for i in range(0, len(x), block):
            rows = np.column_stack([x[i : i + block], np.ones(len(x[i : i + block]))])
            margin = rows @ beta
            up, down = (margin < 1) * toxic[i : i + block], (margin > -1) * clean[i : i + block]
            square += (rows.T * (up + down)) @ rows
            line += rows.T @ (up - down)
        new = np.linalg.solve(square, line)
        if np.abs(new - beta).max() < 1e-6:
            break
        beta = (beta + new) / 2
    return beta


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -5, 5)
    return beta


@dataclass
class ToxicityModel:
    """Subsequence weights and bias of the machine, and weights that turn the highest margins into a chance."""

    table: np.ndarray
    bias: float
    chance: np.ndarray | None = None

    def margins(self, texts: list[str]) -> np.ndarray:
        """The highest word margins of each text, falling."""
        split = [units(text) for text in texts]
        words = list(set().union(*split))
        known = dict(zip(words, (kernel_products(words, self.table)[:, 0] + self.bias).tolist()))
        out = np.full((len(texts), HIGHEST), min(self.bias, -1.0))
        for row, found in zip(out, split):
            best = np.sort(np.fromiter(map(known.__getitem__, found), float, len(found)))[::-1][:HIGHEST]
            row[: len(best)] = best
        return np.clip(out, -3, 3)

    def scores(self, texts: list[str]) -> np.ndarray:
        x = self.margins(texts) @ self.chance[:-1] + self.chance[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: DataFrame, labels: DataFrame, max_rows: int = 6000, n_landmarks: int = 160) -> ToxicityModel:
    """Fit on ``id, text`` and ``id, toxic`` (0/1), at most about ``max_rows`` labels picked by a hash of their id.

    Two thirds of them weigh their words as examples of their class, the rest
    turns margins into chances. Only word counts and margins reach the driver.
    """
    labels = labels.where("toxic is not null")
    share = min(1.0, max_rows / max(1, labels.count()))
    pick = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 30)) / (1 << 30)
    picked = labels.withColumn("pick", pick).where(F.col("pick") < share)
    sample = stored(texts.join(F.broadcast(picked), "id").select("id", "text", "toxic", "pick"), "training")
    examples, rest = sample.where(F.col("pick") < share * 2 / 3), sample.where(F.col("pick") >= share * 2 / 3)

    def words(batch: dict):
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            yield from ((word, toxic) for word in units(text))

    counts = map_rows(examples.select("toxic", "text"), words, "word string, toxic long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    rows = counts.where("length(word) > 2").orderBy("word").collect()
    if not rows or not any(r.toxic for r in rows):
        return ToxicityModel(np.zeros((SYMBOLS**3, 1), np.float32), -1.0, np.array([0.0] * HIGHEST + [-3.0]))
    names = [r.word for r in rows]
    toxic, clean = (np.array([r[i] for r in rows], float) for i in (1, 2))
    evidence = toxic * np.log((toxic + 0.1) / toxic.sum() * clean.sum() / (clean + 0.5))
    telling = np.argsort(-evidence, kind="stable")[: n_landmarks * 3 // 4]
    usual = np.argsort(-clean, kind="stable")[: n_landmarks - len(telling)]
    landmarks = [names[i] for i in dict.fromkeys([*telling, *usual])]

    del rows
    table = landmark_table(landmarks)
    root = nystroem(kernel_products(landmarks, table))
    # Toxic texts are the rarer ones, so their words count twice.
    weights = fit_machine(kernel_products(names, (table @ root).astype(np.float32)), 2 * toxic, clean)
    model = ToxicityModel((table @ (root @ weights[:-1])).astype(np.float32)[:, None], float(weights[-1]))

    def describe(batch: dict):
        yield from zip(batch["toxic"].to_pylist(), model.margins(batch["text"].to_pylist()).tolist())

    seen = map_rows(rest.select("toxic", "text"), describe, "toxic long, margins array<double>").collect()
    if seen:
        model.chance = fit_logistic(np.array([r.margins for r in seen]), np.array([r.toxic for r in seen], float))
    else:
        model.chance = np.array([1.0] + [0.0] * HIGHEST)
    return model


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    **training,
) -> DataFrame:
    """``id, held_out, score`` for every row of ``docs``; ``score`` is the chance that a text is toxic.

    ``labels`` (``id_column``, ``label_column``) are joined for training only,
    and only where ``held_out`` is false, a condition on the column ``id``.
    Null and empty texts have no words and get the score of a text without any
    suspicious one. Without toxic examples all scores are low.
    """
    texts = texts_of(docs, id_column, text_column).withColumn("held_out", held_out)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("toxic"))
    model = train(texts, known.where(~held_out), **training)

    def score(batch: dict):
        scores = model.scores(batch["text"].to_pylist()).tolist()
        yield from zip(batch["id"].to_pylist(), batch["held_out"].to_pylist(), scores)

    return map_rows(texts, score, "id long, held_out boolean, score double")
