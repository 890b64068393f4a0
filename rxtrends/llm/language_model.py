"""Scoring texts with a hashed maximum-entropy language model.

A word's chance is that of its class after the words before it, times its share
of the class, weighted by the pairs and triples of words that it ends.

Classes are predicted by a softmax over hashed features (the last word, the last
two, and each of the two before alone), trained by gradient steps. Every pair
and triple of the training corpus has a weight of its own, so what is learned of
context grows with the corpus. A weight that concerns one context only needs no
steps: with a prior of some further words drawn from the shorter context, the
gradient is zero where the chances equal the counts with those words added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import arrow_schema, as_bytes, hashed, stored, texts_of

#: Rows of the weight table, which all features share, and its columns.
BUCKETS, CLASSES = 1 << 12, 64
#: The most frequent words have classes of their own; others share one by their last letters.
OWN_CLASSES = CLASSES // 2
#: Gradient steps. Each sees its own share of the training texts, together all of them.
STEPS = 4
#: Bytes of text in a block, whose words are counted and looked up together.
BLOCK_BYTES = 5_000_000
#: Words that a context seen ``n`` times borrows from the shorter one: the first number times
#: ``n + 1`` to the power of the second, as different followers grow.
BORROWED = 2.0, 0.8
#: Marks hashes of single words, whose lower bits tell their last letters; other hashes end in zeros.
WORD, LOW_BITS = np.uint64(32), np.uint64(63)
#: Stands for the end of a text.
END = WORD
_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 5, np.uint64) | np.uint64(1)


@dataclass
class Tokens:
    """Hashes of the words of several texts one after another, each text closed by :data:`END`."""

    words: np.ndarray
    starts: np.ndarray

    def before(self, count: int) -> list[np.ndarray]:
        """The last word before each token, the one before that and so on; zero where the text begins."""
        found, last = [], self.words
        for _ in range(count):
            last = self.shifted(last, 0)
            found.append(last)
        return found

    def shifted(self, values: np.ndarray, first: int) -> np.ndarray:
        """For each token the value of the one before it, ``first`` at the start of a text."""
        out = np.concatenate([values[:1], values[:-1]])
        out[self.starts] = first
        return out

    def runs(self, n_parts: int) -> list[np.ndarray]:
        """Hashes of each token, then of each with the word before it, then of each with both before it.

        Those of pairs and triples have about 32 bits more than it takes to
        number the ranges, so as few share one in a large corpus as in a small one.
        """
        rest = np.uint64((1 << 32 - min(n_parts.bit_length(), 26)) - 1)
        one, two = self.before(2)
        pairs = _mixed(self.words * _KEYS[0] ^ _mixed(one * _KEYS[1]))
        triples = _mixed(pairs * _KEYS[2] ^ _mixed(two * _KEYS[3]))
        return [self.words, pairs & ~rest, triples & ~rest]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * _KEYS[4]


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on, compressed."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    """The numbers of several results of :func:`_packed`, one after another."""
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(zstandard.decompress(part), np.uint8).reshape(size, -1) for part in parts]
    return np.ascontiguousarray(np.concatenate(rows, 1).T).view(kind).ravel()


def tokenize(texts: list[bytes]) -> Tokens:
    """Lower-cased (A-Z) words as hashes, with a number from 0 to 31 for their last two bytes."""
    words, ends = [], []
    for text in texts:
        words += text.lower().split()
        ends.append(len(words))
        words.append(b"")
    joined = np.frombuffer(b"\0" + b" ".join([*words, b""]), np.uint8)
    last = np.flatnonzero(joined == 32) - 1
    endings = (joined[last] * np.uint8(7) + joined[last - 1]) % np.uint8(OWN_CLASSES)
    found = hashed(words) & ~LOW_BITS | WORD | endings
    found[ends] = END
    return Tokens(found, np.array([0, *ends[:-1]]) + (np.arange(len(ends)) > 0))


@dataclass
class MaxEntropy:
    """Classes of words and weights that predict them. ``own`` holds the words with own classes, sorted."""

    own: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, tokens.words), len(self.own) - 1)
        return np.where(self.own[at] == tokens.words, at, OWN_CLASSES + (tokens.words & (WORD - np.uint64(1))).astype(np.int64))

    def features(self, tokens: Tokens) -> list[np.ndarray]:
        one, two, three = tokens.before(3)
        mixed = one * _KEYS[0], one * _KEYS[1] ^ two * _KEYS[2], two * _KEYS[3], three * _KEYS[4]
        return [((m ^ m >> np.uint64(29)) * _KEYS[0] >> np.uint64(52)).astype(np.int64) for m in mixed]

    def sums(self, features: list[np.ndarray]) -> np.ndarray:
        """Logarithms of the classes' weights at each token, small enough for ``exp``."""
        sums = self.bias + self.weights[features[0]]
        for feature in features[1:]:
            sums += self.weights[feature]
        return sums

    def gradient(self, tokens: Tokens) -> np.ndarray:
        """Ascent direction of the log-likelihood, with how often each feature occurs in the last column."""
        total = np.zeros((BUCKETS, CLASSES + 1), np.float32)
        classes, every = self.classes(tokens), self.features(tokens)
        for feature in every:
            total[:, :CLASSES] += np.bincount(feature * CLASSES + classes, minlength=BUCKETS * CLASSES).reshape(BUCKETS, -1)
            total[:, CLASSES] += np.bincount(feature, minlength=BUCKETS)
        # Two numbers are added at once, as a complex one.
        halves = CLASSES // 2
        expected = np.zeros((BUCKETS, halves), np.complex64)
        for some in _slices(len(classes)):
            features = [f[some] for f in every]
            chances = np.exp(self.sums(features))
            chances /= chances.sum(1, keepdims=True)
            for feature in features:
                np.add.at(expected.reshape(-1), (feature[:, None] * halves + np.arange(halves)).ravel(), chances.view(np.complex64).ravel())
        total[:, :CLASSES] -= expected.view(np.float32)
        return total

    def class_logs(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of the chance of each token's class."""
        classes, every = self.classes(tokens), self.features(tokens)
        out = np.empty(len(classes))
        for some in _slices(len(classes)):
            sums = self.sums([f[some] for f in every])
            own = sums[np.arange(len(sums)), classes[some]]
            out[some] = own - np.log(np.exp(sums, out=sums).sum(1))
        return out


def _slices(count: int, size: int = 4096) -> list[slice]:
    return [slice(i, min(i + size, count)) for i in range(0, count, size)]


def _train(texts: DataFrame, model: MaxEntropy) -> MaxEntropy:
    """Distributed gradient steps; partial sums are added up on the cluster, by rows of the weight table."""
    parts = 32
    types = arrow_schema(texts.sparkSession, "part int, sums binary")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, CLASSES + 1), np.float32)
        for batch in batches:
            found = as_bytes(batch["text"])
            for i in range(0, len(found), 256):
                total += model.gradient(tokenize(found[i : i + 256]))
        if total.any():
            rows = [part.tobytes() for part in np.split(total, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(rows)], schema=types)

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, np.float32).astype(float) for row in group["sums"].to_pylist())
        return pa.table([group["part"][:1], pa.array([total.astype(np.float32).tobytes()])], schema=types)

    for step in range(STEPS):
        share = texts.where(F.pmod(F.xxhash64("id", F.lit("step")), F.lit(STEPS)) == step)
        rows = share.select("text").mapInArrow(sums, "part int, sums binary").groupBy("part")
        found = sorted(rows.applyInArrow(add, "part int, sums binary").collect())
        if found:
            total = np.concatenate([np.frombuffer(r["sums"], np.float32) for r in found]).reshape(BUCKETS, -1)
            step_up = total[:, :CLASSES] / (total[:, CLASSES:] + 20) * np.float32(2)
            model.weights = np.clip(model.weights + step_up, -10, 10)
    return model


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes in order, and how often each occurs."""
    ranked = np.sort(hashes)
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])
    return ranked[first], np.diff(first, append=len(ranked))


def _count_runs(blocks: DataFrame, n_parts: int) -> DataFrame:
    """How often each run of up to three words occurs in the training texts, told to every block that has it.

    A block sends its distinct hashes, in order, words first and triples last,
    each of the three cut into ``n_parts`` ranges.
    Returned are rows with ``block``, ``part`` and ``counts`` (packed 64-bit numbers
    in the order of the hashes), and rows without a block that sum up single words:
    the most frequent of a range (``word``, ``ending``, ``count``), and for each
    ending all its words (``count``, ``words``).
    """
    sent = "block int, part int, hashes binary, n binary"
    told = "block int, part int, counts binary, word long, ending int, count long, words long"
    sent_types, told_types = (arrow_schema(blocks.sparkSession, s) for s in (sent, told))

    def count(group: pa.Table) -> pa.Table:
        held = np.array(group["held_out"].to_pylist(), bool)
        tokens = tokenize(as_bytes(group["text"].combine_chunks()))
        trained = np.repeat(~held, np.diff(tokens.starts, append=len(tokens.words)))
        found = []
        for length, runs in enumerate(tokens.runs(n_parts)):
            hashes, n = _distinct(runs)[0], _distinct(runs[trained])
            times = np.zeros(len(hashes), np.uint32)
            times[np.searchsorted(hashes, n[0])] = n[1]
            part = (hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
            found.append((part.astype(np.int64) + length * n_parts, hashes, times))
        part, hashes, n = map(np.concatenate, zip(*found))
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ranges = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(part)])]
        columns = [[group["block"][0].as_py()] * len(cuts), part[cuts]]
        columns += [[_packed(x[r]) for r in ranges] for x in (hashes, n)]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, sent_types)], schema=sent_types)

    def add(group: pa.Table) -> pa.Table:
        hashes = _unpacked(group["hashes"].to_pylist(), np.uint64)
        n = [_unpacked([part], np.uint32) for part in group["n"].to_pylist()]
        found, code = np.unique(hashes, return_inverse=True)
        total = np.bincount(code, np.concatenate(n)).astype(np.int64)
        ends = np.cumsum([len(part) for part in n])
        rows = [
            {"block": block, "part": part, "counts": _packed(counts)}
            for block, part, counts in zip(group["block"].to_pylist(), group["part"].to_pylist(), np.split(total[code], ends[:-1]))
        ]
        known = (found & WORD > 0) & (total > 0)
        words, total = found[known], total[known]
        endings = (words & (WORD - np.uint64(1))).astype(np.int64)
        for i in np.lexsort((words.view(np.int64), -total))[:OWN_CLASSES]:
            rows.append({"word": words.view(np.int64)[i], "ending": endings[i], "count": total[i]})
        for ending in np.unique(endings):
            rows.append({"ending": ending, "count": total[endings == ending].sum(), "words": (endings == ending).sum()})
        return pa.Table.from_pylist(rows, schema=told_types)

    return stored(blocks.groupBy("block").applyInArrow(count, sent).groupBy("part").applyInArrow(add, told), "run-counts")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every text in ``docs``, learned from those where ``held_out`` is false.

    ``held_out`` is a condition on the column ``id``. Returns ``id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (this model).

    Texts are dealt to blocks of about :data:`BLOCK_BYTES`. Each block sends its
    distinct words, pairs and triples with their counts and gets back the corpus
    counts of just those, so no task holds the whole vocabulary. Null and empty
    texts consist of their end; without training texts every word is unknown.
    """
    texts = texts_of(docs, id_column, text_column).withColumn("held_out", held_out)
    size, n_texts = texts.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    n_blocks = int((size or 0) // BLOCK_BYTES) + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")).repartition(n_blocks, "block")
    n_parts = n_blocks // 2 + 1
    counts = _count_runs(blocks, n_parts)
    endings = counts.where("words is not null").groupBy("ending").agg(F.sum("count"), F.sum("words"))
    shares = {r[0]: (r[1], r[2]) for r in endings.collect()}
    top = counts.where("word is not null").orderBy(F.desc("count"), "word").limit(OWN_CLASSES).collect()
    n_all, n_words = (sum(s[i] for s in shares.values()) for i in (0, 1))

    # Tokens and distinct words of each class; a class of its own has one word.
    own = np.sort(np.array([r.word for r in top] or [0], np.int64).view(np.uint64))
    sizes = np.zeros((CLASSES, 2))
    for ending, share in shares.items():
        sizes[OWN_CLASSES + ending] = share
    for r in top:
        sizes[OWN_CLASSES + r.ending] -= (r["count"], 1)
        sizes[np.searchsorted(own, np.uint64(r.word % (1 << 64)))] = (r["count"], 1)
    bias = np.log((sizes[:, 0] + 1) / (sizes[:, 0] + 1).sum()).astype(np.float32)
    model = _train(texts.where(~F.col("held_out")), MaxEntropy(own, bias, np.zeros((BUCKETS, CLASSES), np.float32)))

    schema = (
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    types = arrow_schema(docs.sparkSession, schema)
    room = sizes.sum(1) + 1

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        tokens = tokenize(as_bytes(group["text"].combine_chunks()))
        corpus = _unpacked(known.sort_by("part")["counts"].to_pylist(), np.int64)
        found = []
        for runs in tokens.runs(n_parts):
            hashes, code = np.unique(runs, return_inverse=True)
            found.append(corpus[code])
            corpus = corpus[len(hashes) :]
        n, pairs, triples = found
        base = np.log10((n + 1) / (n_all + n_words + 1))
        chance = np.exp(model.class_logs(tokens)) * (n + 1) / room[model.classes(tokens)]
        for longer, shorter in ((pairs, n), (triples, pairs)):
            context = tokens.shifted(shorter, n_texts)
            borrowed = BORROWED[0] * (context + 1.0) ** BORROWED[1]
            chance = (longer + borrowed * chance) / (context + borrowed)
        each = np.ones(len(n), np.int64), (n > 0).astype(np.int64), base, np.log10(chance)
        n_tokens, n_known, base, own = (np.add.reduceat(x, tokens.starts) for x in each)
        everywhere = np.full(len(n_tokens), n_all, np.int64)
        columns = [group["id"], group["held_out"], n_tokens, n_known, everywhere, base, own]
        return pa.table(columns, schema=types)

    known = counts.where("block is not null").select("block", "part", "counts").groupBy("block")
    return blocks.groupBy("block").cogroup(known).applyInArrow(score, schema)
