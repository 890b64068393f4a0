"""Quality of texts by how well they compress with dictionaries of good and of bad ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtrends.llm.texts import map_rows, stored, texts_of
from rxtrends.llm.toxicity import fit_logistic

#: Texts are compressed in blocks of this many bytes, so that a dictionary tells as much at the end of a long one.
BLOCK = 2048
DICTIONARY_BYTES, LEVEL = 112_640, 3


def blocks(text: bytes) -> list[bytes]:
    """A text in pieces of :data:`BLOCK` bytes; an empty one has one empty piece."""
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on ``samples``, or just their text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@lru_cache(maxsize=8)
def _compressor(known: bytes) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if len(known) < 8:
        return zstandard.ZstdCompressor(**plain)
    content = zstandard.ZstdCompressionDict(known)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, **plain)


@dataclass
class CompressionModel:
    """Dictionaries of good and bad texts, and weights that turn compressed sizes into a chance."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def describe(self, text: bytes) -> list[float]:
        """The difference of both compressed sizes, as a share of the text and of their sum, and how far it shrinks at all."""
        parts = blocks(text)
        good, bad = (sum(len(_compressor(d).compress(part)) for part in parts) for d in (self.good, self.bad))
        size = max(len(text), 1)
        return [10 * (bad - good) / size, 10 * (bad - good) / (bad + good), min((bad + good) / size, 2.0)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance that each text is good."""
        x = np.array([self.describe(text) for text in texts]).reshape(-1, 3) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_bytes: int = 4_000_000) -> CompressionModel:
    """Fit on ``id, text`` and ``id, good`` (0/1), at most about ``max_rows`` labels picked by a hash of their id.

    Two thirds of them give the dictionaries, from about ``max_bytes`` of either
    class in blocks spread over all of these texts; the rest turns compressed
    sizes into chances. Nothing else reaches the driver.
    """
    labels = labels.where("good is not null")
    share = min(1.0, max_rows / max(1, labels.count()))
    pick = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    picked = labels.withColumn("pick", pick).where(F.col("pick") < share)
    sample = texts.join(F.broadcast(picked), "id").select("text", "good", (F.col("pick") < share * 2 / 3).alias("example"))
    sample = stored(sample, "quality-training")
    examples, rest = sample.where("example"), sample.where("not example")
    held = {r.good: r.size for r in examples.groupBy("good").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    every = {good: max(1, -(-size // max_bytes)) for good, size in held.items()}

    def some_blocks(batch: dict):
        for good, text in zip(batch["good"].to_pylist(), batch["text"].to_pylist()):
            text = text.encode()
            for i, block in enumerate(blocks(text)):
                if (len(text) + i) % every[good] == 0:
                    yield good, block

    found = map_rows(examples.select("good", "text"), some_blocks, "good long, block binary").collect()
    model = CompressionModel(*(dictionary(sorted(bytes(r.block) for r in found if r.good == good)) for good in (1, 0)))

    def described(batch: dict):
        for good, text in zip(batch["good"].to_pylist(), batch["text"].to_pylist()):
            yield good, model.describe(text.encode())

    seen = map_rows(rest.select("good", "text"), described, "good long, sizes array<double>").collect()
    seen.sort()
    model.weights = fit_logistic(
        np.array([r.sizes for r in seen]).reshape(-1, 3), np.array([r.good for r in seen], float)
    )
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    **training,
) -> DataFrame:
    """``id, held_out, score`` for every row of ``docs``; ``score`` is the chance that a text is good.

    ``labels`` (``id_column``, ``label_column``) are joined for training only,
    and only where ``held_out`` is false, a condition on the column ``id``.
    Null texts count as empty, and all empty ones get one score. Without labels
    every score is 0.5.
    """
    texts = texts_of(docs, id_column, text_column).withColumn("held_out", held_out)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("good"))
    model = train(texts, known.where(~held_out), **training)

    def score(batch: dict):
        scores = model.scores([text.encode() for text in batch["text"].to_pylist()]).tolist()
        yield from zip(batch["id"].to_pylist(), batch["held_out"].to_pylist(), scores)

    return map_rows(texts, score, "id long, held_out boolean, score double")
