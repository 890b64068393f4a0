"""Byte-level BPE as relational queries: token-position rows joined with the table of merges."""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rxtrends.llm.texts import map_columns, texts_of

#: How a text falls into words; merges never cross them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a task remembers, and bytes of words that one query encodes.
KNOWN_WORDS, QUERY_BYTES = 500_000, 150_000
#: Longer words are encoded in blocks of :data:`BLOCK` bytes, which are then joined.
LONG_WORD, BLOCK = 200, 64

#: Each step contracts the leftmost lowest-ranked pair of every word that still has one,
#: and only a word's latest tokens are kept. ``best`` holds the pair's merged token and place.
ENCODE = """
WITH RECURSIVE state(word, ids, best) USING KEY (word) AS (
    SELECT word, list(token ORDER BY place), 0::BIGINT FROM start GROUP BY word
    UNION
    SELECT word, ids[:(best & 1048575) - 1] || [(best >> 20)::INT] || ids[(best & 1048575) + 2:], best
    FROM (
        SELECT p.word, any_value(ids) AS ids, min((m.merged::BIGINT << 20) + place) AS best
        FROM (
            SELECT word, ids, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, generate_subscripts(ids[2:], 1) AS place
            FROM state
        ) p JOIN merges m ON m.first = p.first AND m.second = p.second
        GROUP BY p.word
    )
)
SELECT word, ids FROM state
"""

#: The same for long repetitive texts, in fewer steps: where the lowest-ranked pair of a word stands
#: several times, all places are contracted at once (every other pair in a run such as aaaa),
#: unless a merge made possible by one of them could come before the others (``alone``).
ENCODE_LONG = """
WITH RECURSIVE state AS (
    SELECT word, place, token, 0 AS step FROM start
    UNION ALL
    SELECT word, place, CASE WHEN chosen THEN best ELSE token END, step + 1
    FROM (
        SELECT *, lag(chosen, 1, false) OVER (PARTITION BY word ORDER BY place) AS taken
        FROM (
            SELECT *,
                coalesce(merged = best, false) AND CASE
                    WHEN best IN (SELECT token FROM alone) THEN place = first_place
                    ELSE (n - coalesce(max(CASE WHEN merged = best THEN NULL ELSE n END) OVER ordered, 0)) % 2 = 1
                END AS chosen
            FROM (
                SELECT *, min(merged) OVER whole AS best, arg_min(place, (merged, place)) OVER whole AS first_place
                FROM (
                    SELECT s.word, s.place, s.token, s.step, s.n, m.merged
                    FROM (
                        SELECT *, lead(token) OVER ordered AS next, row_number() OVER ordered AS n
                        FROM state WINDOW ordered AS (PARTITION BY word ORDER BY place)
                    ) s LEFT JOIN merges m ON m.first = s.token AND m.second = s.next
                ) WINDOW whole AS (PARTITION BY word)
            )
            WHERE best IS NOT NULL
            WINDOW ordered AS (PARTITION BY word ORDER BY place)
        )
    )
    WHERE NOT taken
)
SELECT word, list(token ORDER BY place) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""
#: Bytes are held as the characters U+0000 to U+00FF here.
DECODE = """
SELECT id, string_agg(piece, '' ORDER BY place) AS text
FROM (SELECT id, unnest(ids) AS token, generate_subscripts(ids, 1) AS place FROM encoded)
JOIN vocabulary USING (token) GROUP BY id
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64(token) rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary, in an in-process database."""

    split = regex.compile(SPLIT)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._forget()

    def _forget(self) -> None:
        """Words seen so far: their number, and where each one's ids begin in ``ids`` and how many they are."""
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.counts = (np.empty(0, t) for t in (np.int32, np.int64, np.int32))

    @cached_property
    def single(self) -> np.ndarray:
        """Ids of the 256 bytes. The tables that encoding needs are made along with them."""
        merges, alone = [], set()
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                first, second = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if first is not None and second is not None:
                    merges.append((first, second, rank))
                alone.update(part for part in (first, second) if part is not None and part > rank)
        columns = (pa.array(c, pa.int32()) for c in zip(*merges))
        self._create("merges", pa.table(dict(zip(("first", "second", "merged"), columns))))
        self._create("alone", pa.table({"token": pa.array(sorted(alone), pa.int32())}))
        return np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)

    @cached_property
    def vocabulary(self) -> str:
        """Name of the table of tokens, made when decoding first needs it."""
        pieces = [token.decode("latin-1") for token in self.ranks]
        self._create("vocabulary", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "piece": pieces}))
        return "vocabulary"

    def _create(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows_in", rows)
        self.db.execute(f"CREATE TABLE {name} AS FROM rows_in")

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        """The bytes of each token."""
        return {rank: token for token, rank in self.ranks.items()}

    def _ids(self, raw: list[bytes]) -> pa.ListArray:
        """The token ids of each word, by queries over some of them at a time."""
        sizes = np.array([len(x) for x in raw])
        order = np.argsort(sizes > LONG_WORD, kind="stable")
        groups = (np.cumsum(sizes[order]) - 1) // QUERY_BYTES * 2 + (sizes[order] > LONG_WORD)
        found = []
        for some in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
            count = sizes[some]
            begins = np.repeat(np.cumsum(count) - count, count)
            rows = {
                "word": np.repeat(some.astype(np.int32), count),
                "place": (np.arange(len(begins)) - begins).astype(np.int32),
                "token": self.single[np.frombuffer(b"".join(raw[i] for i in some), np.uint8)],
            }
            self.db.register("start", pa.table(rows))
            found.append(self.db.sql(ENCODE_LONG if count[0] > LONG_WORD else ENCODE).to_arrow_table())
        found = pa.concat_tables(found).combine_chunks()
        return found["ids"].combine_chunks().take(pa.array(np.argsort(found["word"].to_numpy())))

    def _long_ids(self, raw: list[bytes]) -> list[list[int]]:
        """The token ids of each long word, from those of its blocks.

        Tokens are the right ones if each two neighbours are what encoding just
        these two gives. So two parts join by encoding anew what is next to their
        seam, if the outermost tokens stay; else more of it is taken.
        """
        blocks = [[x[i : i + BLOCK] for i in range(0, len(x), BLOCK)] for x in raw]
        ids = iter(self._ids(list(chain.from_iterable(blocks))).to_pylist())
        words = [[next(ids) for _ in parts] for parts in blocks]
        while any(len(parts) > 1 for parts in words):
            seams = [(parts, i, 8) for parts in words for i in range(0, len(parts) - 1, 2)]
            while seams:
                around = [parts[i][-n:] + parts[i + 1][:n] for parts, i, n in seams]
                new = self._ids([b"".join(map(self.pieces.__getitem__, tokens)) for tokens in around]).to_pylist()
                wider = []
                for (parts, i, n), old, tokens in zip(seams, around, new):
                    left, right = parts[i], parts[i + 1]
                    if (n >= len(left) or tokens[0] == old[0]) and (n >= len(right) or tokens[-1] == old[-1]):
                        parts[i], parts[i + 1] = left[:-n] + tokens + right[n:], []
                    else:
                        wider.append((parts, i, 4 * n))
                seams = wider
            words = [parts[::2] for parts in words]
        return [parts[0] for parts in words]

    def _remember(self, words: list[str], ids: pa.Array, counts: pa.Array) -> None:
        counts = counts.to_numpy(zero_copy_only=False).astype(np.int32)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids.to_numpy(zero_copy_only=False).astype(np.int32)])

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        split = [self.split.findall(text) for text in texts]
        whole, short, long = [], [], []
        for word in set(chain.from_iterable(split)) - self.known.keys():
            raw = word.encode()
            (whole if raw in self.ranks else short if len(raw) <= LONG_WORD else long).append(word)
        self._remember(whole, pa.array([self.ranks[w.encode()] for w in whole], pa.int64()), pa.array([1] * len(whole)))
        for words in (short, long):
            if words:
                raw = [word.encode() for word in words]
                ids = self._ids(raw) if words is short else pa.array(self._long_ids(raw), pa.list_(pa.int32()))
                self._remember(words, ids.flatten(), ids.value_lengths())
        number = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        counts = self.counts[number]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[number] - ends[:-1], counts)]
        offsets = ends[np.cumsum([0] + [len(words) for words in split])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, encoded: pa.Array) -> list[bytes]:
        """The bytes that each list of token ids stands for; an unknown id stands for none."""
        assert self.vocabulary
        self.db.register("encoded", pa.table({"id": np.arange(len(encoded)), "ids": encoded}))
        texts = [b""] * len(encoded)
        for number, text in self.db.sql(DECODE).fetchall():
            texts[number] = text.encode("latin-1")
        return texts


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One database per vocabulary and Python worker."""
    return BytePairs(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids``: the token ids of each text by the ranks in ``ranks_path``, which every executor can read.

    Each partition collects its distinct words and encodes them by recursive
    queries in a database within its own Python worker. Null and empty texts
    have no tokens. Special tokens are ordinary text. Repeated rows stay.
    """

    def run(batch: dict):
        return batch["id"], byte_pairs(ranks_path).encode(batch["text"].to_pylist())

    return map_columns(texts_of(docs, id_column, text_column), run, "id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (with a column ``ids``, null as none) and the bytes ``text`` that its token ids stand for."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "text")
    columns = [c for c in encoded.columns if c != "text"]

    def run(batch: dict):
        return *(batch[c] for c in columns), pa.array(byte_pairs(ranks_path).decode(batch["ids"]), pa.binary())

    return map_columns(encoded.select(*columns), run, fields + ", text binary")
