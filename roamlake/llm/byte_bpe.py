"""Byte-level BPE encoding and decoding of whole tables by a file of merge ranks.

Each task treats its texts as a corpus.  The distinct pieces of the corpus lie in one row of
bytes, and an inverted index leads from the rank of a pair of neighbours to the places where
that pair stands.  Merges are replayed over the whole index from the lowest rank up, and each
touches only the neighbours of its own places.  Every distinct piece is so encoded once,
however often it occurs, and remembered for the texts that follow.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is cut into pieces before its bytes are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces a task remembers; beyond this it forgets all and starts anew.
REMEMBERED_PIECES = 400_000
#: Texts are worked through in slices of about this many characters.
SLICE_CHARS = 2_000_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to ids, from a file of lines with a token in base64 and its rank.

    A path with a scheme is read by Spark, any other on the machine of the driver.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def default_ranks_path() -> str:
    """The ranks of the public 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """Merge ranks with what encoding and decoding look up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.begins = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        by_rank = sorted(ranks.items(), key=lambda item: item[1])
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_rank), np.uint8)
        self.pairs = np.full(1 << 16, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] * 256 + token[1]] = rank

    def _neighbours(self, row: bytes, edges: np.ndarray) -> dict[int, list[int]]:
        """The inverted index of a row of single bytes: places of its pairs by their ranks."""
        codes = np.frombuffer(row, np.uint8).astype(np.int64)
        found = self.pairs[codes[:-1] * 256 + codes[1:]]
        found[edges[1:-1] - 1] = -1
        order = np.argsort(found, kind="stable")
        ranks, begins = np.unique(found[order], return_index=True)
        parts = np.split(order, begins[1:])
        return {rank: part.tolist() for rank, part in zip(ranks.tolist(), parts, strict=True) if rank >= 0}

    def replay_merges(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece, all pieces merged together in the order of ranks."""
        if not pieces:
            return []
        rank_of, size_of = self.ranks.get, self.sizes.tolist()
        row = b"".join(pieces)
        edges = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        edge = bytearray(len(row) + 1)
        for at in edges.tolist():
            edge[at] = 1
        gone = len(row)
        after = [*range(1, len(row) + 1), -1]  # by start of a token, the start of the next
        before = list(range(-1, len(row)))
        places = self._neighbours(row, edges)
        waiting = sorted(places)
        while waiting:
            rank = heapq.heappop(waiting)
            standing = sorted(places.pop(rank))
            size = size_of[rank]
            for n, left in enumerate(standing):
                middle, end = after[left], left + size
                if after[middle] != end:
                    continue  # a neighbour has changed since
                after[left] = end
                after[middle] = gone
                before[end] = left
                lower = False
                new = None if edge[end] else rank_of(row[left : after[end]])
                if new is not None:
                    lower = new < rank
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(waiting, new)
                new = None if edge[left] else rank_of(row[before[left] : end])
                if new is not None:
                    lower = lower or new < rank
                    if new in places:
                        places[new].append(before[left])
                    else:
                        places[new] = [before[left]]
                        heapq.heappush(waiting, new)
                if lower and n + 1 < len(standing):  # that merge comes before the rest of these
                    places[rank] = standing[n + 1 :] + places.get(rank, [])
                    heapq.heappush(waiting, rank)
                    break
        ids, left = [], 0
        for end in edges[1:].tolist():
            own = []
            while left < end:
                own.append(rank_of(row[left : after[left]]))
                left = after[left]
            ids.append(own)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        at = np.arange(ends[-1]) + np.repeat(self.begins[ids] - ends + sizes, sizes)
        return self.bytes[at].tobytes()


class Encoder:
    """Encodes texts slice by slice, remembering pieces met before."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PIECES):
        self.vocabulary = vocabulary
        self.find = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.uint32)]
        self.sizes: list[int] = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        found = [self.find(text) for text in texts]
        new = list({piece for pieces in found for piece in pieces}.difference(self.known))
        encoded = [piece.encode() for piece in new]
        whole = [self.vocabulary.ranks.get(piece) for piece in encoded]
        parts = iter(self.vocabulary.replay_merges([p for p, rank in zip(encoded, whole, strict=True) if rank is None]))
        fresh = [[rank] if rank is not None else next(parts) for rank in whole]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.sizes += map(len, fresh)
        self.ids = [np.concatenate([*self.ids, np.fromiter((i for ids in fresh for i in ids), np.uint32)])]

        counts = np.array([len(pieces) for pieces in found], np.int64)
        pieces = np.fromiter(
            (number for own in found for number in map(self.known.__getitem__, own)), np.int64, int(counts.sum())
        )
        sizes = np.array(self.sizes, np.int64)
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[pieces]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(ends[-1]) + np.repeat(begins[pieces] - ends[:-1], lengths)
        return self.ids[0][at], ends[np.concatenate(([0], np.cumsum(counts)))]


@lru_cache(1)
def _encoder(key: tuple[int, str], ranks) -> Encoder:
    """The encoder of this Python worker, which keeps what it has learned from task to task."""
    return Encoder(Vocabulary(ranks.value), key[1])


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    held, size, begin = [], 0, 0
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        if held and size + len(text) > SLICE_CHARS:
            yield begin, held
            held, size, begin = [], 0, i
        held.append(text)
        size += len(text)
    if held:
        yield begin, held


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text", pattern: str = PIECES) -> DataFrame:
    """`docs` with the column `token_ids` (array of int) in place of any of that name.

    Special tokens are ordinary text.  A null or empty text has no ids.
    """
    return _with_ids(docs, ranks_path, text_col, pattern, "token_ids array<int>", lambda ids, bounds, _: [
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
    ])


def encoding_digests(docs: DataFrame, ranks_path: str | None = None, text_col: str = "text", pattern: str = PIECES) -> DataFrame:
    """`docs` with n_tokens, ids_sha256 (of the ids as little-endian 32-bit numbers) and
    decoded_sha256 (of the bytes that decoding the ids gives), for comparing encodings and
    checking round trips without keeping the ids."""

    def digests(ids, bounds, vocabulary):
        own = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        return [
            pa.array(np.diff(bounds)),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
            pa.array([hashlib.sha256(vocabulary.decode(x)).hexdigest() for x in own], pa.string()),
        ]

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_ids(docs, ranks_path, text_col, pattern, kind, digests)


def _with_ids(docs: DataFrame, ranks_path: str | None, text_col: str, pattern: str, kind: str, columns) -> DataFrame:
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path or default_ranks_path()))
    names = [column.split()[0] for column in kind.split(", ")]
    docs = docs.drop(*names)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def encoded(batches):
        encoder = Encoder(Vocabulary(ranks.value), pattern)
        for batch in batches:
            for begin, texts in _slices(batch.column("__text")):
                ids, bounds = encoder.encode(texts)
                own = batch.slice(begin, len(texts)).drop_columns(["__text"])
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *columns(ids, bounds, encoder.vocabulary)], [*own.schema.names, *names]
                )

    return docs.withColumn("__text", F.col(text_col)).mapInArrow(encoded, f"{kept}, {kind}")


def decode_documents(docs: DataFrame, ranks_path: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """`docs` with `decoded` (string), the text that its ids stand for; null ids give null."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path or default_ranks_path()))
    docs = docs.drop("decoded")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def decoded(batches):
        vocabulary = Vocabulary(ranks.value)
        for batch in batches:
            texts = [
                None if ids is None else vocabulary.decode(np.array(ids, np.int64)).decode("utf-8", "replace")
                for ids in batch.column(ids_col).to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return docs.mapInArrow(decoded, f"{kept}, decoded string")
