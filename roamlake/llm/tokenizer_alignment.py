"""How the tokens of two tokenizers lie over each other in whole texts.

Both tokenizers cut the same bytes.  An A token and a B token are linked where their byte
ranges overlap, and places where tokens of both end cut a text into groups.

Texts are encoded once, and their ids written.  A first pass over the ids finds the distinct
pairs of linked ids, and a minimal perfect hash gives each pair a number.  Tasks count links in
dense vectors indexed by these numbers, which are added up in a tree.  A second pass aligns the
documents again and looks up the counts of their links; stored keys verify each look-up.

The number of pairs is bounded by the two vocabularies, not by the corpus.  Where they are more
than one table may hold, B ids are dealt to several tables, and the passes run once for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.json_bpe import byte_level_encoding, read_bytes, token_bytes, tokenizer_file
from roamlake.llm.perfect_hash import PerfectHash
from roamlake.llm.tree_sums import tree_sum
from roamlake.llm.word_slices import equal_slices, split_words
from roamlake.session import cut_lineage

#: Pairs of ids that one table of counts holds (about 20 bytes each in every worker).
TABLE_PAIRS = 4_000_000
#: Documents are aligned in runs of about this many bytes of text.
SLICE_BYTES = 2_000_000

FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a_ids binary, b_ids binary"


@lru_cache(1)
def _piece_model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece tokenizer and the bytes of its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model, tokens


@dataclass
class Alignment:
    """Links and groups of a run of documents, each with its bounds per document."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    pairs: np.ndarray  # an integer for the two ids of each link
    link_bounds: np.ndarray
    a_group: np.ndarray  # group of each A token
    b_group: np.ndarray
    group_bounds: np.ndarray

    def group_texts(self) -> pa.LargeBinaryArray:
        """Groups of each document as decimal ids, `a1,a2|b1;a3|b2,b3;`."""
        n_groups = int(self.group_bounds[-1])
        a_before = np.concatenate(([0], np.cumsum(np.bincount(self.a_group, minlength=n_groups))))
        b_before = np.concatenate(([0], np.cumsum(np.bincount(self.b_group, minlength=n_groups))))
        ids = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        ids[np.arange(len(self.a_ids)) + b_before[self.a_group]] = self.a_ids
        ids[np.arange(len(self.b_ids)) + a_before[self.b_group + 1]] = self.b_ids
        # A mark follows each token: the last ones of a group's sides differ from the others.
        marks = np.full(len(ids), ord(","), np.uint8)
        marks[a_before[1:] + b_before[:-1] - 1] = ord("|")
        marks[a_before[1:] + b_before[1:] - 1] = ord(";")
        powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))) - 1, -1, -1)
        numbers = np.arange(ids.max(initial=0) + 1)[:, None]
        letters = np.concatenate([(numbers // powers % 10 + ord("0")).astype(np.uint8)[ids], marks[:, None]], axis=1)
        written = np.concatenate([np.maximum(numbers, 1) >= powers, numbers >= 0], axis=1)
        ends = np.concatenate(([0], np.cumsum(written.sum(axis=1)[ids])))[self.a_bounds + self.b_bounds]
        return _binary(ends, letters[written[ids]])


def _binary(bounds: np.ndarray, values: np.ndarray) -> pa.LargeBinaryArray:
    """Stretches of an array, by their bounds in bytes, as binary values."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(values)])


def align(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Lay the tokens of both sides over each other, for all documents of a run at once.

    `a` and `b` hold the ids of all documents in a row, with their bounds.
    """
    a, b = a.astype(np.int64), b.astype(np.int64)
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    # Bit 1 marks the end of an A token at a byte, bit 2 that of a B token.
    ending = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
    ending[a_ends] = 1
    ending[b_ends] |= 2
    ends = np.flatnonzero(ending)  # each of these ends one link
    kind = ending[ends]
    a_at, b_at, group = (np.cumsum(done) - done for done in ((kind & 1) != 0, (kind & 2) != 0, kind == 3))
    document_ends = np.concatenate(([0], a_ends))[a_bounds]
    link_bounds = np.searchsorted(ends, document_ends, side="right")
    return Alignment(
        a, b, a_bounds, b_bounds, a[a_at] * len(b_sizes) + b[b_at], link_bounds,
        group[(kind & 1) != 0], group[(kind & 2) != 0], np.concatenate(([0], np.cumsum(kind == 3)))[link_bounds],
    )


@dataclass
class PairCounts:
    """Links of each pair of ids in the whole corpus, and whether no other A id has more with its B id."""

    pairs: PerfectHash
    counts: np.ndarray
    best: np.ndarray


def best_of_b(pairs: PerfectHash, counts: np.ndarray, b_size: int) -> PairCounts:
    """Mark the pairs with the highest count of their B id."""
    b = (pairs.keys % np.uint64(b_size)).astype(np.int64)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, b, counts)
    return PairCounts(pairs, counts, counts == highest[b])


class Encoder:
    """Encodes texts, a blank put in front of each, with both tokenizers.

    Tokens of neither kind reach across the places where `split_words` cuts, and so groups do
    not either: each distinct word of a run of texts is encoded and aligned once.
    """

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a_encode = byte_level_encoding(a_file).encode_ordinary
        self.b_model, self.b_tokens = _piece_model(b_file)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (token_bytes(a_file), self.b_tokens))

    def figures(self, texts: pa.Array) -> list[pa.Array]:
        """The columns `FIGURES` of a run of texts."""
        texts = pc.fill_null(texts, "")
        blank = pc.if_else(pc.equal(texts, ""), "", " ")
        words, bounds = split_words(pc.binary_join_element_wise(blank, texts, ""))
        coded = words.dictionary_encode()
        distinct, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()

        # Byte-level tokens always spell the text; pieces may have been altered.
        a_ids, b_ids = list(map(self.a_encode, distinct)), self.b_model.encode([x[1:] for x in distinct])
        spelled = np.array([b"".join(map(self.b_tokens.__getitem__, ids)) == x.encode() for x, ids in zip(distinct, b_ids, strict=True)], bool)
        a_ids, b_ids = ([ids if ok else [] for ids, ok in zip(own, spelled, strict=True)] for own in (a_ids, b_ids))
        (a, a_bounds), (b, b_bounds) = map(_flat, (a_ids, b_ids))
        run = align(a, b, a_bounds, b_bounds, self.a_sizes, self.b_sizes)

        # Texts with an altered word keep none.
        altered = np.concatenate(([0], np.cumsum(~spelled[word])))[bounds]
        sizes = np.diff(bounds)
        whole = np.diff(altered) == 0
        word = word[np.repeat(whole, sizes)]
        bounds = np.concatenate(([0], np.cumsum(sizes * whole)))

        def joined(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
            taken = values.take(pa.array(word))
            _, offsets, data = taken.buffers()
            return np.frombuffer(offsets, np.int64)[: len(word) + 1][bounds], np.frombuffer(data or b"", np.uint8)

        ends, groups = joined(run.group_texts())
        digests = [hashlib.sha256(groups[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        kinds = id_type(self.a_sizes), id_type(self.b_sizes)
        sides = zip(kinds, (run.a_bounds, run.b_bounds), (run.a_ids, run.b_ids), strict=True)
        ids = [joined(_binary(kind.itemsize * own, x.astype(kind))) for kind, own, x in sides]
        counts = [np.diff(np.concatenate(([0], np.cumsum(np.diff(b)[word])))[bounds]) for b in (run.group_bounds, run.link_bounds)]
        return [
            *(pa.array(np.diff(ends) // kind.itemsize) for kind, (ends, _) in zip(kinds, ids, strict=True)), *map(pa.array, counts), pa.array(digests, pa.string()),
            *(_binary(*own).cast(pa.binary()) for own in ids),
        ]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and their bounds."""
    bounds = np.concatenate(([0], np.cumsum(list(map(len, ids))))).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(bounds[-1])), bounds


def _written(column: pa.BinaryArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The same of ids written as bytes, without a copy."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return held.view(kind), (bounds - bounds[0]) // kind.itemsize


def id_type(sizes: np.ndarray) -> np.dtype:
    """The smallest type that holds all ids of a vocabulary."""
    return np.dtype(np.min_scalar_type(len(sizes) - 1))


def _aligned_runs(a_sizes: np.ndarray, b_sizes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Rows of written ids in runs of bounded size, each with its alignment."""
    for batch in batches:
        for rows in equal_slices(batch.column("a_ids"), SLICE_BYTES):
            begin = rows.offset - batch.column("a_ids").offset
            own = batch.slice(begin, len(rows))
            (a, a_bounds), (b, b_bounds) = (_written(own.column(c), id_type(x)) for c, x in (("a_ids", a_sizes), ("b_ids", b_sizes)))
            yield own, align(a, b, a_bounds, b_bounds, a_sizes, b_sizes)


def _with_columns(df: DataFrame, without: str, added: str, function: Callable) -> DataFrame:
    """`df` without one column, with those that a function over its batches gives.

    The function yields runs of rows, in order, each with the arrays of the columns `added`.
    """
    names = [column.split()[0] for column in added.split(", ")]
    kept = [field for field in df.schema if field.name not in (without, *names)]

    def mapped(batches):
        for rows, columns in function(batches):
            own = [rows.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*own, *columns], [*[field.name for field in kept], *names])

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return df.mapInArrow(mapped, ", ".join(filter(None, [types, added])))


def align_tokenizers(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None, text_col: str = "text", table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """`docs`, with the text replaced by figures of its alignment:

    n_a, n_b: tokens; n_groups; n_links; groups_sha256: a digest of the groups' ids; n_best:
    links whose pair of ids is the most frequent one of its B id, ties included; count_sum: the
    corpus-wide counts of all links' pairs together.  Columns of these names are replaced.

    Tokenizer A is a byte-level JSON file, B a piece model that puts a blank in front of a text.
    Null and empty texts, and those whose bytes a tokenizer alters, have zeros and an empty
    digest.  Every row keeps its place, repeated ones too.
    """
    spark = docs.sparkSession
    a_file = read_bytes(spark, a_path or tokenizer_file("byte_bpe_50k.json"))
    b_file = read_bytes(spark, b_path or tokenizer_file("piece_bpe_32k.model"))
    a_sizes, b_sizes = (np.array([len(token) for token in tokens]) for tokens in (token_bytes(a_file), _piece_model(b_file)[1]))
    files = spark.sparkContext.broadcast((a_file, b_file))

    def encoded(batches):
        encoder = Encoder(*files.value)
        for batch in batches:
            begin = 0
            for texts in equal_slices(batch.column("__text"), SLICE_BYTES):
                yield batch.slice(begin, len(texts)), encoder.figures(texts)
                begin += len(texts)

    def distinct_pairs(batches):
        seen = np.zeros(0, np.int64)
        for _, run in _aligned_runs(a_sizes, b_sizes, batches):
            seen = np.union1d(seen, run.pairs)
        yield pa.record_batch({"pair": pa.array(seen)})

    texts = docs.withColumn("__text", F.col(text_col)).drop(text_col)
    out = cut_lineage(_with_columns(texts, "__text", FIGURES, encoded), "token-ids")
    ids = out.select("a_ids", "b_ids")
    pairs = cut_lineage(ids.mapInArrow(distinct_pairs, "pair long").distinct(), "id-pairs")
    out = out.withColumns({name: F.lit(0).cast("long") for name in ("n_best", "count_sum")})
    tables = -(-pairs.count() // table_pairs)
    for table in range(tables):
        own = pairs.where(F.col("pair") % len(b_sizes) % tables == table).toArrow().column(0).to_numpy()
        if table:
            out = cut_lineage(out, "link-counts")
        out = _add_counts(out, ids, PerfectHash(own), a_sizes, b_sizes)
    return out.drop("a_ids", "b_ids")


def _add_counts(out: DataFrame, ids: DataFrame, pairs: PerfectHash, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """Count the links of some pairs over all documents, and add what each document has of them
    to its n_best and count_sum."""
    spark = out.sparkSession
    if not len(pairs):
        return out
    numbered = spark.sparkContext.broadcast(pairs)

    def link_counts(batches):
        counts = np.zeros(len(numbered.value), np.int64)
        for _, run in _aligned_runs(a_sizes, b_sizes, batches):
            found = numbered.value.find(run.pairs)
            np.add.at(counts, found[found >= 0], 1)
        yield pa.record_batch({"counts": pa.array([counts.tobytes()], pa.binary())})

    counts = tree_sum(ids.mapInArrow(link_counts, "counts binary"))
    known = spark.sparkContext.broadcast(best_of_b(pairs, counts, len(b_sizes)))

    def looked_up(batches):
        for rows, run in _aligned_runs(a_sizes, b_sizes, batches):
            found = known.value.pairs.find(run.pairs)
            own = found >= 0
            sums = []
            for name, values in (("n_best", known.value.best), ("count_sum", known.value.counts)):
                total = np.concatenate(([0], np.cumsum(np.where(own, values[found], 0), dtype=np.int64)))
                sums.append(pa.array(np.diff(total[run.link_bounds]) + rows.column(name).to_numpy()))
            yield rows, sums

    return _with_columns(out, "", "n_best long, count_sum long", looked_up)
