"""Vectors as short codes: each is cut into parts, and each part names its nearest entry in a
codebook learned for its position.

All arithmetic is on integers.  Parts and entries, padded with zeros to a power of two, go
through a Walsh-Hadamard transform, which multiplies every squared distance by the padded
length.  Squared differences are then added up in the order of sequency; as smooth changes come
first, most entries soon exceed the distance of a good candidate and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.tree_sums import tree_sum
from roamlake.session import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component becomes the integer below this many times its value.
SCALE = 256
#: Integers are held within plus and minus this bound, so that no sum of squares overflows.
LARGEST = 1 << 24
#: Vectors that a worker compares with a codebook at once.
ROWS_AT_ONCE = 4_096
#: Groups whose sums are sent to every task; more are joined by a shuffle, a large group dealt to several tasks.
BROADCAST_GROUPS = 100_000
GROUP_SALT = 32


def is_codable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def hadamard(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows in the order of their sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


def _padded(parts: np.ndarray) -> np.ndarray:
    """Parts (last axis) with zeros up to the next power of two."""
    size = 1 << max(0, parts.shape[-1] - 1).bit_length()
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])])


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, the first of equally near ones, and the squared distance."""
    x, e = _padded(parts), _padded(entries)
    size = x.shape[1]
    turn = hadamard(size)
    x, e = x @ turn.T, e @ turn.T
    so_far = (x[:, :1] - e[:, 0]) ** 2
    guess = so_far.argmin(axis=1)
    bound = ((x - e[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[row, entry]
    for i in range(1, size):
        so_far = so_far + (x[row, i] - e[entry, i]) ** 2
        near = so_far <= bound[row]
        row, entry, so_far = row[near], entry[near], so_far[near]
    # Every row still has its guess; rows and their entries stand in ascending order.
    least = np.minimum.reduceat(so_far, np.searchsorted(row, np.arange(len(x)))) if len(x) else so_far
    at_least = np.flatnonzero(so_far == least[row])
    _, first = np.unique(row[at_least], return_index=True)
    return entry[at_least[first]], least // size


def scaled_parts(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Integer components of vectors as arrays of rows x parts x components of a part.

    Vectors shorter than all parts together end in zeros.
    """
    for begin in range(0, len(vectors), ROWS_AT_ONCE):
        own = vectors[begin : begin + ROWS_AT_ONCE]
        sizes = own.value_lengths().to_numpy(zero_copy_only=False)
        values = own.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.zeros((len(own), PARTS * width), np.int64)
        inside = np.arange(PARTS * width) < sizes[:, None]
        whole[inside] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
        yield whole.reshape(len(own), PARTS, width)


def _assigned(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of all parts, rows x parts."""
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(PARTS)]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([error for _, error in found], axis=1)


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str) -> np.ndarray:
    """Codebooks, parts x entries x components, of the codable vectors.

    They start as the parts of the vectors with the smallest ids (vectors of one id in their own
    order); in each round all parts move to their nearest entries, and each entry to the middle
    of its parts, rounded down.  An entry without parts stays.  Fewer vectors make fewer entries.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_codable(F.col("vector")))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = [row.vector for row in vectors.orderBy("id", "vector").limit(ENTRIES).collect()]
    codebooks = np.zeros((PARTS, len(first), width), np.int64)
    for own in scaled_parts(pa.array(first, pa.list_(pa.float64())), width):
        codebooks = own.transpose(1, 0, 2)
    for _ in range(ROUNDS if width else 0):
        sums = tree_sum(vectors.select("vector").mapInArrow(_entry_sums(codebooks), "sums binary"))
        sums = sums.reshape(*codebooks.shape[:2], width + 1)
        totals, counts = sums[..., :width], sums[..., width:]
        codebooks = np.where(counts > 0, totals // np.maximum(counts, 1), codebooks)
    return codebooks


def _entry_sums(codebooks: np.ndarray):
    """A mapInArrow function: sums and number of the parts nearest to each entry, once a task."""
    parts, entries, width = codebooks.shape

    def add_up(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for own in scaled_parts(batch.column(0), width):
                found, _ = _assigned(own, codebooks)
                counted = np.concatenate([own, np.ones((*own.shape[:2], 1), np.int64)], axis=2)
                for p in range(parts):
                    np.add.at(sums[p], found[:, p], counted[:, p])
        yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})

    return add_up


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str) -> DataFrame:
    """The codable rows of `vectors` with `code`, the number of each part's entry as two hex
    digits, and `error`, the squared distances of all parts together.

    Other columns stay, except former ones of these names.  Rows whose vector is null or holds
    null or non-finite components are left out; without such rows the result is empty.
    """

    @F.arrow_udf("code string, error long")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, errors = [], [np.zeros(0, np.int64)]
            for own in scaled_parts(batch, codebooks.shape[2]):
                found, error = _assigned(own, codebooks)
                codes += [row.tobytes().hex() for row in found.astype(np.uint8)]
                errors.append(error.sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

    kept = vectors.where(is_codable(F.col(vector_col)))
    kept = kept.withColumn("__coded", encoded(F.col(vector_col)))
    return kept.withColumns({"code": F.col("__coded.code"), "error": F.col("__coded.error")}).drop("__coded")


def with_group_sum(rows: DataFrame, group_col: str, value_col: str, name: str) -> DataFrame:
    """`rows` with the sum of a column over all rows of the same group, nulls being one group."""
    rows = cut_lineage(rows, "codes")
    sums = cut_lineage(rows.groupBy(F.col(group_col).alias("__group")).agg(F.sum(value_col).alias(name)), "group-sums")
    same = F.col(group_col).eqNullSafe(F.col("__group"))
    if sums.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(sums), same, "left").drop("__group")
    dealt = rows.withColumn("__turn", F.pmod(F.xxhash64(*rows.columns), F.lit(GROUP_SALT)))
    copies = sums.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(GROUP_SALT - 1))))
    return dealt.join(copies, same & (F.col("__turn") == F.col("__salt")), "left").drop("__group", "__turn", "__salt")
