"""Nearest neighbours by inner product: probed lists scanned in blocks of dimensions.

Vectors are lifted by one dimension so that the largest inner product is the smallest
distance, rotated at random, and dealt to lists around centres.  A query scans the lists of
its nearest centres.  Within a list the rotated dimensions are read block by block: after each
block, a candidate is given up when its distance so far, scaled up to all dimensions, exceeds
the distance of the worst neighbour kept by more than chance allows.  Those left are measured
on the original vectors.

Equal vectors are one candidate that stands for its smallest ids, as many as an answer can
hold, and equal queries are asked once.  Lists are cut into parts of bounded length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.session import cut_lineage

#: Vectors that centres are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Candidates of a list that one task scans at once, and the queries it does so for.
PART_ROWS, PART_QUERIES = 4_096, 1_024
#: Dimensions of a block, and how many standard deviations a partial distance may mislead by.
BLOCK, TRUST = 16, 2.1
#: The share of lists that a query probes, and the least number of them.  Vectors without
#: clusters need this many for nine of ten neighbours; for clustered ones it may be lowered.
PROBED_SHARE, PROBED_LEAST = 0.8, 16


@dataclass
class Index:
    """A random rotation, the largest norm, and the centres of the lists (lifted, rotated)."""

    rotation: np.ndarray
    norm: float
    centres: np.ndarray

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors, or unit vectors of queries, in the lifted and rotated space."""
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        if query:
            vectors = vectors / np.sqrt(lengths)[:, None] * self.norm
        more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - lengths, 0))
        return (np.concatenate((vectors, more[:, None]), axis=1) @ self.rotation).astype(np.float32)

    def nearest_lists(self, points: np.ndarray, n: int) -> np.ndarray:
        distances = (self.centres**2).sum(1) - 2 * points @ self.centres.T
        return np.argpartition(distances, n - 1, axis=1)[:, :n] if n < len(self.centres) else np.argsort(distances, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def fit_index(vectors: DataFrame, lists: int, seed: int = 3) -> Index:
    """Centres of `lists` lists, by k-means on at most `SAMPLE_ROWS` vectors."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    norm = float(np.sqrt(vectors.agg(F.max(square)).first()[0]))
    sample = _matrix(vectors.orderBy(F.xxhash64("key", F.lit(seed))).limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks())
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, norm, np.zeros((0, sample.shape[1] + 1), np.float32))
    points = index.lifted(sample)
    index.centres = points[draw.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(8):
        own = index.nearest_lists(points, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, points)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres).astype(np.float32)
    return index


def _scan(index: Index, queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, inner product) of the best k candidates, or more, of each query."""
    points, targets = index.lifted(candidates), index.lifted(queries, query=True)
    dimensions = points.shape[1]
    first = np.arange(min(len(points), 4 * k))  # their distances tell what a neighbour must beat
    near = ((targets[:, None, :] - points[None, first, :]) ** 2).sum(2) if len(first) * len(targets) < 1 << 17 else (
        (targets**2).sum(1)[:, None] + (points[first] ** 2).sum(1) - 2 * targets @ points[first].T
    )
    worst = np.partition(near, k - 1, axis=1)[:, k - 1] if len(first) > k else np.full(len(targets), np.inf)
    query, candidate = np.divmod(np.arange(len(targets) * len(points)), len(points))
    so_far = np.zeros(len(query), np.float32)
    for begin in range(0, dimensions, BLOCK):
        end = min(begin + BLOCK, dimensions)
        x, y = targets[:, begin:end], points[:, begin:end]
        part = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
        so_far += part[query, candidate] if begin else part.ravel()
        most = worst[query] * (end / dimensions) * (1 + TRUST / np.sqrt(end)) ** 2 if end < dimensions else worst[query] * 1.0001
        left = so_far <= most
        query, candidate, so_far = query[left], candidate[left], so_far[left]
    products = np.einsum("ij,ij->i", queries[query], candidates[candidate])
    order = np.lexsort((candidate, -products, query))
    query = query[order]
    starts = np.searchsorted(query, np.arange(len(targets)))
    rank = np.arange(len(query)) - starts[query]
    kept = order[rank < k]
    return query[rank < k], candidate[kept], products[kept]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, neighbour_id, score) for the rows of `vectors` that `is_query` selects.

    Each gets its `k` nearest other rows found, by the largest inner product in double
    precision; ties go to the smaller id, and ranks count from 1.  Vectors without a direction
    (see `usable`) and rows with a null id take no part.  All vectors must have one length.
    Rows that share an id are one row.
    """
    rows = (
        vectors.withColumn("__asks", is_query)
        .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col("__asks").alias("asks"))
        .where(usable(F.col("vector")) & F.col("id").isNotNull())
        .withColumn("key", F.xxhash64("vector")).dropDuplicates(["id"])
    )
    rows = cut_lineage(rows, "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    by_id = Window.partitionBy("key").orderBy("id")
    first_ids = rows.select("key", "id").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    ids = first_ids.groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = cut_lineage(rows.groupBy("key").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks"), F.min("id").alias("least")), "distinct")
    n = distinct.count()
    nothing = f"query_id {kind}, rank int, neighbour_id {kind}, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], nothing)
    lists = max(1, int(np.sqrt(n) / 2))
    index = fit_index(distinct, lists)
    probes = min(len(index.centres), max(PROBED_LEAST, int(PROBED_SHARE * len(index.centres))))
    sent = vectors.sparkSession.sparkContext.broadcast(index)

    def dealt(query: bool, number: int):
        def deal(batches):
            for batch in batches:
                if len(batch):
                    near = sent.value.nearest_lists(sent.value.lifted(_matrix(batch.column("vector")), query), number)
                    yield batch.append_column("lists", pa.array(near.tolist(), pa.list_(pa.int32())))

        return deal

    wide = f"key long, vector {distinct.schema['vector'].dataType.simpleString()}, lists array<int>"
    listed = distinct.select("least", "key", "vector").mapInArrow(dealt(False, 1), f"least {kind}, {wide}")
    listed = listed.select("least", "key", "vector", F.col("lists")[0].alias("list"))
    listed = cut_lineage(listed, "lists")
    sizes = listed.groupBy("list").count()
    parts = (F.floor(F.col("count") / PART_ROWS) + 1).cast("int")
    # Sides of a part are packed in one row each, so that a task holds one part of a list at a time.
    # Candidates stand in the order of their smallest ids, which decides between equal scores.
    candidates = (
        listed.join(F.broadcast(sizes), "list").withColumn("part", F.pmod("key", parts).cast("int"))
        .groupBy("list", "part").agg(F.array_sort(F.collect_list(F.struct("least", "key", "vector"))).alias("candidates"))
    )
    asking = distinct.where("asks").select("key", "vector").mapInArrow(dealt(True, probes), wide)
    asking = asking.select("key", "vector", F.explode("lists").alias("list"))
    asked = asking.groupBy("list").count().select("list", (F.floor(F.col("count") / PART_QUERIES) + 1).cast("int").alias("turns"))
    queries = (
        asking.join(F.broadcast(asked), "list").withColumn("turn", F.pmod(F.xxhash64("key"), "turns"))
        .groupBy("list", "turn").agg(F.collect_list(F.struct("key", "vector")).alias("queries"))
    )

    def scanned(batches):
        for batch in batches:
            for i in range(len(batch)):
                q, c = (batch.column(name)[i].values for name in ("queries", "candidates"))
                query, candidate, score = _scan(sent.value, _matrix(q.field("vector")), _matrix(c.field("vector")), k + 1)
                yield pa.record_batch(
                    {"query": q.field("key").take(pa.array(query)), "key": c.field("key").take(pa.array(candidate)), "score": pa.array(score)}
                )

    found = queries.join(candidates, "list").select("queries", "candidates").mapInArrow(scanned, "query long, key long, score double")
    found = found.withColumn("n", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("n") <= k + 1)
    answers = (
        found.join(ids, "key").select("query", "score", F.explode("ids").alias("id"))
        .withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("n") <= k + 1)
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))).alias("answers"))
    )
    asks = rows.where("asks").select(F.col("id").alias("query_id"), F.col("key").alias("query"))
    others = F.slice(F.filter("answers", lambda a: a["id"] != F.col("query_id")), 1, k)
    return (
        asks.join(answers, "query").select("query_id", F.posexplode(others).alias("at", "a"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("a.id").alias("neighbour_id"), (-F.col("a.less")).alias("score"))
    )
