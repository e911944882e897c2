"""Documents linked by the Jaccard similarity of their word shingles.

Two texts are linked when their sets of shingles overlap by a given percentage of their
union.  Such texts must share a shingle among the first few of each set, in any order that
holds for the whole corpus (the prefix).  The order puts frequent shingles last, so prefixes
hold rare ones and few unrelated texts meet.

Equal sets are one node from the start.  Nodes with equal prefixes and sizes form a group,
and only groups are looked up by shingle.  All that meet at a shingle are first compared
with one of them.  Further comparisons are needed only across the classes this leaves, so a
crowd of near copies costs a few comparisons each, not one for each pair, and no link between
classes is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.components import connected_components
from roamlake.llm.row_keys import row_key
from roamlake.llm.wordspans import BLANK_SEPARATED, WordSpans, slices
from roamlake.session import cut_lineage

#: At most so many shingles get a place at the end of the order; a bound on what tasks are sent.
FREQUENT_LIMIT = 250_000
#: Shingles are counted over stretches of about this many before their counts are added up.
COUNTED_AT_ONCE = 4_000_000
#: Outsiders of a crowd are compared with so many of its members before they meet all of it.
HEADS = 16
#: Bits of the filter that tells tasks which texts have candidates.
FILTER_BITS = 1 << 24
#: Found in texts that hold a word, as words are parted here.
HAS_WORD = r"[^\x09-\x0D\x20]"


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row (id, n_shingles, component_id) for each row of `docs`.

    Words are lower-cased (A-Z) and parted by ASCII white space; a shingle is `width`
    consecutive words, and a shorter text is one shingle.  `component_id` is the smallest id
    reachable by links, the row's own included.  A null, empty or blank text has no shingle
    and no link, and keeps its own id.  Repeated rows give repeated rows.  Rows with a null
    id are linked like others; a component of such rows only has the id null.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = _frequent_shingles(docs, width)
    kind = f"id {docs.schema['id'].dataType.simpleString()}, n long, node long, grp long, bits array<long>, prefix array<long>"
    sketches = cut_lineage(
        docs.mapInArrow(lambda batches: _sketches(batches, width, percent, order.value), kind), "sketches"
    )
    nodes = cut_lineage(sketches.where("n > 0").groupBy("node", "grp", "n", "bits").agg(F.min("id").alias("id")), "nodes")
    groups = nodes.groupBy("grp", "n").agg(F.min("node").alias("lead"), F.count("*").alias("size"))
    shared = _shared_shingles(sketches)

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return _linked(pairs, _sets(docs, nodes.join(wanted, "node", "left_semi"), width, order), percent)

    first = cut_lineage(_possible(_with_heads(nodes, groups, shared, percent), nodes, percent), "pairs")
    roots = connected_components(linked(first))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = cut_lineage(placed, "placed")
    for heads in (HEADS, None):
        across = _across_classes(placed, shared, percent, heads).join(first, ["a", "b"], "left_anti")
        bridges = (
            linked(cut_lineage(_possible(across, nodes, percent), "pairs"))
            .join(placed.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(placed.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        )
        onward = connected_components(bridges).toDF("root", "last")
        placed = placed.join(onward, "root", "left").withColumn("root", F.coalesce("last", "root")).drop("last")
        placed = cut_lineage(placed, "placed")
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    found = placed.join(smallest, "root").select("node", "component_id")
    return sketches.select("id", "n", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """The rows of `docs` without near duplicates: of each component the row with the smallest
    id stays, whole, and one without an id only where no row has one.  Texts that are no near
    copies stay whatever their ids.  Rows with a null, empty or blank text stay."""
    worded = F.coalesce(F.col(text_col).rlike(HAS_WORD), F.lit(False))
    keyed = docs.where(worded).withColumn("__row", row_key(F.col(id_col), F.col(text_col)))
    found = jaccard_components(keyed, "__row", text_col, **rule)
    kept = found.where("__row = component_id").select(F.col("__row").alias("__kept"))
    one = keyed.join(kept, keyed["__row"] == kept["__kept"], "left_semi").dropDuplicates(["__row"]).drop("__row")
    return one.union(docs.where(~worded))


# ---------------------------------------------------------------- shingles and their order


def _texts(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for begin, texts in slices(batch.column("text")):
            hashes, bounds = WordSpans(texts, BLANK_SEPARATED).shingles(width)
            yield batch, begin, hashes >> np.uint64(1), bounds


def _frequent_shingles(docs: DataFrame, width: int):
    """The most frequent shingles of all documents, sorted, with their places among them."""

    def counted(batches):
        def repeated(parts):
            shingles, counts = np.unique(np.concatenate(parts), return_counts=True)
            often = counts > 1
            return pa.record_batch(
                {"shingle": pa.array(shingles[often].astype(np.int64)), "n": pa.array(counts[often].astype(np.int64))}
            )

        parts, held = [], 0
        for _, _, hashes, bounds in _texts(batches, width):
            text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            fresh = np.ones(len(hashes), bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            parts.append(hashes[fresh])
            held += len(parts[-1])
            if held >= COUNTED_AT_ONCE:
                yield repeated(parts)
                parts, held = [], 0
        if parts:
            yield repeated(parts)

    counts = docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.withColumn("level", F.floor(F.log2("n"))), "counts")
    level, total = 64, 0
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_LIMIT:
            break
        level = row["level"]
    table = counts.where(F.col("level") >= level).select("shingle", "n").toArrow()
    shingles = table.column("shingle").to_numpy().astype(np.uint64)
    places = np.empty(len(shingles), np.uint64)
    places[np.lexsort((shingles, table.column("n").to_numpy()))] = np.arange(len(shingles), dtype=np.uint64)
    by_value = np.argsort(shingles)
    return docs.sparkSession.sparkContext.broadcast((shingles[by_value], places[by_value]))


def _ordered(hashes: np.ndarray, order: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shingles as numbers that sort by the order of the corpus: frequent ones come last."""
    shingles, places = order
    if not len(shingles) or not len(hashes):
        return hashes
    at = np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)
    return np.where(shingles[at] == hashes, places[at] | np.uint64(1 << 63), hashes)


def _name(values: np.ndarray, size: int) -> int:
    """A 64-bit name for a set; among ten billion sets about three pairs share one by chance."""
    digest = hashlib.blake2b(values.tobytes() + size.to_bytes(8, "little"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts)))


def _sketches(batches, width, percent, order):
    """Per text: size, name and signature of its set of shingles, the name of its group, and
    its prefix."""
    for batch, begin, hashes, bounds in _texts(batches, width):
        keys = _ordered(hashes, order)
        sizes, names, groups, signatures, prefixes = [], [], [], [], []
        for i in range(len(bounds) - 1):
            own = np.unique(keys[bounds[i] : bounds[i + 1]])
            n = len(own)
            prefix = own[: n - -(-percent * n // 100) + 1] if n else own
            sizes.append(n)
            names.append(_name(own, n) if n else None)
            groups.append(_name(prefix, n) if n else None)
            bits = np.zeros(64 << max(0, n // 32).bit_length(), bool)
            bits[own % np.uint64(len(bits))] = True
            signatures.append(np.packbits(bits).view(np.int64))
            prefixes.append(prefix.astype(np.int64))
        yield pa.record_batch(
            {
                "id": batch.column("id").slice(begin, len(sizes)),
                "n": pa.array(sizes, pa.int64()),
                "node": pa.array(names, pa.int64()),
                "grp": pa.array(groups, pa.int64()),
                "bits": _lists(signatures),
                "prefix": _lists(prefixes),
            }
        )


# ---------------------------------------------------------------- candidates


def _close_sizes(n: str, m: str, percent: int):
    return F.expr(f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})")


def _shared_shingles(sketches: DataFrame) -> DataFrame:
    """(shingle, grp, at, head): groups by the prefix shingles that they share with others, with
    the shingle's place in the prefix; `head` is one group of each shingle."""
    prefixes = sketches.where("n > 0").select("grp", F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    heads = prefixes.groupBy("shingle").agg(F.min("grp").alias("head"), F.max("grp").alias("other"))
    shared = prefixes.join(heads.where("head <> other").drop("other"), "shingle")
    return cut_lineage(shared.select("shingle", "grp", "at", "head").distinct(), "shared")


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _with_heads(nodes: DataFrame, groups: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node with the lead of its group, and of each group's lead with the leads
    of the groups heading its shingles."""
    inside = nodes.join(groups.where("size > 1"), "grp").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    own = groups.select("grp", "n", F.col("lead").alias("a"))
    heads = groups.select(F.col("grp").alias("head"), F.col("n").alias("m"), F.col("lead").alias("b"))
    between = (
        shared.where("grp <> head").select("grp", "head").distinct()
        .join(own, "grp").join(heads, "head").where(_close_sizes("n", "m", percent)).select("a", "b")
    )
    return _pairs(inside.union(between))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar enough by their signatures.

    A bit set on one side only stands for a shingle, at least, that the other side lacks.
    Signatures grow with their sets, so one may have to be folded to the length of the other.
    """

    def fit(bits, other):
        half = (F.size(bits) / 2).cast("int")
        folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseOR(y))
        return F.when(F.size(bits) > F.size(other), folded).otherwise(F.col(bits))

    def lacks(x, y):
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda total, c: total + c
        )

    of = [nodes.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab"]
    both = pairs.join(of[0], "a").join(of[1], "b").where(_close_sizes("na", "nb", percent))
    both = both.select("a", "b", "na", "nb", fit("bits_a", "bits_b").alias("x"), fit("bits_b", "bits_a").alias("y"))
    most = F.least(F.col("na") - lacks("x", "y"), F.col("nb") - lacks("y", "x"))
    return both.withColumn("most", most).where(F.expr(f"100 * most >= {percent} * (na + nb - most)")).select("a", "b")


def _across_classes(placed: DataFrame, shared: DataFrame, percent: int, heads: int | None = None) -> DataFrame:
    """Pairs of nodes that meet at a shingle or in a group but are in different classes.

    A part is what one group has in one class.  At each meeting place the parts outside its
    largest class meet all parts of other classes or, given a number of `heads`, so many
    parts of the largest class only.  The first shingle that two similar sets share stands so
    early in both that enough of each is left after it; elsewhere they need not meet.
    """
    parts = placed.groupBy("grp", "n", "root").agg(F.min("node").alias("part"))
    at_shingles = shared.select(F.col("shingle").alias("place"), "grp", "at").join(parts, "grp")
    in_groups = parts.withColumn("place", F.col("grp")).withColumn("at", F.lit(0))
    of_part = ["place", "part", "root", (F.col("n") - F.col("at")).alias("left"), "n"]
    there = at_shingles.select(of_part).union(in_groups.select(of_part))
    mixed = there.groupBy("place").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    there = cut_lineage(there.join(mixed.select("place"), "place", "left_semi"), "places")
    largest = (
        there.groupBy("place", "root").count()
        .groupBy("place").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    )
    there = there.join(largest, "place")
    one = there.where("root <> main").select(
        "place", F.col("part").alias("p"), F.col("root").alias("root_p"), F.col("n").alias("np"), F.col("left").alias("lp")
    )
    two = there
    if heads:
        turn = F.pmod(F.xxhash64("part"), F.lit(heads))
        two = there.where("root = main").groupBy("place", "main", "root", turn).agg(
            F.min(F.struct("part", "n", "left")).alias("head")
        ).select("place", "main", "root", "head.*")
    two = two.select(
        "place", "main", F.col("part").alias("q"), F.col("root").alias("root_q"), F.col("n").alias("nq"), F.col("left").alias("lq")
    )
    met = (
        one.join(two, "place")
        .where("root_p <> root_q and (root_q = main or p < q)")
        .where(F.expr(f"{100 + percent} * least(lp, lq) >= {percent} * (np + nq)"))
        .select("p", "q").distinct()
    )
    members = placed.join(parts, ["grp", "n", "root"]).select("part", "node")
    return _pairs(met.join(members.toDF("p", "a"), "p").join(members.toDF("q", "b"), "q").select("a", "b"))


# ---------------------------------------------------------------- verification


def _sets(docs: DataFrame, candidates: DataFrame, width: int, order) -> DataFrame:
    """(node, shingles), once for every candidate node: its set, packed as sorted 64-bit numbers.

    A bitmap of fixed size tells the tasks which texts can be wanted, so that most of the
    others are not moved.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = candidates.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap)

    def packed(batches):
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            hit = (wanted.value[slots // 64] >> (slots % 64)) & 1
            batch = batch.filter(pa.array(hit.astype(bool)))
            for _, _, hashes, bounds in _texts([batch], width):
                keys = _ordered(hashes, order.value)
                sets = [np.unique(keys[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch(
                    {
                        "node": pa.array([_name(x, len(x)) for x in sets], pa.int64()),
                        "shingles": pa.array([x.tobytes() for x in sets], pa.binary()),
                    }
                )

    return docs.withColumn("slot", slot).mapInArrow(packed, "node long, shingles binary").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def compared(batches):
        for batch in batches:
            linked = []
            for pair in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in pair)  # without copies
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .mapInArrow(compared, "a long, b long")
    )
