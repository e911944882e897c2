"""Finding passages of test texts in a corpus through a positional inverted index.

The index holds, for every term that stands for a stretch of a test text, the places where
it occurs in the corpus.  A test text is looked up by its rarest terms: the places of each are
shifted by the term's offset in the text, so that terms of one occurrence point at the same
start, and the lists are intersected there.  Common words are never looked up.  Starts that
survive are compared with the document word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.row_keys import row_key
from roamlake.llm.wordspans import LETTERS_AND_DIGITS, WordSpans, slices
from roamlake.session import cut_lineage

#: Tasks hold the terms of so many words of test texts at once; more are taken in turns.
WORDS_AT_ONCE = 2_000_000
#: Each stretch of a test text is looked up by so many of its rarest terms.
RAREST_TERMS = 2


class _Items:
    """Words of test texts as hashes: `words[first[i]:first[i + 1]]` are those of item i."""

    def __init__(self, texts: list[bytes | None]):
        spans = WordSpans(texts, LETTERS_AND_DIGITS)
        self.words, self.first = spans.word_hashes(), spans.first
        self.terms = np.unique(self.words)


def _item_groups(items: DataFrame):
    """Test texts in groups of a bounded number of words, each as (ids as strings, _Items)."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(None if row[0] is None else str(row[0]))
        texts.append(row[1].encode() if row[1] else None)
        size += len(texts[-1] or b"") // 2
        if size > WORDS_AT_ONCE:
            yield ids, _Items(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, _Items(texts)


def _spans(batches, *columns):
    for batch in batches:
        for begin, texts in slices(batch.column("text")):
            yield batch.slice(begin, len(texts)), WordSpans(texts, LETTERS_AND_DIGITS)


def _known(words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that are among the sorted terms, and which term each is."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 20, bool)
    marks[terms & np.uint64((1 << 20) - 1)] = True
    at = np.flatnonzero(marks[words & np.uint64((1 << 20) - 1)])
    term = np.minimum(np.searchsorted(terms, words[at]), len(terms) - 1)
    same = terms[term] == words[at]
    return at[same], term[same]


def term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the terms (sorted hashes) occurs in the column `text` of `docs`."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches):
        total = np.zeros(len(sent.value), np.int64)
        for _, spans in _spans(batches):
            total += np.bincount(_known(spans.word_hashes(), sent.value)[1], minlength=len(total))
        term = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(term), "n": pa.array(total[term])})

    found = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return counts


def positional_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(id, n_words, term, position) for every place of the terms (sorted hashes) in `docs`.

    A document has one row more, with a null term, that carries its number of words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def postings(batches):
        for batch, spans in _spans(batches):
            at, term = _known(spans.word_hashes(), sent.value)
            doc = np.searchsorted(spans.first, at, "right") - 1
            n = len(batch)
            yield pa.record_batch(
                {
                    "id": pa.concat_arrays([batch.column("id"), batch.column("id").take(pa.array(doc))]),
                    "n_words": pa.array(np.concatenate((np.diff(spans.first), np.zeros(len(at), np.int64)))),
                    "term": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(term.astype(np.int64))]),
                    "position": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array((at - spans.first[doc]).astype(np.int64))]),
                }
            )

    kind = f"id {docs.schema['id'].dataType.simpleString()}, n_words long, term long, position long"
    return docs.select("id", "text").mapInArrow(postings, kind)


def _windows(items: _Items, width: int):
    """(item, offset, size) of every run of `width` words; a shorter item is one run."""
    for item in range(len(items.first) - 1):
        n = int(items.first[item + 1] - items.first[item])
        for offset in range(max(n - width + 1, min(n, 1))):
            yield item, offset, min(n, width)


def _keys(items: _Items, counts: np.ndarray, width: int) -> tuple[set, set]:
    """What each run is looked up by: (item, offset, term) rows, and for each run the
    (item, offset, offsets of its rarest words)."""
    rarity = counts[np.searchsorted(items.terms, items.words)]
    places, runs = set(), set()
    for item, offset, size in _windows(items, width):
        begin = items.first[item] + offset
        if not rarity[begin : begin + size].all():
            continue  # a word of it is nowhere in the corpus
        rarest = np.argsort(rarity[begin : begin + size], kind="stable")[:RAREST_TERMS]
        own = tuple(sorted(int(offset + i) for i in rarest))
        runs.add((item, own))
        places |= {(item, i, int(np.searchsorted(items.terms, items.words[items.first[item] + i]))) for i in own}
    return places, runs


def phrase_starts(index: DataFrame, places: set, runs: set) -> DataFrame:
    """(id, item, start): where a document can hold a run of an item, the item's first word
    falling on the word number `start` of the document (below 0 if only its end is there).

    Postings are shifted by the offset of their term in the item and intersected: all of the
    rarest words of a run must point at the same start.
    """
    spark = index.sparkSession
    lookup = spark.createDataFrame(sorted(places), "item long, offset long, term long")
    needed = spark.createDataFrame(
        [(item, list(own)) for item, own in sorted(runs)], "item long, needed array<long>"
    ).groupBy("item").agg(F.collect_list("needed").alias("runs"))
    return (
        index.where("term is not null")
        .join(lookup, "term")
        .groupBy("id", "item", (F.col("position") - F.col("offset")).alias("start"))
        .agg(F.collect_set("offset").alias("met"))
        .join(needed, "item")
        .where("exists(runs, run -> forall(run, x -> array_contains(met, x)))")
        .select("id", "item", "start")
    )


def near_matches(index: DataFrame, terms: list[int], within: int) -> DataFrame:
    """(id, first, last): stretches of at most `within` words that hold all the given terms of
    the index, in any order, one for each place where such a stretch begins.

    The search starts from the places of every term and looks ahead for the next place of
    each other term, so it needs one pass over the postings of a document's terms.
    """
    from pyspark.sql import Window

    ahead = Window.partitionBy("id").orderBy("position").rangeBetween(0, within - 1)
    found = index.where(F.col("term").isin(terms)).dropDuplicates(["id", "term", "position"])
    nexts = [F.min(F.when(F.col("term") == t, F.col("position"))).over(ahead).alias(f"next_{i}") for i, t in enumerate(terms)]
    names = [f"next_{i}" for i in range(len(terms))]
    last = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    whole = found.select("id", F.col("position").alias("first"), *nexts).dropna(subset=names)
    return whole.select("id", "first", last.alias("last")).distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
    percent: int = 5,
) -> DataFrame:
    """One row for each document: id, n_words, n_hit, items (sorted ids as strings), contaminated.

    Words are runs of letters A-Z in either case, digits and characters beyond ASCII.  A run of
    `width` consecutive words of an item, or all words of a shorter item, is a passage; words
    of a document inside any passage are hit.  A document is contaminated when its hit words
    are at least `percent` per cent of its words, and not none.  Texts that are null or without
    words hold nothing.  Items with a null id hit words but are not listed; repeated items
    count once.  Each document is judged by its own text, also where ids are null or shared.
    """
    found = _by_row(docs, items, id_col, text_col, item_id_col, item_text_col, width, percent)
    return found.select(F.col("row.id").alias(id_col), "n_words", "n_hit", "items", "contaminated")


def _by_row(docs, items, id_col="doc_id", text_col="text", item_id_col="item_id", item_text_col="text", width=13, percent=5):
    """What `contamination` returns, with the key of the row (see `row_key`) in place of its id."""
    docs = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("id"), F.col(text_col).alias("text"))
    hits = words = None
    for ids, group in _item_groups(items.select(item_id_col, item_text_col).distinct()):
        counts = term_counts(docs, group.terms)
        places, runs = _keys(group, counts, width)
        kept = sorted({term for _, _, term in places})
        number = {term: i for i, term in enumerate(kept)}
        index = cut_lineage(positional_index(docs, group.terms[kept]), "postings")
        if words is None:
            words = index.where("term is null")
        starts = phrase_starts(index, {(item, offset, number[term]) for item, offset, term in places}, runs)
        found = _compared(docs, starts, ids, group, width)
        hits = found if hits is None else hits.union(found)
    if words is None:
        nothing = np.zeros(0, np.uint64)
        words = positional_index(docs, nothing)
        hits = docs.limit(0).select("id", F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hit"))
    hits = hits.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
    )
    words = words.select(F.col("id").alias("doc"), "n_words")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return words.join(hits, words["doc"] == hits["id"], "left").select(
        F.col("doc").alias("row"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )


def _compared(docs: DataFrame, starts: DataFrame, ids: list, items: _Items, width: int) -> DataFrame:
    """(id, items, hit): the items and the numbers of the hit words of each document."""
    starts = starts.groupBy("id").agg(F.collect_list(F.struct("item", "start")).alias("starts"))
    starts = starts.withColumnRenamed("id", "with_starts")
    sent = docs.sparkSession.sparkContext.broadcast((ids, items))

    def compared(batches):
        names, items = sent.value
        for batch, spans in _spans(batches):
            words = spans.word_hashes()
            found, hit = [], []
            for i, starts in enumerate(batch.column("starts").to_pylist()):
                own = words[spans.first[i] : spans.first[i + 1]]
                marks, met = np.zeros(len(own), bool), set()
                for start in starts:
                    item, start = start["item"], start["start"]
                    text = items.words[items.first[item] : items.first[item + 1]]
                    low, high = max(0, -start), min(len(text), len(own) - start)
                    size = min(width, len(text))
                    same = np.concatenate(([0], np.cumsum(text[low:high] == own[start + low : start + high])))
                    for begin in np.flatnonzero(same[size:] - same[:-size] == size) if len(same) > size else ():
                        marks[start + low + begin : start + low + begin + size] = True
                        met.add(names[item])
                found.append(sorted(met - {None}))
                hit.append(np.flatnonzero(marks))
            yield pa.record_batch(
                {"id": batch.column("id"), "items": pa.array(found, pa.list_(pa.string())), "hit": pa.array(hit, pa.list_(pa.int64()))}
            )

    kind = f"id {docs.schema['id'].dataType.simpleString()}, items array<string>, hit array<long>"
    return docs.join(starts, docs["id"] == starts["with_starts"]).select("id", "text", "starts").mapInArrow(compared, kind)


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """The rows of `docs` that are not contaminated, whole; see `contamination`."""
    found = _by_row(docs, items, id_col, text_col, **rule).where("contaminated").select("row")
    keyed = docs.withColumn("__row", row_key(F.col(id_col), F.col(text_col)))
    return keyed.join(found, keyed["__row"] == found["row"], "left_anti").drop("__row")
