"""Passage search against a brute-force version on small rows made up for the test."""

import random
import re

from roamlake.llm import decontamination
from roamlake.llm.decontamination import clean_documents, contamination, near_matches, positional_index
from roamlake.llm.wordspans import LETTERS_AND_DIGITS, WordSpans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, items int, start int"
ITEMS = "item_id long, text string, id int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width=13):
    rows = []
    for key, text in docs:
        own, hit, met = words(text), set(), set()
        for item, other in items:
            other = words(other)
            size = min(width, len(other))
            for i in range(len(other) - size + 1) if size else ():
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == other[i : i + size]:
                        hit |= set(range(j, j + size))
                        met |= {str(item)} - {"None"}
        rows.append((key, len(own), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(rows)


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and"] * 8 + [f"w{i}" for i in range(40)] + ["Äb", "9"]
    items = [(i % 17, " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 12, 13, 14, 30])))) for i in range(20)]
    items += [(30, None), (31, " .. "), (None, "the null item has these words"), (32, "the the the the"), (3, items[3][1])]
    docs = [None, "", "...", "w1", "The, THE the-the!", "the null item has these words", "the " * 3000]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part = words(rng.choice(items)[1])
            cut = rng.randint(0, 3)
            at = rng.randint(0, len(text))
            text[at:at] = part[cut:] if rng.random() < 0.5 else part
        docs.append(rng.choice([" ", ", ", "\n"]).join(text))
    return list(enumerate(docs)), items


def frames(spark, docs, items):
    return (
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], DOCS).repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS),
    )


def test_matches_brute_force(spark, monkeypatch):
    for seed, at_once in ((1, 2_000_000), (2, 40)):
        monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", at_once)
        docs, items = made_up_rows(seed)
        got = contamination(*frames(spark, docs, items)).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == brute_force(docs, items)


def test_clean_documents_stay_whole(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = [(1, passage), (2, "clean text"), (3, None), (None, "clean too"), (4, "x " * 500 + passage)]
    frame, items = frames(spark, docs, [(1, passage)])
    assert {r.doc_id for r in clean_documents(frame, items).collect()} == {2, 3, None, 4}
    assert clean_documents(frame, items).columns == ["doc_id", "text", "items", "start"]


def test_documents_with_null_or_shared_ids_are_judged_by_their_own_text(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = [(None, passage), (None, "clean text"), (None, None), (5, "x " + passage), (5, "clean too"), (5, "clean too")]
    frame, items = frames(spark, docs, [(1, passage)])
    got = contamination(frame, items).collect()
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r.contaminated)) for r in got) == sorted(
        map(str, [(None, 13, 13, True), (None, 2, 0, False), (None, 0, 0, False), (5, 14, 13, True)] + [(5, 2, 0, False)] * 2)
    )
    kept = [str((r.doc_id, r.text)) for r in clean_documents(frame, items).collect()]
    assert sorted(kept) == sorted(map(str, [docs[1], docs[2], docs[4], docs[5]]))


def test_empty_tables(spark):
    frame, items = frames(spark, [(1, "a b")], [(1, "a b")])
    assert contamination(frame.limit(0), items).collect() == []
    assert [tuple(r) for r in contamination(frame, items.limit(0)).collect()] == [(1, 2, 0, [], False)]


def test_near_matches(spark):
    docs = spark.createDataFrame([(1, "red x blue x x x red blue green"), (2, "blue only")], "id long, text string")
    terms = sorted(int(h) for h in WordSpans([b"red blue"], LETTERS_AND_DIGITS).word_hashes())
    import numpy as np

    index = positional_index(docs, np.array(terms, np.uint64))
    assert sorted(map(tuple, near_matches(index, [0, 1], 3).collect())) == [(1, 0, 2), (1, 6, 7)]
