"""The Jaccard join against a brute-force version on small rows made up for the test."""

import random

from roamlake.llm import jaccard_join
from roamlake.llm.jaccard_join import jaccard_components, one_of_each_component

KIND = "doc_id long, text string, lang string, n long, node long"


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), key), key)
    return sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows))


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "the", "The"]
    line = " ".join(rng.choices(vocabulary, k=9))
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "a b c d", "x " * 4000, "x " * 3999]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(3, 90))
        texts.append(" ".join(words) + "\n" + line)
        for _ in range(rng.randint(0, 9)):  # a chain of near copies
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words) + "  " + line)
    texts += ["same text again and again with ten words in it"] * 40
    rng.shuffle(texts)
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, 1, 2) for i, t in rows], KIND).repartition(5)


def test_matches_brute_force(spark):
    for seed, width, percent in ((1, 4, 85), (2, 5, 80), (3, 2, 60)):
        rows = made_up_rows(seed)
        got = jaccard_components(frame(spark, rows), width=width, percent=percent).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, width, percent)


def test_order_of_shingles_does_not_matter(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_LIMIT", 0)
    monkeypatch.setattr(jaccard_join, "FILTER_BITS", 64)
    rows = made_up_rows(4)
    got = jaccard_components(frame(spark, rows), width=4, percent=85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 85)


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e"), (None, None), (4, "a b c d e"), (4, "a b c d e"), (9, "")]
    got = jaccard_components(spark.createDataFrame([(i, t, None, 1, 2) for i, t in rows], KIND)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(None, 1, 4), (None, 0, None), (4, 1, 4), (4, 1, 4), (9, 0, 9)])
    )


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], KIND)).collect() == []


def test_one_row_of_each_component_stays_whole(spark):
    rows = [(5, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (8, "other text"), (9, None), (10, None)]
    kept = one_of_each_component(spark.createDataFrame([(i, t, "en", 1, 2) for i, t in rows], KIND))
    assert sorted(map(tuple, kept.collect())) == [
        (2, "A b c d e", "en", 1, 2), (8, "other text", "en", 1, 2), (9, None, "en", 1, 2), (10, None, "en", 1, 2)
    ]


def test_different_texts_stay_where_ids_are_null_or_shared(spark):
    rows = [(None, "a b c d e"), (None, "A b c d e"), (None, "other text"), (None, "a third text"), (None, None), (None, None),
            (3, "one of two"), (3, "two of two"), (None, "two of two"), (4, " "), (4, " ")]
    kept = one_of_each_component(spark.createDataFrame([(i, t, "en", 1, 2) for i, t in rows], KIND)).collect()
    assert sorted(str((r.doc_id, (r.text or "").lower())) for r in kept) == sorted(
        str((i, (t or "").lower())) for i, t in rows[1:8] + rows[9:]
    )
