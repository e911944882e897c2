"""Vector codes equal plain integer clustering of the parts."""

import math

import numpy as np
import pytest

from roamlake.llm.vector_codes import encode_vectors, hadamard, learn_codebooks, nearest_entries, with_group_sum

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def _rows(count, width, seed=5):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(x) for x in rng.normal(0, 0.3, width)], int(i) % 3 or None, "old") for i in rng.permutation(count)]
    odd = [None, [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width]
    # Repeated rows, whose parts are equally near to the same entries.
    return rows + rows[:5] + [(-1 - i, vector, 1, "old") for i, vector in enumerate(odd)]


def _plain(rows, parts=16, entries=64, rounds=2):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    x = [[[math.floor(256 * v) for v in part] for part in np.array_split(np.array(r[1]), parts)] for r in kept]
    books = [[v[p] for v in x[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            owners = [nearest(v[p], books[p])[1] for v in x]
            for i in range(len(books[p])):
                own = [v[p] for v, owner in zip(x, owners) if owner == i]
                if own:
                    books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    coded = [[nearest(v[p], books[p]) for p in range(parts)] for v in x]
    return books, sorted((r[0], "".join(f"{i:02x}" for _, i in c), sum(d for d, _ in c)) for r, c in zip(kept, coded))


@pytest.mark.parametrize("count, width", [(150, 64), (90, 48), (10, 16)])
def test_codes_equal_plain_clustering(spark, count, width):
    rows = _rows(count, width)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    books, expected = _plain(rows)
    learned = learn_codebooks(df, "vec_id", "embedding")
    assert learned.tolist() == books
    coded = with_group_sum(encode_vectors(df, learned, "embedding"), "label", "error", "label_error").collect()
    assert sorted((r.vec_id, r.code, r.error) for r in coded) == expected
    totals = {}
    for r in coded:
        totals[r.label] = totals.get(r.label, 0) + r.error
    assert all(r.label_error == totals[r.label] for r in coded)


def test_no_codable_vectors(spark):
    for rows in ([], [(1, None, 1, "x"), (2, [math.nan], 1, "x")]):
        df = spark.createDataFrame(rows, SCHEMA)
        coded = encode_vectors(df, learn_codebooks(df, "vec_id", "embedding"), "embedding")
        assert with_group_sum(coded, "label", "error", "label_error").collect() == []


def test_groups_beyond_the_broadcast_limit(spark, monkeypatch):
    from roamlake.llm import vector_codes

    monkeypatch.setattr(vector_codes, "BROADCAST_GROUPS", 0)
    df = spark.createDataFrame([(1, 5), (1, 5), (2, 1), (None, 3), (None, 4)], "label int, error long")
    rows = with_group_sum(df, "label", "error", "total").collect()
    assert sorted((r.label or 0, r.error, r.total) for r in rows) == [(0, 3, 7), (0, 4, 7), (1, 5, 10), (1, 5, 10), (2, 1, 1)]


def test_nearest_entry_takes_the_first_of_ties():
    entries = np.array([[3, 0, 0], [0, 3, 0], [0, 3, 0], [9, 9, 9]])
    found, distance = nearest_entries(np.array([[0, 0, 0], [0, 4, 0], [8, 9, 9]]), entries)
    assert (found.tolist(), distance.tolist()) == ([0, 1, 3], [9, 1, 1])


def test_hadamard_rows_change_sign_ever_more_often():
    for size in (1, 2, 8, 16):
        rows = hadamard(size)
        assert (rows @ rows.T == size * np.eye(size)).all()
        assert [(np.diff(row) != 0).sum() for row in rows] == list(range(size))
