"""The quality ranking on texts made up for the test, judged by held-out accuracy."""

import random

from roamlake.llm.quality import good_documents, score_quality, train_quality

KIND = "doc_id long, text string, quality int, score string, label string"


def made_up_rows(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter") for b in ("sen", "du", "ra", "", "non")]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        good = rng.random() < 0.7
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "$$$" for w in words], words[:2] * 40])
        rows.append((i, " ".join(words) + ".", int(good), "old", "x"))
    return rows


def test_held_out_documents_are_told_apart(spark):
    model = train_quality(spark.createDataFrame(made_up_rows(1, 300), KIND))
    rows = score_quality(spark.createDataFrame(made_up_rows(2, 300), KIND), model).collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in rows)
    assert right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_kept_columns(spark):
    model = train_quality(spark.createDataFrame(made_up_rows(1, 300), KIND))
    odd = [(None, None, None, "s", "x"), (1, "", 1, "s", "x"), (1, " \n", 0, "s", "x"), (2, "ka losen " * 50_000, None, None, None)]
    scored = score_quality(spark.createDataFrame(odd, KIND), model)
    assert scored.count() == 4 and scored.where("score is null").count() == 0
    fine = made_up_rows(3, 50)
    kept = good_documents(spark.createDataFrame(odd[:3] + fine, KIND), model)
    assert kept.columns == ["doc_id", "text", "quality", "score", "label"]
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in fine if r[2]}


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame(made_up_rows(1, 40), KIND)
    for label, above in ((1, True), (0, False)):
        model = train_quality(docs.where(f"quality = {label}"))
        assert {r.score >= 0.3 for r in score_quality(docs, model).collect()} == {above}
    assert score_quality(docs.limit(0), train_quality(docs.limit(0))).collect() == []
