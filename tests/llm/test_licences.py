"""Licence notices in paragraphs made up for the test."""

import random

from pyspark.sql import functions as F

from roamlake.llm.licences import licence_notices, train_licences

KIND = "doc_id long, text string, licence int, line int"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC BY-NC",
    "Copyright 2021 us. Licensed under the Mozilla Public License, version 2.0": "MPL",
    "All rights reserved.": "All rights reserved",
    "© 2021 Us. Alle Rechte vorbehalten.": "All rights reserved",
}


def plain_text(rng):
    vocabulary = ["the", "version", "of", "public", "work", "under", "this", "river", "general", "2", "town", "is", "Éa"]
    return "\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(5))


def test_notices_are_found_and_other_paragraphs_are_not(spark):
    rng = random.Random(1)
    rows = [(i, plain_text(rng), 0, 0) for i in range(150)]
    want = []
    for i, (notice, family) in enumerate(NOTICES.items()):
        rows.append((1000 + i, plain_text(rng) + "\n" + notice + "\n" + plain_text(rng), 0, 0))
        want.append((1000 + i, 5, family))
    rows += [(None, None, 0, 0), (7, "", 0, 0), (8, " \n\n", 0, 0), (2000, "MIT " * 50_000, 0, 0)]
    rows += [(3000, "Released under the MIT License.", 0, 0)] * 2
    docs = spark.createDataFrame(rows, KIND).repartition(3)
    model = train_licences(docs)
    got = licence_notices(docs, model)
    assert got.columns == ["doc_id", "paragraph", "licence", "chance", "overlap"]
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in got.collect()) == want + [(3000, 0, "MIT")] * 2
    assert licence_notices(docs.limit(0), model).collect() == []


def test_reserved_rights_are_found_where_many_documents_state_them(spark):
    rng = random.Random(2)
    rows = [(i, plain_text(rng) + "\nAll rights reserved." * (i % 3 == 0), 0, 0) for i in range(150)]
    docs = spark.createDataFrame(rows, KIND).repartition(3)
    got = licence_notices(docs, train_licences(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in got) == [(i, 5, "All rights reserved") for i in range(0, 150, 3)]


def test_every_document_takes_part_in_training(spark):
    # Made-up lines that read like a notice but are none, all in documents whose texts hash high.
    rng = random.Random(3)
    texts = [plain_text(rng) for _ in range(3000)] + [f"Released under the MIT bridge {i}" for i in range(200)]
    made = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], KIND)
    docs = made.where((F.xxhash64("text") > 0) == (F.col("doc_id") >= 3000)).repartition(3).persist()
    notice = spark.createDataFrame([(9000, "Released under the MIT License.", 0, 0)], KIND)
    got = licence_notices(docs.unionByName(notice), train_licences(docs)).collect()
    assert [(r.doc_id, r.licence) for r in got] == [(9000, "MIT")]
