"""Shards by bytes on small rows made up for the test."""

import random
import zlib

from roamlake.llm.sharding import shard_by_bytes

KIND = "doc_id long, text string, size string, shard int, part int"


def test_shards_are_contiguous_gapless_and_balanced(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 5, i]), rng.choice([None, "", "é" * rng.randint(0, 90), "copy"]), "x", 1, 2) for i in range(3000)]
    rows.append((1500, "long " * 500, "x", 1, 2))
    got = shard_by_bytes(spark.createDataFrame(rows, KIND).repartition(7), 10).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows
    )
    by_shard = {s: sorted((r for r in got if r.shard == s), key=lambda r: r.slot) for s in range(10)}
    assert all([r.slot for r in own] == list(range(len(own))) for own in by_shard.values())
    ids = [r.doc_id or -1 for own in by_shard.values() for r in own]
    assert ids == sorted(ids)
    target = sum(r.size for r in got) / 10
    assert all(abs(sum(r.size for r in own) - target) <= max(r.size for r in got) for own in by_shard.values())


def test_fewer_rows_than_shards_and_none(spark):
    got = shard_by_bytes(spark.createDataFrame([(1, "a", "", 0, 0), (1, "a", "", 0, 0)], KIND), 40).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(10, 0), (30, 0)]
    assert shard_by_bytes(spark.createDataFrame([], KIND), 40).collect() == []
