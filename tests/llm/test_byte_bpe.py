"""Encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from roamlake.llm import byte_bpe
from roamlake.llm.byte_bpe import PIECES, Encoder, Vocabulary, decode_documents, encode_documents, encoding_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "a", "Hello, world's best  \n\n  text", "x" * 5000, "ab" * 3000, "aaaa bbbb\t\tcc",
    "Éa ñandú größer 東京 🙂🙂 é", "<|endoftext|> stays text", "1234567 89,01", "don't we'll I'M", "   end ",
]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def known(ranks):
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def random_texts(seed, n):
    rng = random.Random(seed)
    syllables = ["th", "er", "ing", "ß", "ó", "é", "\n", " ", " ", "A", "zz", "'", "s", "7", "🙂", "\t", "aa", "b", "東"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 300))) for _ in range(n)]


def test_ids_match_tiktoken(ranks, known):
    encoder = Encoder(Vocabulary(ranks))
    for seed in range(4):
        texts = [t or "" for t in TEXTS] + random_texts(seed, 100)
        ids, bounds = encoder.encode(texts)
        for i, text in enumerate(texts):
            own = ids[bounds[i] : bounds[i + 1]]
            assert own.tolist() == known.encode_ordinary(text), text
            assert encoder.vocabulary.decode(own) == text.encode()


def test_merges_follow_rank_order_within_a_piece():
    # Merging "b" with "c" after "a" makes a pair whose rank is lower than the one at work.
    letters = {bytes([i]): i for i in range(256)}
    ranks = letters | {b"bc": 300, b"abc": 256, b"bcd": 257, b"cd": 299}
    own = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 30))) for _ in range(300)]
    ids, bounds = Encoder(Vocabulary(ranks), r"\S+").encode(texts)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == own.encode_ordinary(text)



def test_tables_round_trip_with_clashing_names(spark, known, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_CHARS", 50)
    rows = [(i if i % 3 else None, t, 1, [1], "x") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, token_ids array<int>, decoded string")
    encoded = encode_documents(docs, "file://" + RANKS)
    back = decode_documents(encoded, "file://" + RANKS).collect()
    assert len(back) == len(rows)
    for row in back:
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    for row in encoding_digests(docs, "file://" + RANKS).collect():
        ids = np.array(known.encode_ordinary(row.text or ""), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, "file://" + RANKS).collect() == []
