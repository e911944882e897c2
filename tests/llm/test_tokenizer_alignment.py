"""Alignment figures equal a plain loop over all pairs of overlapping tokens."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from roamlake.llm.json_bpe import read_bytes, token_bytes, tokenizer_file
from roamlake.llm.perfect_hash import PerfectHash
from roamlake.llm.tokenizer_alignment import align_tokenizers

# Texts made up for the test.  The one with U+2581 is altered by the piece model.
TEXTS = [
    None, "", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  blanks ", "tokenization, re-tokenised\n\tunhappily",
    "a ▁ b", "日本語 のテキスト", "naïve café <|endoftext|> 12345 </s>", "\x00\x01 é", "0xdeadbeef" * 50,
]


def _tokens(spark):
    """Ids and byte ranges of both tokenizers for every text, by their own libraries."""
    a_path, b_path = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    a_bytes = token_bytes(read_bytes(spark, a_path))
    for text in TEXTS:
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if b"".join(b_bytes) != (f" {text}" if text else "").encode():
            a_ids, b_ids, b_bytes = [], [], []
        yield _ranges(a_ids, [a_bytes[i] for i in a_ids]), _ranges(b_ids, b_bytes)


def _ranges(ids, tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return [(i, end - len(t), end) for i, t, end in zip(ids, tokens, ends)]


def _expected(spark):
    tokens = list(_tokens(spark))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for (a, b), own in zip(tokens, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == highest[pair[1]] for pair in own)
        yield len(a), len(b), len(groups), len(own), best, sum(counts[pair] for pair in own), digest


def test_figures_equal_a_plain_loop(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a_ids string").repartition(3)
    expected = list(_expected(spark))
    for table_pairs in (1_000_000, 40):  # one table of counts, and several
        got = {r.doc_id: r for r in align_tokenizers(docs, table_pairs=table_pairs).collect()}
        for i, own in enumerate(expected):
            r = got[i]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == own, TEXTS[i]


def test_tables_without_tokens(spark):
    schema = "doc_id long, text string"
    assert align_tokenizers(spark.createDataFrame([], schema)).collect() == []
    (row,) = align_tokenizers(spark.createDataFrame([(None, None)], schema)).collect()
    assert (row.doc_id, row.n_a, row.n_links, row.count_sum, row.groups_sha256) == (None, 0, 0, 0, "")


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 20_000))
    table = PerfectHash(keys)
    assert sorted(table.find(keys).tolist()) == list(range(len(keys)))
    strangers = np.setdiff1d(np.arange(50_000), keys)
    assert (table.find(strangers) == -1).all()
    assert PerfectHash(np.zeros(0, np.int64)).find(keys[:3]).tolist() == [-1] * 3
