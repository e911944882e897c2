"""Token counts equal those of the tokenizer's own library, however texts are cut."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roamlake.llm.json_bpe import tokenizer_file
from roamlake.llm.token_counts import safe_parts, with_token_counts

# Texts made up for the test, with a special token's string, odd blanks and several scripts.
TEXTS = [
    None, "", " ", "a", "it's  5 o'clock\n\n now", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", "<|endoftext",
    "日本語 のテキスト。 終わり", "é" * 300 + " ", "  　 x \t\r\n", "🙂 🙂", " ".join(["word", "zwölf,", "12 "] * 60_000), "x" * 250_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, library):
    rows = [(i, text, "extra", 7) for i, text in enumerate([*TEXTS, TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, other int")
    found = {r.doc_id: r for r in with_token_counts(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _, other in rows:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes) == (tokens, len((text or "").encode()))
        assert found[i].over_limit == (tokens > 1024) and found[i].other == other


def test_empty_table(spark):
    assert with_token_counts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1 \n\t.'é日  \u0085<|>endoftx"), max_size=60), st.integers(1, 12))
def test_parts_have_the_tokens_of_the_whole(text, most):
    library = _library()
    parts = list(safe_parts(text, most))
    assert "".join(parts) == text
    whole = library.encode(text, add_special_tokens=False).ids
    assert [i for part in parts for i in library.encode(part, add_special_tokens=False).ids] == whole


def _library(held=[]):
    if not held:
        held.append(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")))
    return held[0]
