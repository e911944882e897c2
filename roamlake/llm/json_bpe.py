"""Byte-level BPE tokenizers from their JSON files, for use inside tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken
from pyspark.sql import SparkSession

from roamlake.llm.byte_bpe import PIECES


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A whole small file.  A path with a scheme is read by Spark, any other on the machine of the driver."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and the others, in
    order, as the letters from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(others)}


@lru_cache(2)
def byte_level_encoding(content: bytes) -> tiktoken.Encoding:
    """The tokenizer that a JSON file describes.

    Merging by token id equals replaying the file's merges where these stand in the order of
    the ids that they make, as they do in trained vocabularies; other files are refused.
    """
    described = json.loads(content)
    model, split = described["model"], described["pre_tokenizer"]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or described["normalizer"]:
        raise ValueError("not a plain byte-level tokenizer")
    vocabulary = model["vocab"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    made = [vocabulary["".join(merge)] for merge in merges]
    if made != sorted(made):
        raise ValueError("merges are not in the order of their token ids")
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    byte = _byte_of_letter()
    ranks = {bytes(map(byte.__getitem__, token)): n for token, n in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(2)
def token_bytes(content: bytes) -> list[bytes]:
    """The bytes of each token id of a JSON file, none for ids that it leaves free."""
    encoding = byte_level_encoding(content)
    known = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}
    return [known.get(i, b"") for i in range(encoding.n_vocab)]
