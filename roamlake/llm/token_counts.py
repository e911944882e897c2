"""Numbers of tokens of whole texts, without keeping the tokens.

Arrow functions take texts and return lengths only.  A batch of rows is worked through in
slices of near equal bytes, and a text above that size is cut where no token can reach across,
so a worker holds the tokens of a bounded stretch at a time, however long the texts are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.json_bpe import byte_level_encoding, read_bytes, tokenizer_file
from roamlake.llm.word_slices import equal_slices

#: Texts are turned into tokens in slices of about this many bytes.
SLICE_BYTES = 2_000_000
#: Longer texts are cut into parts of about this many characters.
PART_CHARS = 100_000

#: Pieces end before a blank that follows a visible character, and special tokens hold no blanks.
_SAFE_CUT = re.compile(r"(?<=\S) ")


def safe_parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """Parts of a text, in order, whose tokens are together those of the text.

    Each ends at the first safe place after `most` characters, so a text without blanks stays whole.
    """
    at = 0
    while len(text) - at > most:
        cut = _SAFE_CUT.search(text, at + most)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """The number of tokens of a text by a broadcast JSON file of a byte-level tokenizer."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = byte_level_encoding(tokenizer.value).encode
        for batch in batches:
            yield pa.array(
                [
                    sum(len(encode(part, allowed_special="all")) for part in safe_parts(value or ""))
                    for texts in equal_slices(batch, SLICE_BYTES)
                    for value in texts.to_pylist()
                ],
                pa.int64(),
            )

    return count(text)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """`docs` with n_bytes (UTF-8), n_tokens and over_limit (more tokens than `limit`), in
    place of any columns of these names.

    Strings of special tokens count as those tokens, and no others are added.  A null or empty
    text has no bytes and no tokens.  Every row keeps its place, repeated ones too.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path or tokenizer_file("byte_bpe_50k.json")))
    counted = docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
            "n_tokens": token_count(F.col(text_col), content),
        }
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
