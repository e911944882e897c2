"""Arrow columns of texts in slices of bounded size, and as words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def equal_slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """The texts in runs of near equal bytes, of `most` or one text more."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    count = max(1, -(-int(ends[-1]) // most)) if len(ends) else 0
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, count) / count) + 1 if count else []
    edges = np.unique([0, *cuts, len(texts)])
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield texts[begin:end]


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All words of texts without nulls, and the bounds of each text among the words.

    A text is cut before each blank that follows a letter, digit or mark and does not end it.
    The words hold these blanks, and share the memory of the texts.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    body = np.frombuffer(data, np.uint8)
    blanks = np.flatnonzero(body[: offsets[-1]] == 0x20)
    blanks = blanks[blanks >= offsets[0] + 3]
    last, second, third = body[blanks - 1], body[blanks - 2], body[blanks - 3]
    # Characters of two and three bytes whose first byte begins no white space.
    wide = (second >= 0xC3) & (second < 0xE0) | (third == 0xE0) | (third >= 0xE4) & (third < 0xEE)
    cut = np.zeros(int(offsets[-1]) + 1, bool)
    cut[blanks[(last > 0x20) & (last < 0x7F) | (last >= 0x80) & wide]] = True
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = False
    cut[offsets] = True
    edges = np.flatnonzero(cut).astype(np.int32)
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), data), np.searchsorted(edges, offsets)
