"""Words of many texts at once, as numpy arrays of byte spans with 64-bit hashes.

Texts stay UTF-8 bytes.  A rule table maps every byte to itself, to its lower-case letter or
to a separator, so one pass cuts any number of texts into words.  The hash of any run of
words comes from two lookups in a running sum, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Words are runs of anything but ASCII white space.
BLANK_SEPARATED = _LOWER
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in _LOWER
)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, SLICE_BYTES + (1 << 16))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up, cls.down


class WordSpans:
    """The words of some texts: `starts` and `ends` in `data`, and `first[i]:first[i + 1]`,
    the words of text i.  Words of one text are joined by single blanks in `data`."""

    def __init__(self, texts: list[bytes | None], rule: bytes):
        cleaned = [b" ".join(t.translate(rule).split()) if t else b"" for t in texts]
        self.data = b" ".join(x for x in cleaned if x) + b" "
        codes = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero(codes == 32) if len(codes) > 1 else np.zeros(0, np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1))[: len(self.ends)]
        sizes = np.fromiter((len(x) + 1 if x else 0 for x in cleaned), np.int64, len(cleaned))
        self.first = np.searchsorted(self.starts, np.concatenate(([0], np.cumsum(sizes))))
        self._up, self._down = _Powers.of(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * self._up[: len(codes)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes in every batch."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words of each text, and the bounds of each text in
        them.  A text with fewer words, but not none, is one run."""
        counts = np.diff(self.first)
        runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        bounds = np.concatenate(([0], np.cumsum(runs)))
        text = np.repeat(np.arange(len(counts)), runs)
        begin = self.first[text] + np.arange(bounds[-1]) - bounds[text]
        last = np.minimum(begin + width, self.first[text + 1]) - 1
        return self.hashes(self.starts[begin], self.ends[last]), bounds


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of an Arrow column as bytes, in slices of about `limit` bytes, each with the
    index of its first text."""
    texts = texts.cast(pa.binary()) if pa.types.is_string(texts.type) else texts.cast(pa.large_binary())
    held: list[bytes | None] = []
    size = begin = 0
    for i in range(len(texts)):
        text = texts[i].as_py()
        n = len(text) if text else 0
        if held and size + n > limit:
            yield begin, held
            held, size, begin = [], 0, i
        held.append(text)
        size += n
    if held:
        yield begin, held
