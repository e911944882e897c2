"""Figures that describe how a text is written, independent of its language and subject."""

from __future__ import annotations

import numpy as np

NAMES = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "repeated_neighbours", "distinct_lines",
    "letters", "capitals", "digits", "symbols", "bars", "blanks", "full_stops", "commas", "exclamations",
    "shouted_words", "words_with_symbols", "longest_line", "beyond_ascii",
)


def _byte_classes() -> np.ndarray:
    """For every byte value one row of 0 and 1: what kinds of character it is."""
    kinds = np.zeros((256, 10))
    for value in range(256):
        char = chr(value)
        kinds[value] = (
            value > 127 or char.isalpha(),
            "A" <= char <= "Z",
            "0" <= char <= "9",
            char in "#$%&*@^~=+<>{}[]\\_`",
            char == "|",
            char in " \t\r\n",
            char == ".",
            char == ",",
            char in "!?",
            value > 127,
        )
    return kinds


_KINDS = _byte_classes()


def describe(text: bytes | None) -> np.ndarray:
    """The figures of `NAMES` for one UTF-8 text; all are 0 for a null, empty or blank text."""
    words = text.split() if text else []
    if not words:
        return np.zeros(len(NAMES))
    n = len(words)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / len(text)
    letters, capitals, digits, symbols, bars, blanks, stops, commas, exclaimed, beyond = shares
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    odd_ends = sum(word[-1] in b"#$%&*|!" for word in words)
    return np.array(
        [
            np.log1p(n), len(text) / n / 10, len(set(words)) / n**0.9, len(set(zip(words, words[1:]))) / max(n - 1, 1),
            repeated / n, len(set(lines)) / len(lines), letters, capitals, digits, symbols * 5, bars * 10, blanks,
            stops * 5, commas * 5, exclaimed * 5, sum(map(bytes.isupper, words)) / n, odd_ends / n,
            np.log1p(max(map(len, lines))) / 10, beyond,
        ]
    )
