"""Toxic texts found by a small recurrent network that reads words and their characters.

Each word enters as what is known of it (a vector of its own and how it occurs in labelled
texts) and of its characters (the same for its beginnings and its character n-grams).  A gated
recurrent network reads windows of words in both directions, and attention pools each window
into one score.  All overlapping windows of a text are scored and decide together.
Training and scoring are numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.wordspans import LETTERS_AND_DIGITS, WordSpans, slices

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 6_000
#: Words of a window, and of the step from one window to the next.
WINDOW, STEP = 32, 24
#: Buckets of words and of character n-grams, and the size of the state in each direction.
BUCKETS, UNITS = 1 << 16, 8
#: Longest beginning of a word and longest n-gram that are looked at.
LONGEST_START, LONGEST_GRAM = 8, 5
#: Texts that are learned from at once, and about how many such steps training takes.
GROUP, STEPS = 32, 600
#: Texts whose words are counted at once while training.
TEXTS_AT_ONCE = 200
#: Windows that are scored at once.
AT_ONCE = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _character_buckets(spans: WordSpans, words: np.ndarray) -> np.ndarray:
    """For each of the words a row of buckets for its beginnings and its n-grams, -1 for none."""
    starts, ends = spans.starts[words], spans.ends[words]
    columns = []
    for size in range(3, LONGEST_START + 1):
        fits = starts + size <= ends
        columns.append((starts, np.minimum(starts + size, ends), fits, 1))
    for offset in range(1, 10):
        fits = starts + offset + LONGEST_GRAM <= ends
        begin = np.minimum(starts + offset, ends)
        columns.append((begin, np.minimum(begin + LONGEST_GRAM, ends), fits, 2))
    return np.stack(
        [
            np.where(fits, (spans.hashes(begin, end) * np.uint64(2 * kind + 1) >> np.uint64(40)).astype(np.int64) % BUCKETS, -1)
            for begin, end, fits, kind in columns
        ],
        axis=1,
    )


@dataclass
class Network:
    """What is known of buckets of words and of characters, the layers that read windows, and
    the line that turns their scores into a chance."""

    words: np.ndarray
    grams: np.ndarray
    layers: dict[str, np.ndarray] = field(default_factory=dict)
    line: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0, 0.0]))

    def inputs(self, spans: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the distinct words of some texts, and which of them each word is."""
        hashes = spans.word_hashes()
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        own = self.words[(hashes[first] >> np.uint64(40)).astype(np.int64) % BUCKETS]
        buckets = _character_buckets(spans, first)
        grams = np.where(buckets >= 0, self.grams[buckets], 0)
        starts = LONGEST_START - 2
        vectors = [own, grams[:, :starts].max(1), grams[:, starts:].max(1), grams.min(1), np.ones(len(first))]
        return np.stack(vectors, axis=1).astype(np.float32), which


def _occurrences(texts: list[bytes | None], toxic: np.ndarray, half: np.ndarray) -> np.ndarray:
    """How many texts, and how many toxic ones, hold each bucket: by kind of bucket (words,
    characters), half of the texts, and these two counts."""
    counts = np.zeros((2, 2, 2, BUCKETS))
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        spans = WordSpans(texts[i : i + TEXTS_AT_ONCE], LETTERS_AND_DIGITS)
        hashes = spans.word_hashes()
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if not len(first):
            continue
        text, word = np.divmod(np.unique(np.repeat(np.arange(len(spans.first) - 1), np.diff(spans.first)) * len(first) + which), len(first))
        own = ((hashes[first] >> np.uint64(40)).astype(np.int64) % BUCKETS)[word]
        grams = _character_buckets(spans, first)[word]
        of_grams = np.repeat(text, grams.shape[1])[grams.ravel() >= 0]
        for kind, (texts_of, buckets) in enumerate(((text, own), (of_grams, grams[grams >= 0]))):
            texts_of, buckets = np.divmod(np.unique(texts_of * BUCKETS + buckets), BUCKETS)
            for side in (0, 1):
                there = half[i + texts_of] == side
                counts[kind, side, 0] += np.bincount(buckets[there], minlength=BUCKETS)
                counts[kind, side, 1] += np.bincount(buckets[there], weights=toxic[i + texts_of[there]], minlength=BUCKETS)
    return counts


def _network(counts: np.ndarray, share: float) -> Network:
    """A network that knows how much more often each bucket occurs in toxic texts than by
    chance, in units of its standard deviation."""
    seen, met = counts[:, 0], counts[:, 1]
    known = np.clip((met - share * seen) / np.sqrt(seen * share * (1 - share) + 1), -3, 12) / 4
    return Network(known[0], known[1])


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, size) of all windows of some texts; the last one of a text ends with it."""
    counts = np.diff(first)
    number = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STEP), 0)
    text = np.repeat(np.arange(len(counts)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.minimum(place * STEP, np.maximum(counts[text] - WINDOW, 0))
    return text, first[text] + begin, np.minimum(counts[text], WINDOW)


def _gather(vectors: np.ndarray, which: np.ndarray, begin: np.ndarray, size: np.ndarray):
    at = np.arange(WINDOW)[:, None]
    there = at < size
    return vectors[which[np.minimum(begin + at, len(which) - 1)]] * there[..., None], there


def _read(x: np.ndarray, there: np.ndarray, layers: dict[str, np.ndarray], keep: bool = False):
    """Scores of windows (words x windows x inputs), with what training needs if asked."""
    states, traces = [], []
    for side in ("f", "b"):
        order = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
        w, u, b = (layers[f"{name}{side}"] for name in "wub")
        moved = x @ w + b
        h = np.zeros((x.shape[1], UNITS), np.float32)
        out, trace = np.zeros((*x.shape[:2], UNITS), np.float32), {}
        for t in order:
            gates = _sigmoid(moved[t, :, : 2 * UNITS] + h @ u[:, : 2 * UNITS])
            z, r = gates[:, :UNITS] * there[t][:, None], gates[:, UNITS:]
            new = np.tanh(moved[t, :, 2 * UNITS :] + (r * h) @ u[:, 2 * UNITS :])
            if keep:
                trace[t] = (h, z, r, new)
            h = h + z * (new - h)
            out[t] = h
        states.append(out)
        traces.append((order, trace))
    states = np.concatenate(states, axis=2)
    weights = np.where(there, states @ layers["a"], -30)
    weights = np.exp(weights - weights.max(0))
    weights /= weights.sum(0)
    pooled = (weights[..., None] * states).sum(0)
    scores = pooled @ layers["o"] + layers["c"]
    return (scores, (states, weights, pooled, traces)) if keep else scores


def _slopes(x, there, layers, kept, error):
    """Derivatives of the loss by every layer, given those by the scores."""
    states, weights, pooled, traces = kept
    out = {"o": pooled.T @ error, "c": error.sum(keepdims=True)}
    by_pooled = error[:, None] * layers["o"]
    by_weights = (states * by_pooled).sum(2)
    by_weights = weights * (by_weights - (weights * by_weights).sum(0))
    out["a"] = np.einsum("tbu,tb->u", states, by_weights)
    by_states = weights[..., None] * by_pooled + by_weights[..., None] * layers["a"]
    for n, side in enumerate("fb"):
        w, u = layers[f"w{side}"], layers[f"u{side}"]
        order, trace = traces[n]
        back = np.zeros((x.shape[1], UNITS), np.float32)
        by_w, by_u, by_b = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * UNITS, np.float32)
        for t in reversed(order):
            h, z, r, new = trace[t]
            back = back + by_states[t, :, n * UNITS : (n + 1) * UNITS]
            by_new = back * z * (1 - new**2)
            by_reset = by_new @ u[:, 2 * UNITS :].T
            by_z = back * (new - h) * z * (1 - z) * there[t][:, None]
            by_r = by_reset * h * r * (1 - r)
            gates = np.concatenate((by_z, by_r), axis=1)
            every = np.concatenate((gates, by_new), axis=1)
            by_w += x[t].T @ every
            by_b += every.sum(0)
            by_u[:, : 2 * UNITS] += h.T @ gates
            by_u[:, 2 * UNITS :] += (r * h).T @ by_new
            back = back * (1 - z) + by_reset * r + gates @ u[:, : 2 * UNITS].T
        out |= {f"w{side}": by_w, f"u{side}": by_u, f"b{side}": by_b}
    return out


def _strongest(text: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
    """For each text its window of the highest score; -1 for a text without windows."""
    best = np.full(texts, -1)
    order = np.argsort(scores, kind="stable")
    best[text[order]] = order
    return best


def fit_network(texts: list[bytes | None], toxic: np.ndarray, seed: int = 5) -> Network:
    """Train on whole texts: in every round the strongest window of each text is learned from.

    How often words occur in toxic texts is taken from one half of the texts for reading the
    other while training, so that the network does not trust words seen only once.  Without
    texts of both kinds nothing can be learned, and all texts get the share of toxic ones.
    """
    toxic = np.asarray(toxic, float)
    texts = [text or b"" for text in texts]
    blank = np.zeros(BUCKETS)
    if not len(toxic) or toxic.min() == toxic.max() or not any(map(bytes.strip, texts)):
        share = np.clip(toxic.mean() if len(toxic) else 0, 0.01, 0.99)
        return Network(blank, blank, _start(seed), np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    draw = np.random.default_rng(seed)
    half = draw.permutation(len(texts)) % 2
    counts = _occurrences(texts, toxic, half)
    others = [_network(counts[:, 1 - side], toxic.mean()) for side in (0, 1)]
    texts_of, inputs, filled = [], [], []
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        spans = WordSpans(texts[i : i + TEXTS_AT_ONCE], LETTERS_AND_DIGITS)
        own, begin, size = _windows(spans.first)
        if len(own):
            both = [_gather(*other.inputs(spans), begin, size)[0] for other in others]
            inputs.append(np.where(half[i + own][None, :, None] == 0, *both))
            filled.append(np.arange(WINDOW)[:, None] < size)
            texts_of.append(i + own)
    text, x, there = np.concatenate(texts_of), np.concatenate(inputs, axis=1), np.concatenate(filled, axis=1)
    del inputs

    layers = _start(seed)
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in layers.items()}
    step, rounds = 0, int(np.clip(STEPS * GROUP / len(texts), 5, 40))
    for turn in range(rounds):
        scores = np.concatenate([_read(x[:, i : i + AT_ONCE], there[:, i : i + AT_ONCE], layers) for i in range(0, len(text), AT_ONCE)])
        best = _strongest(text, scores, len(texts))
        chosen = np.flatnonzero(best >= 0)
        for group in np.array_split(draw.permutation(chosen), max(1, len(chosen) // GROUP)):
            windows = best[group]
            if turn == 0:  # nothing is known of the windows yet: take the one with the most telling words
                windows = _strongest(text, x[..., :2].max(2).max(0) + x[..., :2].sum((0, 2)) / 50, len(texts))[group]
            scores, kept = _read(x[:, windows], there[:, windows], layers, True)
            error = ((_sigmoid(scores) - toxic[group]) / len(group)).astype(np.float32)
            step += 1
            for name, slope in _slopes(x[:, windows], there[:, windows], layers, kept, error).items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                rate = 0.02 * (1 - turn / rounds)
                layers[name] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    scores = np.concatenate([_read(x[:, i : i + AT_ONCE], there[:, i : i + AT_ONCE], layers) for i in range(0, len(text), AT_ONCE)])
    final = _network(counts.sum(1), toxic.mean())
    final.layers = layers
    final.line = _calibrated(_summaries(text, scores, len(texts)), toxic)
    return final


def _start(seed: int) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    some = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    layers = {"a": some(2 * UNITS), "o": some(2 * UNITS), "c": np.zeros(1, np.float32)}
    for side in "fb":
        layers |= {f"w{side}": some(5, 3 * UNITS), f"u{side}": some(UNITS, 3 * UNITS), f"b{side}": np.zeros(3 * UNITS, np.float32)}
    return layers


def _summaries(text: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
    """For each text the score of its strongest window, its share and number of toxic windows."""
    most, toxic = np.full(texts, -8.0), np.bincount(text, weights=_sigmoid(scores), minlength=texts)
    np.maximum.at(most, text, np.clip(scores, -8, 8))
    return np.stack((most, toxic / np.maximum(np.bincount(text, minlength=texts), 1), np.log1p(toxic), np.ones(texts)), axis=1)


def _calibrated(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights that turn summaries into chances, by Newton's method on the logistic loss."""
    line, start = np.array([1.0, 0, 0, 0]), np.array([1.0, 0, 0, 0])
    for _ in range(25):
        chance = _sigmoid(rows @ line)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.3 * np.eye(4)
        line -= np.linalg.solve(curve, rows.T @ (chance - toxic) + 0.3 * (line - start))
    return line


def score_texts(network: Network, texts: list[bytes | None]) -> np.ndarray:
    """The chance that each text is toxic, from the scores of all of its windows."""
    spans = WordSpans(texts, LETTERS_AND_DIGITS)
    text, begin, size = _windows(spans.first)
    scores = np.zeros(len(text))
    if len(text):
        vectors, which = network.inputs(spans)
        for i in range(0, len(text), AT_ONCE):
            own = slice(i, i + AT_ONCE)
            scores[own] = _read(*_gather(vectors, which, begin[own], size[own]), network.layers)
    return _sigmoid(_summaries(text, scores, len(texts)) @ network.line)


def train_toxicity(docs: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Network:
    """Fit a network on `docs`, whose labels are 0 or 1; the caller bounds their number."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).toArrow()
    texts = [text.as_py() for text in rows.column("text").cast(pa.binary())]
    return fit_network(texts, rows.column("label").to_numpy())


def score_toxicity(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """`docs` with `score`, from 0 to 1, in place of any column of that name.

    A text without words is scored as if it held nothing toxic.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: pa.Array) -> pa.Array:
        parts = [score_texts(sent.value, held) for _, held in slices(texts, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text_col)))
