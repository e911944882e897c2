"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength that is linear in its figures; the
chance that one document is preferred to another is the logistic function of the difference
of their strengths.  It is fitted by the logistic loss on differences of figures.  A cut at a
quantile of the strengths turns the ranking into decisions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.llm.text_features import NAMES, describe

#: Labelled documents that a model is fitted on, at most; their ids' hashes choose them.
TRAINING_ROWS = 20_000
#: Preference pairs drawn from them.
PAIRS = 60_000


@dataclass
class Ranking:
    """A fitted model: strengths are `scale * (figures - mean) @ weights`, 0 at the cut."""

    mean: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def scores(self, figures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; documents at the cut have 0.3, better ones more."""
        strength = self.slope * ((figures - self.mean) @ self.weights - self.cut)
        return 1 / (1 + np.exp(-np.clip(strength + np.log(0.3 / 0.7), -50, 50)))


def _descend(features: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of least logistic loss, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (chance - targets) / len(targets) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features / len(targets)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(figures: np.ndarray, labels: np.ndarray, seed: int = 7) -> Ranking:
    """Fit a ranking on figures of documents of quality 1 and 0.

    Each pair of a good and a bad document is a preference for the good one.  The cut is the
    quantile of strengths below which as large a share of documents lies as there are bad
    ones.  With labels of one kind only nothing can be preferred, and all scores are alike:
    above the cut for good documents, below it for bad ones.
    """
    mean, spread = figures.mean(0), figures.std(0) + 1e-3
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return Ranking(mean, np.zeros(len(mean)), -1.0 if len(good) else 1.0, 3.0)
    draw = np.random.default_rng(seed)
    better, worse = draw.choice(good, PAIRS), draw.choice(bad, PAIRS)
    side = np.where(draw.random(PAIRS) < 0.5, 1.0, -1.0)
    differences = (figures[better] - figures[worse]) / spread * side[:, None]
    weights = _descend(differences, (side > 0).astype(float), 1e-3) / spread
    strengths = (figures - mean) @ weights
    low, high = np.quantile(strengths[bad], 0.98), np.quantile(strengths[good], 0.002)
    cut = float(np.quantile(strengths, len(bad) / len(labels)))
    if low < high:  # a gap parts the two kinds; cut within it
        cut = float((low + high) / 2)
    return Ranking(mean, weights, cut, 1.0)


def _figures(docs: DataFrame) -> DataFrame:
    def described(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            figures = [describe(text.as_py()) for text in texts]
            yield pa.record_batch({"figures": pa.array(figures, pa.list_(pa.float64())), "label": batch.column("label")})

    return docs.select("text", "label").mapInArrow(described, "figures array<double>, label int")


def train_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Fit a ranking on the rows of `docs` whose label is 0 or 1, at most `TRAINING_ROWS` of
    them, taken in the order of a hash of the id."""
    labelled = docs.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("turn")
    )
    rows = _figures(labelled.orderBy("turn").limit(TRAINING_ROWS)).toArrow()
    if not rows.num_rows:
        return Ranking(np.zeros(len(NAMES)), np.zeros(len(NAMES)), -1.0, 3.0)
    figures = np.array(rows.column("figures").to_pylist(), float)
    return fit_ranking(figures, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """`docs` with `score`, from 0 to 1, in place of any column of that name.

    A null, empty or blank text is scored like any other, by figures that are all 0.
    """
    docs = docs.drop("score")

    def score(texts: pa.Array) -> pa.Array:
        figures = np.array([describe(t.as_py()) for t in texts.cast(pa.binary())]).reshape(-1, len(NAMES))
        return pa.array(ranking.scores(figures))

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text_col)))


def good_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of `docs` that score at least `least`, whole; rows without any word go."""
    scored = score_quality(docs.withColumnRenamed("score", "__score") if "score" in docs.columns else docs, ranking, text_col)
    kept = scored.where(F.col("score") >= least).where(F.col(text_col).rlike(r"\S")).drop("score")
    return kept.withColumnRenamed("__score", "score")
