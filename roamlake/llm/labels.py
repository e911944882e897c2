"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, label) of at most `most` documents whose label is 0 or 1.

    They are chosen by a hash of their ids, which does not depend on order or partitions.
    Only the chosen ids are sent to where the texts are, so no text is shuffled.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias(label_col))
        .orderBy(F.xxhash64("__id"), "__id").limit(most)
    )
    return docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).drop("__id")
