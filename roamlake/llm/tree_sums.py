"""Adding up long vectors of counts over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def tree_sum(parts: DataFrame) -> np.ndarray:
    """The sum of equally long vectors of 64-bit integers, held as bytes in the only column.

    Executors add them up in a tree, so the driver receives a few vectors, not one of each task.
    """
    return parts.rdd.map(lambda row: np.frombuffer(row[0], np.int64)).treeReduce(np.add)
