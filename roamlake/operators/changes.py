"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """One row with rows_before, rows_after, added, removed, changed and unchanged.

    Rows are matched on ``keys``, which are unique in each version; a NULL key matches NULL.
    Values differ unless equal byte for byte, NULL equal to NULL and arrays in order; columns in
    ``ignored`` do not count.  Both versions meet in one grouping, so each is shuffled once.
    """
    values = [c for c in before.columns if c not in keys and c not in ignored]
    sides = [
        df.select(*keys, F.lit(side).alias("side"), F.struct(F.lit(True).alias("there"), *values).alias("row"))
        for side, df in (("before", before), ("after", after))
    ]
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        *[F.first(F.when(F.col("side") == side, F.col("row")), ignorenulls=True).alias(side) for side in ("before", "after")]
    )
    was, is_now = F.col("before").isNotNull(), F.col("after").isNotNull()
    same = F.col("before").eqNullSafe(F.col("after"))
    return both.agg(
        F.count_if(was).alias("rows_before"),
        F.count_if(is_now).alias("rows_after"),
        F.count_if(~was).alias("added"),
        F.count_if(~is_now).alias("removed"),
        F.count_if(was & is_now & ~same).alias("changed"),
        F.count_if(was & is_now & same).alias("unchanged"),
    )
