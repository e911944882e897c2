"""Keys that tell documents apart where their ids do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: Column, text: Column) -> Column:
    """The id of a row with 128 bits of its text's SHA-256, as (absent, id, digest).

    Only rows with the same id and the same text share a key, so a missing or repeated id
    joins no different texts.  Keys sort by id, rows without an id last.
    """
    digest = F.substring(F.unhex(F.sha2(text.cast("binary"), 256)), 1, 16)
    return F.struct(F.when(id_col.isNull(), True).alias("absent"), id_col.alias("id"), digest.alias("digest"))
