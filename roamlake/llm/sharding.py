"""Contiguous shards of near equal size for tables of any length.

Rows are put in order by range partitions.  The total of each partition, and the sum of all
totals before it, give every row its place in the whole table without moving rows to one
task.  The line of bytes is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.session import cut_lineage

#: Counted for each row besides the bytes of its text.
ROW_OVERHEAD = 16


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """One row (id, size, text_crc32, shard, slot) for each row of `docs`.

    Rows are in the order of their ids (nulls first; equal ids by checksum).  Their sizes, the
    UTF-8 bytes of the text (none for a null) plus `overhead`, are laid end to end; a row
    belongs to the shard, 0 to `shards` - 1, in whose equal part of the line its middle lies.
    `slot` counts the rows of a shard from 0.
    """
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("turn"),
    )
    order = ["id", "text_crc32", "turn"]
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")

    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("bytes_in_all"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = ranged.join(offsets, "part").select(
        "id", "size", "text_crc32",
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        "bytes_in_all",
    )
    middle = (2 * F.col("end") - F.col("size")).cast("decimal(38,0)")
    target = F.floor(middle * shards / (2 * F.col("bytes_in_all")))
    placed = cut_lineage(placed.withColumn("shard", F.least(target, F.lit(shards - 1)).cast("int")).drop("end"), "placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
