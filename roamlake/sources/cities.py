"""Landing the town list delivered as CSV."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlake.operators.quality import out_of_range
from roamlake.sources.sinks import publish, read_published, read_text, replace_text

_RAW = T.StructType([T.StructField(c, T.StringType()) for c in ("city_id", "city", "latitude", "longitude", "timezone")])


def read_cities_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine) rows of a town CSV with a header row.

    Every field is read as text under a declared schema (no inference), then
    parsed; names and zones are kept exactly as delivered and an empty zone
    becomes NULL.  Rows whose id or coordinates do not parse or lie out of
    range go to the quarantine with a ``reason``.
    """
    raw = (
        spark.read.schema(_RAW)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    parsed = raw.select(
        F.col("city_id").alias("_raw_id"),
        F.col("latitude").alias("_raw_lat"),
        F.col("longitude").alias("_raw_lon"),
        F.expr("try_cast(city_id as bigint)").alias("city_id"),
        F.col("city"),
        F.expr("try_cast(latitude as double)").alias("latitude"),
        F.expr("try_cast(longitude as double)").alias("longitude"),
        F.when(F.col("timezone") != "", F.col("timezone")).alias("timezone"),
    )
    reason = (
        F.when(F.col("city_id").isNull(), "bad_city_id")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "bad_coordinate")
        .when(out_of_range(), "out_of_range")
    )
    tagged = parsed.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select("city_id", "city", "latitude", "longitude", "timezone")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def content_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a table's rows (sum and xor of row hashes)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count("*").alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
               F.bit_xor(h).alias("x")).first()
    return hashlib.sha256(f"{r['n']}:{r['s']}:{r['x']}".encode()).hexdigest()


def ingest_cities(spark: SparkSession, csv_path: str, raw_dir: str) -> DataFrame:
    """Land the town CSV in the raw layer as Parquet, only when its content changed.

    Writes ``<raw_dir>/geo`` (published versions) and ``<raw_dir>/geo_quarantine``,
    and keeps the landed content's fingerprint in ``<raw_dir>/geo/_FINGERPRINT``.
    The fingerprint covers quarantined rows too, so a delivery that changes only these lands
    as well.  Returns the landed towns.
    """
    good, bad = read_cities_csv(spark, csv_path)
    target = f"{raw_dir.rstrip('/')}/geo"
    stamp_path = f"{target}/_FINGERPRINT"
    fp = content_fingerprint(good.withColumn("bad", F.lit(None)).unionByName(
        bad.select(*good.columns, F.to_json(F.struct("_raw_id", "_raw_lat", "_raw_lon")).alias("bad"))
    ))
    if read_text(spark, stamp_path) != fp:
        publish(good, target)
        publish(bad, f"{raw_dir.rstrip('/')}/geo_quarantine")
        replace_text(spark, stamp_path, fp)
    return read_published(spark, target)
