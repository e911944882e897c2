"""Batch readers for the lake's Parquet tables, always with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.schemas import CITY_CHANGE_SCHEMA, CITY_SCHEMA, CLIENT_SCHEMA, DELTA_SCHEMA, EVENT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a lake folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    # Select by name so a file with extra or reordered columns still reads.
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event feed, every landed row (repeats included)."""
    return _read(spark, path, EVENT_SCHEMA)


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """A landing of event changes: event columns plus ``op`` (upsert or delete)."""
    return _read(spark, path, DELTA_SCHEMA)


def read_cities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The town dimension, from Parquet or from a CSV file with a header row."""
    if fmt == "csv":
        from roamlake.sources.cities import read_cities_csv

        good, _ = read_cities_csv(spark, path)
        return good
    return _read(spark, path, CITY_SCHEMA)


def read_city_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of the town dimension."""
    return _read(spark, path, CITY_CHANGE_SCHEMA)


def read_clients(spark: SparkSession, path: str) -> DataFrame:
    """The device, platform and app version behind each event."""
    return _read(spark, path, CLIENT_SCHEMA)
