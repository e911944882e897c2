"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes what the one before it kept and returns the columns of `documents`; the last
returns token ids.  `run` writes each stage's result to the shared folder of the cluster, so
a lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm import byte_bpe, decontamination, jaccard_join, quality, secrets
from roamlake.llm.labels import labelled_sample
from roamlake.session import cut_lineage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train_quality(labelled_sample(docs, labels, "quality", quality.TRAINING_ROWS))
    return quality.good_documents(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies (five-word shingles, 80 % in common)."""
    return jaccard_join.one_of_each_component(docs, width=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark passage makes up a twentieth or more of."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.findings_by_path(docs, secrets.scan_new_blobs(docs))
    text = secrets.masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, without the text that they decode to."""
    return byte_bpe.encode_documents(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
