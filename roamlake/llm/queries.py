"""One job per operator over a folder of tables, each returning its full result."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm import (
    byte_bpe, decontamination, html_text, jaccard_join, licences, nearest_vectors, quality, secrets, sharding,
    token_counts, tokenizer_alignment, toxicity, vector_codes,
)
from roamlake.llm.labels import labelled_sample
from roamlake.session import shared_dir

#: Documents that score at least this much count as having the label.
LEAST_SCORE = 0.3
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A number from 0 to `folds` - 1 that depends on the id only."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of a document that states a licence, with the family of the licence."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licences.licence_notices(docs, licences.train_licences(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of three folds of four."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 4) != 2)
    model = toxicity.train_toxicity(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_ROWS))
    return _decided(toxicity.score_toxicity(docs, model), _fold("doc_id", 4) == 2)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets in its text: counts of the three base kinds, a digest
    of their places, and the places of all kinds.

    The ledger of scanned texts is kept in the shared folder, one for each folder of tables, so
    that the next run reads new texts only."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = f"{shared_dir(spark)}/secret_ledgers/{zlib.crc32(folder.encode()):08x}"
    found = secrets.findings_by_path(docs, secrets.update_ledger(docs, ledger))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secrets.BASE_RULES
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(secrets.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four folds of five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    model = quality.train_quality(labelled_sample(docs, labels, "quality", quality.TRAINING_ROWS))
    return _decided(quality.score_quality(docs, model), _fold("doc_id", 5) == 0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares with passages of benchmark items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its component of near copies: texts whose
    sets of four-word shingles share at least 85 % of their union are linked."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), width=4, percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of near equal size in bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    found = nearest_vectors.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
    return found.withColumnRenamed("neighbour_id", "vec_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of what they decode to."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of 16 codebook entries, with its error and that of its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.learn_codebooks(vectors, "vec_id", "embedding")
    coded = vector_codes.encode_vectors(vectors, codebooks, "embedding").drop("embedding")
    entries = ",".join(map(str, codebooks.ravel().tolist()))
    return vector_codes.with_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each other in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokenizer_alignment.align_tokenizers(docs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 1,024 tokens."""
    return token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
